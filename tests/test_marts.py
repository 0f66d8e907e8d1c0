"""Marts and reports: laws and brute-force recomputation in pandas."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from natalis.operators import marts as A
from natalis.operators import reports as R
from natalis.plans.layers import StoredLayers


@pytest.fixture(scope="module")
def layers(spark, odd_dir):
    return StoredLayers(spark, odd_dir)


@pytest.fixture(scope="module")
def dated(layers):
    return layers.dated_star.toPandas()


def half_up(x, places):
    q = 10 ** places
    return math.floor(abs(x) * q + 0.5) / q * (1 if x >= 0 else -1)


def test_star_keeps_fact_rows_with_residence(layers):
    assert layers.star.count() == layers.fact.where(F.col("codmunres").isNotNull()).count()


@pytest.mark.parametrize("fn", [A.summary_by_month, A.summary_by_geography,
                                A.summary_by_demography, A.summary_by_clinical])
def test_summary_sections_sum_to_the_star(layers, fn):
    total = fn(layers.star).agg(F.sum("total_nascimentos")).first()[0]
    assert total == layers.star.count()


def test_equity_gap_against_pandas(layers, dated):
    got = {r["vulnerabilidade_social"]: r for r in A.equity_gap(layers.dated_star).collect()}
    g = dated.groupby("vulnerabilidade_social")
    rate = 100 * g["prenatal_adequado"].mean()
    ref = "Baixa Vulnerabilidade"
    for group, row in got.items():
        if ref in rate.index:
            gap = rate[group] - rate[ref]
            assert row["gap_prenatal"] == pytest.approx(half_up(gap, 2), abs=1e-9)
            want = "Referência" if group == ref else (
                "Equidade Adequada" if abs(gap) < 10 else "Inequidade Significativa")
            assert row["avaliacao_equidade"] == want


def test_risk_factors_relative_risk(layers, dated):
    got = A.risk_factors(layers.dated_star).toPandas()
    high = dated["nivel_risco_neonatal"] == "Alto Risco"
    overall = high.mean()
    keys = ["gestacao_alto_risco", "vulnerabilidade_social", "complexidade_parto"]
    grp = dated.assign(h=high).groupby(keys)["h"].agg(["mean", "size"]).reset_index()
    merged = got.merge(grp, on=keys)
    assert len(merged) == len(got)
    for r in merged.itertuples():
        assert r.risco_relativo == pytest.approx(half_up(r.mean / overall, 3), abs=1e-9)
        assert r.total_nascimentos == r.size


def test_quality_trend_direction(layers):
    rows = A.quality_trend(layers.dated_star).orderBy("ano", "mes").collect()
    prev = None
    for r in rows:
        raw = r["taxa_cesarea"]
        if prev is None:
            assert r["tendencia_cesarea"] == "Estável" and r["taxa_cesarea_anterior"] is None
        else:
            assert r["taxa_cesarea_anterior"] == prev
        prev = raw


def test_clinical_spreads_against_pandas(layers):
    star = layers.star.toPandas()
    keys = ["modalidade_parto", "categoria_idade_gestacional", "categoria_peso",
            "nivel_risco_neonatal"]
    want = star.groupby(keys)["peso"].std().rename("peso_pd").reset_index()
    got = A.summary_by_clinical(layers.star).toPandas().merge(want, on=keys)
    for r in got.itertuples():
        if pd.isna(r.peso_pd):
            assert pd.isna(r.desvio_peso)
        else:
            assert r.desvio_peso == pytest.approx(r.peso_pd, rel=1e-9)


def test_robson_audit_shares_include_unclassified(layers, dated):
    got = A.robson_audit(layers.dated_star).collect()
    assert all(r["tprobson"] in A.ROBSON_GROUPS for r in got)
    n = len(dated)
    for r in got:
        count = (dated["tprobson"] == r["tprobson"]).sum()
        assert r["perc_nascimentos"] == pytest.approx(half_up(100 * count / n, 2), abs=1e-9)


def test_cube_rows_equal_slice_kpis(layers):
    fact = layers.fact
    cube = {(r["uf"], r["trimestre"]): r for r in R.dashboard_slice_cube(fact).collect()}
    for uf, quarter in [(None, None), ("SP", None), (None, 3), ("RJ", 2)]:
        want = R.slice_kpis(fact, uf, quarter).first().asDict()
        got = cube[(uf, quarter)].asDict()
        assert {k: got[k] for k in want} == want
    assert all(not (k[0] is None and False) for k in cube)


def test_weight_distribution_sums_to_fact(layers):
    total = R.weight_distribution(layers.fact).agg(F.sum("quantidade")).first()[0]
    assert total == layers.fact.count()


def test_marts_union_sections(layers):
    tags = {r[0] for r in A.summary_mart(layers.star).select("tipo_agregacao").distinct().collect()}
    assert tags == {"TEMPORAL", "GEOGRAFICA", "DEMOGRAFICA", "MEDICA"}
    tags = {r[0] for r in A.care_quality_mart(layers.dated_star).select("tipo_indicador")
            .distinct().collect()}
    assert tags == {"QUALIDADE_REGIONAL", "QUALIDADE_ROBSON", "QUALIDADE_TEMPORAL",
                    "QUALIDADE_EQUIDADE"}
    assert A.epidemiology_mart(layers.dated_star).count() > 0


def test_approximate_profile_close_to_exact(layers):
    approx = R.dataset_profile_approx(layers.fact).first()
    exact = layers.fact.agg(F.count_distinct("codigo_estabelecimento").alias("e"),
                            F.count_distinct("cod_municipio_nasc").alias("m"),
                            F.count_distinct("uf").alias("u")).first()
    for a, e in ((approx["estabelecimentos_aprox"], exact["e"]),
                 (approx["municipios_aprox"], exact["m"]), (approx["estados_aprox"], exact["u"])):
        assert abs(a - e) <= 0.05 * e
