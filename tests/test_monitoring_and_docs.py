"""Documented fact, geography dimension and monitoring outputs."""

import pytest

from natalis.functions.geography import STATE_NAMES
from natalis.operators import dimensions as D
from natalis.operators import fact as FT
from natalis.operators import staging as S
from natalis.plans.layers import StoredLayers


@pytest.fixture(scope="module")
def layers(spark, odd_dir):
    return StoredLayers(spark, odd_dir)


def test_documented_fact_against_pandas(layers):
    labelled = S.stage_labelled(layers.staged)
    doc = FT.documented_fact(labelled).toPandas()
    src = labelled.toPandas()
    keep = src[src["peso"].notna() & src["idade_mae"].notna() & src["uf"].notna()]
    assert len(doc) == len(keep)

    def band(p):
        return ("Baixo Peso" if p < 2500 else "Peso Normal" if p <= 4000 else "Peso Elevado")
    assert sorted(doc["peso_categoria"]) == sorted(keep["peso"].map(band))
    months = keep["data_nascimento"].map(lambda d: None if d is None else d.strftime("%Y-%m"))
    assert sorted(doc["dim_tempo"].fillna("-")) == sorted(months.fillna("-"))


def test_geography_dimension_names_and_profile(layers):
    geo = D.dim_geography(layers.staged).collect()
    for r in geo:
        assert r["nome_estado"] == STATE_NAMES.get(r["uf"], r["uf"])
        assert r["classificacao_urbana"] in ("Capital", "Cidade Principal", "Interior")
        assert (r["classificacao_urbana"] == "Capital") == r["eh_capital"]
    assert {r["sk_geografia"] for r in geo} == set(range(1, len(geo) + 1))
