"""Build laws: incremental merges equal a full build; every stored output is written."""

import datetime as dt

import pytest
from helpers import spark_rows

from natalis.plans import incremental, jobs
from natalis.plans.layers import Layers, StoredLayers
from natalis.sources.sinks import materialize_table, published_table


@pytest.mark.parametrize("cutoff", [None, dt.datetime(2023, 5, 1), dt.datetime(1999, 1, 1),
                                    dt.datetime(2030, 1, 1)])
def test_incremental_equals_full_build(spark, odd_dir, cutoff):
    full = jobs.fact_build(spark, odd_dir).drop("data_processamento")
    cols = sorted(full.columns)
    merged = incremental.incremental_fact_refresh(spark, odd_dir, cutoff).drop("data_processamento")
    assert spark_rows(merged, cols)[1] == spark_rows(full, cols)[1]


def test_full_build_writes_every_table(spark, small_dir):
    counts = {r["tabela"]: r["registros"] for r in jobs.full_build(spark, small_dir).collect()}
    assert counts["fct_nascimentos"] == counts["fct_nascimentos_estrela"] > 0
    assert counts["testes_qualidade"] == 11
    assert set(counts) >= {"stg_sinasc", "dim_tempo", "dim_geografia", "dim_demografia_mae",
                           "dim_medico", "agg_nascimentos_completa", "analise_epidemiologica",
                           "indicadores_qualidade", "metricas_pipeline"}


def test_builds_on_different_folders_stay_apart(spark, small_dir, odd_dir):
    odd = jobs.fact_build(spark, odd_dir).count()
    counts = {r["tabela"]: r["registros"] for r in jobs.full_build(spark, small_dir).collect()}
    assert counts["fct_nascimentos"] == Layers(spark, small_dir).fact.count() != odd
    assert counts["stg_sinasc"] == Layers(spark, small_dir).staged.count()


def test_replaced_input_gives_a_new_fact(spark, small_dir, tmp_path):
    births = spark.read.parquet(f"{small_dir}/birth_records.parquet")
    births.write.parquet(f"{tmp_path}/birth_records.parquet")
    first = jobs.fact_build(spark, str(tmp_path)).count()
    assert jobs.national_kpis(spark, str(tmp_path)).first()[0] == first
    births.where("uf = 'SP'").write.mode("overwrite").parquet(f"{tmp_path}/birth_records.parquet")
    second = jobs.fact_build(spark, str(tmp_path)).count()
    assert 0 < second < first
    assert jobs.national_kpis(spark, str(tmp_path)).first()[0] == second


def test_held_result_survives_a_rebuild_by_another_session(spark, small_dir):
    staged = Layers(spark, small_dir).staged
    held = materialize_table(staged, "stg_partilhada")
    rows = held.count()
    other = spark.newSession()
    assert published_table(other, "stg_partilhada").count() == rows
    materialize_table(published_table(other, "stg_partilhada").limit(3), "stg_partilhada")
    assert held.count() == rows
    assert published_table(spark, "stg_partilhada").count() == 3
    assert published_table(spark, "nenhuma") is None
