"""Physical plans: built-in expressions only, pruning reaches the scan, no needless shuffles."""

import pytest

from natalis.operators import marts as A
from natalis.operators import reports as R
from natalis.plans import jobs
from natalis.plans.layers import Layers, StoredLayers

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def layers(spark, small_dir):
    return StoredLayers(spark, small_dir)


@pytest.mark.parametrize("name", ["star_births", "summary_by_geography", "dashboard_slice_cube",
                                  "data_quality_checks", "dim_clinical", "risk_factors",
                                  "registry_csv_ingest", "health_alerts"])
def test_no_python_in_plans(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_quarter_slice_prunes_month_partitions(layers):
    text = plan_text(R.slice_kpis(layers.fact, "SP", 2))
    assert "PartitionFilters: [isnotnull(mes" in text and "(mes#" in text
    assert "PushedFilters: [IsNotNull(uf), EqualTo(uf,SP)]" in text


def test_report_scans_read_only_needed_columns(layers):
    text = plan_text(R.national_kpis(layers.fact))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert schema.startswith("struct<uf:string,peso:int,idade_mae:int>")


def test_star_needs_no_shuffle(layers):
    assert "Exchange" not in plan_text(layers.star)
    assert "Exchange" in plan_text(A.summary_by_month(layers.star))


def test_fact_build_has_no_single_partition_exchange(spark, small_dir):
    text = plan_text(Layers(spark, small_dir).fact)
    assert "SinglePartition" not in text
    assert "partial_max(struct(" in text
