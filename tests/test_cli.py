"""The command-line runner."""

import os

import pytest

from natalis.__main__ import job_names, main
from natalis.plans import jobs


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "full_build" in listed and "state_risk_map" in listed


def test_runs_a_job_into_parquet(spark, small_dir, tmp_path):
    out = os.path.join(tmp_path, "risk")
    assert main(["state_risk_map", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("uf").distinct().count()


def test_passes_a_state_and_quarter(spark, small_dir, tmp_path):
    out = os.path.join(tmp_path, "slice")
    assert main(["slice_kpis", small_dir, "--set", "uf=SP", "--set", "quarter=2", "--output", out]) == 0
    births = jobs.fact_build(spark, small_dir).where("uf = 'SP' and mes between 4 and 6").count()
    assert spark.read.parquet(out).first()["total_nascimentos"] == births > 0


@pytest.mark.parametrize("setting", ["state=SP", "uf", "quarter=second"])
def test_refuses_wrong_parameters(small_dir, setting):
    with pytest.raises(SystemExit):
        main(["slice_kpis", small_dir, "--set", setting])
