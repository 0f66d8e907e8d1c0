"""Record versions, deliveries into the fact, late registrations and load profiles."""

import datetime as dt
from collections import Counter
from fractions import Fraction

import pytest
from helpers import spark_rows
from pyspark.sql import functions as F

from natalis.operators import history, late_registration, load_profile, staging
from natalis.plans import deliveries, jobs
from natalis.plans.layers import Layers, StoredLayers
from natalis.schema import RAW_FIELDS, RECORD_COLUMNS
from natalis.sources.sinks import table_location


def test_history_gives_the_registry_at_any_time(spark, odd_dir):
    staged = StoredLayers(spark, odd_dir).staged_with_load
    versions = jobs.record_history(spark, odd_dir)
    for moment in (dt.datetime(2023, 3, 10), dt.datetime(2023, 9, 1, 2), dt.datetime(2030, 1, 1)):
        want = staging.latest_of_staged(staged.where(F.col("loaded_at") <= F.lit(moment)))
        assert spark_rows(history.registry_as_of(versions, moment))[1] == spark_rows(want, list(RECORD_COLUMNS))[1]
    assert versions.where("atual").count() == staged.select("id_nascimento").distinct().count()


def test_only_changed_values_open_a_version(spark):
    def loaded(day, source, weight):
        return {"contador": "7", "peso": weight, "loaded_at": dt.datetime(2023, 1, day), "source_file": source}

    rows = [loaded(1, "a", "3000"), loaded(1, "b", None), loaded(2, "a", None), loaded(3, "a", "3100"), loaded(3, "a", "3100"), loaded(4, "c", "3000")]
    raw = spark.createDataFrame([{**dict.fromkeys(RAW_FIELDS), **r} for r in rows],
                                ", ".join(f"{f} string" for f in RAW_FIELDS) + ", loaded_at timestamp, source_file string")
    got = history.record_history(staging.stage_births(raw, keep=("loaded_at", "source_file"))).orderBy("versao")
    assert [(r.versao, r.valido_de.day, r.valido_ate and r.valido_ate.day, r.atual, r.peso) for r in got.collect()] == [
        (1, 1, 3, False, None), (2, 3, 4, False, 3100), (3, 4, None, True, 3000)]


def births_by_delay(spark, counts):
    """Made-up staged births: {(birth month, delay in months): births}."""
    rows = []
    for (month, delay), n in counts.items():
        load = dt.datetime(2023 + (month + delay - 1) // 12, (month + delay - 1) % 12 + 1, 20)
        rows += [(str(len(rows) + i), f"05{month:02}2023", "SP", load, "f") for i in range(n)]
    raw = spark.createDataFrame(rows, "contador string, dtnasc string, uf string, loaded_at timestamp, source_file string")
    missing = {f: F.lit(None).cast("string") for f in RAW_FIELDS if f not in raw.columns}
    return staging.stage_births(raw.withColumns(missing), keep=("loaded_at", "source_file"))


def test_estimate_of_a_worked_table(spark):
    # Births of January to March; as of April, March has been seen with delay 0 only.
    births = births_by_delay(spark, {(1, 0): 4, (1, 1): 2, (1, 2): 2, (2, 0): 6, (2, 1): 3, (3, 0): 8, (2, 5): 9})
    got = late_registration.late_registration_estimate(births, dt.date(2023, 1, 1), dt.date(2023, 3, 1), dt.date(2023, 4, 1))
    # From delay 0 to 1: (6 + 9) / (4 + 6); from 1 to 2: 8 / 6.
    rows = {r.mes_nascimento.month: (r.registrados, round(r.fator, 9), round(r.estimados, 9)) for r in got.collect()}
    assert rows == {1: (8, 1.0, 8.0), 2: (9, round(8 / 6, 9), 12.0), 3: (8, 2.0, 16.0)}


def test_estimate_without_earlier_births_is_null(spark):
    births = births_by_delay(spark, {(2, 1): 3, (3, 0): 8})
    got = late_registration.late_registration_estimate(births, dt.date(2023, 1, 1), dt.date(2023, 3, 1), dt.date(2023, 4, 1))
    assert {r.mes_nascimento.month: r.fator for r in got.collect()} == {2: None, 3: None}


def test_estimate_equals_a_plain_count(spark, odd_dir):
    as_of = dt.datetime(2024, 1, 1)
    seen = Layers(spark, odd_dir).staged_with_load.where(F.col("loaded_at") < F.lit(as_of))
    first = {r[0]: r[1] for r in seen.groupBy("id_nascimento").agg(F.min("loaded_at")).collect()}
    counts, groups = Counter(), Counter()
    for r in staging.latest_of_staged(seen).collect():
        if r.data_nascimento and r.data_nascimento.year == 2023:
            load, month = first[r.id_nascimento], r.data_nascimento.month
            counts[month, max(0, load.year * 12 + load.month - 2023 * 12 - month)] += 1
            groups[r.uf, month] += 1

    def upto(month, delay):
        return sum(n for (m, d), n in counts.items() if m == month and d <= delay)

    factor = {12 - 1: Fraction(1)}
    for d in range(10, -1, -1):
        months = [m for m in range(1, 13) if 12 - m >= d + 1]
        factor[d] = factor[d + 1] * Fraction(sum(upto(m, d + 1) for m in months), sum(upto(m, d) for m in months))
    got = jobs.late_registration_estimate(spark, odd_dir).collect()
    assert {(r.uf, r.mes_nascimento.month): r.registrados for r in got} == groups
    for r in got:
        assert r.fator == pytest.approx(float(factor[12 - r.mes_nascimento.month]))
        assert r.estimados == pytest.approx(r.registrados * r.fator)


def test_profile_grows_month_by_month(spark, odd_dir, tmp_path):
    staged = StoredLayers(spark, odd_dir).staged_with_load
    at_once = load_profile.profile_by_load_month(load_profile.summarise_loads(staged))
    for end in ("2023-04-01", "2023-08-01", "2100-01-01"):
        stored = load_profile.add_new_months(staged.where(F.col("loaded_at") < end), f"{tmp_path}/summaries")
    got = {r.mes_carga: r for r in load_profile.profile_by_load_month(stored).collect()}
    assert {m: r.registros for m, r in got.items()} == {r.mes_carga: r.registros for r in at_once.collect()}
    for month, r in got.items():
        upto = staged.where(F.trunc("loaded_at", "month") <= F.lit(month))
        exact = upto.agg(*[F.count_distinct(c) for c in load_profile.COUNTED.values()], F.count("*")).first()
        assert r.registros == exact[3]
        for estimate, n in zip(r[2:], exact):
            assert abs(estimate - n) <= max(1, 0.05 * n)
    one_state = load_profile.profile_by_load_month(stored, ["SP"]).agg(F.max("registros")).first()[0]
    assert one_state == staged.where("uf = 'SP'").count()
