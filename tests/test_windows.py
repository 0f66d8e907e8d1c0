"""Window operators: rows, not calendar periods, drive lags and moving averages."""

import pytest
from pyspark.sql import functions as F

from natalis.operators import windows as W


@pytest.fixture(scope="module")
def series(spark):
    # Made-up monthly counts for one state: 14 months of 2022-2023 with March 2022 missing.
    months = [(2022, m) for m in range(1, 13) if m != 3] + [(2023, 1), (2023, 2), (2023, 3)]
    rows = [("SP", y, m, 10 * (i + 1)) for i, (y, m) in enumerate(months)]
    return spark.createDataFrame(rows, "uf string, ano int, mes int, n long"), rows


def test_lags_count_rows(series):
    df, rows = series
    n = F.col("n")
    out = df.select("ano", "mes", "n",
                    W.previous_value(n, ["ano", "mes"], ["uf"]).alias("prev"),
                    W.previous_value(n, ["ano", "mes"], ["uf"], 12).alias("prev12"),
                    W.moving_average(n, ["ano", "mes"], ["uf"], 3).alias("ma3"),
                    W.drift_forecast(n, ["ano", "mes"], ["uf"], 3).alias("proj"))
    got = out.orderBy("ano", "mes").collect()
    values = [r[3] for r in rows]
    for i, r in enumerate(got):
        assert r["prev"] == (values[i - 1] if i >= 1 else None)
        assert r["prev12"] == (values[i - 12] if i >= 12 else None)
        window = values[max(0, i - 2): i + 1]
        assert r["ma3"] == pytest.approx(sum(window) / len(window))
        assert r["proj"] == (None if i < 3 else pytest.approx(values[i] + (values[i] - values[i - 3]) / 3))


def test_share_of_total_and_ranks(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1), ("c", 2)], "k string, n long")
    got = {r["k"]: (r["s"], r["r"]) for r in df.select(
        "k", W.share_of_total(F.col("n"), 2).alias("s"),
        W.rank_over_all(F.col("n")).alias("r")).collect()}
    assert got == {"a": (25.0, 2), "b": (25.0, 2), "c": (50.0, 1)}


def test_ordered_output_puts_nulls_last(spark):
    df = spark.createDataFrame([(None,), (2,), (1,)], "x int")
    assert [r[0] for r in W.ordered_output(df, ["x"]).collect()] == [1, 2, None]
