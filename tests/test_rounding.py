"""Exact half-up rounding of integer ratios."""

from pyspark.sql import functions as F

from natalis.functions.rounding import pct, round_ratio


def test_half_up_of_exact_fractions(spark):
    df = spark.createDataFrame([(201, 20000), (1, 8), (-1, 8), (5, 0), (0, 7), (2, 3), (-2, 3)],
                               "a long, b long")
    got = [r[0] for r in df.select(round_ratio(F.col("a") * 100, F.col("b"), 2)).collect()]
    assert got == [1.01, 12.5, -12.5, None, 0.0, 66.67, -66.67]


def test_pct_one_place(spark):
    df = spark.createDataFrame([(1, 16), (1, 3)], "a long, b long")
    got = [r[0] for r in df.select(pct(F.col("a"), F.col("b"), 1)).collect()]
    assert got == [6.3, 33.3]


def test_large_values_do_not_overflow(spark):
    df = spark.createDataFrame([(10 ** 15 + 5, 10)], "a long, b long")
    assert df.select(round_ratio(F.col("a"), F.col("b"), 0)).first()[0] == float(10 ** 14 + 1)
