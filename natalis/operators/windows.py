"""Window-based operators: dense keys, neighbours, ranks, period change,
shares, moving averages, lags, projections and top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalis.functions.rounding import pct


def _asc(cols) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in cols]


def dense_key(df: DataFrame, order_cols: list[str], name: str,
              bucket_cols: list[str] | None = None) -> DataFrame:
    """Add a dense 1..N key following ``order_cols`` (NULLs last).

    ``df`` must hold distinct rows of ``order_cols``. A single global
    ``row_number`` would sort every row in one task, so rows are first grouped
    into buckets by the leading ``bucket_cols``: bucket sizes are counted (a
    table with one row per bucket), turned into running offsets, and each
    bucket numbers its own rows in parallel. Choose bucket columns whose
    distinct values are many enough to spread the work and few enough that
    the bucket table stays small. Without ``bucket_cols`` the whole table is
    numbered in one window, which suits small dimensions (dates, places).
    """
    if not bucket_cols:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*_asc(order_cols)))
                             .cast("long"))
    rest = [c for c in order_cols if c not in bucket_cols]
    sizes = df.groupBy(*bucket_cols).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(*_asc(bucket_cols)).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0)))
    within = Window.partitionBy(*bucket_cols).orderBy(*_asc(rest or bucket_cols))
    numbered = df.withColumn("_local", F.row_number().over(within))
    joined = numbered.join(offsets.drop("_n"), on=[
        numbered[c].eqNullSafe(offsets[c]) for c in bucket_cols], how="inner")
    return (joined.select(*[numbered[c] for c in df.columns],
                          (F.col("_offset") + F.col("_local")).cast("long").alias(name)))


def adjacent_values(df: DataFrame, col: str, prev_name: str, next_name: str) -> DataFrame:
    """Previous and next value of ``col`` in order (one row per value)."""
    w = Window.orderBy(col)
    return df.withColumns({prev_name: F.lag(col).over(w), next_name: F.lead(col).over(w)})


def rank_over_all(metric: Column, descending: bool = True) -> Column:
    """Rank of an aggregate row among all rows; ties share a rank and leave gaps."""
    order = metric.desc_nulls_last() if descending else metric.asc_nulls_last()
    return F.rank().over(Window.orderBy(order))


def previous_value(metric: Column, order_cols: list[str],
                   partition_cols: list[str] | None = None, offset: int = 1) -> Column:
    """``metric`` from ``offset`` rows earlier (rows, not calendar periods)."""
    w = Window.orderBy(*_asc(order_cols))
    if partition_cols:
        w = Window.partitionBy(*partition_cols).orderBy(*_asc(order_cols))
    return F.lag(metric, offset).over(w)


def moving_average(metric: Column, order_cols: list[str], partition_cols: list[str],
                   width: int = 3) -> Column:
    """Trailing mean over this and up to ``width - 1`` earlier rows."""
    w = (Window.partitionBy(*partition_cols).orderBy(*_asc(order_cols))
         .rowsBetween(-(width - 1), 0))
    return F.avg(metric).over(w)


def drift_forecast(metric: Column, order_cols: list[str], partition_cols: list[str],
                   span: int = 3) -> Column:
    """Next value projected from the change over the last ``span`` rows."""
    earlier = previous_value(metric, order_cols, partition_cols, span)
    return metric + (metric - earlier) / F.lit(float(span))


def share_of_total(count: Column, scale: int | None = 2) -> Column:
    """100 * group count / sum of all group counts (a window over the grouped rows)."""
    total = F.sum(count).over(Window.partitionBy())
    return pct(count, total, scale)


def top_k(df: DataFrame, metric: str, k: int, tie_cols: list[str],
          descending: bool = True) -> DataFrame:
    """The ``k`` rows with the largest (or smallest) ``metric``; ties by keys, NULLs last."""
    order = F.col(metric).desc_nulls_last() if descending else F.col(metric).asc_nulls_last()
    return df.orderBy(order, *_asc(tie_cols)).limit(k)


def ordered_output(df: DataFrame, keys: list, nulls_last: bool = True) -> DataFrame:
    """Sort for presentation with explicit NULL placement (strings or Columns)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    if nulls_last:
        cols = [c.asc_nulls_last() if isinstance(k, str) else c for c, k in zip(cols, keys)]
    return df.orderBy(*cols)
