"""Publishing built tables: views, full-refresh tables and the clustered fact layout."""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from natalis.session import warehouse_dir


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a lazily evaluated DataFrame as a session view (staging, checks)."""
    df.createOrReplaceTempView(name)
    return df


def table_location(spark: SparkSession, name: str) -> str:
    """Folder of a built table under the session's warehouse directory."""
    return f"{warehouse_dir(spark)}/{name}"


def materialize_table(df: DataFrame, name: str, partition_by: tuple[str, ...] = (),
                      sort_within: tuple[str, ...] = (),
                      balance_key: str | None = None) -> DataFrame:
    """Full refresh of a built table, then read it back.

    Every build writes a folder of its own and is published by a commit record
    once it is complete. Nothing is overwritten, so sessions that share the
    warehouse folder keep reading the build they hold while another replaces it.
    Returns this build's files, read by path, so later steps do not recompute the
    plan (a lost executor costs a re-read, not a rebuild from raw text).
    """
    spark = df.sparkSession
    out = df
    if partition_by:
        # Range-partition on the layout columns (plus a unique key, so that a
        # month or state holding a large share of rows is split across tasks):
        # each task then writes a few large files for a contiguous key range
        # instead of one small file per folder, and no task gets a whole month.
        keys = (*partition_by, *sort_within) + ((balance_key,) if balance_key else ())
        out = out.repartitionByRange(*keys)
    if sort_within:
        out = out.sortWithinPartitions(*partition_by, *sort_within)
    root, build = table_location(spark, name), uuid.uuid4().hex
    path = f"{root}/builds/{build}"
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    record = spark.range(1).select(
        F.lit(path).alias("path"), F.lit(df.schema.json()).alias("schema"), F.current_timestamp().alias("committed_at"))
    record.write.mode("errorifexists").parquet(f"{root}/commits/{build}")
    return _read_build(spark, path, df.schema)


def _read_build(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    # The schema is given so that a build without rows reads back too.
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def published_table(spark: SparkSession, name: str) -> DataFrame | None:
    """The latest complete build of a table, by whichever session; None if there is none."""
    try:
        commits = spark.read.schema("path string, schema string, committed_at timestamp").parquet(
            f"{table_location(spark, name)}/commits/*")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    latest = commits.orderBy(F.desc("committed_at"), "path").first()
    return latest and _read_build(spark, latest["path"], StructType.fromJson(json.loads(latest["schema"])))


def clustered_write(fact: DataFrame, name: str = "fct_nascimentos") -> DataFrame:
    """Write the fact partitioned by year and month, sorted by state within, so
    readers that filter by period prune folders and by state skip row groups."""
    return materialize_table(fact, name, partition_by=("ano", "mes"), sort_within=("uf",),
                             balance_key="id_nascimento")
