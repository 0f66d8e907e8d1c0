"""Newly delivered registry files taken all the way into the birth fact.

Files that the raw table does not have yet are appended once each. Whatever the
clock says, they count as loaded after everything that was there before, and among
each other in the order of their names. So the fact does not depend on when, or in
how many runs, the files were loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalis.operators import fact as fact_ops
from natalis.operators.staging import latest_record_per_id
from natalis.schema import LOAD_FIELDS, RAW_FIELDS
from natalis.sources import restartable, sinks


def load_deliveries(births: DataFrame, lines: DataFrame, target: str, files_per_batch: int = 100) -> DataFrame:
    """Append the accepted rows of new files in ``lines`` to ``target``; returns the whole raw table.

    ``births`` is the raw table before these deliveries. Files named in it are
    skipped. ``restartable`` tells what each file gave: ``file_counts`` and
    ``quarantined_lines``.
    """
    loaded = births.select(F.col("source_file").alias("file_name")).distinct()
    new = restartable.ingest_in_batches(births.sparkSession, lines.join(loaded, "file_name", "left_anti"), target, files_per_batch)
    last = births.agg(F.coalesce(F.max("loaded_at"), F.timestamp_seconds(F.lit(0))).alias("last"))
    # One time for all new files: the latest record is then chosen by file name.
    after = new.drop("loaded_at", "line_no").crossJoin(last).withColumn("loaded_at", F.col("last") + F.expr("interval 1 microsecond"))
    return births.select(*RAW_FIELDS, *LOAD_FIELDS).unionByName(after.select(*RAW_FIELDS, *LOAD_FIELDS))


def deliveries_to_fact(births: DataFrame, lines: DataFrame, target: str, name: str) -> DataFrame:
    """Load new files and bring the fact up to date; written as table ``name``.

    Municipality metrics cover old and new births together. Without new files the
    fact stays as it is.
    """
    spark = births.sparkSession
    before = restartable.file_counts(spark, target).count()
    raw = load_deliveries(births, lines, target)
    fact = sinks.published_table(spark, name)
    if fact is not None and restartable.file_counts(spark, target).count() == before:
        return fact
    latest = sinks.materialize_table(latest_record_per_id(raw), f"{name}_ultimo")
    return sinks.clustered_write(fact_ops.fact_births(
        latest, store=lambda metrics: sinks.materialize_table(metrics, f"{name}_municipios")), name)
