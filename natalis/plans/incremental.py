"""Incremental refresh of the birth fact from newly loaded deliveries.

A merge takes the stored fact and the staged rows loaded since it was built.
For each id in the new rows, the latest new delivery replaces the stored row
(or is inserted); an id whose latest delivery no longer has a weight and an
age is removed. Municipality metrics depend on every birth of a
municipality, so they are recomputed over the merged fact. Rows of ids that
did not change are carried over without re-typing their raw text.

New deliveries are always loaded after the stored ones, so "latest" across
the two sides is simply "from the new side"; the result equals a full build
over all rows whatever the cut-off.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.operators import fact as fact_ops
from natalis.operators import staging
from natalis.plans.layers import Layers
from natalis.session import warehouse_dir


def merge_into_fact(fact: DataFrame, new_staged: DataFrame,
                    run_ts: Column | None = None) -> DataFrame:
    """Merged and re-enriched fact (not yet written).

    ``new_staged`` holds staged rows with ``loaded_at`` and ``source_file``,
    all loaded after every row behind ``fact``.
    """
    new_latest = staging.latest_of_staged(new_staged)
    changed_ids = new_latest.select("id_nascimento")
    base_columns = [c for c in fact.columns if c not in fact_ops.ENRICH_COLUMNS]
    kept = fact.join(changed_ids, on="id_nascimento", how="left_anti").select(*base_columns)
    incoming = fact_ops.classify_births(new_latest, run_ts).select(*base_columns)
    merged = kept.unionByName(incoming)
    return fact_ops.order_fact_columns(fact_ops.municipality_enrich(merged))


def _version_path(spark: SparkSession, name: str) -> str:
    return f"{warehouse_dir(spark)}/{name}/version={uuid.uuid4().hex}"


def _write(df: DataFrame, path: str) -> DataFrame:
    (df.repartitionByRange("ano", "mes", "uf", "id_nascimento")
     .sortWithinPartitions("ano", "mes", "uf")
     .write.mode("errorifexists").partitionBy("ano", "mes").parquet(path))
    # The schema is given so that an empty version (no files) reads back too.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def incremental_fact_refresh(spark: SparkSession, base: str,
                             cutoff: dt.datetime | None = None,
                             name: str = "fct_nascimentos_incremental") -> DataFrame:
    """Build the fact from deliveries loaded up to ``cutoff``, then merge the rest.

    Each version is written to a new folder under the warehouse directory
    (nothing is overwritten in place); the merged version is returned. With no
    cut-off, the midpoint of the load times is used.
    """
    layers = Layers(spark, base)
    staged = layers.staged_with_load
    if cutoff is None:
        bounds = staged.agg(F.min("loaded_at").alias("a"), F.max("loaded_at").alias("b")).first()
        if bounds["a"] is None:
            cutoff = dt.datetime(1970, 1, 1)
        else:
            cutoff = bounds["a"] + (bounds["b"] - bounds["a"]) / 2
    at = F.lit(cutoff).cast("timestamp")
    initial = fact_ops.fact_births(staging.latest_of_staged(staged.where(F.col("loaded_at") <= at)),
                                   layers.run_ts)
    stored = _write(initial, _version_path(spark, name))
    merged = merge_into_fact(stored, staged.where(F.col("loaded_at") > at), layers.run_ts)
    return _write(merged, _version_path(spark, name))
