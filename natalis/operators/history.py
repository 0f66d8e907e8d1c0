"""Every version of each birth record, with the period in which it was valid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalis.schema import RECORD_COLUMNS

_RECORD = [c for c in RECORD_COLUMNS if c != "id_nascimento"]


def record_history(staged: DataFrame) -> DataFrame:
    """One row per version of a birth id, from staged rows with ``loaded_at`` and ``source_file``.

    Of the rows of one load time only the one that de-duplication would keep
    counts. A delivery that repeats the values before it opens no new version.
    ``valido_ate`` is the time at which the next version begins, NULL for the
    current one (``atual``).
    """
    loads = staged.groupBy("id_nascimento", "loaded_at").agg(F.max(F.struct("source_file", *_RECORD)).alias("r"))
    rows = loads.select("id_nascimento", F.col("loaded_at").alias("valido_de"), F.struct(*[F.col(f"r.{c}") for c in _RECORD]).alias("r"))
    by_load = Window.partitionBy("id_nascimento").orderBy("valido_de")
    opens = rows.withColumn("_antes", F.lag("r").over(by_load)).where(F.col("_antes").isNull() | ~F.col("r").eqNullSafe(F.col("_antes")))
    return opens.select(
        "id_nascimento", F.row_number().over(by_load).alias("versao"), "valido_de",
        F.lead("valido_de").over(by_load).alias("valido_ate"), F.lead("valido_de").over(by_load).isNull().alias("atual"), "r.*")


def registry_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The registry as it stood at ``moment``: one row per birth id loaded by then."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("valido_de") <= at) & (F.col("valido_ate").isNull() | (F.col("valido_ate") > at))).select(*RECORD_COLUMNS)
