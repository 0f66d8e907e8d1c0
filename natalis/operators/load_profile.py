"""A profile of the growing registry from small stored summaries.

Each state and load month is summarised once: its number of rows and sketches of
its distinct ids, facilities and municipalities. Sketches can be merged, so the
profile of any months and states comes from their summaries alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column of the profile -> staged column whose distinct values it estimates.
COUNTED = {"nascimentos_aprox": "id_nascimento", "estabelecimentos_aprox": "codigo_estabelecimento", "municipios_aprox": "cod_municipio_nasc"}
# Sketches of 2**14 buckets: a standard error of about 0.8 %.
_BUCKETS = 14
_SCHEMA = "mes_carga date, uf string, registros bigint, " + ", ".join(f"{c} binary" for c in COUNTED)


def summarise_loads(staged: DataFrame) -> DataFrame:
    """One row per load month and state of staged rows with ``loaded_at``."""
    return staged.groupBy(F.trunc("loaded_at", "month").alias("mes_carga"), "uf").agg(
        F.count("*").alias("registros"), *[F.hll_sketch_agg(c, F.lit(_BUCKETS)).alias(name) for name, c in COUNTED.items()])


def stored_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """All summaries written to ``folder`` so far."""
    try:
        return spark.read.schema(_SCHEMA).parquet(folder)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _SCHEMA)


def add_new_months(staged: DataFrame, folder: str) -> DataFrame:
    """Summarise the load months after the last stored one, store them and return all summaries.

    Only rows of new months are read. A month must be complete when it is added.
    """
    last = stored_summaries(staged.sparkSession, folder).agg(F.max("mes_carga")).first()[0]
    new = staged if last is None else staged.where(F.col("loaded_at") >= F.add_months(F.lit(last), 1).cast("timestamp"))
    summarise_loads(new).write.mode("append").parquet(folder)
    return stored_summaries(staged.sparkSession, folder)


def profile_by_load_month(summaries: DataFrame, states: Sequence[str] | None = None) -> DataFrame:
    """Rows and estimated distinct ids, facilities and municipalities loaded up to the end of each month.

    ``states`` limits the profile to these states of residence.
    """
    chosen = summaries if states is None else summaries.where(F.col("uf").isin(*states))
    merged = [F.hll_union_agg(c).alias(c) for c in COUNTED]
    # One row a month from here on.
    months = chosen.groupBy("mes_carga").agg(F.sum("registros").alias("registros"), *merged)
    later = months.select(F.col("mes_carga").alias("mes"))
    upto = later.join(months, F.col("mes_carga") <= F.col("mes")).groupBy("mes").agg(F.sum("registros").alias("registros"), *merged)
    return upto.select(F.col("mes").alias("mes_carga"), "registros", *[F.hll_sketch_estimate(c).cast("double").alias(c) for c in COUNTED])
