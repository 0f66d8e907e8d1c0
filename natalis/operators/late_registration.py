"""Births that recent months will have once late registrations have arrived.

Births are counted by birth month and by the months that passed until their first
load. How much earlier months grew from one delay to the next gives a growth factor
for each delay; a month is carried on by the factors of the delays it has yet to see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalis.operators.staging import latest_of_staged


def _months(day: dt.date) -> int:
    return day.year * 12 + day.month


def _months_of(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c)


def late_registration_estimate(staged: DataFrame, first_month: dt.date = dt.date(2023, 1, 1),
                               last_month: dt.date = dt.date(2023, 12, 1), as_of: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Registered and estimated births per state and birth month of the period.

    ``staged`` holds staged rows with ``loaded_at`` and ``source_file``; only those
    loaded before ``as_of``, the first day of a month after the period, count.
    ``fator`` is NULL where no earlier month shows how births grow.
    """
    if as_of.day != 1 or not first_month <= last_month < as_of:
        raise ValueError("as_of must be the first day of a month after the period")
    seen = staged.where(F.col("loaded_at") < F.lit(as_of).cast("timestamp"))
    end = dt.date(last_month.year + last_month.month // 12, last_month.month % 12 + 1, 1)
    born = F.col("data_nascimento")
    births = latest_of_staged(seen).drop("loaded_at").where((born >= F.lit(first_month.replace(day=1))) & (born < F.lit(end)))
    first_load = seen.groupBy("id_nascimento").agg(F.min("loaded_at").alias("carga"))
    counts = births.join(first_load, "id_nascimento").groupBy(
        "uf", F.trunc("data_nascimento", "month").alias("mes_nascimento"),
        F.greatest(_months_of(F.col("carga")) - _months_of(born), F.lit(0)).alias("atraso")).agg(F.count("*").alias("n"))
    age = F.lit(_months(as_of) - 1) - _months_of(F.col("mes_nascimento"))
    oldest = _months(as_of) - 1 - _months(first_month)
    # At most months x delays rows from here on.
    steps = F.explode(F.sequence(F.lit(0), F.lit(oldest - 1))) if oldest else F.explode(F.array().cast("array<int>"))
    table = counts.groupBy("mes_nascimento", "atraso").agg(F.sum("n").alias("n")).withColumn("d", steps).where(age > F.col("d"))
    growth = table.groupBy("d").agg(F.sum(F.when(F.col("atraso") <= F.col("d") + 1, F.col("n"))).alias("depois"),
                                    F.sum(F.when(F.col("atraso") <= F.col("d"), F.col("n"))).alias("antes"))
    factors = growth.where("antes > 0").agg(F.map_from_entries(F.collect_list(F.struct("d", F.col("depois") / F.col("antes")))).alias("g"))
    ahead = F.when(age < oldest, F.sequence(age, F.lit(oldest - 1))).otherwise(F.array().cast("array<int>"))
    return (counts.groupBy("uf", "mes_nascimento").agg(F.sum("n").alias("registrados")).crossJoin(factors)  # one row
            .withColumn("fator", F.aggregate(ahead, F.lit(1.0), lambda f, d: f * F.try_element_at("g", d)))
            .select("uf", "mes_nascimento", "registrados", "fator", (F.col("registrados") * F.col("fator")).alias("estimados")))
