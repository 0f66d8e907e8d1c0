"""Unusual numbers of anomalies by place and time, and of caesareans by facility."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def poisson_tail(count: Column, mean: Column) -> Column:
    """Chance of ``count`` (1 or more) or more for a Poisson number of this ``mean``.

    Adds up the terms on the side of ``count`` that is away from the mean, where
    they fall off quickly, so small chances keep their precision.
    """
    k = count.cast("int")
    first = F.exp(k * F.log(mean) - mean - F.aggregate(F.sequence(F.lit(1), k), F.lit(0.0), lambda s, i: s + F.log(i.cast("double"))))
    reach = F.ceil(60 + 12 * F.sqrt(mean)).cast("int")

    def total(start: Column, steps: Column, ratio) -> Column:
        begin = F.struct(start.alias("term"), F.lit(0.0).alias("sum"))
        return F.aggregate(steps, begin, lambda s, i: F.struct((s["term"] * ratio(i)).alias("term"), (s["sum"] + s["term"]).alias("sum")), lambda s: s["sum"])

    above = total(first, F.sequence(F.lit(1), reach), lambda i: mean / (k + i))
    # From count - 1 down to 0.
    below = total(first * k / mean, F.sequence(F.lit(1), k), lambda i: (k - i) / mean)
    return F.when(k > mean, above).otherwise(1 - below)


def anomaly_clusters(births: DataFrame, below: float = 0.001, least_cases: int = 3) -> DataFrame:
    """Congenital anomalies per kind, state and birth month against the national rate.

    ``births`` has uf, data_nascimento and codanomal, the codes as delivered: four
    characters each, one after the other. ``grupo`` is a code's first three. Rows
    without a state or date do not count. ``alerta`` marks ``least_cases`` cases or
    more whose ``probabilidade`` lies ``below`` the limit.
    """
    codes = F.regexp_extract_all(F.upper(F.trim("codanomal")), F.lit("(?s)(.{4})"), F.lit(1))
    groups = F.array_distinct(F.transform(F.filter(codes, lambda c: c.rlike(r"\A[A-Z][0-9]{3}\z")), lambda c: F.substring(c, 1, 3)))
    rows = births.where("uf is not null and data_nascimento is not null").select(
        "uf", F.trunc("data_nascimento", "month").alias("mes_nascimento"), groups.alias("grupos"))
    # States x months rows, and those times the kinds of anomaly.
    months = rows.groupBy("uf", "mes_nascimento").agg(F.count("*").alias("nascimentos"))
    cases = rows.select("uf", "mes_nascimento", F.explode("grupos").alias("grupo")).groupBy("grupo", "uf", "mes_nascimento").agg(F.count("*").alias("casos"))
    national = cases.groupBy("grupo").agg(F.sum("casos").alias("_casos"))
    everyone = months.agg(F.sum("nascimentos").alias("_todos"))
    joined = cases.join(months, ["uf", "mes_nascimento"]).join(national, "grupo").crossJoin(everyone)  # one row
    return joined.withColumn("esperados", F.col("nascimentos") * F.col("_casos") / F.col("_todos")).withColumn(
        "probabilidade", poisson_tail(F.col("casos"), F.col("esperados"))).select(
        "grupo", "uf", "mes_nascimento", "nascimentos", "casos", "esperados", "probabilidade",
        ((F.col("probabilidade") < below) & (F.col("casos") >= least_cases)).alias("alerta"))


def facility_caesarean_review(fact: DataFrame, limit: float = 3.0) -> DataFrame:
    """Each facility's caesareans against what its mix of Robson groups leads one to expect.

    Every birth is expected to be a caesarean as often as all births of its Robson
    group are. Facilities more than ``limit`` standard deviations away are marked.
    """
    births = fact.where(F.col("parto").isin("1", "2") & F.col("tprobson").isin(*map(str, range(1, 11))) & F.col("codigo_estabelecimento").isNotNull())
    mix = births.groupBy("codigo_estabelecimento", "tprobson").agg(F.count("*").alias("n"), F.count_if(F.col("parto") == "2").alias("c"))
    # Ten rows.
    rates = mix.groupBy("tprobson").agg((F.sum("c") / F.sum("n")).alias("p"))
    out = mix.join(rates, "tprobson").groupBy("codigo_estabelecimento").agg(
        F.sum("n").alias("nascimentos"), F.sum("c").alias("cesareas"), F.sum(F.col("n") * F.col("p")).alias("cesareas_esperadas"),
        F.sqrt(F.sum(F.col("n") * F.col("p") * (1 - F.col("p")))).alias("_desvio"))
    d = F.try_divide(F.col("cesareas") - F.col("cesareas_esperadas"), F.col("_desvio"))
    return out.select(
        "codigo_estabelecimento", "nascimentos", "cesareas", "cesareas_esperadas",
        F.try_divide("cesareas", "cesareas_esperadas").alias("razao"),
        F.when(d > limit, "Acima do esperado").when(d < -limit, "Abaixo do esperado").otherwise("Dentro do esperado").alias("avaliacao"))
