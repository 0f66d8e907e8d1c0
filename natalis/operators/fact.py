"""The birth fact: classified, de-duplicated births enriched with municipality metrics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalis.functions import births as B
from natalis.functions.births import apgar_quality, weight_category
from natalis.functions.calendar import date_parts
from natalis.functions.rounding import count_if, pct, round_ratio
from natalis.functions.sql_text import rounded
from natalis.operators.staging import complete_cases

# Output order of the fact's leading columns; every other column follows.
FACT_LEADING = (
    "id_nascimento", "data_nascimento", "ano", "mes", "dia", "uf", "peso",
    "peso_nascimento", "idade_mae", "tipo_parto", "categoria_peso", "faixa_etaria_mae",
    "regiao", "indicador_risco", "categoria_peso_oms", "categoria_gestacional",
    "risco_materno", "flag_baixo_peso", "flag_prematuro", "flag_prenatal_inadequado",
    "score_risco_total", "classificacao_municipio", "data_processamento",
)

ENRICH_COLUMNS = ("peso_medio_municipio", "taxa_baixo_peso_municipio",
                  "score_risco_municipio", "classificacao_municipio")


def risk_classes(df: DataFrame) -> dict[str, Column]:
    """Weight category, maternal age band, region and overall risk indicator."""
    peso, idade = F.col("peso"), F.col("idade_mae")
    return {
        "categoria_peso": weight_category(peso),
        "faixa_etaria_mae": B.maternal_age_band(idade),
        "regiao": B.region_of_state(F.col("uf")),
        "indicador_risco": B.risk_indicator(peso, idade),
    }


def clinical_classes(df: DataFrame) -> dict[str, Column]:
    """WHO weight class, term class, maternal risk, three flags and the risk score."""
    peso, semanas = F.col("peso"), F.col("semanas_gestacao")
    idade, visitas = F.col("idade_mae"), F.col("consultas_prenatal")
    cols = {
        "categoria_peso_oms": B.who_weight_class(peso),
        "categoria_gestacional": B.term_class(semanas),
        "risco_materno": B.maternal_risk(idade),
    }
    cols.update(B.birth_flags(peso, semanas, visitas))
    cols["score_risco_total"] = B.risk_score(peso, semanas, idade, visitas,
                                             F.col("tipo_parto"))
    return cols


def classify_births(latest: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Qualifying births (weight and age present) with every fact classification,
    before municipality enrichment."""
    base = complete_cases(latest)
    parts = date_parts(F.col("data_nascimento"))
    cols = {"ano": parts["ano"], "mes": parts["mes"], "dia": parts["dia"],
            "peso_nascimento": F.col("peso")}
    cols.update(risk_classes(base))
    cols.update(clinical_classes(base))
    cols["data_processamento"] = run_ts if run_ts is not None else F.current_timestamp()
    return base.withColumns(cols)


def municipality_metrics(fact: DataFrame) -> DataFrame:
    """Per birth municipality (code, name, state; NULLs form groups): births,
    means, low-weight and preterm counts, mean risk score and flag rates."""
    n = F.count(F.lit(1))
    return fact.groupBy("cod_municipio_nasc", "municipio_nasc", "uf").agg(
        n.alias("total_nascimentos"),
        F.avg("peso").alias("peso_medio"),
        F.avg("idade_mae").alias("idade_media_mae"),
        F.sum("flag_baixo_peso").cast("long").alias("nascimentos_baixo_peso"),
        F.sum("flag_prematuro").cast("long").alias("nascimentos_prematuros"),
        round_ratio(F.sum("score_risco_total"), n, 2).alias("score_risco_medio"),
        pct(F.sum("flag_baixo_peso"), n).alias("taxa_baixo_peso"),
        pct(F.sum("flag_prematuro"), n).alias("taxa_prematuridade"),
        pct(F.sum("flag_prenatal_inadequado"), n).alias("taxa_prenatal_inadequado"),
    )


def municipality_class(rate: Column) -> Column:
    """Municipality risk class from its rounded low-weight rate."""
    return (F.when(rate > 15, "Crítico").when(rate > 10, "Alto Risco")
            .when(rate > 5, "Moderado").otherwise("Baixo Risco"))


def municipality_baseline(births: DataFrame) -> DataFrame:
    """Mean weight, low-weight rate and mean risk score by municipality code."""
    n = F.count(F.lit(1))
    return (births.where(F.col("cod_municipio_nasc").isNotNull())
               .groupBy("cod_municipio_nasc").agg(
                   F.avg("peso").alias("peso_medio_municipio"),
                   pct(count_if(F.col("peso") < 2500), n).alias("taxa_baixo_peso_municipio"),
                   round_ratio(F.sum("score_risco_total"), n, 2).alias("score_risco_municipio")))


def municipality_enrich(births: DataFrame, baseline: DataFrame | None = None) -> DataFrame:
    """Attach metrics of each birth's municipality (by code alone) to every birth.

    ``baseline`` (by default aggregated from the births) has one row per code, so
    the left join can never add rows. Read from a stored table it is broadcast
    when small; otherwise the shuffle join splits the partition of a capital that
    holds a large share of births, which Spark does not do for a side that it
    aggregates in the same step.
    """
    metrics = municipality_baseline(births) if baseline is None else baseline
    joined = births.join(metrics, on="cod_municipio_nasc", how="left")
    return joined.withColumn("classificacao_municipio",
                             municipality_class(F.col("taxa_baixo_peso_municipio")))


def order_fact_columns(fact: DataFrame) -> DataFrame:
    rest = [c for c in fact.columns if c not in FACT_LEADING]
    return fact.select(*FACT_LEADING, *rest)


def fact_births(latest: DataFrame, run_ts: Column | None = None,
                store: Callable[[DataFrame], DataFrame] = lambda baseline: baseline) -> DataFrame:
    """The birth fact: one row per qualifying id, classified and enriched.

    ``store`` may write the municipality metrics and return the stored table.
    """
    births = classify_births(latest, run_ts)
    return order_fact_columns(municipality_enrich(births, store(municipality_baseline(births))))


def documented_fact(labelled: DataFrame) -> DataFrame:
    """Flat fact of the labelled staging variant: rows with state, weight and age,
    a weight category, Apgar quality, year-month and decoded labels."""
    base = labelled.dropna(subset=["peso", "idade_mae", "uf"])
    return base.select(
        "id_nascimento", "data_nascimento", "ano", "mes", "dia",
        F.col("uf").alias("dim_localidade"),
        F.date_format("data_nascimento", "yyyy-MM").alias("dim_tempo"),
        F.col("idade_mae").alias("dim_mae"),
        "uf", "peso", "idade_mae", "sexo", "tipo_parto", "apgar5",
        weight_category(F.col("peso"), missing="Não classificado").alias("peso_categoria"),
        apgar_quality(F.col("apgar5")).alias("qualidade_apgar"),
        "estado_civil", "escolaridade", "duracao_gestacao",
    )


# Reference SQL (DuckDB) over ``latest_record_per_id``.

REGION_CASE_SQL = """CASE WHEN uf IN ('AC','AP','AM','PA','RO','RR','TO') THEN 'Norte'
       WHEN uf IN ('AL','BA','CE','MA','PB','PE','PI','RN','SE') THEN 'Nordeste'
       WHEN uf IN ('GO','MT','MS','DF') THEN 'Centro-Oeste'
       WHEN uf IN ('ES','MG','RJ','SP') THEN 'Sudeste'
       WHEN uf IN ('PR','RS','SC') THEN 'Sul' ELSE '{default}' END"""

RISK_CLASSES_SQL = f"""
  CASE WHEN peso < 2500 THEN 'Baixo Peso' WHEN peso BETWEEN 2500 AND 4000 THEN 'Peso Normal'
       WHEN peso > 4000 THEN 'Peso Elevado' ELSE 'Não Informado' END AS categoria_peso,
  CASE WHEN idade_mae < 18 THEN 'Adolescente' WHEN idade_mae BETWEEN 18 AND 25 THEN 'Jovem Adulta'
       WHEN idade_mae BETWEEN 26 AND 35 THEN 'Adulta' WHEN idade_mae > 35 THEN 'Adulta Tardia'
       ELSE 'Não Informado' END AS faixa_etaria_mae,
  {REGION_CASE_SQL.format(default='Não Identificado')} AS regiao,
  CASE WHEN peso < 2500 OR idade_mae < 18 OR idade_mae > 40 THEN 'Alto Risco'
       WHEN peso BETWEEN 2500 AND 3000 OR idade_mae BETWEEN 35 AND 40 THEN 'Médio Risco'
       ELSE 'Baixo Risco' END AS indicador_risco"""

BIRTH_RISK_CLASSES_SQL = f"SELECT id_nascimento, {RISK_CLASSES_SQL} FROM latest_record_per_id"

MUNICIPALITY_METRICS_SQL = f"""
SELECT cod_municipio_nasc, municipio_nasc, uf, count(*) AS total_nascimentos,
  avg(peso) AS peso_medio, avg(idade_mae) AS idade_media_mae,
  sum(flag_baixo_peso) AS nascimentos_baixo_peso, sum(flag_prematuro) AS nascimentos_prematuros,
  {rounded("sum(score_risco_total)", "count(*)", 2)} AS score_risco_medio,
  {rounded("100 * sum(flag_baixo_peso)", "count(*)", 2)} AS taxa_baixo_peso,
  {rounded("100 * sum(flag_prematuro)", "count(*)", 2)} AS taxa_prematuridade,
  {rounded("100 * sum(flag_prenatal_inadequado)", "count(*)", 2)} AS taxa_prenatal_inadequado
FROM fact_build GROUP BY ALL
"""
