"""Dimensions of the star: time, geography (state and municipality), mother and
clinical profiles, each with a dense surrogate key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalis.functions import calendar as cal
from natalis.functions import geography as geo
from natalis.functions.clinical import clinical_label_stages
from natalis.functions.mother import MOTHER_HELPERS, mother_label_stages
from natalis.operators.star import with_stages
from natalis.operators.windows import adjacent_values, dense_key


def _stamp(df: DataFrame, run_ts: Column | None) -> DataFrame:
    return df.withColumn("data_criacao", run_ts if run_ts is not None else F.current_timestamp())


def dim_time(staged: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """One row per observed (distinct non-NULL) birth date with calendar attributes.

    The dimension holds at most one row per calendar day, so its key and the
    previous / next observed date come from windows over the whole (small) table.
    """
    dates = staged.select("data_nascimento").where(F.col("data_nascimento").isNotNull()).distinct()
    d = F.col("data_nascimento")
    cols = {**cal.date_parts(d), **cal.date_names(d), "estacao": cal.season(d),
            "periodo_escolar": cal.school_period(d), **cal.date_flags(d),
            **cal.period_bounds(d)}
    out = dates.withColumns(cols)
    out = adjacent_values(out, "data_nascimento", "data_anterior", "proxima_data")
    out = dense_key(out, ["data_nascimento"], "sk_tempo")
    ordered = ["sk_tempo", "data_nascimento", *cols.keys(), "data_anterior", "proxima_data"]
    return _stamp(out.select(*ordered), run_ts)


def state_profile(staged: DataFrame) -> DataFrame:
    """One row per observed state of residence with region and state profile."""
    states = staged.select("uf").where(F.col("uf").isNotNull()).distinct()
    return states.withColumns(geo.state_profile(F.col("uf")))


def municipality_ranking(staged: DataFrame) -> DataFrame:
    """Per residence municipality (code, name, state): births counted by code,
    rank within the state, capital flag and urban class.

    Births are counted per code over every staged row with that code, so a
    code spelled two ways counts all its births under each spelling.
    """
    rows = staged.where(F.col("codmunres").isNotNull())
    per_name = rows.groupBy("codmunres", "munres", "uf").agg(F.count(F.lit(1)).alias("_n"))
    # The grouped table has one row per spelling of a municipality, so these
    # windows run over a small table, not over births.
    by_code = Window.partitionBy("codmunres")
    ranked = per_name.withColumn("nascimentos", F.sum("_n").over(by_code).cast("long"))
    in_state = Window.partitionBy("uf").orderBy(F.col("nascimentos").desc())
    ranked = ranked.withColumn("ranking_estado", F.rank().over(in_state))
    capital = geo.is_capital(F.col("uf"), F.col("munres"))
    return ranked.select(
        "codmunres", "munres", "uf", "nascimentos", "ranking_estado",
        capital.alias("eh_capital"),
        geo.urban_class(capital, F.col("ranking_estado")).alias("classificacao_urbana"))


def dim_geography(staged: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Residence municipalities with state name, region, state profile, capital
    flag, rank, urban class and a surrogate key by code, name and state."""
    ranked = municipality_ranking(staged)
    out = ranked.withColumns({"nome_estado": geo.state_name(F.col("uf")),
                              **geo.state_profile(F.col("uf"))})
    out = dense_key(out, ["codmunres", "munres", "uf"], "sk_geografia")
    return _stamp(out, run_ts)


# Natural key of a mother profile, in key order.
MOTHER_KEY = ("idade_mae", "escmae", "estcivmae", "racacormae", "qtdgestant",
              "qtdpartnor", "qtdpartces", "num_consultas_prenatal")


def dim_mother(staged: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Distinct eight-attribute mother profiles (rows with an age; missing visits
    count as 0) with every maternal classification and a dense key ordered by
    age, schooling, marital status, race and the remaining attributes."""
    profiles = (staged.where(F.col("idade_mae").isNotNull())
                .select("idade_mae", "escmae", "estcivmae", "racacormae", "qtdgestant",
                        "qtdpartnor", "qtdpartces",
                        F.coalesce(F.col("consultas_prenatal"), F.lit(0))
                        .alias("num_consultas_prenatal"))
                .distinct())
    out = with_stages(profiles, mother_label_stages(consultas="num_consultas_prenatal"),
                      MOTHER_HELPERS)
    out = dense_key(out, list(MOTHER_KEY), "sk_demografia",
                    bucket_cols=["idade_mae", "escmae", "estcivmae", "racacormae"])
    return _stamp(out, run_ts)


# Natural key of a clinical profile: staged column -> dimension column, in key order.
CLINICAL_KEY = {
    "tprobson": "grupo_robson", "parto": "tipo_parto", "semanas_gestacao": "semanas_gestacao",
    "peso": "peso_nascimento", "consultas_prenatal": "consultas", "gravidez": "tipo_gravidez",
    "cod_gestacao": "classificacao_gestacional", "tpapresent": "tipo_apresentacao",
    "sttrabpart": "inicio_trabalho_parto", "stcesparto": "cesarea_antes_trabalho",
    "apgar1": "apgar1", "apgar5": "apgar5", "idanomal": "anomalia_congenita",
}


def dim_clinical(staged: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Distinct thirteen-attribute clinical profiles (a missing anomaly code is
    ``'9'``) with Robson descriptions, every clinical classification and a dense
    key ordered by Robson group, delivery, weeks, weight and the rest.

    The weight in grams is part of the profile, so this dimension can approach
    the fact in size; its key is numbered per (Robson group, delivery, weeks,
    weight) bucket rather than in one global window. The number of buckets is
    bounded by those code domains, not by the number of births, and no bucket
    holds more than the profiles sharing all four values.
    """
    cols = [F.col(s).alias(d) for s, d in CLINICAL_KEY.items() if s != "idanomal"]
    cols.append(F.coalesce(F.col("idanomal"), F.lit("9")).alias("anomalia_congenita"))
    profiles = staged.select(*cols).distinct()
    stages = clinical_label_stages(
        parto="tipo_parto", gravidez="tipo_gravidez", sttrabpart="inicio_trabalho_parto",
        idanomal="anomalia_congenita", weeks="semanas_gestacao", peso="peso_nascimento",
        consultas="consultas", tprobson="grupo_robson")
    out = with_stages(profiles, stages)
    out = dense_key(out, list(CLINICAL_KEY.values()), "sk_medico",
                    bucket_cols=["grupo_robson", "tipo_parto", "semanas_gestacao",
                                 "peso_nascimento"])
    return _stamp(out, run_ts)


# Reference SQL (DuckDB) over ``stage_births``.


STATE_PROFILE_SQL = f"""
SELECT uf,
  CASE WHEN uf IN ('AC','AP','AM','PA','RO','RR','TO') THEN 'Norte'
       WHEN uf IN ('AL','BA','CE','MA','PB','PE','PI','RN','SE') THEN 'Nordeste'
       WHEN uf IN ('GO','MT','MS','DF') THEN 'Centro-Oeste'
       WHEN uf IN ('ES','MG','RJ','SP') THEN 'Sudeste'
       WHEN uf IN ('PR','RS','SC') THEN 'Sul' ELSE 'Não Classificado' END AS regiao,
  CASE WHEN uf IN ('SP','RJ','MG','RS','PR','SC','ES','GO','DF') THEN 'Desenvolvido'
       WHEN uf IN ('BA','PE','CE','PA','MT','MS') THEN 'Em Desenvolvimento'
       ELSE 'Emergente' END AS nivel_desenvolvimento,
  CASE WHEN uf IN ('SP','MG','RJ','BA','PR','RS') THEN 'Grande'
       WHEN uf IN ('PE','CE','PA','SC','GO','PB','ES','RN','MT') THEN 'Médio'
       ELSE 'Pequeno' END AS porte_populacional,
  uf IN ('RS','SC','PR','SP','RJ','ES','BA','SE','AL','PE','PB','RN','CE','PI','MA','PA','AP')
    AS estado_litoraneo
FROM (SELECT DISTINCT uf FROM stage_births WHERE uf IS NOT NULL)
"""

_CAPITAL_CASE = "CASE uf " + " ".join(
    f"WHEN '{uf}' THEN '{name}'" for uf, name in geo.CAPITALS.items()) + " END"

MUNICIPALITY_RANKING_SQL = f"""
WITH rows AS (SELECT codmunres, munres, uf FROM stage_births WHERE codmunres IS NOT NULL),
per_code AS (SELECT codmunres, count(*) AS nascimentos FROM rows GROUP BY codmunres),
names AS (SELECT DISTINCT codmunres, munres, uf FROM rows),
ranked AS (
  SELECT n.*, p.nascimentos,
    CAST(rank() OVER (PARTITION BY n.uf ORDER BY p.nascimentos DESC) AS INTEGER) AS ranking_estado,
    coalesce(contains(n.munres, {_CAPITAL_CASE.replace('uf', 'n.uf', 1)}), false) AS eh_capital
  FROM names n JOIN per_code p USING (codmunres))
SELECT *, CASE WHEN eh_capital THEN 'Capital' WHEN ranking_estado <= 5 THEN 'Cidade Principal'
               ELSE 'Interior' END AS classificacao_urbana
FROM ranked
"""

DIM_TIME_SQL = """
WITH d AS (SELECT DISTINCT data_nascimento AS dt FROM stage_births WHERE data_nascimento IS NOT NULL)
SELECT row_number() OVER (ORDER BY dt) AS sk_tempo, dt AS data_nascimento,
  CAST(year(dt) AS INTEGER) AS ano, CAST(month(dt) AS INTEGER) AS mes, CAST(day(dt) AS INTEGER) AS dia,
  CAST(quarter(dt) AS INTEGER) AS trimestre, CAST(week(dt) AS INTEGER) AS semana_ano,
  CAST(dayofweek(dt) + 1 AS INTEGER) AS dia_semana, CAST(dayofyear(dt) AS INTEGER) AS dia_ano,
  ['Janeiro','Fevereiro','Março','Abril','Maio','Junho','Julho','Agosto','Setembro','Outubro',
   'Novembro','Dezembro'][month(dt)] AS nome_mes,
  ['Domingo','Segunda','Terça','Quarta','Quinta','Sexta','Sábado'][dayofweek(dt) + 1]
    AS nome_dia_semana,
  'Q' || quarter(dt) AS nome_trimestre,
  CASE WHEN month(dt) IN (12, 1, 2) THEN 'Verão' WHEN month(dt) IN (3, 4, 5) THEN 'Outono'
       WHEN month(dt) IN (6, 7, 8) THEN 'Inverno' ELSE 'Primavera' END AS estacao,
  CASE WHEN month(dt) IN (12, 1, 2) THEN 'Férias de Verão' WHEN month(dt) IN (6, 7)
       THEN 'Férias de Inverno' ELSE 'Período Letivo' END AS periodo_escolar,
  dayofweek(dt) IN (0, 6) AS fim_de_semana,
  CASE WHEN day(dt) <= 15 THEN 'Primeira Quinzena' ELSE 'Segunda Quinzena' END AS quinzena,
  CAST(date_trunc('month', dt) AS DATE) AS primeiro_dia_mes, last_day(dt) AS ultimo_dia_mes,
  CAST(date_trunc('year', dt) AS DATE) AS primeiro_dia_ano,
  lag(dt) OVER (ORDER BY dt) AS data_anterior, lead(dt) OVER (ORDER BY dt) AS proxima_data
FROM d
"""
