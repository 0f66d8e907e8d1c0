"""Reports over the birth fact: dashboard slices, national and state figures,
shares, growth, alerts and trends. Each returns a small aggregated DataFrame;
callers collect or store it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalis.functions.births import region_of_state, weight_category
from natalis.functions.calendar import month_name
from natalis.functions.rounding import count_if, pct, round_ratio, sum_if
from natalis.functions.sql_text import mean, rate, rounded
from natalis.operators.fact import REGION_CASE_SQL
from natalis.operators.staging import slice_births
from natalis.operators.windows import (drift_forecast, moving_average, previous_value,
                                       share_of_total, top_k)

def _n() -> Column:
    return F.count(F.lit(1))


def _low() -> Column:
    return F.col("peso") < 2500


def _mean(col: str, scale: int) -> Column:
    return round_ratio(F.sum(col), F.count(col), scale)


def dashboard_age_band(idade: Column) -> Column:
    """Maternal age bands of the dashboard and charts."""
    return (F.when(idade < 18, "Menor de 18").when(idade.between(18, 25), "18-25 anos")
            .when(idade.between(26, 35), "26-35 anos").when(idade > 35, "Maior de 35")
            .otherwise("Não informado"))


def state_options(fact: DataFrame) -> DataFrame:
    """Distinct non-NULL states of the fact, ascending, for a state selector."""
    return fact.select("uf").where(F.col("uf").isNotNull()).distinct().orderBy("uf")


def kpi_aggregates() -> list[Column]:
    return [_n().alias("total_nascimentos"), _mean("peso", 0).alias("peso_medio"),
            F.count_distinct("uf").alias("total_estados"),
            _mean("idade_mae", 1).alias("idade_media_mae"),
            sum_if(_low()).alias("baixo_peso")]


def slice_kpis(fact: DataFrame, uf: str | None = None, quarter: int | None = None) -> DataFrame:
    """Headline figures of a state / quarter slice (one row, also when empty)."""
    return slice_births(fact, uf, quarter).agg(*kpi_aggregates())


def slice_by_month(fact: DataFrame, uf: str | None = None,
                   quarter: int | None = None) -> DataFrame:
    """Births per calendar month of the slice, years pooled."""
    return (slice_births(fact, uf, quarter).groupBy("mes")
            .agg(_n().alias("nascimentos")).orderBy(F.col("mes").asc_nulls_last()))


def slice_top_states(fact: DataFrame, uf: str | None = None, quarter: int | None = None,
                     k: int = 10) -> DataFrame:
    """The ``k`` states with most births in the slice (ties by state, NULL last)."""
    counts = slice_births(fact, uf, quarter).groupBy("uf").agg(_n().alias("nascimentos"))
    return top_k(counts, "nascimentos", k, ["uf"])


def slice_weight_mix(fact: DataFrame, uf: str | None = None,
                     quarter: int | None = None) -> DataFrame:
    """Births per weight band of the slice; a missing weight counts as high."""
    band = weight_category(F.col("peso"), missing="Peso Elevado")
    return (slice_births(fact, uf, quarter).groupBy(band.alias("categoria_peso"))
            .agg(_n().alias("quantidade")).orderBy(F.desc("quantidade"), "categoria_peso"))


def slice_age_mix(fact: DataFrame, uf: str | None = None,
                  quarter: int | None = None) -> DataFrame:
    """Births per maternal age band of the slice."""
    return (slice_births(fact, uf, quarter)
            .groupBy(dashboard_age_band(F.col("idade_mae")).alias("faixa_etaria"))
            .agg(_n().alias("quantidade")).orderBy(F.desc("quantidade"), "faixa_etaria"))


def dashboard_slice_cube(fact: DataFrame) -> DataFrame:
    """Headline figures for every (state, quarter) slice and their totals in one pass.

    The births are first reduced to one row of additive partial figures per
    (state, quarter), a table bounded by states x quarters; the cube of
    slices and totals is then taken over that small table. A NULL ``uf`` or
    ``trimestre`` in the output means "all": births with no state (or no
    month) belong only to the "all states" (or "all quarters") slices, so the
    cube's groups of such values are dropped.
    """
    quarter = ((F.col("mes") - 1) / 3 + 1).cast("int")
    partial = fact.groupBy("uf", quarter.alias("trimestre")).agg(
        _n().alias("_n"), F.sum("peso").alias("_sp"), F.count("peso").alias("_cp"),
        F.sum("idade_mae").alias("_si"), F.count("idade_mae").alias("_ci"),
        count_if(_low()).alias("_low"))
    cube = partial.cube("uf", "trimestre").agg(
        F.sum("_n").cast("long").alias("total_nascimentos"),
        round_ratio(F.sum("_sp"), F.sum("_cp"), 0).alias("peso_medio"),
        F.count_distinct("uf").alias("total_estados"),
        round_ratio(F.sum("_si"), F.sum("_ci"), 1).alias("idade_media_mae"),
        F.sum("_low").cast("long").alias("baixo_peso"),
        F.grouping("uf").alias("_gu"), F.grouping("trimestre").alias("_gt"))
    keep = (~((F.col("_gu") == 0) & F.col("uf").isNull())
            & ~((F.col("_gt") == 0) & F.col("trimestre").isNull()))
    return cube.where(keep).drop("_gu", "_gt")


def top_states_weight(fact: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` states with most births, with their mean weight."""
    per_state = fact.groupBy("uf").agg(_n().alias("nascimentos"), _mean("peso", 0).alias("peso_medio"))
    return top_k(per_state, "nascimentos", k, ["uf"])


def _share(count: str, scale: int) -> Column:
    return share_of_total(F.col(count), scale)


def weight_distribution(fact: DataFrame) -> DataFrame:
    """Births and share per weight band over the whole fact."""
    band = weight_category(F.col("peso"), "Baixo Peso (<2500g)", "Peso Normal (2500-4000g)",
                           "Peso Elevado (>4000g)", "Não classificado")
    counts = fact.groupBy(band.alias("categoria_peso")).agg(_n().alias("quantidade"))
    return counts.withColumn("percentual", _share("quantidade", 1)).orderBy(F.desc("quantidade"))


def seasonality(fact: DataFrame) -> DataFrame:
    """Births and mean weight per calendar month, years pooled."""
    return (fact.groupBy("mes").agg(_n().alias("nascimentos"), _mean("peso", 0).alias("peso_medio"))
            .select("mes", month_name(F.col("mes")).alias("mes_nome"), "nascimentos",
                    "peso_medio")
            .orderBy(F.col("mes").asc_nulls_last()))


def maternal_age_profile(fact: DataFrame) -> DataFrame:
    """Per maternal age band: births, mean baby weight and low-weight rate."""
    return (fact.groupBy(dashboard_age_band(F.col("idade_mae")).alias("faixa_etaria"))
            .agg(_n().alias("quantidade"), _mean("peso", 0).alias("peso_medio_bebe"),
                 pct(count_if(_low()), _n(), 1).alias("taxa_baixo_peso"))
            .orderBy(F.desc("quantidade")))


def state_risk_map(fact: DataFrame, k: int | None = None) -> DataFrame:
    """Per state: births, low-weight births and rate, and a three-tier risk class
    graded on the unrounded rate; optionally only the ``k`` highest rates."""
    per_state = fact.groupBy("uf").agg(_n().alias("total_nascimentos"),
                                       count_if(_low()).alias("nascimentos_baixo_peso"))
    raw_rate = F.col("nascimentos_baixo_peso") * 100.0 / F.col("total_nascimentos")
    out = per_state.select(
        "uf", "total_nascimentos", "nascimentos_baixo_peso",
        pct(F.col("nascimentos_baixo_peso"), F.col("total_nascimentos"), 1).alias("taxa_baixo_peso"),
        F.when(raw_rate > 12, "Alto Risco").when(raw_rate > 8, "Médio Risco")
        .otherwise("Baixo Risco").alias("classificacao_risco"),
        raw_rate.alias("_rate"))
    if k is not None:
        out = top_k(out, "_rate", k, ["uf"])
    else:
        out = out.orderBy(F.desc("_rate"), F.col("uf").asc_nulls_last())
    return out.drop("_rate")


def national_kpis(fact: DataFrame) -> DataFrame:
    """One row of national headline figures."""
    return fact.agg(_n().alias("total_nascimentos"), _mean("peso", 0).alias("peso_medio"),
                    F.count_distinct("uf").alias("estados_cobertos"),
                    _mean("idade_mae", 1).alias("idade_media_mae"),
                    pct(count_if(_low()), _n(), 1).alias("taxa_baixo_peso_nacional"))


def regional_comparison(fact: DataFrame) -> DataFrame:
    """Per region (states outside the five regions are ``Outros``)."""
    return (fact.where(F.col("uf").isNotNull())
            .groupBy(region_of_state(F.col("uf"), "Outros").alias("regiao"))
            .agg(_n().alias("nascimentos"), _mean("peso", 0).alias("peso_medio"),
                 pct(count_if(_low()), _n(), 1).alias("taxa_baixo_peso"),
                 _mean("idade_mae", 1).alias("idade_media_mae"))
            .orderBy(F.desc("nascimentos")))


def layer_row_counts(raw: DataFrame, staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Row counts of the raw, staged and fact layers."""
    def count(df: DataFrame, layer: str) -> DataFrame:
        return df.agg(_n().alias("registros")).select(F.lit(layer).alias("camada"), "registros")
    return count(raw, "raw").unionByName(count(staged, "staging")).unionByName(count(fact, "fact"))


def verification_summary(fact: DataFrame) -> DataFrame:
    """Smoke-check figures of a built fact (see ``slice_top_states`` with k=5)."""
    return fact.agg(F.count_distinct("uf").alias("total_estados"),
                    _mean("peso", 1).alias("peso_medio"),
                    _mean("idade_mae", 1).alias("idade_media_mae"))


def weight_category_share(fact: DataFrame) -> DataFrame:
    """Births and share per stored three-band weight category."""
    counts = fact.groupBy("categoria_peso").agg(_n().alias("quantidade"))
    return counts.withColumn("percentual", _share("quantidade", 1)).orderBy(F.desc("quantidade"))


def dataset_profile(fact: DataFrame) -> DataFrame:
    """One-row profile of the fact."""
    return fact.agg(_n().alias("total_nascimentos"), F.count_distinct("uf").alias("total_estados"),
                    _mean("peso", 1).alias("peso_medio"), _mean("idade_mae", 1).alias("idade_media_mae"),
                    F.min("data_nascimento").alias("primeira_data"),
                    F.max("data_nascimento").alias("ultima_data"),
                    F.count_distinct("codigo_estabelecimento").alias("total_estabelecimentos"))


def dataset_profile_approx(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct counts (HyperLogLog++) for very large facts: each
    estimate's relative standard deviation is ``rsd``; the row count is exact."""
    return fact.agg(
        _n().alias("total_nascimentos"),
        F.approx_count_distinct("codigo_estabelecimento", rsd).cast("double").alias("estabelecimentos_aprox"),
        F.approx_count_distinct("cod_municipio_nasc", rsd).cast("double").alias("municipios_aprox"),
        F.approx_count_distinct("uf", rsd).cast("double").alias("estados_aprox"))


def state_national_share(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest states with their share of national births (taken before the limit)."""
    per_state = fact.groupBy("uf").agg(_n().alias("nascimentos"), _mean("peso", 0).alias("peso_medio"),
                                       _mean("idade_mae", 1).alias("idade_media_mae"))
    shared = per_state.withColumn("percentual_nacional", _share("nascimentos", 2))
    return top_k(shared, "nascimentos", k, ["uf"])


def who_low_weight_check(fact: DataFrame) -> DataFrame:
    """Weight-category shares, flagging the low-weight share against the 10% WHO limit."""
    counts = fact.groupBy("categoria_peso").agg(_n().alias("quantidade"))
    total = F.sum("quantidade").over(Window.partitionBy())
    raw_share = F.col("quantidade") * 100.0 / total
    status = (F.when(F.col("categoria_peso") != "Baixo Peso", "N/A")
              .when(raw_share > 10, "ACIMA DO LIMITE OMS (10%)")
              .otherwise("DENTRO DO PADRÃO OMS"))
    return counts.select("categoria_peso", "quantidade",
                         pct(F.col("quantidade"), total, 2).alias("percentual"),
                         status.alias("status_oms")).orderBy(F.desc("quantidade"))


def monthly_growth(fact: DataFrame) -> DataFrame:
    """Births per calendar month (years pooled) with change from the previous month row."""
    per_month = fact.groupBy("mes").agg(_n().alias("nascimentos"), _mean("peso", 0).alias("peso_medio"))
    prev = previous_value(F.col("nascimentos"), ["mes"])
    out = per_month.withColumn("nascimentos_mes_anterior", prev)
    growth = round_ratio((F.col("nascimentos") - F.col("nascimentos_mes_anterior")) * 100,
                         F.col("nascimentos_mes_anterior"), 2)
    return (out.withColumn("crescimento_percentual", growth)
            .orderBy(F.col("mes").asc_nulls_last()))


def maternal_age_share(fact: DataFrame) -> DataFrame:
    """Per maternal age group: births, share, mean baby weight and low-weight rate."""
    idade = F.col("idade_mae")
    group = (F.when(idade < 18, "Adolescentes (< 18 anos)")
             .when(idade.between(18, 25), "Jovens (18-25 anos)")
             .when(idade.between(26, 35), "Adultas (26-35 anos)")
             .when(idade > 35, "Tardias (> 35 anos)"))
    counts = fact.groupBy(group.alias("faixa_etaria")).agg(
        _n().alias("quantidade"), _mean("peso", 0).alias("peso_medio"),
        pct(count_if(_low()), _n(), 2).alias("taxa_baixo_peso"))
    return counts.select("faixa_etaria", "quantidade", _share("quantidade", 2).alias("percentual"),
                         "peso_medio", "taxa_baixo_peso").orderBy(F.desc("quantidade"))


def management_indicators(fact: DataFrame) -> DataFrame:
    """Per state: low-weight, teenage and poor-prenatal rates, mean Apgar and a risk tier."""
    per_state = fact.groupBy("uf").agg(
        _n().alias("total_nascimentos"), count_if(_low()).alias("_low"),
        pct(count_if(_low()), _n(), 2).alias("taxa_baixo_peso"),
        pct(count_if(F.col("idade_mae") < 18), _n(), 2).alias("taxa_adolescentes"),
        pct(count_if(F.col("consultas_prenatal").between(0, 3)), _n(), 2)
        .alias("taxa_prenatal_insuficiente"),
        _mean("apgar5", 1).alias("apgar5_medio"))
    rate = F.col("_low") * 100.0 / F.col("total_nascimentos")
    tier = (F.when(rate > 12, "ALTO RISCO").when(rate > 8, "MÉDIO RISCO").otherwise("BAIXO RISCO"))
    return (per_state.withColumn("nivel_risco", tier).orderBy(F.desc(rate), "uf").drop("_low"))


def health_alerts(fact: DataFrame, sigmas: float = 2.0, run_ts: Column | None = None) -> DataFrame:
    """States whose low-weight or teenage rate exceeds mean + ``sigmas`` standard
    deviations of the (rounded) per-state rates."""
    per_state = fact.groupBy("uf").agg(
        pct(count_if(_low()), _n(), 2).alias("taxa_baixo_peso"),
        pct(count_if(F.col("idade_mae") < 18), _n(), 2).alias("taxa_adolescente"))
    everyone = Window.partitionBy()
    limits = per_state.withColumns({
        "_lim_peso": F.avg("taxa_baixo_peso").over(everyone)
        + sigmas * F.stddev_samp("taxa_baixo_peso").over(everyone),
        "_lim_adol": F.avg("taxa_adolescente").over(everyone)
        + sigmas * F.stddev_samp("taxa_adolescente").over(everyone),
    })
    high_low = F.col("taxa_baixo_peso") > F.col("_lim_peso")
    high_teen = F.col("taxa_adolescente") > F.col("_lim_adol")
    alert = F.when(high_low, "ALERTA: Taxa de baixo peso elevada").otherwise(
        "ALERTA: Gravidez na adolescência elevada")
    return (limits.where(high_low | high_teen)
            .select("uf", "taxa_baixo_peso", "taxa_adolescente", alert.alias("alerta"),
                    (run_ts if run_ts is not None else F.current_timestamp()).alias("data_alerta"))
            .orderBy(F.desc("taxa_baixo_peso")))


def birth_trends(fact: DataFrame) -> DataFrame:
    """Per state and month: births, 3-row moving average, value 12 rows earlier and
    a drift projection of the next month (rows, not calendar months)."""
    per_month = fact.groupBy("uf", "ano", "mes").agg(_n().alias("nascimentos_atual"))
    order, part = ["ano", "mes"], ["uf"]
    n = F.col("nascimentos_atual")
    return per_month.withColumns({
        "media_movel_3m": moving_average(n, order, part, 3),
        "mesmo_mes_ano_anterior": previous_value(n, order, part, 12),
        "previsao_proximo_mes": drift_forecast(n, order, part, 3),
    }).orderBy(F.col("uf").asc_nulls_last(), F.col("ano").asc_nulls_last(),
               F.col("mes").asc_nulls_last())


# Reference SQL (DuckDB) over ``fact_build`` (and the raw and staged layers).

_AGE_BAND_SQL = """CASE WHEN idade_mae < 18 THEN 'Menor de 18'
  WHEN idade_mae BETWEEN 18 AND 25 THEN '18-25 anos' WHEN idade_mae BETWEEN 26 AND 35 THEN '26-35 anos'
  WHEN idade_mae > 35 THEN 'Maior de 35' ELSE 'Não informado' END"""

STATE_OPTIONS_SQL = "SELECT DISTINCT uf FROM fact_build WHERE uf IS NOT NULL ORDER BY uf"

SLICE_KPIS_SQL = f"""
SELECT count(*) AS total_nascimentos, {mean('peso', 0)} AS peso_medio,
  count(DISTINCT uf) AS total_estados, {mean('idade_mae', 1)} AS idade_media_mae,
  sum(CASE WHEN peso < 2500 THEN 1 ELSE 0 END) AS baixo_peso
FROM fact_build
"""

SLICE_BY_MONTH_SQL = "SELECT mes, count(*) AS nascimentos FROM fact_build GROUP BY mes"

SLICE_TOP_STATES_SQL = """
SELECT uf, count(*) AS nascimentos FROM fact_build GROUP BY uf
ORDER BY nascimentos DESC, uf ASC NULLS LAST LIMIT 10
"""

SLICE_WEIGHT_MIX_SQL = """
SELECT CASE WHEN peso < 2500 THEN 'Baixo Peso' WHEN peso BETWEEN 2500 AND 4000 THEN 'Peso Normal'
            ELSE 'Peso Elevado' END AS categoria_peso, count(*) AS quantidade
FROM fact_build GROUP BY 1
"""

SLICE_AGE_MIX_SQL = f"SELECT {_AGE_BAND_SQL} AS faixa_etaria, count(*) AS quantidade FROM fact_build GROUP BY 1"

TOP_STATES_WEIGHT_SQL = f"""
SELECT uf, count(*) AS nascimentos, {mean('peso', 0)} AS peso_medio FROM fact_build GROUP BY uf
ORDER BY nascimentos DESC, uf ASC NULLS LAST LIMIT 15
"""

WEIGHT_DISTRIBUTION_SQL = f"""
WITH g AS (
  SELECT CASE WHEN peso < 2500 THEN 'Baixo Peso (<2500g)'
              WHEN peso BETWEEN 2500 AND 4000 THEN 'Peso Normal (2500-4000g)'
              WHEN peso > 4000 THEN 'Peso Elevado (>4000g)' ELSE 'Não classificado' END AS categoria_peso,
         count(*) AS quantidade FROM fact_build GROUP BY 1)
SELECT categoria_peso, quantidade,
  {rounded('100 * quantidade', '(SELECT count(*) FROM fact_build)', 1)} AS percentual FROM g
"""

SEASONALITY_SQL = f"""
SELECT mes, CASE mes WHEN 1 THEN 'Janeiro' WHEN 2 THEN 'Fevereiro' WHEN 3 THEN 'Março' WHEN 4 THEN 'Abril'
  WHEN 5 THEN 'Maio' WHEN 6 THEN 'Junho' WHEN 7 THEN 'Julho' WHEN 8 THEN 'Agosto' WHEN 9 THEN 'Setembro'
  WHEN 10 THEN 'Outubro' WHEN 11 THEN 'Novembro' WHEN 12 THEN 'Dezembro' END AS mes_nome,
  count(*) AS nascimentos, {mean('peso', 0)} AS peso_medio
FROM fact_build GROUP BY mes
"""

MATERNAL_AGE_PROFILE_SQL = f"""
SELECT {_AGE_BAND_SQL} AS faixa_etaria, count(*) AS quantidade, {mean('peso', 0)} AS peso_medio_bebe,
  {rate('peso < 2500', 1)} AS taxa_baixo_peso
FROM fact_build GROUP BY 1
"""

STATE_RISK_MAP_SQL = f"""
SELECT uf, count(*) AS total_nascimentos, count(*) FILTER (WHERE peso < 2500) AS nascimentos_baixo_peso,
  {rate('peso < 2500', 1)} AS taxa_baixo_peso,
  CASE WHEN 100.0 * count(*) FILTER (WHERE peso < 2500) / count(*) > 12 THEN 'Alto Risco'
       WHEN 100.0 * count(*) FILTER (WHERE peso < 2500) / count(*) > 8 THEN 'Médio Risco'
       ELSE 'Baixo Risco' END AS classificacao_risco
FROM fact_build GROUP BY uf
"""

NATIONAL_KPIS_SQL = f"""
SELECT count(*) AS total_nascimentos, {mean('peso', 0)} AS peso_medio,
  count(DISTINCT uf) AS estados_cobertos, {mean('idade_mae', 1)} AS idade_media_mae,
  {rate('peso < 2500', 1)} AS taxa_baixo_peso_nacional
FROM fact_build
"""

REGIONAL_COMPARISON_SQL = f"""
SELECT {REGION_CASE_SQL.format(default='Outros')} AS regiao, count(*) AS nascimentos,
  {mean('peso', 0)} AS peso_medio, {rate('peso < 2500', 1)} AS taxa_baixo_peso,
  {mean('idade_mae', 1)} AS idade_media_mae
FROM fact_build WHERE uf IS NOT NULL GROUP BY 1
"""

LAYER_ROW_COUNTS_SQL = """
SELECT 'raw' AS camada, count(*) AS registros FROM birth_records
UNION ALL SELECT 'staging', count(*) FROM stage_births
UNION ALL SELECT 'fact', count(*) FROM fact_build
"""

VERIFICATION_SUMMARY_SQL = f"""
SELECT count(DISTINCT uf) AS total_estados, {mean('peso', 1)} AS peso_medio,
  {mean('idade_mae', 1)} AS idade_media_mae FROM fact_build
"""

WEIGHT_CATEGORY_SHARE_SQL = f"""
SELECT categoria_peso, count(*) AS quantidade,
  {rounded('100 * count(*)', '(SELECT count(*) FROM fact_build)', 1)} AS percentual
FROM fact_build GROUP BY categoria_peso
"""

DATASET_PROFILE_SQL = f"""
SELECT count(*) AS total_nascimentos, count(DISTINCT uf) AS total_estados,
  {mean('peso', 1)} AS peso_medio, {mean('idade_mae', 1)} AS idade_media_mae,
  min(data_nascimento) AS primeira_data, max(data_nascimento) AS ultima_data,
  count(DISTINCT codigo_estabelecimento) AS total_estabelecimentos
FROM fact_build
"""

STATE_NATIONAL_SHARE_SQL = f"""
SELECT uf, count(*) AS nascimentos, {mean('peso', 0)} AS peso_medio,
  {mean('idade_mae', 1)} AS idade_media_mae,
  {rounded('100 * count(*)', '(SELECT count(*) FROM fact_build)', 2)} AS percentual_nacional
FROM fact_build GROUP BY uf ORDER BY nascimentos DESC, uf ASC NULLS LAST LIMIT 10
"""

WHO_LOW_WEIGHT_CHECK_SQL = f"""
SELECT categoria_peso, count(*) AS quantidade,
  {rounded('100 * count(*)', '(SELECT count(*) FROM fact_build)', 2)} AS percentual,
  CASE WHEN categoria_peso <> 'Baixo Peso' THEN 'N/A'
       WHEN 100.0 * count(*) / (SELECT count(*) FROM fact_build) > 10 THEN 'ACIMA DO LIMITE OMS (10%)'
       ELSE 'DENTRO DO PADRÃO OMS' END AS status_oms
FROM fact_build GROUP BY categoria_peso
"""

MONTHLY_GROWTH_SQL = f"""
WITH m AS (SELECT mes, count(*) AS nascimentos, {mean('peso', 0)} AS peso_medio
           FROM fact_build GROUP BY mes),
l AS (SELECT *, lag(nascimentos) OVER (ORDER BY mes ASC NULLS LAST) AS nascimentos_mes_anterior FROM m)
SELECT *, {rounded('100 * (nascimentos - nascimentos_mes_anterior)', 'nascimentos_mes_anterior', 2)}
  AS crescimento_percentual FROM l
"""

MATERNAL_AGE_SHARE_SQL = f"""
SELECT CASE WHEN idade_mae < 18 THEN 'Adolescentes (< 18 anos)'
            WHEN idade_mae BETWEEN 18 AND 25 THEN 'Jovens (18-25 anos)'
            WHEN idade_mae BETWEEN 26 AND 35 THEN 'Adultas (26-35 anos)'
            WHEN idade_mae > 35 THEN 'Tardias (> 35 anos)' END AS faixa_etaria,
  count(*) AS quantidade,
  {rounded('100 * count(*)', '(SELECT count(*) FROM fact_build)', 2)} AS percentual,
  {mean('peso', 0)} AS peso_medio, {rate('peso < 2500', 2)} AS taxa_baixo_peso
FROM fact_build GROUP BY 1
"""

MANAGEMENT_INDICATORS_SQL = f"""
SELECT uf, count(*) AS total_nascimentos, {rate('peso < 2500')} AS taxa_baixo_peso,
  {rate('idade_mae < 18')} AS taxa_adolescentes,
  {rate('consultas_prenatal BETWEEN 0 AND 3')} AS taxa_prenatal_insuficiente,
  {mean('apgar5', 1)} AS apgar5_medio,
  CASE WHEN 100.0 * count(*) FILTER (WHERE peso < 2500) / count(*) > 12 THEN 'ALTO RISCO'
       WHEN 100.0 * count(*) FILTER (WHERE peso < 2500) / count(*) > 8 THEN 'MÉDIO RISCO'
       ELSE 'BAIXO RISCO' END AS nivel_risco
FROM fact_build GROUP BY uf
"""

HEALTH_ALERTS_SQL = f"""
WITH r AS (SELECT uf, {rate('peso < 2500')} AS taxa_baixo_peso, {rate('idade_mae < 18')} AS taxa_adolescente
           FROM fact_build GROUP BY uf),
lim AS (SELECT avg(taxa_baixo_peso) + 2 * stddev_samp(taxa_baixo_peso) AS lp,
               avg(taxa_adolescente) + 2 * stddev_samp(taxa_adolescente) AS la FROM r)
SELECT uf, taxa_baixo_peso, taxa_adolescente,
  CASE WHEN taxa_baixo_peso > lp THEN 'ALERTA: Taxa de baixo peso elevada'
       ELSE 'ALERTA: Gravidez na adolescência elevada' END AS alerta
FROM r, lim WHERE taxa_baixo_peso > lp OR taxa_adolescente > la
"""

BIRTH_TRENDS_SQL = """
WITH m AS (SELECT uf, ano, mes, count(*) AS nascimentos_atual FROM fact_build GROUP BY uf, ano, mes)
SELECT uf, ano, mes, nascimentos_atual,
  avg(nascimentos_atual) OVER (PARTITION BY uf ORDER BY ano ASC NULLS LAST, mes ASC NULLS LAST
                               ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS media_movel_3m,
  lag(nascimentos_atual, 12) OVER (PARTITION BY uf ORDER BY ano ASC NULLS LAST, mes ASC NULLS LAST)
    AS mesmo_mes_ano_anterior,
  nascimentos_atual + (nascimentos_atual - lag(nascimentos_atual, 3) OVER (
    PARTITION BY uf ORDER BY ano ASC NULLS LAST, mes ASC NULLS LAST)) / 3.0 AS previsao_proximo_mes
FROM m
"""

DASHBOARD_SLICE_CUBE_SQL = f"""
WITH b AS (SELECT *, CAST((mes - 1) // 3 + 1 AS INTEGER) AS tri FROM fact_build),
slices AS (
  SELECT uf, tri, GROUPING(uf) AS gu, GROUPING(tri) AS gt, count(*) AS total_nascimentos,
    {mean('peso', 0)} AS peso_medio, count(DISTINCT uf) AS total_estados,
    {mean('idade_mae', 1)} AS idade_media_mae, count(*) FILTER (WHERE peso < 2500) AS baixo_peso
  FROM b GROUP BY CUBE (uf, tri))
SELECT uf, tri AS trimestre, total_nascimentos, peso_medio, total_estados, idade_media_mae, baixo_peso
FROM slices WHERE NOT (gu = 0 AND uf IS NULL) AND NOT (gt = 0 AND tri IS NULL)
"""
