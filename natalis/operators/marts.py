"""Marts over the star of labelled births: summaries, epidemiology and care quality.

Every section is one grouped aggregation of the star. Whole-population figures
(totals, reference groups) are derived from the grouped rows with a window over
that small result, never with a second scan of the births.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalis.functions.clinical import robson_risk
from natalis.functions.rounding import count_if, pct, round_half_up, round_ratio
from natalis.functions.sql_text import rounded
from natalis.operators.windows import previous_value, rank_over_all

_DEC = "decimal(38,0)"


def _n() -> Column:
    return F.count(F.lit(1))


def _rate(cond: Column, scale: int | None = 2) -> Column:
    return pct(count_if(cond), _n(), scale)


def _c(name: str) -> Column:
    return F.col(name)


def _dec(c: Column) -> Column:
    return c.cast(_DEC)


# --- summaries over the star ---------------------------------------------------------

def summary_by_month(star: DataFrame) -> DataFrame:
    """Monthly summary; births with no date form one group with NULL keys."""
    mes_ref = F.trunc(_c("data_nascimento"), "month").alias("mes_referencia")
    return (star.groupBy(mes_ref, "ano", "mes", "trimestre").agg(
        _n().alias("total_nascimentos"),
        count_if(_c("eh_cesareo")).alias("cesareas"),
        count_if(_c("eh_prematuro")).alias("prematuros"),
        count_if(_c("prenatal_adequado")).alias("prenatal_adequado"),
        _rate(_c("eh_cesareo")).alias("taxa_cesarea"),
        _rate(_c("eh_prematuro")).alias("taxa_prematuridade"),
        _rate(_c("prenatal_adequado")).alias("taxa_prenatal_adequado"),
        F.avg("peso").alias("peso_medio"), F.avg("apgar5").alias("apgar5_medio"),
        F.avg("semanas_gestacao").alias("semanas_medias"),
        F.avg("idade_mae").alias("idade_media_mae"),
        _rate(_c("apgar5") >= 7).alias("taxa_apgar5_bom"),
        _rate(_c("peso") >= 2500).alias("taxa_peso_adequado"))
        .orderBy(F.col("mes_referencia").asc_nulls_last()))


def summary_by_geography(star: DataFrame) -> DataFrame:
    """Per state, region and capital flag, with three global ranks."""
    grouped = star.groupBy("uf", "regiao", "eh_capital").agg(
        _n().alias("total_nascimentos"),
        count_if(_c("eh_cesareo")).alias("cesareas"),
        count_if(_c("eh_prematuro")).alias("prematuros"),
        count_if(_c("vulnerabilidade_social") == "Alta Vulnerabilidade").alias("alta_vulnerabilidade"),
        F.avg("peso").alias("peso_medio"), F.avg("apgar5").alias("apgar5_medio"),
        F.avg("idade_mae").alias("idade_media_mae"))
    n = _c("total_nascimentos")
    return grouped.select(
        "uf", "regiao", "eh_capital", "total_nascimentos", "cesareas", "prematuros",
        "alta_vulnerabilidade", pct(_c("cesareas"), n).alias("taxa_cesarea"),
        pct(_c("prematuros"), n).alias("taxa_prematuridade"),
        pct(_c("alta_vulnerabilidade"), n).alias("taxa_alta_vulnerabilidade"),
        "peso_medio", "apgar5_medio", "idade_media_mae",
        rank_over_all(n).alias("ranking_nascimentos"),
        rank_over_all(_c("peso_medio")).alias("ranking_peso"),
        rank_over_all(_c("cesareas") / n, descending=False).alias("ranking_cesarea"))


def summary_by_demography(star: DataFrame) -> DataFrame:
    """Per detailed age band, schooling level and vulnerability."""
    return star.groupBy("faixa_etaria_detalhada", "nivel_escolaridade",
                        "vulnerabilidade_social").agg(
        _n().alias("total_nascimentos"),
        count_if(_c("eh_cesareo")).alias("cesareas"),
        count_if(_c("nivel_risco_neonatal") == "Alto Risco").alias("alto_risco_neonatal"),
        _rate(_c("eh_cesareo")).alias("taxa_cesarea"),
        _rate(_c("nivel_risco_neonatal") == "Alto Risco").alias("taxa_alto_risco"),
        F.avg("peso").alias("peso_medio"), F.avg("apgar5").alias("apgar5_medio"))


def summary_by_clinical(star: DataFrame) -> DataFrame:
    """Per delivery mode, gestational band, weight band and neonatal risk."""
    return star.groupBy("modalidade_parto", "categoria_idade_gestacional", "categoria_peso",
                        "nivel_risco_neonatal").agg(
        _n().alias("total_nascimentos"),
        count_if(_c("apgar5") >= 7).alias("apgar5_bom"),
        F.avg("peso").alias("peso_medio"), F.avg("apgar5").alias("apgar5_medio"),
        F.avg("semanas_gestacao").alias("semanas_medias"),
        F.stddev_samp("peso").alias("desvio_peso"),
        F.stddev_samp("apgar5").alias("desvio_apgar5"))


# --- epidemiology over the dated star -----------------------------------------------

def social_risk_group(vulnerability: Column) -> Column:
    return (F.when(vulnerability == "Alta Vulnerabilidade", "Grupo de Alto Risco Social")
            .when(vulnerability == "Baixa Vulnerabilidade", "Grupo de Baixo Risco Social")
            .otherwise("Grupo de Risco Intermediário"))


def social_inequality(dated: DataFrame) -> DataFrame:
    """Per region, race, schooling and vulnerability: outcome fractions (0-1)."""
    def frac(cond: Column) -> Column:
        return count_if(cond) / _n()
    optimal = _c("prenatal_adequado") & (_c("apgar5") >= 7) & (_c("peso") >= 2500)
    grouped = dated.groupBy("regiao", "raca_cor", "nivel_escolaridade",
                            "vulnerabilidade_social").agg(
        _n().alias("total_nascimentos"),
        frac(_c("prenatal_adequado")).alias("frac_prenatal_adequado"),
        frac(_c("eh_cesareo")).alias("frac_cesarea"),
        frac(_c("eh_prematuro")).alias("frac_prematuro"),
        frac(_c("peso") < 2500).alias("frac_baixo_peso"),
        frac(optimal).alias("frac_desfecho_otimo"),
        F.avg("peso").alias("peso_medio"), F.avg("apgar5").alias("apgar5_medio"),
        F.avg("semanas_gestacao").alias("semanas_medias"))
    return grouped.withColumn("grupo_risco_social",
                              social_risk_group(_c("vulnerabilidade_social")))


def geographic_variation(dated: DataFrame) -> DataFrame:
    """Per state, region, capital flag and development level, with two ranks."""
    grouped = dated.groupBy("uf", "regiao", "eh_capital", "nivel_desenvolvimento").agg(
        _n().alias("total_nascimentos"),
        _rate(_c("eh_cesareo")).alias("taxa_cesarea"),
        _rate(_c("eh_prematuro")).alias("taxa_prematuridade"),
        _rate(_c("gestacao_alto_risco")).alias("taxa_gestacao_alto_risco"),
        _rate(_c("prenatal_adequado")).alias("taxa_prenatal_adequado"),
        _rate(_c("apgar5") >= 7).alias("taxa_apgar5_bom"),
        F.avg("peso").alias("peso_medio"), F.avg("idade_mae").alias("idade_media_mae"),
        F.stddev_samp("peso").alias("desvio_peso"),
        F.stddev_samp("idade_mae").alias("desvio_idade"),
        count_if(_c("prenatal_adequado")).alias("_prenatal"))
    return (grouped.withColumns({
        "ranking_prenatal": rank_over_all(_c("_prenatal") / _c("total_nascimentos")),
        "ranking_peso": rank_over_all(_c("peso_medio")),
    }).drop("_prenatal"))


def seasonal_trend(dated: DataFrame) -> DataFrame:
    """Per month with quarter and season, with change from the previous month row."""
    grouped = dated.groupBy("ano", "mes", "trimestre", "estacao").agg(
        _n().alias("total_nascimentos"),
        _rate(_c("eh_cesareo")).alias("taxa_cesarea"),
        _rate(_c("eh_prematuro")).alias("taxa_prematuridade"),
        F.avg("peso").alias("peso_medio"),
        (count_if(_c("eh_cesareo")) / _n()).alias("_frac_cesarea"))
    order = ["ano", "mes"]
    return (grouped.withColumns({
        "variacao_peso": _c("peso_medio") - previous_value(_c("peso_medio"), order),
        "variacao_cesarea": _c("_frac_cesarea") - previous_value(_c("_frac_cesarea"), order),
    }).drop("_frac_cesarea").orderBy(*order))


def risk_factors(dated: DataFrame) -> DataFrame:
    """Per high-risk-pregnancy flag, vulnerability and delivery complexity, with the
    population share and the relative risk of high neonatal risk."""
    high = _c("nivel_risco_neonatal") == "Alto Risco"
    grouped = dated.groupBy("gestacao_alto_risco", "vulnerabilidade_social",
                            "complexidade_parto").agg(
        _n().alias("total_nascimentos"),
        _rate(high).alias("taxa_alto_risco_neonatal"),
        _rate(_c("apgar5") < 7).alias("taxa_apgar5_baixo"),
        _rate(_c("peso") < 2500).alias("taxa_baixo_peso"),
        _rate(_c("eh_prematuro")).alias("taxa_prematuridade"),
        F.avg("peso").alias("peso_medio"),
        count_if(high).alias("_high"))
    everyone = Window.partitionBy()
    total = F.sum("total_nascimentos").over(everyone)
    total_high = F.sum("_high").over(everyone)
    n = _c("total_nascimentos")
    return grouped.withColumns({
        "perc_populacao": pct(n, total, 2),
        "risco_relativo": round_ratio(_dec(_c("_high")) * _dec(total),
                                      _dec(n) * _dec(total_high), 3),
    }).drop("_high")


# --- care quality over the dated star ------------------------------------------------

def state_scorecard(dated: DataFrame) -> DataFrame:
    """Per state and region: care-quality rates graded against fixed targets and a
    0-100 score. Grades use the unrounded rates."""
    grouped = dated.groupBy("uf", "regiao").agg(
        _n().alias("total_nascimentos"),
        F.avg("peso").alias("peso_medio"), F.avg("idade_mae").alias("idade_media_mae"),
        count_if(_c("eh_cesareo")).alias("_ces"), count_if(_c("eh_prematuro")).alias("_pre"),
        count_if(_c("prenatal_adequado")).alias("_pn"), count_if(_c("peso") < 2500).alias("_low"),
        count_if(_c("apgar5_normal")).alias("_apg"))
    n = _c("total_nascimentos")

    def raw(c: str) -> Column:
        return _c(c) * 100.0 / n

    ces = (F.when(raw("_ces").between(10, 15), "Adequada").when(raw("_ces") < 10, "Baixa")
           .otherwise("Excessiva"))
    pre = (F.when(raw("_pre") < 10, "Adequada").when(raw("_pre") < 15, "Limítrofe")
           .otherwise("Elevada"))
    pn = (F.when(raw("_pn") >= 80, "Adequada").when(raw("_pn") >= 60, "Intermediária")
          .otherwise("Inadequada"))
    low = F.when(raw("_low") < 10, "Adequada").otherwise("Elevada")
    apg = (F.when(raw("_apg") >= 95, "Excelente").when(raw("_apg") >= 90, "Adequada")
           .otherwise("Necessita Melhoria"))
    score = (F.when(ces == "Adequada", 25).otherwise(0) + F.when(pre == "Adequada", 25).otherwise(0)
             + F.when(pn == "Adequada", 25).otherwise(0)
             + F.when(apg == "Excelente", 25).otherwise(0))
    return grouped.select(
        "uf", "regiao", "total_nascimentos", "peso_medio", "idade_media_mae",
        pct(_c("_ces"), n).alias("taxa_cesarea"), pct(_c("_pre"), n).alias("taxa_prematuridade"),
        pct(_c("_pn"), n).alias("taxa_prenatal_adequado"),
        pct(_c("_low"), n).alias("taxa_baixo_peso"),
        pct(_c("_apg"), n).alias("taxa_apgar5_normal"),
        ces.alias("avaliacao_cesarea"), pre.alias("avaliacao_prematuridade"),
        pn.alias("avaliacao_prenatal"), low.alias("avaliacao_baixo_peso"),
        apg.alias("avaliacao_apgar"), score.cast("int").alias("score_qualidade"))


ROBSON_GROUPS = tuple(str(i) for i in range(1, 11))


def robson_audit(dated: DataFrame) -> DataFrame:
    """Per classified Robson group (1-10): caesarean rate, shares of all births and
    of all caesareans (whose denominators include unclassified births), mean
    weight, normal-Apgar rate and risk category."""
    grouped = dated.groupBy("tprobson").agg(
        _n().alias("total_nascimentos"), count_if(_c("eh_cesareo")).alias("_ces"),
        F.avg("peso").alias("peso_medio"), count_if(_c("apgar5_normal")).alias("_apg"))
    everyone = Window.partitionBy()
    n = _c("total_nascimentos")
    shares = grouped.select(
        "tprobson", "total_nascimentos", pct(_c("_ces"), n).alias("taxa_cesarea"),
        pct(n, F.sum("total_nascimentos").over(everyone)).alias("perc_nascimentos"),
        pct(_c("_ces"), F.sum("_ces").over(everyone)).alias("perc_cesareas"),
        "peso_medio", pct(_c("_apg"), n).alias("taxa_apgar5_normal"),
        robson_risk(_c("tprobson")).alias("categoria_risco_robson"))
    return shares.where(_c("tprobson").isin(*ROBSON_GROUPS))


def quality_trend(dated: DataFrame) -> DataFrame:
    """Per year and month, with the previous month row's caesarean rate and trend."""
    grouped = dated.groupBy("ano", "mes").agg(
        _n().alias("total_nascimentos"), count_if(_c("eh_cesareo")).alias("_ces"),
        _rate(_c("eh_cesareo")).alias("taxa_cesarea"),
        _rate(_c("eh_prematuro")).alias("taxa_prematuridade"),
        _rate(_c("prenatal_adequado")).alias("taxa_prenatal_adequado"),
        F.avg("peso").alias("peso_medio"))
    order = ["ano", "mes"]
    prev_ces = previous_value(_c("_ces"), order)
    prev_n = previous_value(_c("total_nascimentos"), order)
    # Compare c1/n1 with c0/n0 exactly as c1*n0 against c0*n1.
    now, before = _dec(_c("_ces")) * _dec(prev_n), _dec(prev_ces) * _dec(_c("total_nascimentos"))
    trend = (F.when(prev_n.isNull(), "Estável").when(now < before, "Melhorando")
             .when(now > before, "Piorando").otherwise("Estável"))
    return (grouped.withColumns({
        "taxa_cesarea_anterior": previous_value(_c("taxa_cesarea"), order),
        "tendencia_cesarea": trend,
    }).drop("_ces").orderBy(*order))


REFERENCE_GROUP = "Baixa Vulnerabilidade"


def equity_gap(dated: DataFrame) -> DataFrame:
    """Per vulnerability level: care and outcome rates and gaps to the
    low-vulnerability group, with an equity label."""
    grouped = dated.groupBy("vulnerabilidade_social").agg(
        _n().alias("total_nascimentos"),
        _rate(_c("eh_cesareo")).alias("taxa_cesarea"),
        _rate(_c("prenatal_adequado")).alias("taxa_prenatal_adequado"),
        _rate(_c("eh_prematuro")).alias("taxa_prematuridade"),
        _rate(_c("apgar5_normal")).alias("taxa_apgar5_normal"),
        F.avg("peso").alias("peso_medio"),
        count_if(_c("prenatal_adequado")).alias("_pn"), F.sum("peso").alias("_sp"),
        F.count("peso").alias("_np"))
    everyone = Window.partitionBy()
    is_ref = _c("vulnerabilidade_social") == REFERENCE_GROUP

    def ref(c: str) -> Column:
        return F.max(F.when(is_ref, _c(c))).over(everyone)

    n, rn = _dec(_c("total_nascimentos")), _dec(ref("total_nascimentos"))
    # 100*pn/n - 100*pn_ref/n_ref as one exact fraction.
    gap_num = (_dec(_c("_pn")) * rn - _dec(ref("_pn")) * n) * F.lit(100).cast(_DEC)
    gap_den = n * rn
    w_num = _dec(_c("_sp")) * _dec(ref("_np")) - _dec(ref("_sp")) * _dec(_c("_np"))
    w_den = _dec(_c("_np")) * _dec(ref("_np"))
    label = (F.when(is_ref, "Referência")
             .when(F.abs(gap_num) < F.lit(10).cast(_DEC) * gap_den, "Equidade Adequada")
             .otherwise("Inequidade Significativa"))
    return (grouped.withColumns({
        "gap_prenatal": round_ratio(gap_num, gap_den, 2),
        "gap_peso": round_ratio(w_num, w_den, 1),
        "avaliacao_equidade": label,
    }).drop("_pn", "_sp", "_np"))


# --- tagged unions --------------------------------------------------------------------

def _slots(df: DataFrame, tag_col: str, tag: str, dims: list, values: dict[str, Column],
           n_dims: int, value_names: list[str], run_ts: Column | None,
           extra: dict[str, Column] | None = None) -> DataFrame:
    """One section of a tagged mart: tag, string dimension slots, double value
    slots, optional extra columns and the processing timestamp."""
    cols = [F.lit(tag).alias(tag_col)]
    for i in range(n_dims):
        c = dims[i] if i < len(dims) else None
        cols.append((F.col(c).cast("string") if isinstance(c, str) else F.lit(None).cast("string"))
                    .alias(f"dimensao_{i + 1}"))
    for name in value_names:
        v = values.get(name)
        cols.append((v if v is not None else F.lit(None)).cast("double").alias(name))
    cols += [col.alias(name) for name, col in (extra or {}).items()]
    cols.append((run_ts if run_ts is not None else F.current_timestamp()).alias("data_processamento"))
    return df.select(*cols)


SUMMARY_VALUES = ["total_nascimentos", "total_cesareas", "total_prematuros", "peso_medio",
                  "apgar5_medio", "taxa_cesarea", "taxa_prematuridade", "ranking_nascimentos"]


def summary_mart(star: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Monthly, geographic, demographic and clinical summaries in one tagged table."""
    c = F.col
    m = summary_by_month(star)
    g = summary_by_geography(star)
    d = summary_by_demography(star)
    k = summary_by_clinical(star)
    common = dict(tag_col="tipo_agregacao", n_dims=4, value_names=SUMMARY_VALUES, run_ts=run_ts)
    parts = [
        _slots(m, tag="TEMPORAL", dims=["ano", "mes", "trimestre"], values={
            "total_nascimentos": c("total_nascimentos"), "total_cesareas": c("cesareas"),
            "total_prematuros": c("prematuros"), "peso_medio": c("peso_medio"),
            "apgar5_medio": c("apgar5_medio"), "taxa_cesarea": c("taxa_cesarea"),
            "taxa_prematuridade": c("taxa_prematuridade")}, **common),
        _slots(g, tag="GEOGRAFICA", dims=["uf", "regiao", "eh_capital"], values={
            "total_nascimentos": c("total_nascimentos"), "total_cesareas": c("cesareas"),
            "total_prematuros": c("prematuros"), "peso_medio": c("peso_medio"),
            "apgar5_medio": c("apgar5_medio"), "taxa_cesarea": c("taxa_cesarea"),
            "taxa_prematuridade": c("taxa_prematuridade"),
            "ranking_nascimentos": c("ranking_nascimentos")}, **common),
        # The demographic section carries high neonatal risk in the preterm slots.
        _slots(d, tag="DEMOGRAFICA", dims=["faixa_etaria_detalhada", "nivel_escolaridade",
                                           "vulnerabilidade_social"], values={
            "total_nascimentos": c("total_nascimentos"), "total_cesareas": c("cesareas"),
            "total_prematuros": c("alto_risco_neonatal"), "peso_medio": c("peso_medio"),
            "apgar5_medio": c("apgar5_medio"), "taxa_cesarea": c("taxa_cesarea"),
            "taxa_prematuridade": c("taxa_alto_risco")}, **common),
        _slots(k, tag="MEDICA", dims=["modalidade_parto", "categoria_idade_gestacional",
                                      "categoria_peso", "nivel_risco_neonatal"], values={
            "total_nascimentos": c("total_nascimentos"), "peso_medio": c("peso_medio"),
            "apgar5_medio": c("apgar5_medio")}, **common),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _r(c: str, scale: int) -> Column:
    return round_half_up(F.col(c), scale)


def epidemiology_mart(dated: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Social inequality, geographic variation, seasonal trend and risk factors in
    one tagged table with five indicator slots."""
    c = F.col
    names = [f"indicador_{i}" for i in range(1, 6)]
    common = dict(tag_col="tipo_analise", n_dims=4, value_names=["total_nascimentos", *names],
                  run_ts=run_ts)
    s = social_inequality(dated)
    g = geographic_variation(dated)
    t = seasonal_trend(dated)
    r = risk_factors(dated)

    def pct_of(frac: str) -> Column:
        return round_half_up(F.col(frac) * 100, 2)

    parts = [
        _slots(s, tag="DESIGUALDADES_SOCIAIS", dims=["regiao", "raca_cor", "nivel_escolaridade",
                                                     "grupo_risco_social"], values={
            "total_nascimentos": c("total_nascimentos"),
            "indicador_1": pct_of("frac_prenatal_adequado"), "indicador_2": pct_of("frac_cesarea"),
            "indicador_3": pct_of("frac_prematuro"), "indicador_4": _r("peso_medio", 1),
            "indicador_5": pct_of("frac_desfecho_otimo")}, **common),
        _slots(g, tag="VARIACAO_GEOGRAFICA", dims=["uf", "regiao", "eh_capital",
                                                   "nivel_desenvolvimento"], values={
            "total_nascimentos": c("total_nascimentos"), "indicador_1": c("taxa_cesarea"),
            "indicador_2": c("taxa_prematuridade"), "indicador_3": c("taxa_prenatal_adequado"),
            "indicador_4": _r("peso_medio", 1), "indicador_5": c("ranking_prenatal")}, **common),
        _slots(t, tag="TENDENCIAS_TEMPORAIS", dims=["ano", "mes", "trimestre", "estacao"], values={
            "total_nascimentos": c("total_nascimentos"), "indicador_1": c("taxa_cesarea"),
            "indicador_2": c("taxa_prematuridade"), "indicador_3": _r("peso_medio", 1),
            "indicador_4": F.coalesce(_r("variacao_peso", 2), F.lit(0.0)),
            "indicador_5": F.coalesce(_r("variacao_cesarea", 4), F.lit(0.0))}, **common),
        _slots(r, tag="FATORES_RISCO", dims=["gestacao_alto_risco", "vulnerabilidade_social",
                                             "complexidade_parto"], values={
            "total_nascimentos": c("total_nascimentos"),
            "indicador_1": c("taxa_alto_risco_neonatal"), "indicador_2": c("taxa_baixo_peso"),
            "indicador_3": c("taxa_prematuridade"), "indicador_4": _r("peso_medio", 1),
            "indicador_5": c("risco_relativo")}, **common),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def care_quality_mart(dated: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """State scorecard, Robson audit, quality trend and equity sections in one tagged
    table with four indicator and three assessment slots."""
    c = F.col
    values = ["total_nascimentos"] + [f"indicador_{i}" for i in range(1, 5)]
    sections = (
        (state_scorecard(dated), "QUALIDADE_REGIONAL", ["uf", "regiao"], {
            "total_nascimentos": c("total_nascimentos"), "indicador_1": c("taxa_cesarea"),
            "indicador_2": c("taxa_prematuridade"), "indicador_3": c("taxa_prenatal_adequado"),
            "indicador_4": c("score_qualidade")},
         ["avaliacao_cesarea", "avaliacao_prematuridade", "avaliacao_prenatal"]),
        (robson_audit(dated), "QUALIDADE_ROBSON", ["tprobson", "categoria_risco_robson"], {
            "total_nascimentos": c("total_nascimentos"), "indicador_1": c("taxa_cesarea"),
            "indicador_2": c("perc_nascimentos"), "indicador_3": c("perc_cesareas"),
            "indicador_4": c("taxa_apgar5_normal")}, []),
        (quality_trend(dated), "QUALIDADE_TEMPORAL", ["ano", "mes", "tendencia_cesarea"], {
            "total_nascimentos": c("total_nascimentos"), "indicador_1": c("taxa_cesarea"),
            "indicador_2": c("taxa_prematuridade"), "indicador_3": c("taxa_prenatal_adequado"),
            "indicador_4": _r("peso_medio", 1)}, ["tendencia_cesarea"]),
        (equity_gap(dated), "QUALIDADE_EQUIDADE", ["vulnerabilidade_social", "avaliacao_equidade"], {
            "total_nascimentos": c("total_nascimentos"), "indicador_1": c("taxa_cesarea"),
            "indicador_2": c("taxa_prenatal_adequado"), "indicador_3": c("gap_prenatal"),
            "indicador_4": c("gap_peso")}, ["avaliacao_equidade"]),
    )
    out = None
    for df, tag, dims, vals, grades in sections:
        extra = {f"avaliacao_{i + 1}": (F.col(grades[i]) if i < len(grades)
                                        else F.lit(None)).cast("string") for i in range(3)}
        part = _slots(df, "tipo_indicador", tag, dims, vals, 3, values, run_ts, extra)
        out = part if out is None else out.unionByName(part)
    return out


# Reference SQL (DuckDB) over ``star_births``; the dated star is its rows with a date.

def _pct_sql(cond: str, scale: int = 2) -> str:
    return rounded(f"100 * count(*) FILTER (WHERE {cond})", "count(*)", scale)


SUMMARY_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', data_nascimento) AS DATE) AS mes_referencia, ano, mes, trimestre,
  count(*) AS total_nascimentos, count(*) FILTER (WHERE eh_cesareo) AS cesareas,
  count(*) FILTER (WHERE eh_prematuro) AS prematuros,
  count(*) FILTER (WHERE prenatal_adequado) AS prenatal_adequado,
  {_pct_sql('eh_cesareo')} AS taxa_cesarea, {_pct_sql('eh_prematuro')} AS taxa_prematuridade,
  {_pct_sql('prenatal_adequado')} AS taxa_prenatal_adequado,
  avg(peso) AS peso_medio, avg(apgar5) AS apgar5_medio, avg(semanas_gestacao) AS semanas_medias,
  avg(idade_mae) AS idade_media_mae, {_pct_sql('apgar5 >= 7')} AS taxa_apgar5_bom,
  {_pct_sql('peso >= 2500')} AS taxa_peso_adequado
FROM star_births GROUP BY ALL
"""

SUMMARY_BY_GEOGRAPHY_SQL = f"""
SELECT uf, regiao, eh_capital, count(*) AS total_nascimentos,
  count(*) FILTER (WHERE eh_cesareo) AS cesareas, count(*) FILTER (WHERE eh_prematuro) AS prematuros,
  count(*) FILTER (WHERE vulnerabilidade_social = 'Alta Vulnerabilidade') AS alta_vulnerabilidade,
  {_pct_sql('eh_cesareo')} AS taxa_cesarea, {_pct_sql('eh_prematuro')} AS taxa_prematuridade,
  {_pct_sql("vulnerabilidade_social = 'Alta Vulnerabilidade'")} AS taxa_alta_vulnerabilidade,
  avg(peso) AS peso_medio, avg(apgar5) AS apgar5_medio, avg(idade_mae) AS idade_media_mae,
  CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS ranking_nascimentos,
  CAST(rank() OVER (ORDER BY avg(peso) DESC NULLS LAST) AS INTEGER) AS ranking_peso,
  CAST(rank() OVER (ORDER BY count(*) FILTER (WHERE eh_cesareo) / count(*)) AS INTEGER)
    AS ranking_cesarea
FROM star_births GROUP BY uf, regiao, eh_capital
"""

SUMMARY_BY_DEMOGRAPHY_SQL = f"""
SELECT faixa_etaria_detalhada, nivel_escolaridade, vulnerabilidade_social,
  count(*) AS total_nascimentos, count(*) FILTER (WHERE eh_cesareo) AS cesareas,
  count(*) FILTER (WHERE nivel_risco_neonatal = 'Alto Risco') AS alto_risco_neonatal,
  {_pct_sql('eh_cesareo')} AS taxa_cesarea,
  {_pct_sql("nivel_risco_neonatal = 'Alto Risco'")} AS taxa_alto_risco,
  avg(peso) AS peso_medio, avg(apgar5) AS apgar5_medio
FROM star_births GROUP BY ALL
"""

SUMMARY_BY_CLINICAL_SQL = """
SELECT modalidade_parto, categoria_idade_gestacional, categoria_peso, nivel_risco_neonatal,
  count(*) AS total_nascimentos, count(*) FILTER (WHERE apgar5 >= 7) AS apgar5_bom,
  avg(peso) AS peso_medio, avg(apgar5) AS apgar5_medio, avg(semanas_gestacao) AS semanas_medias,
  stddev_samp(peso) AS desvio_peso, stddev_samp(apgar5) AS desvio_apgar5
FROM star_births GROUP BY ALL
"""

_DATED = "(SELECT * FROM star_births WHERE data_nascimento IS NOT NULL)"

SOCIAL_INEQUALITY_SQL = f"""
SELECT regiao, raca_cor, nivel_escolaridade, vulnerabilidade_social, count(*) AS total_nascimentos,
  count(*) FILTER (WHERE prenatal_adequado) / count(*) AS frac_prenatal_adequado,
  count(*) FILTER (WHERE eh_cesareo) / count(*) AS frac_cesarea,
  count(*) FILTER (WHERE eh_prematuro) / count(*) AS frac_prematuro,
  count(*) FILTER (WHERE peso < 2500) / count(*) AS frac_baixo_peso,
  count(*) FILTER (WHERE prenatal_adequado AND apgar5 >= 7 AND peso >= 2500) / count(*)
    AS frac_desfecho_otimo,
  avg(peso) AS peso_medio, avg(apgar5) AS apgar5_medio, avg(semanas_gestacao) AS semanas_medias,
  CASE vulnerabilidade_social WHEN 'Alta Vulnerabilidade' THEN 'Grupo de Alto Risco Social'
       WHEN 'Baixa Vulnerabilidade' THEN 'Grupo de Baixo Risco Social'
       ELSE 'Grupo de Risco Intermediário' END AS grupo_risco_social
FROM {_DATED} GROUP BY regiao, raca_cor, nivel_escolaridade, vulnerabilidade_social
"""

GEOGRAPHIC_VARIATION_SQL = f"""
SELECT uf, regiao, eh_capital, nivel_desenvolvimento, count(*) AS total_nascimentos,
  {_pct_sql('eh_cesareo')} AS taxa_cesarea, {_pct_sql('eh_prematuro')} AS taxa_prematuridade,
  {_pct_sql('gestacao_alto_risco')} AS taxa_gestacao_alto_risco,
  {_pct_sql('prenatal_adequado')} AS taxa_prenatal_adequado,
  {_pct_sql('apgar5 >= 7')} AS taxa_apgar5_bom,
  avg(peso) AS peso_medio, avg(idade_mae) AS idade_media_mae,
  stddev_samp(peso) AS desvio_peso, stddev_samp(idade_mae) AS desvio_idade,
  CAST(rank() OVER (ORDER BY count(*) FILTER (WHERE prenatal_adequado) / count(*) DESC) AS INTEGER)
    AS ranking_prenatal,
  CAST(rank() OVER (ORDER BY avg(peso) DESC NULLS LAST) AS INTEGER) AS ranking_peso
FROM {_DATED} GROUP BY uf, regiao, eh_capital, nivel_desenvolvimento
"""

SEASONAL_TREND_SQL = f"""
WITH g AS (
  SELECT ano, mes, trimestre, estacao, count(*) AS total_nascimentos,
    {_pct_sql('eh_cesareo')} AS taxa_cesarea, {_pct_sql('eh_prematuro')} AS taxa_prematuridade,
    avg(peso) AS peso_medio, count(*) FILTER (WHERE eh_cesareo) / count(*) AS f
  FROM {_DATED} GROUP BY ALL)
SELECT ano, mes, trimestre, estacao, total_nascimentos, taxa_cesarea, taxa_prematuridade, peso_medio,
  peso_medio - lag(peso_medio) OVER (ORDER BY ano, mes) AS variacao_peso,
  f - lag(f) OVER (ORDER BY ano, mes) AS variacao_cesarea
FROM g
"""

RISK_FACTORS_SQL = f"""
WITH g AS (
  SELECT gestacao_alto_risco, vulnerabilidade_social, complexidade_parto, count(*) AS total_nascimentos,
    {_pct_sql("nivel_risco_neonatal = 'Alto Risco'")} AS taxa_alto_risco_neonatal,
    {_pct_sql('apgar5 < 7')} AS taxa_apgar5_baixo, {_pct_sql('peso < 2500')} AS taxa_baixo_peso,
    {_pct_sql('eh_prematuro')} AS taxa_prematuridade, avg(peso) AS peso_medio,
    count(*) FILTER (WHERE nivel_risco_neonatal = 'Alto Risco') AS h
  FROM {_DATED} GROUP BY ALL),
t AS (SELECT sum(total_nascimentos) AS n, sum(h) AS h FROM g)
SELECT g.* EXCLUDE (h), {rounded('100 * g.total_nascimentos', 't.n', 2)} AS perc_populacao,
  {rounded('g.h * t.n', 'g.total_nascimentos * t.h', 3)} AS risco_relativo
FROM g, t
"""

STATE_SCORECARD_SQL = f"""
WITH g AS (
  SELECT uf, regiao, count(*) AS n, avg(peso) AS peso_medio, avg(idade_mae) AS idade_media_mae,
    count(*) FILTER (WHERE eh_cesareo) AS c, count(*) FILTER (WHERE eh_prematuro) AS p,
    count(*) FILTER (WHERE prenatal_adequado) AS pn, count(*) FILTER (WHERE peso < 2500) AS lw,
    count(*) FILTER (WHERE apgar5_normal) AS ap
  FROM {_DATED} GROUP BY uf, regiao),
r AS (
  SELECT *, 100.0 * c / n AS rc, 100.0 * p / n AS rp, 100.0 * pn / n AS rpn, 100.0 * lw / n AS rlw,
    100.0 * ap / n AS rap FROM g),
a AS (
  SELECT *,
    CASE WHEN rc BETWEEN 10 AND 15 THEN 'Adequada' WHEN rc < 10 THEN 'Baixa' ELSE 'Excessiva' END AS ac,
    CASE WHEN rp < 10 THEN 'Adequada' WHEN rp < 15 THEN 'Limítrofe' ELSE 'Elevada' END AS ap_,
    CASE WHEN rpn >= 80 THEN 'Adequada' WHEN rpn >= 60 THEN 'Intermediária' ELSE 'Inadequada' END AS apn,
    CASE WHEN rlw < 10 THEN 'Adequada' ELSE 'Elevada' END AS alw,
    CASE WHEN rap >= 95 THEN 'Excelente' WHEN rap >= 90 THEN 'Adequada' ELSE 'Necessita Melhoria' END AS aap
  FROM r)
SELECT uf, regiao, n AS total_nascimentos, peso_medio, idade_media_mae,
  {rounded('100 * c', 'n', 2)} AS taxa_cesarea, {rounded('100 * p', 'n', 2)} AS taxa_prematuridade,
  {rounded('100 * pn', 'n', 2)} AS taxa_prenatal_adequado,
  {rounded('100 * lw', 'n', 2)} AS taxa_baixo_peso, {rounded('100 * ap', 'n', 2)} AS taxa_apgar5_normal,
  ac AS avaliacao_cesarea, ap_ AS avaliacao_prematuridade, apn AS avaliacao_prenatal,
  alw AS avaliacao_baixo_peso, aap AS avaliacao_apgar,
  CAST((CASE WHEN ac = 'Adequada' THEN 25 ELSE 0 END) + (CASE WHEN ap_ = 'Adequada' THEN 25 ELSE 0 END)
       + (CASE WHEN apn = 'Adequada' THEN 25 ELSE 0 END) + (CASE WHEN aap = 'Excelente' THEN 25 ELSE 0 END)
       AS INTEGER) AS score_qualidade
FROM a
"""

ROBSON_AUDIT_SQL = f"""
WITH g AS (
  SELECT tprobson, count(*) AS n, count(*) FILTER (WHERE eh_cesareo) AS c, avg(peso) AS peso_medio,
    count(*) FILTER (WHERE apgar5_normal) AS ap
  FROM {_DATED} GROUP BY tprobson),
t AS (SELECT sum(n) AS n, sum(c) AS c FROM g)
SELECT g.tprobson, g.n AS total_nascimentos, {rounded('100 * g.c', 'g.n', 2)} AS taxa_cesarea,
  {rounded('100 * g.n', 't.n', 2)} AS perc_nascimentos,
  {rounded('100 * g.c', 't.c', 2)} AS perc_cesareas, g.peso_medio,
  {rounded('100 * g.ap', 'g.n', 2)} AS taxa_apgar5_normal,
  CASE WHEN g.tprobson IN ('1', '3') THEN 'Baixo Risco' WHEN g.tprobson IN ('5', '6', '7') THEN 'Alto Risco'
       WHEN g.tprobson IN ('8', '10') THEN 'Muito Alto Risco' ELSE 'Risco Intermediário' END
    AS categoria_risco_robson
FROM g, t WHERE g.tprobson IN ('1','2','3','4','5','6','7','8','9','10')
"""

QUALITY_TREND_SQL = f"""
WITH g AS (
  SELECT ano, mes, count(*) AS total_nascimentos, count(*) FILTER (WHERE eh_cesareo) AS c,
    {_pct_sql('eh_cesareo')} AS taxa_cesarea, {_pct_sql('eh_prematuro')} AS taxa_prematuridade,
    {_pct_sql('prenatal_adequado')} AS taxa_prenatal_adequado, avg(peso) AS peso_medio
  FROM {_DATED} GROUP BY ano, mes),
l AS (SELECT *, lag(taxa_cesarea) OVER w AS taxa_cesarea_anterior, lag(c) OVER w AS c0,
        lag(total_nascimentos) OVER w AS n0 FROM g WINDOW w AS (ORDER BY ano, mes))
SELECT ano, mes, total_nascimentos, taxa_cesarea, taxa_prematuridade, taxa_prenatal_adequado,
  peso_medio, taxa_cesarea_anterior,
  CASE WHEN n0 IS NULL THEN 'Estável'
       WHEN CAST(c AS HUGEINT) * n0 < CAST(c0 AS HUGEINT) * total_nascimentos THEN 'Melhorando'
       WHEN CAST(c AS HUGEINT) * n0 > CAST(c0 AS HUGEINT) * total_nascimentos THEN 'Piorando'
       ELSE 'Estável' END AS tendencia_cesarea
FROM l
"""

EQUITY_GAP_SQL = f"""
WITH g AS (
  SELECT vulnerabilidade_social, count(*) AS n, {_pct_sql('eh_cesareo')} AS taxa_cesarea,
    {_pct_sql('prenatal_adequado')} AS taxa_prenatal_adequado,
    {_pct_sql('eh_prematuro')} AS taxa_prematuridade, {_pct_sql('apgar5_normal')} AS taxa_apgar5_normal,
    avg(peso) AS peso_medio, count(*) FILTER (WHERE prenatal_adequado) AS pn, sum(peso) AS sp,
    count(peso) AS np
  FROM {_DATED} GROUP BY vulnerabilidade_social),
r AS (SELECT n AS rn, pn AS rpn, sp AS rsp, np AS rnp FROM g
      WHERE vulnerabilidade_social = 'Baixa Vulnerabilidade')
SELECT vulnerabilidade_social, n AS total_nascimentos, taxa_cesarea, taxa_prenatal_adequado,
  taxa_prematuridade, taxa_apgar5_normal, peso_medio,
  {rounded('100 * (CAST(pn AS HUGEINT) * rn - CAST(rpn AS HUGEINT) * n)', 'CAST(n AS HUGEINT) * rn', 2)}
    AS gap_prenatal,
  {rounded('CAST(sp AS HUGEINT) * rnp - CAST(rsp AS HUGEINT) * np', 'CAST(np AS HUGEINT) * rnp', 1)}
    AS gap_peso,
  CASE WHEN vulnerabilidade_social = 'Baixa Vulnerabilidade' THEN 'Referência'
       WHEN abs(100 * (CAST(pn AS HUGEINT) * rn - CAST(rpn AS HUGEINT) * n)) < 10 * CAST(n AS HUGEINT) * rn
         THEN 'Equidade Adequada'
       ELSE 'Inequidade Significativa' END AS avaliacao_equidade
FROM g LEFT JOIN r ON true
"""
