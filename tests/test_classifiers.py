"""Boundary values of every classifier, NULL included."""

import pytest
from pyspark.sql import functions as F

from natalis.functions import births as B
from natalis.functions import clinical as C
from natalis.functions import mother as M
from natalis.functions.calendar import date_names, date_parts, season
from natalis.operators.fact import municipality_baseline, municipality_enrich


def _apply(spark, values, fn, type_="int"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


WEIGHTS = [299, 300, 499, 500, 999, 1000, 1499, 1500, 2499, 2500, 3000, 3001, 3999, 4000,
           4001, 6000, 6001, None]


def test_weight_category(spark):
    got = _apply(spark, WEIGHTS, B.weight_category)
    want = ["Baixo Peso"] * 9 + ["Peso Normal"] * 5 + ["Peso Elevado"] * 3 + ["Não Informado"]
    assert got == want


def test_who_weight_class_and_clinical_band(spark):
    assert _apply(spark, WEIGHTS, B.who_weight_class) == (
        ["Extremo Baixo Peso"] * 7 + ["Baixo Peso"] * 2 + ["Peso Normal"] * 5
        + ["Macrossomia"] * 3 + ["Peso Normal"])
    assert _apply(spark, WEIGHTS, C.clinical_weight_band) == (
        ["Extremo Baixo Peso (<1000g)"] * 5 + ["Muito Baixo Peso (1000-1499g)"] * 2
        + ["Baixo Peso (1500-2499g)"] * 2 + ["Peso Normal (2500-3999g)"] * 4
        + ["Macrossomia (4000g+)"] * 4 + ["Não Informado"])


AGES = [9, 10, 14, 15, 17, 18, 19, 20, 24, 25, 26, 29, 30, 34, 35, 36, 39, 40, 41, 44, 45, 60, 61, None]


def test_maternal_age_band(spark):
    got = _apply(spark, AGES, B.maternal_age_band)
    assert got == (["Adolescente"] * 5 + ["Jovem Adulta"] * 5 + ["Adulta"] * 5
                   + ["Adulta Tardia"] * 8 + ["Não Informado"])


def test_age_band_detailed(spark):
    got = _apply(spark, AGES, M.age_band_detailed)
    assert got[:3] == ["Muito Jovem (<15)"] * 3
    assert got[3:7] == ["Adolescente (15-19)"] * 4
    assert got[20:23] == ["Idade Avançada (45+)"] * 3
    assert got[-1] == "Não Classificado"


def test_risk_indicator(spark):
    df = spark.createDataFrame(
        [(2499, 30), (2500, 30), (3000, 30), (3001, 30), (3001, 17), (3001, 35), (3001, 40),
         (3001, 41), (None, None), (None, 36)], "peso int, idade int")
    got = [r[0] for r in df.select(B.risk_indicator(F.col("peso"), F.col("idade"))).collect()]
    assert got == ["Alto Risco", "Médio Risco", "Médio Risco", "Baixo Risco", "Alto Risco",
                   "Médio Risco", "Médio Risco", "Alto Risco", "Baixo Risco", "Médio Risco"]


WEEKS = [19, 20, 21, 22, 27, 28, 31, 32, 36, 37, 41, 42, 43, 45, 46, None]


def test_term_class_and_gestational_band(spark):
    assert _apply(spark, WEEKS, B.term_class) == (
        ["Muito Prematuro"] * 7 + ["Prematuro"] * 2 + ["A termo"] * 3 + ["Pós-termo"] * 3
        + ["A termo"])
    assert _apply(spark, WEEKS, C.gestational_age_band) == (
        ["Aborto (<22 sem)"] * 3 + ["Extremo Prematuro (22-27)"] * 2
        + ["Muito Prematuro (28-31)"] * 2 + ["Prematuro Moderado (32-36)"] * 2
        + ["A Termo (37-41)"] * 2 + ["Pós-termo (42+)"] * 4 + ["Não Informado"])


def test_apgar_bands(spark):
    scores = [-1, 0, 3, 4, 6, 7, 8, 10, 11, 99, None]
    assert _apply(spark, scores, C.apgar_band) == (
        ["Não Avaliado"] + ["Grave (0-3)"] * 2 + ["Moderado (4-6)"] * 2
        + ["Normal (7-10)"] * 3 + ["Não Avaliado"] * 3)
    assert _apply(spark, scores, B.apgar_quality) == (
        ["Baixo"] * 3 + ["Moderado"] * 3 + ["Adequado"] * 4 + ["Não informado"])


def test_prenatal_adequacy(spark):
    visits = [-1, 0, 1, 3, 4, 6, 7, None]
    assert _apply(spark, visits, M.prenatal_adequacy) == [
        "Não Informado", "Sem Pré-natal", "Inadequado (1-3)", "Inadequado (1-3)",
        "Parcial (4-6)", "Parcial (4-6)", "Adequado (7+)", "Não Informado"]


def test_risk_score_bounds(spark):
    df = spark.createDataFrame(
        [(2000, 30, 15, 0, "Cesáreo"), (3000, 40, 25, 10, "Vaginal"), (None, None, None, None, None)],
        "peso int, semanas int, idade int, visitas int, parto string")
    got = [r[0] for r in df.select(B.risk_score(F.col("peso"), F.col("semanas"), F.col("idade"),
                                                F.col("visitas"), F.col("parto"))).collect()]
    assert got == [10, 0, 0]


def test_clinical_flags_never_null(spark):
    df = spark.createDataFrame([(None,) * 7], "p string, w int, g int, a int, c int, i string, v string")
    flags = C.clinical_flags(F.col("p"), F.col("w"), F.col("g"), F.col("a"), F.col("c"),
                             F.col("i"), F.col("v"))
    row = df.select(*[c.alias(n) for n, c in flags.items()]).first().asDict()
    assert all(v is not None for v in row.values())
    assert row["gestacao_multipla"] is True and row["eh_cesareo"] is False


def test_robson_risk(spark):
    codes = [str(i) for i in range(1, 13)] + [None]
    assert _apply(spark, codes, C.robson_risk, "string") == [
        "Baixo Risco", "Risco Intermediário", "Baixo Risco", "Risco Intermediário", "Alto Risco",
        "Alto Risco", "Alto Risco", "Muito Alto Risco", "Risco Intermediário", "Muito Alto Risco",
        "Não Classificado", "Não Classificado", "Não Classificado"]


def test_calendar_of_first_day_of_2023(spark):
    df = spark.createDataFrame([("2023-01-01",)], "d string").select(F.to_date("d").alias("d"))
    d = F.col("d")
    row = df.select(*[c.alias(n) for n, c in {**date_parts(d), **date_names(d)}.items()],
                    season(d).alias("estacao")).first()
    assert row["semana_ano"] == 52 and row["dia_semana"] == 1
    assert row["nome_dia_semana"] == "Domingo" and row["nome_mes"] == "Janeiro"
    assert row["nome_trimestre"] == "Q1" and row["estacao"] == "Verão"


def test_capital_matching_is_exact_substring(spark):
    from natalis.functions.geography import is_capital
    df = spark.createDataFrame([("SP", "SAO PAULO"), ("SP", "SÃO PAULO"), ("SP", "NOVA SAO PAULO"),
                                ("RJ", "SAO PAULO"), (None, "SAO PAULO"), ("SP", None)],
                               "uf string, m string")
    got = [r[0] for r in df.select(is_capital(F.col("uf"), F.col("m"))).collect()]
    assert got == [True, False, True, False, False, False]


@pytest.mark.parametrize("school,civil,age,want", [
    ("1", "1", 19, "Alta Vulnerabilidade"), (None, None, 19, "Alta Vulnerabilidade"),
    ("1", "1", 20, "Média Vulnerabilidade"), ("5", "2", 20, "Baixa Vulnerabilidade"),
    ("5", "5", 35, "Baixa Vulnerabilidade"), ("6", "2", 30, "Média Vulnerabilidade"),
    ("5", "2", None, "Média Vulnerabilidade"),
])
def test_social_vulnerability(spark, school, civil, age, want):
    df = spark.createDataFrame([(school, civil, age)], "e string, c string, a int")
    got = df.select(M.social_vulnerability(M.schooling_level(F.col("e")),
                                           M.marital_status(F.col("c")), F.col("a"))).first()[0]
    assert got == want


def test_maternal_risk_and_flags(spark):
    assert _apply(spark, [17, 18, 35, 36, None], B.maternal_risk) == [
        "Alto Risco - Adolescente", "Baixo Risco", "Baixo Risco", "Alto Risco - Idade Avançada", "Baixo Risco"]
    df = spark.createDataFrame([(2499, 36, 6), (2500, 37, 7), (None, None, None)], "p int, w int, v int")
    flags = B.birth_flags(F.col("p"), F.col("w"), F.col("v"))
    assert [tuple(r) for r in df.select(*flags.values()).collect()] == [(1, 1, 1), (0, 0, 0), (0, 0, 0)]


@pytest.mark.parametrize("visits,schooling,want", [
    (7, "Superior", "Alto Cuidado"), (7, "Fundamental Completo", "Médio Cuidado"), (6, "Superior", "Médio Cuidado"),
    (7, "Não Informado", "Baixo Cuidado"), (3, "Superior", "Baixo Cuidado"), (None, "Superior", "Baixo Cuidado"),
])
def test_maternal_care_profile(spark, visits, schooling, want):
    df = spark.createDataFrame([(visits, schooling)], "v int, e string")
    assert df.select(M.maternal_care_profile(F.col("v"), F.col("e"))).first()[0] == want


@pytest.mark.parametrize("normal,caesarean,want", [
    (1, 2, "Histórico Cesárea"), (2, 1, "Histórico Normal"), (1, 1, "Histórico Misto"), (None, None, "Primeiro Parto"),
    (None, 1, "Histórico Cesárea"),
])
def test_delivery_history(spark, normal, caesarean, want):
    df = spark.createDataFrame([(normal, caesarean)], "n int, c int")
    assert df.select(M.delivery_history(F.col("n"), F.col("c"))).first()[0] == want


@pytest.mark.parametrize("mode,plural,band,want", [
    ("Cesáreo", "Dupla", "Muito Prematuro (28-31)", "Alta Complexidade"),
    ("Cesáreo", "Dupla", "A Termo (37-41)", "Média Complexidade"),
    ("Vaginal", "Única", "Pós-termo (42+)", "Média Complexidade"),
    ("Vaginal", "Única", "A Termo (37-41)", "Baixa Complexidade"),
])
def test_delivery_complexity(spark, mode, plural, band, want):
    df = spark.createDataFrame([(mode, plural, band)], "m string, p string, b string")
    assert df.select(C.delivery_complexity(F.col("m"), F.col("p"), F.col("b"))).first()[0] == want


@pytest.mark.parametrize("visits,apgar,weight,want", [
    (7, 7, 2500, "Excelente"), (7, 7, 4000, "Boa"), (4, 4, None, "Boa"), (3, 10, 3000, "Necessita Melhoria"),
    (7, None, 3000, "Necessita Melhoria"),
])
def test_care_quality(spark, visits, apgar, weight, want):
    df = spark.createDataFrame([(visits, apgar, weight)], "v int, a int, p int")
    assert df.select(C.care_quality(F.col("v"), F.col("a"), F.col("p"))).first()[0] == want


def test_births_carry_the_figures_of_their_municipality(spark):
    births = spark.createDataFrame(
        [(1, "A", 2000, 4), (2, "A", 3000, 0), (3, "A", 3000, 1), (4, "A", 4000, 0), (5, "B", 3100, 2), (6, None, 2000, 3)],
        "id int, cod_municipio_nasc string, peso int, score_risco_total int")
    got = {r["id"]: (r["peso_medio_municipio"], r["taxa_baixo_peso_municipio"], r["score_risco_municipio"],
                     r["classificacao_municipio"]) for r in municipality_enrich(births).collect()}
    assert got == {**dict.fromkeys((1, 2, 3, 4), (3000.0, 25.0, 1.25, "Crítico")),
                   5: (3100.0, 0.0, 2.0, "Baixo Risco"), 6: (None, None, None, "Baixo Risco")}


def test_births_of_a_large_municipality_are_split_in_the_join(spark, tmp_path):
    births = spark.range(60_000).repartition(8).selectExpr(
        "id", "if(id % 3 > 0, '355030', cast(id % 500 as string)) as cod_municipio_nasc", "3000 as peso",
        "1 as score_risco_total", "sha2(string(id), 512) as other")
    municipality_baseline(births).write.parquet(str(tmp_path / "baseline"))
    small = {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        got = municipality_enrich(births, spark.read.parquet(str(tmp_path / "baseline")))
        assert len(got.collect()) == 60_000
        assert "skew=true" in got._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
