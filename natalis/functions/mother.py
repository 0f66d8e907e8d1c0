"""Maternal classifiers: age bands, social profile, care profile and history."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decode(c: Column, mapping: dict[str, str], default: str) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == k, v) if expr is None else expr.when(c == k, v)
    return expr.otherwise(default)


# Schooling code -> level.
SCHOOLING = {"1": "Fundamental Incompleto", "2": "Fundamental Incompleto",
             "3": "Fundamental Completo", "4": "Médio Incompleto",
             "5": "Médio Completo", "6": "Superior", "7": "Superior", "8": "Superior"}
# Marital status code -> label.
MARITAL = {"1": "Solteira", "2": "Casada", "3": "Viúva", "4": "Separada/Divorciada",
           "5": "União Estável"}
# Race / colour code -> label.
RACE = {"1": "Branca", "2": "Preta", "3": "Amarela", "4": "Parda", "5": "Indígena"}

NOT_INFORMED = "Não Informado"


def age_band_detailed(idade: Column) -> Column:
    """Eight five-year maternal age bands."""
    return (F.when(idade < 15, "Muito Jovem (<15)")
            .when(idade.between(15, 19), "Adolescente (15-19)")
            .when(idade.between(20, 24), "Jovem Adulta (20-24)")
            .when(idade.between(25, 29), "Adulta Jovem (25-29)")
            .when(idade.between(30, 34), "Adulta (30-34)")
            .when(idade.between(35, 39), "Adulta Madura (35-39)")
            .when(idade.between(40, 44), "Madura (40-44)")
            .when(idade >= 45, "Idade Avançada (45+)")
            .otherwise("Não Classificado"))


def obstetric_age_risk(idade: Column) -> Column:
    return (F.when((idade < 18) | (idade > 35), "Alto Risco")
            .when(idade.between(18, 35), "Baixo Risco")
            .otherwise("Indefinido"))


def schooling_level(escmae: Column) -> Column:
    return _decode(escmae, SCHOOLING, NOT_INFORMED)


def marital_status(estcivmae: Column) -> Column:
    return _decode(estcivmae, MARITAL, NOT_INFORMED)


def race_colour(racacormae: Column) -> Column:
    return _decode(racacormae, RACE, NOT_INFORMED)


def social_vulnerability(schooling: Column, marital: Column, idade: Column) -> Column:
    """High, low or medium social vulnerability from schooling, marital status and age."""
    high = (schooling.isin("Fundamental Incompleto", NOT_INFORMED)
            & marital.isin("Solteira", NOT_INFORMED) & (idade < 20))
    low = ((schooling == "Médio Completo") & marital.isin("Casada", "União Estável")
           & idade.between(20, 35))
    return (F.when(high, "Alta Vulnerabilidade")
            .when(low, "Baixa Vulnerabilidade")
            .otherwise("Média Vulnerabilidade"))


def demographic_segment(age_band: Column, schooling: Column, race: Column) -> Column:
    return F.concat_ws(" - ", age_band, schooling, race)


def prenatal_adequacy(visits: Column, zero_label: str = "Sem Pré-natal") -> Column:
    """Prenatal visits graded 0, 1-3, 4-6, 7+; NULL or negative is not informed."""
    return (F.when(visits == 0, zero_label)
            .when(visits.between(1, 3), "Inadequado (1-3)")
            .when(visits.between(4, 6), "Parcial (4-6)")
            .when(visits >= 7, "Adequado (7+)")
            .otherwise(NOT_INFORMED))


def pregnancy_history_class(gestacoes: Column) -> Column:
    return (F.when(gestacoes == 0, "Primigesta")
            .when(gestacoes.between(1, 3), "Multigesta")
            .when(gestacoes > 3, "Grande Multigesta")
            .otherwise(NOT_INFORMED))


def delivery_history(normais: Column, cesareas: Column) -> Column:
    """Earlier delivery profile; NULL counts as 0."""
    pn, pc = F.coalesce(normais, F.lit(0)), F.coalesce(cesareas, F.lit(0))
    return (F.when(pc > pn, "Histórico Cesárea")
            .when(pn > pc, "Histórico Normal")
            .when((pn == pc) & (pn > 0), "Histórico Misto")
            .otherwise("Primeiro Parto"))


def maternal_care_profile(visits: Column, schooling: Column) -> Column:
    return (F.when((visits >= 7) & schooling.isin("Médio Completo", "Superior"), "Alto Cuidado")
            .when((visits >= 4) & (schooling != NOT_INFORMED), "Médio Cuidado")
            .otherwise("Baixo Cuidado"))


def _never_null(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def mother_label_stages(idade: str = "idade_mae", escmae: str = "escmae",
                        estcivmae: str = "estcivmae", racacormae: str = "racacormae",
                        consultas: str = "consultas_prenatal", qtdgestant: str = "qtdgestant",
                        qtdpartnor: str = "qtdpartnor", qtdpartces: str = "qtdpartces",
                        ) -> list[dict[str, Column]]:
    """Every maternal classification, as two projections applied in order.

    The second stage refers to first-stage labels by name, so each label is
    computed once per row and the plan stays small.
    """
    c = F.col
    age = c(idade)
    first = {
        "faixa_etaria_detalhada": age_band_detailed(age),
        "risco_obstetrico_idade": obstetric_age_risk(age),
        "nivel_escolaridade": schooling_level(c(escmae)),
        "situacao_civil": marital_status(c(estcivmae)),
        "raca_cor": race_colour(c(racacormae)),
        "_v": F.coalesce(c(consultas), F.lit(0)),
        "_g": F.coalesce(c(qtdgestant), F.lit(0)),
        "_pn": F.coalesce(c(qtdpartnor), F.lit(0)),
        "_pc": F.coalesce(c(qtdpartces), F.lit(0)),
    }
    school, civil, v = c("nivel_escolaridade"), c("situacao_civil"), c("_v")
    second = {
        "vulnerabilidade_social": social_vulnerability(school, civil, age),
        "segmento_demografico_completo": demographic_segment(
            c("faixa_etaria_detalhada"), school, c("raca_cor")),
        "adequacao_prenatal": prenatal_adequacy(v),
        "experiencia_reprodutiva_total": (c("_g") + c("_pn") + c("_pc")).cast("int"),
        "classificacao_gestacional": pregnancy_history_class(c("_g")),
        "perfil_parto_historico": delivery_history(c("_pn"), c("_pc")),
        "perfil_cuidado_materno": maternal_care_profile(v, school),
        "gestacao_alto_risco": _never_null((age < 18) | (age > 35)),
        "prenatal_adequado": _never_null(v >= 7),
        "escolaridade_alta": _never_null(school.isin("Médio Completo", "Superior")),
        "situacao_estavel": _never_null(civil.isin("Casada", "União Estável")),
    }
    return [first, second]


MOTHER_HELPERS = ("_v", "_g", "_pn", "_pc")
