"""Clinical classifiers: gestational age, weight and Apgar bands, neonatal risk,
delivery decoding, complexity, care quality, Robson groups and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from natalis.functions.mother import prenatal_adequacy

NOT_INFORMED = "Não Informado"

DELIVERY = {"1": "Vaginal", "2": "Cesáreo"}
PLURALITY = {"1": "Única", "2": "Dupla", "3": "Tripla ou mais"}
LABOUR_ONSET = {"1": "Espontâneo", "2": "Induzido", "3": "Não se aplica"}
ANOMALY = {"1": "Sim", "2": "Não"}

# Descriptions of the ten Robson groups.
ROBSON_DESCRIPTIONS = {
    "1": "Nulíparas termo cefálico trabalho espontâneo",
    "2": "Nulíparas termo cefálico induzido/cesárea",
    "3": "Multíparas termo cefálico trabalho espontâneo",
    "4": "Multíparas termo cefálico induzido/cesárea",
    "5": "Multíparas cesárea prévia termo cefálico",
    "6": "Nulíparas pélvico",
    "7": "Multíparas pélvico",
    "8": "Múltiplas gestações",
    "9": "Situação anômala",
    "10": "Prematuros cefálicos",
}

# Caesarean risk category of each Robson group.
ROBSON_RISK = {
    "1": "Baixo Risco", "3": "Baixo Risco",
    "5": "Alto Risco", "6": "Alto Risco", "7": "Alto Risco",
    "8": "Muito Alto Risco", "10": "Muito Alto Risco",
    "2": "Risco Intermediário", "4": "Risco Intermediário", "9": "Risco Intermediário",
}

TERM_BAND = "A Termo (37-41)"


def decode(c: Column, mapping: dict[str, str], default: str = NOT_INFORMED) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == k, v) if expr is None else expr.when(c == k, v)
    return expr.otherwise(default)


def gestational_age_band(w: Column) -> Column:
    return (F.when(w < 22, "Aborto (<22 sem)")
            .when(w.between(22, 27), "Extremo Prematuro (22-27)")
            .when(w.between(28, 31), "Muito Prematuro (28-31)")
            .when(w.between(32, 36), "Prematuro Moderado (32-36)")
            .when(w.between(37, 41), TERM_BAND)
            .when(w >= 42, "Pós-termo (42+)")
            .otherwise(NOT_INFORMED))


def clinical_weight_band(peso: Column) -> Column:
    return (F.when(peso < 1000, "Extremo Baixo Peso (<1000g)")
            .when(peso.between(1000, 1499), "Muito Baixo Peso (1000-1499g)")
            .when(peso.between(1500, 2499), "Baixo Peso (1500-2499g)")
            .when(peso.between(2500, 3999), "Peso Normal (2500-3999g)")
            .when(peso >= 4000, "Macrossomia (4000g+)")
            .otherwise(NOT_INFORMED))


def apgar_band(score: Column) -> Column:
    return (F.when(score.between(0, 3), "Grave (0-3)")
            .when(score.between(4, 6), "Moderado (4-6)")
            .when(score.between(7, 10), "Normal (7-10)")
            .otherwise("Não Avaliado"))


def neonatal_risk(peso: Column, w: Column, apgar5: Column) -> Column:
    high = (peso < 1500) | w.between(22, 31) | apgar5.between(0, 3)
    medium = peso.between(1500, 2499) | w.between(32, 36) | apgar5.between(4, 6)
    low = peso.between(2500, 3999) & w.between(37, 41) & apgar5.between(7, 10)
    return (F.when(high, "Alto Risco").when(medium, "Médio Risco")
            .when(low, "Baixo Risco").otherwise("Risco Indeterminado"))


def robson_description(tprobson: Column) -> Column:
    return decode(tprobson, ROBSON_DESCRIPTIONS, "Não Classificado")


def robson_risk(tprobson: Column) -> Column:
    return decode(tprobson, ROBSON_RISK, "Não Classificado")


def delivery_complexity(modalidade_parto: Column, plurality: Column, band: Column) -> Column:
    caesarean = modalidade_parto == "Cesáreo"
    multiple = plurality != "Única"
    very_preterm = band.isin("Extremo Prematuro (22-27)", "Muito Prematuro (28-31)")
    return (F.when(caesarean & multiple & very_preterm, "Alta Complexidade")
            .when(caesarean | multiple | (band != TERM_BAND), "Média Complexidade")
            .otherwise("Baixa Complexidade"))


def care_quality(consultas: Column, apgar5: Column, peso: Column) -> Column:
    return (F.when((consultas >= 7) & apgar5.between(7, 10) & peso.between(2500, 3999),
                   "Excelente")
            .when((consultas >= 4) & apgar5.between(4, 10), "Boa")
            .otherwise("Necessita Melhoria"))


def _never_null(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def clinical_flags(parto: Column, w: Column, peso: Column, apgar5: Column,
                   consultas: Column, idanomal: Column, gravidez: Column) -> dict[str, Column]:
    """Seven never-NULL clinical booleans."""
    return {
        "eh_cesareo": _never_null(parto == "2"),
        "eh_prematuro": _never_null(w.between(22, 36)),
        "eh_baixo_peso": _never_null(peso < 2500),
        "apgar5_normal": _never_null(apgar5.between(7, 10)),
        "prenatal_adequado": _never_null(consultas >= 7),
        "tem_anomalia": _never_null(idanomal == "1"),
        "gestacao_multipla": F.coalesce(gravidez != "1", F.lit(True)),
    }


def clinical_label_stages(parto: str = "parto", gravidez: str = "gravidez",
                          sttrabpart: str = "sttrabpart", idanomal: str = "idanomal",
                          weeks: str = "semanas_gestacao", peso: str = "peso",
                          apgar1: str = "apgar1", apgar5: str = "apgar5",
                          consultas: str = "consultas_prenatal", tprobson: str = "tprobson",
                          ) -> list[dict[str, Column]]:
    """Every clinical classification, as two projections applied in order.

    The second stage refers to first-stage labels by name, so each label is
    computed once per row and the plan stays small.
    """
    c = F.col
    w, p, a5 = c(weeks), c(peso), c(apgar5)
    first = {
        "categoria_idade_gestacional": gestational_age_band(w),
        "categoria_peso": clinical_weight_band(p),
        "categoria_apgar1": apgar_band(c(apgar1)),
        "categoria_apgar5": apgar_band(a5),
        "nivel_risco_neonatal": neonatal_risk(p, w, a5),
        "modalidade_parto": decode(c(parto), DELIVERY),
        "modalidade_gravidez": decode(c(gravidez), PLURALITY),
        "modalidade_inicio_parto": decode(c(sttrabpart), LABOUR_ONSET),
        "presenca_anomalia": decode(c(idanomal), ANOMALY),
        "qualidade_assistencial": care_quality(c(consultas), a5, p),
        "adequacao_consultas": _prenatal_visits(c(consultas)),
        "descricao_robson": robson_description(c(tprobson)),
        "categoria_risco_robson": robson_risk(c(tprobson)),
        **clinical_flags(c(parto), w, p, a5, c(consultas), c(idanomal), c(gravidez)),
    }
    second = {
        "complexidade_parto": delivery_complexity(
            c("modalidade_parto"), c("modalidade_gravidez"), c("categoria_idade_gestacional")),
        "perfil_gestacao_completo": F.concat_ws(
            " - ", c("modalidade_gravidez"), c("categoria_idade_gestacional"),
            c("modalidade_parto")),
    }
    return [first, second]


def _prenatal_visits(consultas: Column) -> Column:
    return prenatal_adequacy(consultas, zero_label="Nenhuma Consulta")
