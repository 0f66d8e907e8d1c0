"""Birth-level classifiers: weight, maternal age, region, risk, term and score.

Each takes Columns and returns a Column; the first matching rule wins and a
NULL input falls to the last label, as in a SQL searched CASE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# States of each region.
REGIONS = {
    "Norte": ("AC", "AP", "AM", "PA", "RO", "RR", "TO"),
    "Nordeste": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Centro-Oeste": ("GO", "MT", "MS", "DF"),
    "Sudeste": ("ES", "MG", "RJ", "SP"),
    "Sul": ("PR", "RS", "SC"),
}


def weight_category(peso: Column, low: str = "Baixo Peso", normal: str = "Peso Normal",
                    high: str = "Peso Elevado", missing: str = "Não Informado") -> Column:
    """<2500 g low, 2500-4000 g normal, >4000 g high, else ``missing``."""
    return (F.when(peso < 2500, low)
            .when(peso.between(2500, 4000), normal)
            .when(peso > 4000, high)
            .otherwise(missing))


def maternal_age_band(idade: Column, teen: str = "Adolescente", young: str = "Jovem Adulta",
                      adult: str = "Adulta", late: str = "Adulta Tardia",
                      missing: str = "Não Informado") -> Column:
    """<18, 18-25, 26-35, >35 years, else ``missing``."""
    return (F.when(idade < 18, teen)
            .when(idade.between(18, 25), young)
            .when(idade.between(26, 35), adult)
            .when(idade > 35, late)
            .otherwise(missing))


def region_of_state(uf: Column, default: str = "Não Identificado") -> Column:
    """Macro-region of a two-letter state; any other value gets ``default``."""
    expr = None
    for region, states in REGIONS.items():
        cond = uf.isin(*states)
        expr = F.when(cond, region) if expr is None else expr.when(cond, region)
    return expr.otherwise(default)


def risk_indicator(peso: Column, idade: Column) -> Column:
    """Alto / Médio / Baixo Risco from weight and mother's age (NULL tests are false)."""
    return (F.when((peso < 2500) | (idade < 18) | (idade > 40), "Alto Risco")
            .when(peso.between(2500, 3000) | idade.between(35, 40), "Médio Risco")
            .otherwise("Baixo Risco"))


def who_weight_class(peso: Column) -> Column:
    """WHO-style weight class; NULL weight counts as normal."""
    return (F.when(peso < 1500, "Extremo Baixo Peso")
            .when(peso < 2500, "Baixo Peso")
            .when(peso > 4000, "Macrossomia")
            .otherwise("Peso Normal"))


def term_class(semanas: Column) -> Column:
    """Term class from gestation weeks; NULL weeks counts as term."""
    return (F.when(semanas < 32, "Muito Prematuro")
            .when(semanas < 37, "Prematuro")
            .when(semanas > 42, "Pós-termo")
            .otherwise("A termo"))


def maternal_risk(idade: Column) -> Column:
    """Age-based maternal risk."""
    return (F.when(idade < 18, "Alto Risco - Adolescente")
            .when(idade > 35, "Alto Risco - Idade Avançada")
            .otherwise("Baixo Risco"))


def flag(cond: Column) -> Column:
    """1 where ``cond`` holds, else 0 (NULL gives 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def birth_flags(peso: Column, semanas: Column, consultas: Column) -> dict[str, Column]:
    """Low weight, preterm and inadequate-prenatal 0/1 flags."""
    return {
        "flag_baixo_peso": flag(peso < 2500),
        "flag_prematuro": flag(semanas < 37),
        "flag_prenatal_inadequado": flag(consultas < 7),
    }


def risk_score(peso: Column, semanas: Column, idade: Column, consultas: Column,
               tipo_parto: Column) -> Column:
    """0-10 additive risk score."""
    return (F.when(peso < 2500, 3).otherwise(0)
            + F.when(semanas < 37, 2).otherwise(0)
            + F.when((idade < 18) | (idade > 35), 2).otherwise(0)
            + F.when(consultas < 4, 2).otherwise(0)
            + F.when(tipo_parto == "Cesáreo", 1).otherwise(0))


def apgar_quality(apgar5: Column) -> Column:
    """Five-minute Apgar quality: >=8, 4-7, <4, else not informed."""
    return (F.when(apgar5 >= 8, "Adequado")
            .when(apgar5.between(4, 7), "Moderado")
            .when(apgar5 < 4, "Baixo")
            .otherwise("Não informado"))
