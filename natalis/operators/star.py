"""The star of labelled births that every mart reads.

Each dimension attribute is a function of columns the fact already carries, so
the wide star is the fact plus those functions: no join, no shuffle, and the
same values the dimension tables hold (``attach_dimension_keys`` and
``star_join`` build the keyed star explicitly for stored warehouses).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalis.functions.calendar import season
from natalis.functions.clinical import clinical_label_stages
from natalis.functions.geography import is_capital, state_profile
from natalis.functions.mother import MOTHER_HELPERS, mother_label_stages

# Fact columns carried into the star.
STAR_FACT_COLUMNS = (
    "id_nascimento", "data_nascimento", "uf", "codmunres", "munres", "peso", "idade_mae",
    "apgar5", "semanas_gestacao", "consultas_prenatal", "parto", "tprobson",
)


def with_stages(df: DataFrame, stages: list[dict[str, Column]],
                drop: tuple[str, ...] = ()) -> DataFrame:
    """Apply label projections in order, then drop helper columns."""
    for stage in stages:
        df = df.withColumns(stage)
    return df.drop(*drop)


def with_birth_labels(df: DataFrame) -> DataFrame:
    """Add every geography, mother and clinical label of a birth.

    Where two sources name a column alike, the dimension's meaning is used:
    ``categoria_peso`` is the five-band clinical weight and ``regiao`` falls
    back to ``Não Classificado``.
    """
    geo = dict(state_profile(F.col("uf")))
    geo["eh_capital"] = is_capital(F.col("uf"), F.col("munres"))
    stages = [geo, *mother_label_stages(), *clinical_label_stages()]
    return with_stages(df, stages, MOTHER_HELPERS)


LABEL_COLUMNS = (
    "regiao", "nivel_desenvolvimento", "porte_populacional", "estado_litoraneo", "eh_capital",
    "faixa_etaria_detalhada", "risco_obstetrico_idade", "nivel_escolaridade", "situacao_civil",
    "raca_cor", "vulnerabilidade_social", "segmento_demografico_completo", "adequacao_prenatal",
    "experiencia_reprodutiva_total", "classificacao_gestacional", "perfil_parto_historico",
    "perfil_cuidado_materno", "gestacao_alto_risco", "prenatal_adequado", "escolaridade_alta",
    "situacao_estavel", "categoria_idade_gestacional", "categoria_peso", "categoria_apgar1",
    "categoria_apgar5", "nivel_risco_neonatal", "modalidade_parto", "modalidade_gravidez",
    "modalidade_inicio_parto", "presenca_anomalia", "qualidade_assistencial",
    "adequacao_consultas", "descricao_robson", "categoria_risco_robson", "eh_cesareo",
    "eh_prematuro", "eh_baixo_peso", "apgar5_normal", "tem_anomalia", "gestacao_multipla",
    "complexidade_parto", "perfil_gestacao_completo",
)


def star_births(fact: DataFrame) -> DataFrame:
    """Fact births with a residence code, with every dimension label attached."""
    d = F.col("data_nascimento")
    base = (fact.where(F.col("codmunres").isNotNull())
            .select(*STAR_FACT_COLUMNS, "escmae", "estcivmae", "racacormae", "qtdgestant",
                    "qtdpartnor", "qtdpartces", "gravidez", "sttrabpart", "idanomal", "apgar1",
                    F.year(d).alias("ano"), F.month(d).alias("mes"),
                    F.quarter(d).alias("trimestre"), season(d).alias("estacao")))
    labelled = with_birth_labels(base.drop("regiao", "categoria_peso"))
    return labelled.select(*STAR_FACT_COLUMNS, "ano", "mes", "trimestre", "estacao",
                           *LABEL_COLUMNS)


def attach_dimension_keys(fact: DataFrame, geography: DataFrame, mother: DataFrame,
                          clinical: DataFrame, time: DataFrame | None = None) -> DataFrame:
    """Look up each dimension's surrogate key by its full natural key.

    Natural keys are matched NULL-safely after the same defaults the
    dimensions apply, so incomplete births keep their keys; a birth without a
    residence code gets a NULL geography key. Each dimension holds one row per
    natural key, so no join adds rows.
    """
    f = fact.withColumns({
        "_consultas": F.coalesce(F.col("consultas_prenatal"), F.lit(0)),
        "_anomalia": F.coalesce(F.col("idanomal"), F.lit("9")),
    })
    geo_keys = {"codmunres": "codmunres", "munres": "munres", "uf": "uf"}
    mother_keys = {"idade_mae": "idade_mae", "escmae": "escmae", "estcivmae": "estcivmae",
                   "racacormae": "racacormae", "qtdgestant": "qtdgestant",
                   "qtdpartnor": "qtdpartnor", "qtdpartces": "qtdpartces",
                   "_consultas": "num_consultas_prenatal"}
    clinical_keys = {"tprobson": "grupo_robson", "parto": "tipo_parto",
                     "consultas_prenatal": "consultas",
                     "semanas_gestacao": "semanas_gestacao", "gravidez": "tipo_gravidez",
                     "cod_gestacao": "classificacao_gestacional",
                     "tpapresent": "tipo_apresentacao", "sttrabpart": "inicio_trabalho_parto",
                     "stcesparto": "cesarea_antes_trabalho", "apgar1": "apgar1",
                     "apgar5": "apgar5", "peso": "peso_nascimento",
                     "_anomalia": "anomalia_congenita"}
    out = f
    for dim, keys, sk in ((geography, geo_keys, "sk_geografia"),
                          (mother, mother_keys, "sk_demografia"),
                          (clinical, clinical_keys, "sk_medico")):
        lookup = dim.select(*[F.col(d).alias(f"_k_{i}") for i, d in enumerate(keys.values())],
                            F.col(sk))
        cond = [out[fc].eqNullSafe(lookup[f"_k_{i}"]) for i, fc in enumerate(keys)]
        out = out.join(lookup, on=cond, how="left").drop(
            *[f"_k_{i}" for i in range(len(keys))])
    if time is not None:
        out = out.join(time.select("data_nascimento", "sk_tempo"), on="data_nascimento",
                       how="left")
    geo_null = F.col("codmunres").isNull()
    return (out.withColumn("sk_geografia", F.when(~geo_null, F.col("sk_geografia")))
            .drop("_consultas", "_anomalia"))


def star_join(keyed_fact: DataFrame, geography: DataFrame, mother: DataFrame,
              clinical: DataFrame, time: DataFrame | None = None) -> DataFrame:
    """Inner-join the keyed fact to its dimensions on surrogate keys.

    Births without a geography key leave the star; with ``time`` given, births
    without a date leave it as well.
    """
    out = keyed_fact
    dims = [(geography, "sk_geografia"), (mother, "sk_demografia"), (clinical, "sk_medico")]
    if time is not None:
        dims.append((time, "sk_tempo"))
    for dim, key in dims:
        # The dimension's meaning of a shared column name wins.
        clash = [c for c in dim.columns if c in out.columns and c != key]
        out = out.drop(*clash).join(dim, on=key, how="inner")
    return out


# Reference SQL (DuckDB) of the label queries over ``latest_record_per_id``.

MATERNAL_AGE_DETAIL_SQL = """
SELECT id_nascimento,
  CASE WHEN idade_mae < 15 THEN 'Muito Jovem (<15)' WHEN idade_mae <= 19 THEN 'Adolescente (15-19)'
       WHEN idade_mae <= 24 THEN 'Jovem Adulta (20-24)' WHEN idade_mae <= 29 THEN 'Adulta Jovem (25-29)'
       WHEN idade_mae <= 34 THEN 'Adulta (30-34)' WHEN idade_mae <= 39 THEN 'Adulta Madura (35-39)'
       WHEN idade_mae <= 44 THEN 'Madura (40-44)' WHEN idade_mae >= 45 THEN 'Idade Avançada (45+)'
       ELSE 'Não Classificado' END AS faixa_etaria_detalhada,
  CASE WHEN idade_mae < 18 OR idade_mae > 35 THEN 'Alto Risco'
       WHEN idade_mae BETWEEN 18 AND 35 THEN 'Baixo Risco' ELSE 'Indefinido' END
    AS risco_obstetrico_idade
FROM latest_record_per_id
"""

CLINICAL_FLAGS_SQL = """
SELECT id_nascimento,
  coalesce(parto = '2', false) AS eh_cesareo,
  coalesce(semanas_gestacao BETWEEN 22 AND 36, false) AS eh_prematuro,
  coalesce(peso < 2500, false) AS eh_baixo_peso,
  coalesce(apgar5 BETWEEN 7 AND 10, false) AS apgar5_normal,
  coalesce(consultas_prenatal >= 7, false) AS prenatal_adequado,
  coalesce(idanomal = '1', false) AS tem_anomalia,
  coalesce(gravidez <> '1', true) AS gestacao_multipla
FROM latest_record_per_id
"""

_APGAR_BAND_SQL = """CASE WHEN {c} BETWEEN 0 AND 3 THEN 'Grave (0-3)'
       WHEN {c} BETWEEN 4 AND 6 THEN 'Moderado (4-6)' WHEN {c} BETWEEN 7 AND 10 THEN 'Normal (7-10)'
       ELSE 'Não Avaliado' END"""

NEONATAL_RISK_SQL = f"""
SELECT id_nascimento,
  CASE WHEN semanas_gestacao < 22 THEN 'Aborto (<22 sem)'
       WHEN semanas_gestacao <= 27 THEN 'Extremo Prematuro (22-27)'
       WHEN semanas_gestacao <= 31 THEN 'Muito Prematuro (28-31)'
       WHEN semanas_gestacao <= 36 THEN 'Prematuro Moderado (32-36)'
       WHEN semanas_gestacao <= 41 THEN 'A Termo (37-41)'
       WHEN semanas_gestacao >= 42 THEN 'Pós-termo (42+)' ELSE 'Não Informado' END
    AS categoria_idade_gestacional,
  CASE WHEN peso < 1000 THEN 'Extremo Baixo Peso (<1000g)'
       WHEN peso <= 1499 THEN 'Muito Baixo Peso (1000-1499g)'
       WHEN peso <= 2499 THEN 'Baixo Peso (1500-2499g)'
       WHEN peso <= 3999 THEN 'Peso Normal (2500-3999g)'
       WHEN peso >= 4000 THEN 'Macrossomia (4000g+)' ELSE 'Não Informado' END AS categoria_peso,
  {_APGAR_BAND_SQL.format(c='apgar1')} AS categoria_apgar1,
  {_APGAR_BAND_SQL.format(c='apgar5')} AS categoria_apgar5,
  CASE WHEN peso < 1500 OR semanas_gestacao BETWEEN 22 AND 31 OR apgar5 BETWEEN 0 AND 3
         THEN 'Alto Risco'
       WHEN peso BETWEEN 1500 AND 2499 OR semanas_gestacao BETWEEN 32 AND 36 OR apgar5 BETWEEN 4 AND 6
         THEN 'Médio Risco'
       WHEN peso BETWEEN 2500 AND 3999 AND semanas_gestacao BETWEEN 37 AND 41 AND apgar5 BETWEEN 7 AND 10
         THEN 'Baixo Risco'
       ELSE 'Risco Indeterminado' END AS nivel_risco_neonatal
FROM latest_record_per_id
"""

ROBSON_RISK_SQL = """
SELECT tprobson, count(*) AS nascimentos, count(*) FILTER (WHERE parto = '2') AS cesareas,
  CASE WHEN tprobson IN ('1', '3') THEN 'Baixo Risco' WHEN tprobson IN ('5', '6', '7') THEN 'Alto Risco'
       WHEN tprobson IN ('8', '10') THEN 'Muito Alto Risco'
       WHEN tprobson IN ('2', '4', '9') THEN 'Risco Intermediário' ELSE 'Não Classificado' END
    AS categoria_risco_robson
FROM latest_record_per_id GROUP BY tprobson
"""
