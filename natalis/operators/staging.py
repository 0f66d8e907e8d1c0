"""Staging: typing raw text, keeping the latest delivery of each birth, and the
documented labelled variant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalis.functions import parsing as P
from natalis.functions.calendar import date_parts
from natalis.schema import LATEST_COLUMNS, RECORD_COLUMNS, STAGED_COLUMNS

# Raw integer fields and the staged name each becomes.
_INT_FIELDS = {
    "idademae": "idade_mae", "peso": "peso", "qtdgestant": "qtdgestant",
    "qtdpartnor": "qtdpartnor", "qtdpartces": "qtdpartces",
    "consprenat": "consultas_prenatal", "semagestac": "semanas_gestacao",
    "apgar1": "apgar1", "apgar5": "apgar5",
}
# Raw category-code fields and the staged name each becomes.
_CODE_FIELDS = {
    "parto": "parto", "escmae": "escmae", "estcivmae": "estcivmae",
    "racacormae": "racacormae", "gestacao": "cod_gestacao", "gravidez": "gravidez",
    "tprobson": "tprobson", "tpapresent": "tpapresent", "sttrabpart": "sttrabpart",
    "stcesparto": "stcesparto", "idanomal": "idanomal",
}
# Raw free-text fields and the staged name each becomes.
_TEXT_FIELDS = {
    "codmunres": "codmunres", "munres": "munres", "codmunnasc": "cod_municipio_nasc",
    "munnasc": "municipio_nasc", "codestab": "codigo_estabelecimento",
}


def staged_columns(raw: DataFrame, run_ts: Column | None = None) -> dict[str, Column]:
    """Typed staged columns of raw registry rows, keyed by staged name."""
    cols: dict[str, Column] = {
        "id_nascimento": P.digits_int(F.col("contador"), "long"),
        "data_nascimento": P.ddmmyyyy_date(F.col("dtnasc")),
        "sexo": P.sex_label(F.col("sexo")),
        "uf": P.state_code(F.col("uf")),
    }
    cols.update({new: P.digits_int(F.col(old)) for old, new in _INT_FIELDS.items()})
    cols.update({new: P.code(F.col(old)) for old, new in _CODE_FIELDS.items()})
    cols.update({new: P.clean_text(F.col(old)) for old, new in _TEXT_FIELDS.items()})
    cols["tipo_parto"] = P.delivery_label(P.code(F.col("parto")))
    cols["dw_criado_em"] = run_ts if run_ts is not None else F.current_timestamp()
    return cols


def stage_births(raw: DataFrame, run_ts: Column | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Type and decode raw registry rows into the canonical staged schema.

    Rows whose record id is not a run of digits are dropped; repeated ids stay.
    Integers must be plain digits after trimming (``'3200.0'`` is NULL), codes
    lose leading zeros, dates must be eight digits forming a valid
    ``ddMMyyyy`` date, and out-of-range values are kept for the checks to see.
    ``keep`` names raw columns (such as ``loaded_at``) to carry alongside.
    """
    cols = staged_columns(raw, run_ts)
    out = raw.select(*[cols[c].alias(c) for c in STAGED_COLUMNS], *keep)
    return out.where(F.col("id_nascimento").isNotNull())


def latest_record_per_id(raw: DataFrame) -> DataFrame:
    """One staged row per birth id, from raw rows (see ``latest_of_staged``)."""
    return latest_of_staged(stage_births(raw, keep=("loaded_at", "source_file")))


def _greatest_per_id(staged: DataFrame, *fields: str) -> DataFrame:
    """Per ``id_nascimento`` the greatest row of ``fields``, as struct ``_best``.

    Whole records are compared, which takes a sort. Rows are therefore dealt by id
    first: a task then sorts one shuffle partition, instead of all rows of a file
    that compresses well.
    """
    return (staged.repartition("id_nascimento").groupBy("id_nascimento")
            .agg(F.max(F.struct(*fields)).alias("_best")))


def latest_of_staged(staged: DataFrame) -> DataFrame:
    """One staged row per birth id: the most recently loaded delivery.

    ``staged`` holds staged rows with their ``loaded_at`` and ``source_file``.

    The winner has the latest ``loaded_at``; ties go to the greatest
    ``source_file`` and then to the greatest staged row compared field by
    field (NULL smallest), so exact re-loads collapse and the result does not
    depend on input order.
    """
    ordered = ["loaded_at", "source_file"] + [c for c in RECORD_COLUMNS if c != "id_nascimento"]
    return _greatest_per_id(staged, *ordered).select(
        "id_nascimento", *[F.col(f"_best.{c}").alias(c) for c in LATEST_COLUMNS if c != "id_nascimento"])


def latest_with_raw(raw: DataFrame, field: Column) -> DataFrame:
    """``latest_record_per_id`` with a raw text field of the delivery that was kept.

    Between deliveries that are alike in everything staged, the greatest value wins.
    """
    staged = stage_births(raw.withColumn("_extra", field), keep=("loaded_at", "source_file", "_extra"))
    ordered = ["loaded_at", "source_file"] + [c for c in RECORD_COLUMNS if c != "id_nascimento"]
    best = _greatest_per_id(staged, *ordered, "_extra")
    name = raw.select(field).columns[0]
    return best.select("id_nascimento", *[F.col(f"_best.{c}").alias(c) for c in LATEST_COLUMNS if c != "id_nascimento"],
                       F.col("_best._extra").alias(name))


def null_out_of_range(df: DataFrame, age: tuple[int, int] = (10, 60),
                      weight: tuple[int, int] = (500, 6000)) -> DataFrame:
    """Set implausible mother's ages and birth weights to NULL; keep every row."""
    return df.withColumns({
        "idade_mae": F.when(F.col("idade_mae").between(*age), F.col("idade_mae")),
        "peso": F.when(F.col("peso").between(*weight), F.col("peso")),
    })


# Documented codebooks of the labelled staging variant.
MARITAL_DOC = {"1": "Solteira", "2": "Casada", "3": "Viúva",
               "4": "Separada judicialmente", "5": "União consensual"}
SCHOOLING_DOC = {"1": "Nenhuma", "2": "Fundamental I incompleto",
                 "3": "Fundamental I completo", "4": "Fundamental II incompleto",
                 "5": "Fundamental II completo", "6": "Ensino médio incompleto",
                 "7": "Ensino médio completo", "8": "Superior incompleto",
                 "9": "Superior completo"}
GESTATION_DOC = {"1": "Menos de 22 semanas", "2": "22 a 27 semanas",
                 "3": "28 a 31 semanas", "4": "32 a 36 semanas",
                 "5": "37 a 41 semanas", "6": "42 semanas e mais"}


def _decode(c: Column, mapping: dict[str, str], default: str = "Ignorado") -> Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == k, v) if expr is None else expr.when(c == k, v)
    return expr.otherwise(default)


def stage_labelled(staged: DataFrame) -> DataFrame:
    """Documented staging variant: range-nulled age and weight, date parts and
    the documented marital, schooling and gestation-band labels."""
    parts = date_parts(F.col("data_nascimento"))
    return null_out_of_range(staged).withColumns({
        "ano": parts["ano"], "mes": parts["mes"], "dia": parts["dia"],
        "estado_civil": _decode(F.col("estcivmae"), MARITAL_DOC),
        "escolaridade": _decode(F.col("escmae"), SCHOOLING_DOC),
        "duracao_gestacao": _decode(F.col("cod_gestacao"), GESTATION_DOC),
    })


def complete_cases(df: DataFrame, cols: tuple[str, ...] = ("peso", "idade_mae")) -> DataFrame:
    """Keep rows where every listed column is present."""
    return df.dropna(subset=list(cols))


def slice_births(fact: DataFrame, uf: str | None = None,
                 quarter: int | None = None) -> DataFrame:
    """Optional state equality and optional quarter (months 1-3, 4-6, 7-9, 10-12)."""
    out = fact
    if uf is not None:
        out = out.where(F.col("uf") == F.lit(uf))
    if quarter is not None:
        if quarter not in (1, 2, 3, 4):
            raise ValueError(f"quarter must be 1-4, got {quarter!r}")
        first = 3 * (quarter - 1) + 1
        out = out.where(F.col("mes").between(first, first + 2))
    return out


def audit_columns(df: DataFrame, run_ts: Column | None = None,
                  author: str | None = None) -> DataFrame:
    """Add a run timestamp and, optionally, a constant author."""
    cols = {"data_criacao": run_ts if run_ts is not None else F.current_timestamp()}
    if author is not None:
        cols["criado_por"] = F.lit(author)
    return df.withColumns(cols)


def extract_staging(extract: DataFrame) -> DataFrame:
    """Bring the typed extract into the staged names and types, values unchanged."""
    return extract.select(
        "data_nascimento", "codmunres", "munres", "uf", "idade_mae", "escmae", "peso",
        "apgar5", F.col("gestacao").alias("semanas_gestacao"), "parto",
        P.delivery_label(F.col("parto")).alias("tipo_parto"))


# Reference SQL (DuckDB) over the ``birth_records`` table.

def _digits(col: str) -> str:
    return f"regexp_full_match(trim({col}), '[0-9]+')"


def _int_sql(col: str, name: str) -> str:
    return f"CASE WHEN {_digits(col)} THEN TRY_CAST(trim({col}) AS INTEGER) END AS {name}"


def _code_sql(col: str, name: str) -> str:
    z = f"ltrim(trim({col}), '0')"
    return f"CASE WHEN {_digits(col)} THEN CASE WHEN {z} = '' THEN '0' ELSE {z} END END AS {name}"


def _text_sql(col: str, name: str) -> str:
    return f"CASE WHEN trim({col}) <> '' THEN trim({col}) END AS {name}"


STAGE_BIRTHS_SQL = f"""
SELECT
  TRY_CAST(trim(contador) AS BIGINT) AS id_nascimento,
  CASE WHEN regexp_full_match(trim(dtnasc), '[0-9]{{8}}')
       THEN CAST(try_strptime(trim(dtnasc), '%d%m%Y') AS DATE) END AS data_nascimento,
  {_int_sql('idademae', 'idade_mae')},
  CASE WHEN upper(trim(sexo)) IN ('1', 'M') THEN 'Masculino'
       WHEN upper(trim(sexo)) IN ('2', 'F') THEN 'Feminino' ELSE 'Ignorado' END AS sexo,
  {_int_sql('peso', 'peso')},
  {_code_sql('parto', 'parto')},
  CASE WHEN {_digits('parto')} AND ltrim(trim(parto), '0') = '1' THEN 'Vaginal'
       WHEN {_digits('parto')} AND ltrim(trim(parto), '0') = '2' THEN 'Cesáreo'
       ELSE 'Ignorado' END AS tipo_parto,
  {_text_sql('codmunres', 'codmunres')},
  {_text_sql('munres', 'munres')},
  CASE WHEN trim(uf) <> '' THEN upper(trim(uf)) END AS uf,
  {_text_sql('codmunnasc', 'cod_municipio_nasc')},
  {_text_sql('munnasc', 'municipio_nasc')},
  {_text_sql('codestab', 'codigo_estabelecimento')},
  {_code_sql('escmae', 'escmae')},
  {_code_sql('estcivmae', 'estcivmae')},
  {_code_sql('racacormae', 'racacormae')},
  {_int_sql('qtdgestant', 'qtdgestant')},
  {_int_sql('qtdpartnor', 'qtdpartnor')},
  {_int_sql('qtdpartces', 'qtdpartces')},
  {_int_sql('consprenat', 'consultas_prenatal')},
  {_int_sql('semagestac', 'semanas_gestacao')},
  {_code_sql('gestacao', 'cod_gestacao')},
  {_code_sql('gravidez', 'gravidez')},
  {_code_sql('tprobson', 'tprobson')},
  {_code_sql('tpapresent', 'tpapresent')},
  {_code_sql('sttrabpart', 'sttrabpart')},
  {_code_sql('stcesparto', 'stcesparto')},
  {_code_sql('idanomal', 'idanomal')},
  {_int_sql('apgar1', 'apgar1')},
  {_int_sql('apgar5', 'apgar5')},
  loaded_at, source_file
FROM birth_records
WHERE {_digits('contador')} AND TRY_CAST(trim(contador) AS BIGINT) IS NOT NULL
"""

# Record columns in staged order; the latest delivery wins, then the greatest file,
# then the greatest row field by field with NULL smallest.
_RECORD_SQL_COLUMNS = ", ".join(RECORD_COLUMNS)
_TIE_BREAK_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in RECORD_COLUMNS if c != "id_nascimento")

LATEST_RECORD_PER_ID_SQL = f"""
SELECT {_RECORD_SQL_COLUMNS}, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id_nascimento
      ORDER BY loaded_at DESC, source_file DESC, {_TIE_BREAK_SQL}) AS rn
  FROM stage_births) WHERE rn = 1
"""

NULL_OUT_OF_RANGE_SQL = """
SELECT id_nascimento,
  CASE WHEN idade_mae BETWEEN 10 AND 60 THEN idade_mae END AS idade_mae,
  CASE WHEN peso BETWEEN 500 AND 6000 THEN peso END AS peso
FROM stage_births
"""

EXTRACT_STAGING_SQL = """
SELECT data_nascimento, codmunres, munres, uf, idade_mae, escmae, peso, apgar5,
  gestacao AS semanas_gestacao, parto,
  CASE parto WHEN '1' THEN 'Vaginal' WHEN '2' THEN 'Cesáreo' ELSE 'Ignorado' END AS tipo_parto
FROM birth_extract
"""

STAGE_LABELLED_SQL = """
SELECT id_nascimento,
  CASE WHEN idade_mae BETWEEN 10 AND 60 THEN idade_mae END AS idade_mae,
  CASE WHEN peso BETWEEN 500 AND 6000 THEN peso END AS peso,
  CAST(year(data_nascimento) AS INTEGER) AS ano, CAST(month(data_nascimento) AS INTEGER) AS mes,
  CAST(day(data_nascimento) AS INTEGER) AS dia,
  CASE estcivmae WHEN '1' THEN 'Solteira' WHEN '2' THEN 'Casada' WHEN '3' THEN 'Viúva'
    WHEN '4' THEN 'Separada judicialmente' WHEN '5' THEN 'União consensual' ELSE 'Ignorado' END
    AS estado_civil,
  CASE escmae WHEN '1' THEN 'Nenhuma' WHEN '2' THEN 'Fundamental I incompleto'
    WHEN '3' THEN 'Fundamental I completo' WHEN '4' THEN 'Fundamental II incompleto'
    WHEN '5' THEN 'Fundamental II completo' WHEN '6' THEN 'Ensino médio incompleto'
    WHEN '7' THEN 'Ensino médio completo' WHEN '8' THEN 'Superior incompleto'
    WHEN '9' THEN 'Superior completo' ELSE 'Ignorado' END AS escolaridade,
  CASE cod_gestacao WHEN '1' THEN 'Menos de 22 semanas' WHEN '2' THEN '22 a 27 semanas'
    WHEN '3' THEN '28 a 31 semanas' WHEN '4' THEN '32 a 36 semanas' WHEN '5' THEN '37 a 41 semanas'
    WHEN '6' THEN '42 semanas e mais' ELSE 'Ignorado' END AS duracao_gestacao
FROM stage_births
"""
