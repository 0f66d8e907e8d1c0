"""Ingestion of delivered ``;``-delimited registry files.

Files arrive as numbered text lines (line 1 is each file's header). Fields are
matched by header name, not position, because senders order and case their
headers differently. Each file's header is reduced to one small row of field
positions; data lines are joined to it by file name and split, so the work is
spread over the lines themselves and a large file is split like any other
partition. Malformed lines are set aside with a reason instead of failing the
load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.schema import RAW_FIELDS

ACCEPTED, EMPTY, WRONG_FIELDS, NO_HEADER = "aceita", "vazia", "campos", "sem_cabecalho"
HEADER = "cabecalho"
REJECTED = (EMPTY, WRONG_FIELDS, NO_HEADER)


def _strip_cr(line):
    return F.regexp_replace(line, r"\r\z", "")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its file's field positions and a status (headers included,
    so that a file with no data lines still has a row).

    Output: ``file_name``, ``line_no``, ``fields`` (array), ``status`` and one
    ``_pos_<field>`` column per raw field (0 when the header lacks it).
    """
    text = lines.select("file_name", "line_no", _strip_cr(F.col("line")).alias("text"))
    header_names = F.transform(F.split(F.col("text"), ";", -1), lambda x: F.lower(F.trim(x)))
    headers = (text.where(F.col("line_no") == 1)
               .select("file_name", F.size(header_names).alias("n_header"),
                       *[F.array_position(header_names, f).cast("int").alias(f"_pos_{f}")
                         for f in RAW_FIELDS]))
    joined = text.join(headers, on="file_name", how="left")
    fields = F.split(F.col("text"), ";", -1)
    status = (F.when(F.col("line_no") == 1, HEADER)
              .when(F.col("text") == "", EMPTY)
              .when(F.col("n_header").isNull(), NO_HEADER)
              .when(F.size(fields) != F.col("n_header"), WRONG_FIELDS)
              .otherwise(ACCEPTED))
    return joined.select("file_name", "line_no", fields.alias("fields"), "text",
                         status.alias("status"), *[f"_pos_{f}" for f in RAW_FIELDS])


def accepted_records(classified: DataFrame) -> DataFrame:
    """Accepted lines as raw records: the 34 fields as delivered (empty is NULL)."""
    ok = classified.where(F.col("status") == ACCEPTED)

    def field(name: str):
        pos = F.col(f"_pos_{name}")
        value = F.when(pos > 0, F.try_element_at(F.col("fields"), pos))
        return F.when(value != "", value).alias(name)

    return ok.select(*[field(f) for f in RAW_FIELDS],
                     F.col("file_name").alias("source_file"), "line_no")


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Quarantined lines: file, line number, reason and the text as delivered."""
    reasons = {EMPTY: "linha vazia", WRONG_FIELDS: "número de campos difere do cabeçalho",
               NO_HEADER: "arquivo sem cabeçalho"}
    reason = None
    for k, v in reasons.items():
        reason = F.when(F.col("status") == k, v) if reason is None else reason.when(F.col("status") == k, v)
    return (classified.where(F.col("status").isin(*REJECTED))
            .select("file_name", "line_no", reason.alias("motivo"), F.col("text").alias("linha")))


def ingest_reconciliation(classified: DataFrame) -> DataFrame:
    """Per delivered file: data lines, accepted, rejected and empty lines."""
    st = F.col("status")
    return classified.groupBy("file_name").agg(
        F.count(F.when(st != HEADER, 1)).alias("linhas_dados"),
        F.count(F.when(st == ACCEPTED, 1)).alias("linhas_aceitas"),
        F.count(F.when(st.isin(WRONG_FIELDS, NO_HEADER), 1)).alias("linhas_rejeitadas"),
        F.count(F.when(st == EMPTY, 1)).alias("linhas_vazias"))


def registry_csv_ingest(lines: DataFrame) -> DataFrame:
    """Raw records from delivered lines, fields matched by header name."""
    return accepted_records(classify_lines(lines))


def read_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered text files into the numbered-lines shape.

    A file's lines are numbered from its byte order, so this reader keeps each
    file whole (``wholetext``): it suits files of registry size (one state and
    month). Lines are then exploded and numbered from 1.
    """
    files = (spark.read.text(path, wholetext=True)
             .select(F.col("_metadata.file_name").alias("file_name"), "value"))
    exploded = files.select("file_name", "value", F.posexplode(F.split("value", "\n", -1)).alias("pos", "line"))
    # A trailing newline leaves one empty element after the last line.
    last = F.size(F.split("value", "\n", -1)) - 1
    return (exploded.where(~((F.col("pos") == last) & (F.col("line") == "")))
            .select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line"))


def csv_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Raw records from delivered ``;``-delimited files under ``path``, fields
    matched by each file's own header."""
    return registry_csv_ingest(read_delivered_files(spark, path))


# Reference SQL (DuckDB) over ``registry_lines``.

INGEST_RECONCILIATION_SQL = r"""
WITH t AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM registry_lines),
h AS (SELECT file_name, len(string_split(text, ';')) AS nh FROM t WHERE line_no = 1),
d AS (SELECT t.file_name, t.line_no, t.text, h.nh FROM t LEFT JOIN h USING (file_name))
SELECT file_name, count(*) FILTER (WHERE line_no <> 1) AS linhas_dados,
  count(*) FILTER (WHERE line_no <> 1 AND text <> '' AND nh IS NOT NULL
                   AND len(string_split(text, ';')) = nh) AS linhas_aceitas,
  count(*) FILTER (WHERE line_no <> 1 AND text <> ''
                   AND (nh IS NULL OR len(string_split(text, ';')) <> nh)) AS linhas_rejeitadas,
  count(*) FILTER (WHERE line_no <> 1 AND text = '') AS linhas_vazias
FROM d GROUP BY file_name
"""
