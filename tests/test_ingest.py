"""Delivered-file ingestion against a plain Python parser of the same lines."""

import os
import tempfile

import pandas as pd
from helpers import rows, spark_rows

from natalis.plans import jobs
from natalis.schema import RAW_FIELDS
from natalis.sources import registry_files as RF
from natalis.sources.tables import read_registry_lines


def brute_force(lines: pd.DataFrame) -> tuple[pd.DataFrame, dict]:
    out, counts = [], {}
    headers = {}
    for r in lines.itertuples():
        if r.line_no == 1:
            text = r.line[:-1] if r.line.endswith("\r") else r.line
            headers[r.file_name] = [h.strip().lower() for h in text.split(";")]
    for r in lines.sort_values(["file_name", "line_no"]).itertuples():
        if r.line_no == 1:
            continue
        c = counts.setdefault(r.file_name, [0, 0, 0, 0])
        c[0] += 1
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        header = headers.get(r.file_name)
        if text == "":
            c[3] += 1
            continue
        fields = text.split(";")
        if header is None or len(fields) != len(header):
            c[2] += 1
            continue
        c[1] += 1
        record = {f: None for f in RAW_FIELDS}
        for name, value in zip(header, fields):
            if name in record:
                record[name] = value if value != "" else None
        record.update(source_file=r.file_name, line_no=r.line_no)
        out.append(record)
    return pd.DataFrame(out, columns=[*RAW_FIELDS, "source_file", "line_no"]), counts


def test_ingest_matches_plain_parser(spark, odd_dir):
    lines = read_registry_lines(spark, odd_dir)
    want, counts = brute_force(lines.toPandas())
    got = RF.registry_csv_ingest(lines)
    assert spark_rows(got, list(want.columns))[1] == rows(want, list(want.columns))
    recon = {r["file_name"]: [r["linhas_dados"], r["linhas_aceitas"], r["linhas_rejeitadas"],
                              r["linhas_vazias"]]
             for r in RF.ingest_reconciliation(RF.classify_lines(lines)).collect()}
    assert recon == counts


def test_field_order_does_not_matter(spark):
    # Made-up delivered files: the same two records under two header orders.
    header = ";".join(f.upper() for f in RAW_FIELDS)
    values = [str(i) for i in range(len(RAW_FIELDS))]
    rev_header = ";".join(reversed(RAW_FIELDS))
    data = [("A.csv", 1, header), ("A.csv", 2, ";".join(values)), ("A.csv", 3, ""),
            ("A.csv", 4, "1;2;3"),
            ("B.csv", 1, rev_header + "\r"), ("B.csv", 2, ";".join(reversed(values)) + "\r")]
    lines = spark.createDataFrame(data, "file_name string, line_no long, line string")
    got = RF.registry_csv_ingest(lines).drop("source_file", "line_no").collect()
    assert len(got) == 2 and got[0] == got[1]


def test_files_on_disk_ingest_like_lines(spark, tmp_path):
    # Made-up delivered files, one with carriage returns, one with a reordered header.
    header = ";".join(f.upper() for f in RAW_FIELDS)
    values = [str(i) for i in range(len(RAW_FIELDS))]
    files = {
        "DNSP202301.csv": [header, ";".join(values), "", "1;2", ";".join(values)],
        "DNRJ202301.csv": [";".join(reversed(RAW_FIELDS)) + "\r",
                           ";".join(reversed(values)) + "\r"],
    }
    rows = []
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
        rows += [(name, i + 1, line) for i, line in enumerate(lines)]
    from_lines = RF.registry_csv_ingest(
        spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    from_files = RF.csv_ingest(spark, str(tmp_path))
    cols = [*RAW_FIELDS, "source_file", "line_no"]
    assert spark_rows(from_files, cols)[1] == spark_rows(from_lines, cols)[1]
    assert from_files.count() == 3


def test_header_only_file_is_reconciled(spark):
    # Made-up delivery: one file with only its header line.
    header = ";".join(RAW_FIELDS)
    lines = spark.createDataFrame([("EMPTY.csv", 1, header)], "file_name string, line_no long, line string")
    got = RF.ingest_reconciliation(RF.classify_lines(lines)).collect()
    assert [tuple(r) for r in got] == [("EMPTY.csv", 0, 0, 0, 0)]
    assert RF.registry_csv_ingest(lines).count() == 0
    assert RF.rejected_lines(RF.classify_lines(lines)).count() == 0


def test_files_become_a_fact_and_later_files_add_their_births(spark, tmp_path):
    def deliver(name, births):  # Made-up births of one delivered file.
        rows = [";".join({"contador": i, "peso": peso, "idademae": "30", "codmunnasc": "355030"}.get(f, "") for f in RAW_FIELDS)
                for i, peso in births]
        (tmp_path / name).write_text("\n".join([";".join(RAW_FIELDS), *rows]) + "\n")

    deliver("DNSP202301.csv", [("1", "3000"), ("2", "2000")])
    first = jobs.fact_from_files(spark, str(tmp_path))
    assert {(r.id_nascimento, r.peso) for r in first.collect()} == {(1, 3000), (2, 2000)}
    deliver("DNSP202212.csv", [("2", "2400"), ("3", "3500")])
    second = jobs.fact_from_files(spark, str(tmp_path))
    # The later delivery of birth 2 wins, whatever its file is called.
    assert {(r.id_nascimento, r.peso) for r in second.collect()} == {(1, 3000), (2, 2400), (3, 3500)}
