"""Typing raw registry text and keeping the latest delivery per birth."""

import datetime as dt
import random

from helpers import spark_rows
from pyspark.sql import functions as F

from natalis.operators import staging as S
from natalis.schema import LOAD_FIELDS, RAW_FIELDS

RAW_SCHEMA = ", ".join([f"{f} string" for f in RAW_FIELDS] + ["source_file string",
                                                             "loaded_at timestamp"])
T0 = dt.datetime(2023, 2, 1, 2, 0)


def raw_row(**values):
    row = {f: None for f in RAW_FIELDS}
    row.update({"contador": "1", "dtnasc": "01012023", "peso": "3200", "idademae": "25",
                "source_file": "DNSP202301.csv", "loaded_at": T0})
    row.update(values)
    return tuple(row[f] for f in (*RAW_FIELDS, *LOAD_FIELDS))


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_odd_values_are_typed_as_documented(spark):
    # Made-up registry rows with the kinds of dirt delivered files carry.
    rows = [
        raw_row(contador=" 7 ", peso=" 3200", idademae="099", sexo="m", parto="02", uf=" sp",
                tprobson="01", escmae="00", codmunres=" 355030 ", munres="SAO PAULO "),
        raw_row(contador="8", peso="3200.0", idademae="", sexo="F", parto="9", uf="",
                dtnasc="31022023", tprobson="10"),
        raw_row(contador="9", peso="2,950", dtnasc="1012023", sexo="0", parto=None),
        raw_row(contador="10", dtnasc="2023-01-05", sexo="2", parto="1", semagestac="-1"),
        raw_row(contador=None),
        raw_row(contador="12a"),
    ]
    out = {r["id_nascimento"]: r for r in S.stage_births(raw_df(spark, rows)).collect()}
    assert sorted(out) == [7, 8, 9, 10]
    a, b, c, d = out[7], out[8], out[9], out[10]
    assert (a["peso"], a["idade_mae"], a["sexo"], a["parto"], a["tipo_parto"], a["uf"]) == (
        3200, 99, "Masculino", "2", "Cesáreo", "SP")
    assert (a["tprobson"], a["escmae"], a["codmunres"], a["munres"]) == ("1", "0", "355030", "SAO PAULO")
    assert a["data_nascimento"] == dt.date(2023, 1, 1)
    assert (b["peso"], b["idade_mae"], b["sexo"], b["tipo_parto"], b["uf"]) == (
        None, None, "Feminino", "Ignorado", None)
    assert b["data_nascimento"] is None and b["tprobson"] == "10"
    assert (c["peso"], c["data_nascimento"], c["sexo"], c["tipo_parto"]) == (
        None, None, "Ignorado", "Ignorado")
    assert d["data_nascimento"] is None and d["semanas_gestacao"] is None


def test_latest_delivery_wins_and_ties_break_on_fields(spark):
    later = T0 + dt.timedelta(days=40)
    rows = [
        raw_row(contador="1", peso="3000"),
        raw_row(contador="1", peso="3100", loaded_at=later),             # later load wins
        raw_row(contador="2", peso="3000", source_file="A.csv"),
        raw_row(contador="2", peso="2900", source_file="B.csv"),         # greater file wins
        raw_row(contador="3", peso="3000", idademae=None),
        raw_row(contador="3", peso="3000", idademae="20"),               # NULL is smallest
        raw_row(contador="4", peso="3000"), raw_row(contador="4", peso="3000"),  # exact repeat
    ]
    got = {r["id_nascimento"]: r for r in S.latest_record_per_id(raw_df(spark, rows)).collect()}
    assert got[1]["peso"] == 3100 and got[1]["loaded_at"] == later
    assert got[2]["peso"] == 2900
    assert got[3]["idade_mae"] == 20
    assert len(got) == 4


def test_latest_does_not_depend_on_row_order(spark, odd_dir):
    from natalis.sources.tables import read_birth_records
    raw = read_birth_records(spark, odd_dir)
    base = spark_rows(S.latest_record_per_id(raw))[1]
    shuffled = raw.withColumn("_r", F.rand(7)).repartition(5, "_r").sortWithinPartitions("_r").drop("_r")
    assert spark_rows(S.latest_record_per_id(shuffled))[1] == base


def test_null_out_of_range_keeps_rows(spark):
    df = spark.createDataFrame([(1, 9, 499), (2, 10, 500), (3, 60, 6000), (4, 61, 6001), (5, None, None)],
                               "id_nascimento long, idade_mae int, peso int")
    got = [tuple(r) for r in S.null_out_of_range(df).orderBy("id_nascimento").collect()]
    assert got == [(1, None, None), (2, 10, 500), (3, 60, 6000), (4, None, None), (5, None, None)]


def test_slice_births_quarters(spark):
    df = spark.createDataFrame([(m, "SP") for m in range(1, 13)] + [(None, "SP"), (5, "RJ")],
                               "mes int, uf string")
    assert S.slice_births(df, quarter=2).count() == 4
    assert S.slice_births(df, uf="SP", quarter=2).count() == 3
    assert S.slice_births(df).count() == 14


def test_random_raw_text_never_fails(spark):
    rng = random.Random(3)
    pieces = ["", " ", "0", "01", "9", "99", "abc", "3200.0", "-1", "31022023", "01012023", "M", None]
    rows = [raw_row(**{**{f: rng.choice(pieces) for f in RAW_FIELDS}, "contador": str(i)})
            for i in range(200)]
    staged = S.stage_births(raw_df(spark, rows))
    assert staged.count() == 200
    assert staged.where(F.col("sexo").isNull() | F.col("tipo_parto").isNull()).count() == 0


def test_records_are_dealt_by_id_before_they_are_sorted(spark):
    raw = spark.range(3).select(*[F.col("id").cast("string").alias(c) for c in RAW_FIELDS],
                                F.current_timestamp().alias("loaded_at"), F.lit("a.csv").alias("source_file"))
    for latest in (S.latest_record_per_id(raw), S.latest_with_raw(raw, F.col("codanomal"))):
        plan = latest._jdf.queryExecution().executedPlan().toString()  # the first step comes last
        assert plan.rindex("Sort [") < plan.index("Exchange")
