"""Column tests, anomaly clusters, caesarean review, double registrations and the risk model."""

import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from natalis.operators import surveillance
from natalis.operators.column_tests import ColumnTest, offending_values, run_column_tests
from natalis.operators.staging import latest_with_raw
from natalis.plans import jobs
from natalis.plans.layers import StoredLayers
from natalis.sources import tables
from natalis.sources.sinks import materialize_table


def test_column_tests_of_worked_rows(spark):
    people = spark.createDataFrame([(1, "a", 5), (1, "A", None), (None, "b", 11), (2, None, 0), (None, "a ", 10)], "id int, `a.name` string, n int")
    tests = [ColumnTest("t", "id", "unique"), ColumnTest("t", "id", "not_null"), ColumnTest("t", "a.name", "accepted_values", ("a", "b")),
             ColumnTest("t", "n", "accepted_range", (0, 10)), ColumnTest("u", "n", "not_null")]
    data = {"t": people, "u": people.where("n > 0")}
    got = {(r.tabela, r.coluna, r.teste): (r.falhas, r.resultado) for r in run_column_tests(data, tests).collect()}
    assert got == {("t", "id", "unique"): (1, "FALHOU"), ("t", "id", "not_null"): (2, "FALHOU"), ("t", "a.name", "accepted_values"): (2, "FALHOU"),
                   ("t", "n", "accepted_range"): (1, "FALHOU"), ("u", "n", "not_null"): (0, "PASSOU")}
    for test in tests:
        [alone] = run_column_tests(data, [test]).collect()
        assert (alone.falhas, alone.resultado) == got[test.table, test.column, test.kind]
    assert {(r.coluna, r.teste, r.valor, r.ocorrencias) for r in offending_values(data, tests).collect()} == {
        ("id", "unique", "1", 2), ("id", "not_null", None, 2), ("a.name", "accepted_values", "A", 1), ("a.name", "accepted_values", "a ", 1),
        ("n", "accepted_range", "11", 1)}
    with pytest.raises(ValueError):
        ColumnTest("t", "id", "positive")


def tail(k, mean):
    return math.fsum(math.exp(i * math.log(mean) - mean - math.lgamma(i + 1)) for i in range(k, k + 4000))


def test_poisson_tail(spark):
    cases = [(1, 0.001), (3, 0.2), (5, 5.0), (2, 9.5), (40, 12.0), (900, 1000.0), (1100, 1000.0), (1, 30.0)]
    rows = spark.createDataFrame(cases, "k bigint, m double").select("k", "m", surveillance.poisson_tail(F.col("k"), F.col("m")).alias("p")).collect()
    for r in rows:
        assert r.p == pytest.approx(tail(r.k, r.m), rel=1e-6)


def test_anomaly_clusters_equal_a_plain_count(spark, odd_dir):
    births, cases, national = Counter(), Counter(), Counter()
    for r in latest_with_raw(tables.read_birth_records(spark, odd_dir), F.col("codanomal")).collect():
        if r.uf and r.data_nascimento:
            place = r.uf, r.data_nascimento.replace(day=1)
            births[place] += 1
            text = (r.codanomal or "").strip(" ").upper()
            codes = [text[i:i + 4] for i in range(0, len(text) - 3, 4)]
            for group in {c[:3] for c in codes if "A" <= c[0] <= "Z" and all("0" <= x <= "9" for x in c[1:])}:
                cases[group, *place] += 1
                national[group] += 1
    got = {(r.grupo, r.uf, r.mes_nascimento): r for r in jobs.anomaly_clusters(spark, odd_dir).collect()}
    assert {k: r.casos for k, r in got.items()} == cases
    for (group, *place), r in got.items():
        expected = births[tuple(place)] * national[group] / births.total()
        assert (r.nascimentos, r.esperados) == (births[tuple(place)], pytest.approx(expected))
        assert r.probabilidade == pytest.approx(tail(r.casos, expected))
        assert r.alerta == (r.probabilidade < 0.001 and r.casos >= 3)


def test_caesarean_review_equals_a_plain_sum(spark, odd_dir):
    births = [r for r in StoredLayers(spark, odd_dir).fact.select("codigo_estabelecimento", "parto", "tprobson").collect()
              if r[0] and r.parto in ("1", "2") and r.tprobson in map(str, range(1, 11))]
    groups, places = defaultdict(list), defaultdict(list)
    for r in births:
        groups[r.tprobson].append(r.parto == "2")
    share = {g: sum(x) / len(x) for g, x in groups.items()}
    for r in births:
        places[r[0]].append((r.parto == "2", share[r.tprobson]))
    got = {r[0]: r for r in surveillance.facility_caesarean_review(StoredLayers(spark, odd_dir).fact, limit=1.0).collect()}
    assert got.keys() == places.keys()
    for place, own in places.items():
        done, expected, spread = sum(c for c, _ in own), sum(p for _, p in own), math.sqrt(sum(p * (1 - p) for _, p in own))
        d = (done - expected) / spread if spread else 0
        assert tuple(got[place])[1:4] == (len(own), done, pytest.approx(expected))
        if abs(abs(d) - 1) > 1e-9:
            assert got[place].avaliacao == ("Acima do esperado" if d > 1 else "Abaixo do esperado" if d < -1 else "Dentro do esperado")
