"""Declared tests of table columns.

A test names a table, a column and what must hold there. All tests of a table but
those for uniqueness are counted in one scan of it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalis.schema import STATES

KINDS = ("not_null", "unique", "accepted_range", "accepted_values")


@dataclass(frozen=True)
class ColumnTest:
    """``arguments``: the lower and upper bound of ``accepted_range`` (both allowed), or all ``accepted_values``."""

    table: str
    column: str
    kind: str
    arguments: tuple = ()

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"{self.kind!r} is none of {', '.join(KINDS)}")
        if self.kind == "accepted_range" and len(self.arguments) != 2:
            raise ValueError("accepted_range takes a lower and an upper bound")

    def fails(self) -> Column:
        """Whether a row fails (never NULL); ``unique`` is not a matter of one row."""
        value = F.col(f"`{self.column}`")
        if self.kind == "not_null":
            return value.isNull()
        if self.kind == "accepted_range":
            return value.isNotNull() & ~value.between(*self.arguments)
        if not self.arguments:
            return value.isNotNull()
        return F.coalesce(~value.isin(*self.arguments), F.lit(False))


BIRTH_TESTS = (
    ColumnTest("birth_extract", "data_nascimento", "not_null"),
    ColumnTest("birth_extract", "peso", "not_null"),
    ColumnTest("birth_extract", "peso", "accepted_range", (500, 6000)),
    ColumnTest("birth_extract", "idade_mae", "not_null"),
    ColumnTest("birth_extract", "idade_mae", "accepted_range", (10, 60)),
    ColumnTest("birth_extract", "uf", "not_null"),
    ColumnTest("birth_extract", "uf", "accepted_values", STATES),
    ColumnTest("birth_extract", "parto", "accepted_values", ("1", "2")),
    ColumnTest("birth_records", "contador", "unique"),
    ColumnTest("birth_records", "contador", "not_null"),
)


def _repeated(table: DataFrame, test: ColumnTest) -> DataFrame:
    value = F.col(f"`{test.column}`")
    return table.where(value.isNotNull()).groupBy(value.alias("valor")).agg(F.count("*").alias("ocorrencias")).where("ocorrencias > 1")


def _labels(test: ColumnTest) -> list[Column]:
    return [F.lit(test.table).alias("tabela"), F.lit(test.column).alias("coluna"), F.lit(test.kind).alias("teste")]


def run_column_tests(tables: Mapping[str, DataFrame], tests: Sequence[ColumnTest] = BIRTH_TESTS) -> DataFrame:
    """One row per test: its failures (rows, or repeated values for ``unique``) and result."""
    if not tests:
        raise ValueError("there are no tests to run")
    results = []
    for name in dict.fromkeys(t.table for t in tests):
        own = [t for t in tests if t.table == name and t.kind != "unique"]
        if own:
            counted = tables[name].agg(*[F.count_if(t.fails()).alias(f"n{i}") for i, t in enumerate(own)])
            results.append(counted.select(F.inline(F.array(*[
                F.struct(*_labels(t), F.col(f"n{i}").alias("falhas")) for i, t in enumerate(own)]))))
    results += [_repeated(tables[t.table], t).agg(F.count("*").alias("falhas")).select(*_labels(t), "falhas") for t in tests if t.kind == "unique"]
    return reduce(DataFrame.unionByName, results).withColumn("resultado", F.when(F.col("falhas") == 0, "PASSOU").otherwise("FALHOU"))


def offending_values(tables: Mapping[str, DataFrame], tests: Sequence[ColumnTest] = BIRTH_TESTS) -> DataFrame:
    """The values, as text, that make each test fail, and the rows that hold them."""
    found = []
    for t in tests:
        rows = _repeated(tables[t.table], t) if t.kind == "unique" else tables[t.table].where(t.fails()).groupBy(
            F.col(f"`{t.column}`").alias("valor")).agg(F.count("*").alias("ocorrencias"))
        found.append(rows.select(*_labels(t), F.col("valor").cast("string").alias("valor"), "ocorrencias"))
    return reduce(DataFrame.unionByName, found)
