"""Readers for the registry's stored tables.

Every reader takes the folder that holds the tables; nothing here assumes a
particular location. Columns are selected explicitly so scans read only what
the jobs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from natalis.schema import LOAD_FIELDS, RAW_FIELDS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_birth_records(spark: SparkSession, base: str) -> DataFrame:
    """Raw registry rows as loaded: 34 text fields plus source file and load time."""
    return spark.read.parquet(table_path(base, "birth_records")).select(*RAW_FIELDS, *LOAD_FIELDS)


def read_office_records(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows of births registered at registry offices, in the form of ``birth_records``."""
    return spark.read.parquet(table_path(base, "office_records")).select(*RAW_FIELDS, *LOAD_FIELDS)


def read_registry_lines(spark: SparkSession, base: str) -> DataFrame:
    """Delivered files as numbered text lines (line 1 is each file's header)."""
    return spark.read.parquet(table_path(base, "registry_lines")).select("file_name", "line_no", "line")


def read_birth_extract(spark: SparkSession, base: str) -> DataFrame:
    """Typed extract declared under the source schema."""
    return spark.read.parquet(table_path(base, "birth_extract"))
