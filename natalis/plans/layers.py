"""The layered warehouse read from one folder of registry tables.

``Layers`` builds each layer lazily from the one below: raw rows, staged rows,
the latest delivery per birth, the fact, and the star of labelled births.

``StoredLayers`` is what reports use: staging, the latest delivery per birth
and the fact are written once
per input (under the warehouse directory, keyed by a signature of the input
files) and every later job of the session reads the stored tables, as a
warehouse serves its marts from stored models rather than re-typing raw text
for each report. A new or changed input file gives a new signature and a
fresh build.
"""

from __future__ import annotations

import hashlib
import threading
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.operators import fact as fact_ops
from natalis.operators import dimensions, staging
from natalis.operators.star import star_births
from natalis.schema import STAGED_COLUMNS
from natalis.sources import sinks, tables

_BUILD_LOCK = threading.RLock()


class Layers:
    """Lazily built layers of the warehouse over the tables in ``base``."""

    def __init__(self, spark: SparkSession, base: str, run_ts: Column | None = None):
        self.spark = spark
        self.base = base
        self.run_ts = run_ts if run_ts is not None else F.current_timestamp()

    @cached_property
    def raw(self) -> DataFrame:
        return tables.read_birth_records(self.spark, self.base)

    @cached_property
    def staged_with_load(self) -> DataFrame:
        """Staged rows plus their ``loaded_at`` and ``source_file``."""
        return staging.stage_births(self.raw, self.run_ts, keep=("loaded_at", "source_file"))

    @cached_property
    def staged(self) -> DataFrame:
        return self.staged_with_load.select(*STAGED_COLUMNS)

    @cached_property
    def latest(self) -> DataFrame:
        return staging.latest_of_staged(self.staged_with_load)

    @cached_property
    def fact(self) -> DataFrame:
        return fact_ops.fact_births(self.latest, self.run_ts)

    @cached_property
    def star(self) -> DataFrame:
        return star_births(self.fact)

    @cached_property
    def dated_star(self) -> DataFrame:
        return self.star.where(F.col("data_nascimento").isNotNull())


def input_signature(spark: SparkSession, path: str) -> str:
    """Short digest of a table's files: their names, sizes and modification times.

    The files are listed as rows without being opened, and only their count and
    combined hash reach the driver.
    """
    files = spark.read.format("binaryFile").load(path).agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return hashlib.sha1(repr((path, *files)).encode()).hexdigest()[:12]


class StoredLayers(Layers):
    """Layers whose staging and fact are stored tables, built once per input."""

    @cached_property
    def signature(self) -> str:
        return input_signature(self.spark, tables.table_path(self.base, "birth_records"))

    def _stored(self, stem: str, build, refresh: bool = False, **layout) -> DataFrame:
        name = f"{stem}_{self.signature}"
        with _BUILD_LOCK:
            stored = None if refresh else sinks.published_table(self.spark, name)
            return sinks.materialize_table(build(), name, **layout) if stored is None else stored

    @cached_property
    def staged_with_load(self) -> DataFrame:
        return self._stored("stg_sinasc", lambda: Layers.staged_with_load.func(self))

    @cached_property
    def latest(self) -> DataFrame:
        # Stored because the fact reads it twice (births and their municipality
        # metrics): without it, both sides of that join would de-duplicate.
        return self._stored("stg_sinasc_ultimo", lambda: Layers.latest.func(self))

    def _build_fact(self) -> DataFrame:
        return fact_ops.fact_births(self.latest, self.run_ts, lambda baseline: sinks.materialize_table(
            baseline, f"municipio_metricas_{self.signature}"))

    @cached_property
    def counted_dimensions(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Geography, mother and clinical dimensions, stored once per input."""
        return (self._stored("dim_geografia", lambda: dimensions.dim_geography(self.staged)),
                self._stored("dim_demografia_mae", lambda: dimensions.dim_mother(self.staged)),
                self._stored("dim_medico", lambda: dimensions.dim_clinical(self.staged)))

    _FACT_LAYOUT = dict(partition_by=("ano", "mes"), sort_within=("uf",),
                        balance_key="id_nascimento")

    @cached_property
    def fact(self) -> DataFrame:
        return self._stored("fct_nascimentos", self._build_fact, **self._FACT_LAYOUT)

    def refresh_fact(self) -> DataFrame:
        """Rebuild the stored fact (a full refresh) and return it."""
        fact = self._stored("fct_nascimentos", self._build_fact, refresh=True, **self._FACT_LAYOUT)
        self.__dict__["fact"] = fact
        return fact
