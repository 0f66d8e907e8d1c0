"""Where the text operations keep intermediate tables.

Intermediate results that several steps read are written once as Parquet, which
cuts their lineage: a lost executor costs a re-read, not a recomputation.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """A new, unused path inside the folder that all executors share.

    That folder is the session's ``spark.checkpoint.dir``. Where it is unset, a
    purely local session gets a temporary folder; a cluster must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="natalis-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/natalis-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new shared table and read it back."""
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def with_row_key(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` with a column that differs in every row, also where ids are repeated or null, and its name.

    The key comes from a row's place in its Parquet file, so it stays the same
    whenever the rows are read; two rows share one with a chance of about 2**-64.
    Rows that are not read straight from files are stored first.
    """
    key = unused_name(df, "row_key")
    try:
        place = df.metadataColumn("_metadata")
        return df.withColumn(key, F.xxhash64(place["file_path"], place["row_index"])), key
    except AnalysisException:
        return with_row_key(stored(df))
