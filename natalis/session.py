"""Spark session settings suited to registry-sized batch work."""

from __future__ import annotations

import uuid
from functools import lru_cache

from pyspark.sql import SparkSession

# Settings that matter for the jobs in this package: adaptive execution
# re-plans joins and partition counts from runtime sizes, splits skewed join
# partitions (one municipality or facility can hold a large share of births),
# and turns a join into a broadcast only when the measured side is small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of coalesced and split (skewed) shuffle partitions.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "natalis", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shuffle_partitions_for(shuffled_bytes: int, target_bytes: int = 256 * 1024 * 1024,
                           minimum: int = 200) -> int:
    """Initial shuffle partition count for a job that shuffles ``shuffled_bytes``.

    Adaptive execution can merge small partitions but cannot split large ones
    (except skewed join partitions), so the initial count should be sized for
    the largest shuffle: about one partition per ``target_bytes``.
    """
    return max(minimum, -(-shuffled_bytes // target_bytes))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Reads ``spark.checkpoint.dir`` from the session (or the directory set on
    the SparkContext). Jobs that cut lineage or keep restart state need it;
    a cluster must point it at shared storage.
    """
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return spark.sparkContext.getCheckpointDir() or conf_dir
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at shared storage "
        "(for example an object-store or HDFS folder) before running this job")


@lru_cache(maxsize=8)
def _executors_share(spark: SparkSession, folder: str) -> bool:
    """Whether the files that every executor core writes to ``folder`` can be seen by all."""
    tasks = spark.sparkContext.defaultParallelism
    trial = f"{folder}/shared_folder_trial/{uuid.uuid4().hex}"
    spark.range(0, tasks, 1, tasks).write.parquet(trial)
    return len(spark.read.schema("id bigint").parquet(trial).inputFiles()) == tasks


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder where built tables are written (``spark.sql.warehouse.dir``).

    Unset, that is a folder on the machine that starts the session. All executors
    of a local session or local cluster have it; elsewhere a trial write tells.
    """
    folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if folder.startswith("file:") and folder.endswith("/spark-warehouse") and not (
            spark.sparkContext.master.startswith("local") or _executors_share(spark, folder)):
        raise RuntimeError("set spark.sql.warehouse.dir to a folder that all executors share")
    return folder
