"""Session construction and shared-storage helpers.

Intermediate tables, job ledgers and streaming checkpoints live under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``).  Only a
single-machine session without one gets a scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "letterlag",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins from runtime sizes, coalesces small
    shuffle partitions and splits skewed ones, which matters because a single
    patient, recipient or stay number can hold a large share of the rows.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.localShuffleReader.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Streaming state (one entry per gateway document) lives on disk.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    A single-machine session (``local`` master) without one gets a fresh
    scratch folder, set on the session so later jobs share it; on a cluster
    the setting is required, because a machine-local folder would not be
    visible to the other executors.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="letterlag-"))
    raise RuntimeError(
        f"{CHECKPOINT_CONF} is not set; configure a shared folder for "
        "intermediate tables and checkpoints")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured shared folder, or ``fallback`` when none is set."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        spark.conf.set(CHECKPOINT_CONF, fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        configured = fallback
    return configured.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh shared folder for tables that only the block reads; it is deleted at the block's end."""
    folder = run_folder(spark, name)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def read_if_present(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@contextmanager
def resumable_run(spark: SparkSession, name: str, *work: object) -> Iterator[str]:
    """The folder of a job run that a later call can take up again.

    ``work`` says what the run does: its sources and parameters.  If the last
    run of the same work was interrupted, the folder is that run's.  After a
    finished one it is new, so newer data is never skipped.  Two runs of the
    same work must not overlap.
    """
    key = hashlib.sha256(repr(work).encode()).hexdigest()[:32]
    folder = f"{shared_dir(spark)}/{name}/{key}"
    finished = read_if_present(spark, f"{folder}/finished", "run int")
    run = 0 if finished is None else finished.count()
    yield f"{folder}/run-{run}"
    spark.createDataFrame([(run,)], "run int").coalesce(1).write.mode("append").parquet(f"{folder}/finished")


def materialize(df: DataFrame, path: str, *partitions: str) -> DataFrame:
    """Write ``df`` as parquet and read it back, cutting its lineage.

    Used where a result is consumed several times or must survive executor
    loss without recomputing a long plan.  It is read under its own schema,
    because a partitioned table without rows has no file to take one from.
    The write's shuffle files are deleted as soon as it ends, not when the
    driver next collects garbage, so that long jobs need less disk.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP_CONF, "false")
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.mode("overwrite").partitionBy(*partitions).parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
