"""Session helpers shared by batch and streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "botsieve", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, skew-join splitting protects against hot client addresses, and the
    session time zone is pinned to UTC so rendered times do not depend on the
    machine running the job.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs keep streaming checkpoints, staged outputs and lineage cuts under it so
    that they survive the loss of any executor. The folder comes from the
    session (``spark.checkpoint.dir`` or the context's checkpoint directory);
    it is never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared folder")
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/botsieve/{purpose}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that the session can reach."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself in this run."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


_stages: ContextVar[list[str] | None] = ContextVar("stages", default=None)


@contextmanager
def stages_removed(spark: SparkSession) -> Iterator[None]:
    """Delete what `materialize` writes inside this block when the block ends.

    For jobs that write their results themselves; a DataFrame that leaves the block must not read a stage.
    """
    made: list[str] = []
    token = _stages.set(made)
    try:
        yield
    finally:
        _stages.reset(token)
        for folder in made:
            delete_folder(spark, folder)


#: Spark's setting to delete what a query has shuffled as soon as that query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Delete what each query inside this block has shuffled when the query ends.

    Otherwise it stays on the executors' disks until the driver happens to collect garbage. Only for
    queries that run once, such as writes.
    """
    switch = spark.conf.get(SHUFFLE_CLEANUP, "false") != "true"
    if switch:
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if switch:
            spark.conf.unset(SHUFFLE_CLEANUP)


def store(df: DataFrame, path: str) -> None:
    """Write rows for a later step of the same job.

    They lie on disk beside what that step shuffles and writes, so they are compressed more than Spark does by default.
    """
    df.write.option("compression", "zstd").parquet(path)


def materialize(df):
    """Compute a DataFrame once and cut its lineage, for plans that read it several times.

    With a checkpoint folder (the shared folder of the cluster) the rows are
    written there as Parquet and read back, so later stages and retries after
    an executor loss read them instead of recomputing from the source. (An
    eager ``checkpoint()`` would compute the plan twice: once to count, once
    to write.) Without a checkpoint folder the rows are persisted in executor
    memory and disk.
    """
    spark = df.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        return df.persist()
    path = scratch_dir(spark, "stage")
    if (made := _stages.get()) is not None:
        made.append(path)
    with shuffles_removed(spark):
        store(df, path)
    return spark.read.parquet(path)
