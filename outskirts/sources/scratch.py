"""Intermediate results, kept in the shared folder `spark.checkpoint.dir` so that they outlive executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count

from outskirts.session import is_local
from outskirts.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir:
            if not is_local(spark):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="outskirts-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize `frame` and truncate its lineage."""
    get_scratch_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, Row]:
    """Checkpoint `frame` and return it with aggregate metrics computed in the same job."""
    observation = Observation()
    df = checkpoint(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )
    )
    return df, Row(**observation.get)


def checkpoint_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `frame` and return it with its row count."""
    df, metrics = checkpoint_with_metrics(frame, n_rows=count("*"))
    return df, metrics.n_rows


def write_scratch(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Truncate lineage with a Parquet round trip, which also resets size estimates and allows partition pruning.

    The data is written to a new directory that is deleted when the application exits.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "scratch")
    frame.write.parquet(path, partitionBy=partition_by)
    Folder(spark, path).remove_at_exit()
    return spark.read.schema(frame.schema).parquet(path)


def write_with_metrics(frame: DataFrame, **metrics: Column) -> tuple[DataFrame, Row]:
    """Materialize `frame` via `write_scratch` and return it with aggregate metrics computed in the same job.

    Iterative algorithms must materialize their DataFrames this way. A checkpoint retains its plan's size estimate,
    which every join multiplies, until computing the estimate takes longer than processing the data.
    """
    observation = Observation()
    df = write_scratch(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )
    )
    return df, Row(**observation.get)


def write_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `frame` via `write_scratch` and return it with its row count."""
    df, metrics = write_with_metrics(frame, n_rows=count("*"))
    return df, metrics.n_rows


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so small jobs don't leave cores idle, and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def ensure_min_partitions(
    frame: DataFrame, min_partitions: int | None = None
) -> DataFrame:
    """Repartition a file scan or checkpoint only if it has fewer than `min_partitions` (default: one per core)."""
    min_partitions = (
        min_partitions or frame.sparkSession.sparkContext.defaultParallelism
    )
    return (
        frame.repartition(min_partitions)
        if frame.rdd.getNumPartitions() < min_partitions
        else frame
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` for the duration of a `with` block. Lineage is preserved, so lost partitions can be recomputed."""
    storage_level = frame.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
