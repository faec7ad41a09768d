"""Shared streaming job infrastructure: exactly-once batch processing, query termination and deduplication."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from outskirts.arguments import validate_path
from outskirts.session import is_local
from outskirts.sources.files import Folder, pin_arguments
from outskirts.sources.results import KeyedTable, ResultTable

# Store state off-heap in RocksDB and upload only each batch's changelog. Session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted file system, Spark's default checkpoint file manager spawns several processes per rename.
MOUNTED_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

POLL_SECONDS = 0.05

_SETTINGS_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming query whose writes are keyed by batch ID, making batch retries idempotent.

    Subclasses set `table` to the table that `process` writes last, and pass in the `arguments` that their
    state depends on. A job cannot be resumed with different arguments.
    """

    output_mode = "append"
    table: ResultTable | KeyedTable

    def __init__(self, spark: SparkSession, folder: str, **arguments: object) -> None:
        validate_path("folder", folder)
        pin_arguments(spark, folder, job=type(self).__name__, **arguments)
        self.spark = spark
        self.folder = folder
        self._failure: Exception | None = None
        self._last_batch_id = -1

    def state_table(self, table_name: str, schema: str) -> ResultTable:
        """Return a table in the job's folder for state that each batch overwrites. Old versions are pruned."""
        return ResultTable(
            self.spark, f"{self.folder}/{table_name}", schema, prune=True
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `process`."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        """Write the results of one batch, using `batch_name` as the idempotency key of each write."""

    def has_processed(self, batch_name: str) -> bool:
        """Return whether all results of a batch have been written."""
        return self.table.has(batch_name)

    @staticmethod
    def compute(batch_df: DataFrame) -> None:
        """Evaluate a batch and discard its output. Stateful operators only commit their state when evaluated."""
        batch_df.write.format("noop").mode("append").save()

    @property
    def is_finished(self) -> bool:
        """Whether the job needs no more input."""
        return False

    def run(self, stream_df: DataFrame, follow: bool = False) -> None:
        """Process the available input, stopping early if the job finishes. With `follow`, keep waiting for more."""
        if self.is_finished:
            return
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._on_batch)
        )
        with _default_settings(self.spark, self._settings()):
            query = (writer if follow else writer.trigger(availableNow=True)).start()
        try:
            while not query.awaitTermination(POLL_SECONDS) and not self._may_stop(
                query
            ):
                pass
        except StreamingQueryException as query_error:
            batch_error, self._failure = self._failure, None
            raise batch_error or query_error from None
        finally:
            query.stop()

    def run_steps(self, steps: Iterable[DataFrame]) -> None:
        """Call `run` for each step of a growing stream, without advancing `steps` once the job is finished."""
        steps = iter(steps)
        while not self.is_finished and (stream_df := next(steps, None)) is not None:
            self.run(stream_df)

    def _may_stop(self, query: StreamingQuery) -> bool:
        """Return whether the job is finished and Spark has committed its final batch."""
        progress = query.lastProgress if self.is_finished else None
        return progress is not None and progress.batchId >= self._last_batch_id

    def _settings(self) -> dict[str, str]:
        settings = dict(STATE_SETTINGS)
        if Folder(self.spark, self.folder).scheme == "file":
            settings |= MOUNTED_FOLDER_SETTINGS
        if is_local(self.spark):
            # State partitions are never coalesced at runtime, and the default of 200 is excessive in local mode.
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        return settings

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"batch-{batch_id}"
        if self.is_finished or self.has_processed(batch_name):
            self.compute(batch_df)
            return
        self._last_batch_id = batch_id
        try:
            self.process(batch_df, batch_name)
        except Exception as batch_error:
            # Spark only propagates the error message, so save the original exception for `run` to re-raise.
            self._failure = batch_error
            raise


def deduplicate(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep only the first row for each integer `key`, no matter how late its duplicates arrive.

    Spark's streaming deduplication shuffles every row. Deduplicating within each Arrow batch first prevents
    a heavily duplicated key from skewing the shuffle and overloading one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` not already set on the session. A query copies them at startup."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
