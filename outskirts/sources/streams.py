"""Streaming sources: live streams of raw lines, and stored tables replayed in micro-batches."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, when

from outskirts.arguments import ArgumentError, validate_count, validate_path
from outskirts.limits import BATCH_BYTES
from outskirts.sources.files import Folder
from outskirts.sources.results import ResultTable
from outskirts.sources.tables import SCHEMAS

# Default number of replay batches, and the minimum when it is derived from the table size.
N_BATCHES = 3


def read_item_lines(spark: SparkSession, source: str, source_format: str) -> DataFrame:
    """Read a live stream of raw item lines. `source_format` determines how `source` is interpreted:

    - 'parquet': a directory of incoming files with `seq`, `received_at` and `line` columns;
    - 'text': a directory of incoming text files, read one per batch, oldest first;
    - 'socket': `host:port` of a server that sends lines. A socket cannot replay lines after a failure.

    Text and socket sources have only a `line` column, and preserve line order within each batch.
    """
    validate_path("source", source)
    if source_format == "parquet":
        return spark.readStream.schema(SCHEMAS["item_lines"]).parquet(source)
    if source_format == "text":
        return (
            spark.readStream.option("maxFilesPerTrigger", 1).text(source).toDF("line")
        )
    if source_format == "socket":
        host, port = _parse_host_port(source)
        return spark.readStream.load(
            format="socket", host=host, port=port, numPartitions=1
        ).toDF("line")
    raise ArgumentError(
        f"the format of a live source is 'parquet', 'text' or 'socket', not {source_format!r}"
    )


def _parse_host_port(source: str) -> tuple[str, int]:
    try:
        address = urlsplit(f"//{source}")
        if address.hostname and address.port:
            return address.hostname, address.port
    except ValueError:
        pass
    raise ArgumentError(f"a socket source is written host:port, not {source!r}")


def count_replay_batches(spark: SparkSession, path: str) -> int:
    """Return the number of replay batches for a stored table, based on its size."""
    return max(
        N_BATCHES, math.ceil(Folder(spark, path).n_bytes() / BATCH_BYTES.of(spark))
    )


def replay_table(
    spark: SparkSession, path: str, schema: str, columns: Sequence[str], folder: str
) -> DataFrame:
    """Replay the given `columns` of a Parquet table as an unordered stream with a bounded batch size.

    A table with enough files is streamed in place. One with too few is first staged in `folder`.
    """
    df = spark.read.schema(schema).parquet(path)
    n_batches = count_replay_batches(spark, path)
    if len(df.inputFiles()) < n_batches or Folder(spark, folder).names():
        return replay(df.select(*columns), folder, n_batches)
    batch_bytes = math.ceil(Folder(spark, path).n_bytes() / n_batches)
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
        .select(*columns)
    )


def replay(df: DataFrame, folder: str, n_batches: int = N_BATCHES) -> DataFrame:
    """Replay a static DataFrame as an unordered stream of about `n_batches` batches.

    The rows are staged in `folder` once; later calls with the same folder return the same stream.
    """
    validate_count("the number of batches", n_batches, 1)
    staged = ResultTable(df.sparkSession, folder, df.schema)
    if not staged.writes:
        staged.append(df, "all", maxRecordsPerFile=math.ceil(df.count() / n_batches))
    n_files = len(staged.read().inputFiles())
    return staged.read_stream(maxFilesPerTrigger=max(1, round(n_files / n_batches)))


def replay_in_order(
    df: DataFrame, folder: str, n_batches: int = N_BATCHES
) -> Iterator[DataFrame]:
    """Replay a static DataFrame as a stream in ascending `seq` order, one range per step.

    Each step yields the stream so far, which the caller should run until its input is exhausted. The rows are staged
    in `folder` once, partitioned by range without a shuffle, so a step only moves a partition directory. A later call
    with the same folder resumes where this one stopped.
    """
    validate_count("the number of batches", n_batches, 1)
    spark = df.sparkSession
    root = Folder(df.sparkSession, folder)
    staged = ResultTable(
        spark, f"{folder}/waiting", df.withColumn("range", lit(0)).schema
    )
    if not staged.writes:
        quantiles = [step / n_batches for step in range(1, n_batches + 1)]
        bounds = (
            df.agg(percentile_approx("seq", quantiles, 20 * n_batches)).first()[0] or []
        )
        staged.append(
            df.withColumn("range", _bisect_left(bounds[:-1], col("seq"))),
            "all",
            partition_by=["range"],
        )
    root.make("delivered")
    for range_id in range(n_batches):
        if root.has(
            pending_path := f"waiting/{staged.writes[0].subfolder}/range={range_id}"
        ):
            root.move(pending_path, f"delivered/{range_id}")
        if not root.has(f"delivered/{range_id + 1}"):
            yield spark.readStream.schema(df.schema).parquet(f"{folder}/delivered/*")


def _bisect_left(bounds: Sequence[int], value: Column, offset: int = 0) -> Column:
    """Build a binary search expression that counts the sorted `bounds` less than `value`."""
    if not bounds:
        return lit(offset)
    mid = len(bounds) // 2
    upper_half = _bisect_left(bounds[mid + 1 :], value, offset + mid + 1)
    return when(value > bounds[mid], upper_half).otherwise(
        _bisect_left(bounds[:mid], value, offset)
    )
