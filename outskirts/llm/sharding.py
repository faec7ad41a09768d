"""Size-bounded sharding with extendible hashing (Fagin et al., TODS 1979).

A shard contains the rows that share a hash prefix. Starting from a single bucket, or from the directory of a previous
run, only buckets that exceed the byte limit are split on their next bit. As a corpus grows, every shard that still
fits therefore keeps its name and its rows.

The high bits of a row hash come from the shard key, so a key's shards can be located from the key alone. The low bits
come from the whole row, so even a hot key can be split. Exact duplicate rows have identical hashes and spill into
overflow pages of their bucket. A shard exceeds the limit only when it consists of a single oversized row. Null keys
are valid, null values count as zero bytes, and empty input produces one empty shard.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    sha2,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from outskirts.arguments import ArgumentError, validate_count
from outskirts.llm.arrays import as_structs, lengths_to_offsets
from outskirts.operators.joins import lookup
from outskirts.sources.scratch import write_scratch

HASH_BITS = 62
KEY_BITS = 32

# The directory and per-shard byte counts are held in memory, so a byte limit that needs more shards is rejected.
MAX_SHARDS = 1 << 21

# Approximate minimum number of hash ranges aggregated per planning pass, even when few buckets are pending.
MIN_CELLS = 4_096

# Assumed size of any value that is not a string, binary or nested type.
FIXED_BYTES = 8


class Bucket(NamedTuple):
    """The range of hashes that share their first `depth` bits with the lower bound `start`.

    Its rows total `n_bytes` and are stored in shards of `page_bytes`. Only duplicate rows need more than one shard.
    """

    start: int
    depth: int
    n_bytes: int = 0
    page_bytes: int = 0

    @property
    def name(self) -> str:
        """The letter 's' followed by the binary hash prefix."""
        return "s" + f"{self.start:0{HASH_BITS}b}"[: self.depth]

    @property
    def stop(self) -> int:
        """The exclusive upper bound of the hash range."""
        return self.start + (1 << HASH_BITS - self.depth)

    def shards(self) -> Iterator[tuple[str, int]]:
        """Yield the shard name and size in bytes of each page."""
        for page, offset in enumerate(
            range(0, self.n_bytes or 1, self.page_bytes or 1)
        ):
            yield f"{self.name}-{page}" if page else self.name, min(
                self.page_bytes, self.n_bytes - offset
            )


@dataclass(frozen=True)
class Directory:
    """Sorted buckets covering the whole hash space. Slots that point to the same bucket are stored as one entry."""

    buckets: tuple[Bucket, ...] = (Bucket(0, 0),)

    @classmethod
    def of_manifest(cls, manifest_df: DataFrame) -> Directory:
        """Rebuild a directory from its manifest."""
        buckets_df = manifest_df.groupBy("start", "depth").agg(
            F.sum("n_bytes"), F.max("n_bytes")
        )
        return cls(tuple(sorted(Bucket(*row) for row in buckets_df.collect())))

    @property
    def n_shards(self) -> int:
        """The number of shards, including empty ones."""
        return sum(1 for bucket in self.buckets for _ in bucket.shards())

    def manifest(self, spark: SparkSession) -> DataFrame:
        """Return one row per `shard`, with its `n_bytes` and the `start` and `depth` of its bucket."""
        rows = (
            (*shard, bucket.start, bucket.depth)
            for bucket in self.buckets
            for shard in bucket.shards()
        )
        return spark.createDataFrame(
            pa.table(dict(zip(("shard", "n_bytes", "start", "depth"), zip(*rows))))
        )

    def bucket_of(self, hash_col: Column) -> Column:
        """Map each `row_hash` to a struct with the `name` and `number` of its bucket's first shard."""
        shard_ids = lengths_to_offsets(
            [len(list(bucket.shards())) for bucket in self.buckets]
        )[:-1].astype(np.int32)
        shards = as_structs(
            name=[bucket.name for bucket in self.buckets], number=shard_ids
        )
        return _lookup_bucket_value(
            self.buckets, shards, "struct<name string, number int>", hash_col
        )


def row_hash(df: DataFrame, key: str) -> Column:
    """Hash each row, taking the high `KEY_BITS` bits from the `key` column and the rest from all columns."""
    hash_inputs = (
        to_json(column) if "map<" in dtype else column
        for column, dtype in _typed_columns(df)
    )
    row_bits = HASH_BITS - KEY_BITS
    key_prefix = shiftleft(shiftrightunsigned(xxhash64(key), 64 - KEY_BITS), row_bits)
    return key_prefix.bitwiseOR(
        shiftrightunsigned(xxhash64(lit(0), *hash_inputs), 64 - row_bits)
    )


def row_bytes(df: DataFrame) -> Column:
    """Estimate the uncompressed size of each row in bytes. Nested values are measured as JSON."""

    def estimate_size(column: Column, kind: str) -> Column:
        if "<" in kind:
            return octet_length(to_json(column))
        return (
            octet_length(column)
            if kind in ("string", "binary")
            else when(column.isNotNull(), FIXED_BYTES)
        )

    return sum(
        (coalesce(estimate_size(*field), lit(0)) for field in _typed_columns(df)),
        lit(0).cast("bigint"),
    )


def plan_shards(
    df: DataFrame, key: str, max_bytes: int, directory: Directory = Directory()
) -> Directory:
    """Split the buckets of `directory` until each holds at most `max_bytes` of `df`.

    The input is scanned once. Each pass then aggregates the hashes and row sizes of the pending buckets a few bits
    deeper than their expected split depth, so two or three passes are enough at any scale.
    """
    validate_count("max_bytes", max_bytes, 1)
    sizes_df = write_scratch(
        df.select(row_hash(df, key).alias("hash"), row_bytes(df).alias("n_bytes"))
    )
    finalized, pending = [], [
        Bucket(bucket.start, bucket.depth) for bucket in directory.buckets
    ]
    while pending:
        ranges = _HashRanges.count(sizes_df, pending, max_bytes)
        leaves = [
            leaf
            for bucket in pending
            for leaf in ranges.split(bucket.start, bucket.depth, max_bytes)
        ]
        finalized += [bucket for bucket, is_final in leaves if is_final]
        pending = [bucket for bucket, is_final in leaves if not is_final]
        if (
            sum(
                bucket.n_bytes // max(bucket.page_bytes, max_bytes) or 1
                for bucket in finalized + pending
            )
            > MAX_SHARDS
        ):
            raise ArgumentError(
                f"max_bytes={max_bytes} would need more than {MAX_SHARDS} shards"
            )
    return Directory(tuple(sorted(finalized)))


def assign_shards(
    df: DataFrame, key: str, directory: Directory, shard_col: str = "shard"
) -> DataFrame:
    """Repartition `df` by shard and add the shard name as `shard_col`. `directory` must have been planned for `df`."""
    shard = directory.bucket_of(row_hash(df, key)).alias("shard")
    assigned = df.select(
        struct("*").alias("row"), shard, row_bytes(df).alias("n_bytes")
    )
    assigned = assigned.select("row", "shard.*", "n_bytes", lit(1).alias("n_copies"))
    if paged := {
        bucket.name: bucket.page_bytes
        for bucket in directory.buckets
        if bucket.page_bytes < bucket.n_bytes
    }:
        paged_df = df.sparkSession.createDataFrame(
            pa.table({"name": list(paged), "page_bytes": list(paged.values())})
        )
        unpaged, dupes = (
            lookup(assigned, paged_df, ["name"], how, table_rows=len(paged))
            for how in ("anti", "inner")
        )
        assigned = unpaged.drop("n_bytes").union(_paginate_duplicates(dupes))
    partitioned = assigned.repartitionById(
        directory.n_shards, col("number").cast("int")
    )
    exploded = partitioned.withColumn("copy", explode(sequence(lit(1), "n_copies")))
    return exploded.select("row.*", col("name").alias(shard_col))


def write_shards(
    df: DataFrame,
    path: str,
    key: str,
    max_bytes: int,
    directory: Directory = Directory(),
    shard_col: str = "shard",
) -> Directory:
    """Write one Parquet file per shard under the new folder `path`, and the manifest to `path`/_manifest.

    The shard name is stored in the partition column `shard_col`, which replaces any input column of that name.
    """
    df = df.drop(shard_col)
    directory = plan_shards(df, key, max_bytes, directory)
    assign_shards(df, key, directory, shard_col).write.parquet(
        path, partitionBy=shard_col, compression="zstd"
    )
    directory.manifest(df.sparkSession).write.parquet(f"{path}/_manifest")
    return directory


def _paginate_duplicates(duplicates_df: DataFrame) -> DataFrame:
    """Collapse duplicates into one `row` per page, with the page's shard name, shard number and row count."""
    rows_per_page = expr("greatest(page_bytes div n_bytes, 1)").alias("per_page")
    counts = duplicates_df.groupBy(
        "name", "number", rows_per_page, sha2(to_json("row"), 256)
    )
    counts = counts.agg(F.first("row").alias("row"), F.count("*").alias("n_rows"))
    return counts.withColumn(
        "page", expr("explode(sequence(0, (n_rows - 1) div per_page))")
    ).selectExpr(
        "row",
        "concat_ws('-', name, nullif(page, 0))",
        "number + page",
        "least(per_page, n_rows - page * per_page)",
    )


class _HashRanges(NamedTuple):
    """A histogram over sorted hash ranges: the `lowest` and `highest` hash of each range, its `largest` row size,
    and the cumulative size of the preceding ranges.
    """

    lowest: np.ndarray
    highest: np.ndarray
    largest: np.ndarray
    bytes_before: np.ndarray

    @classmethod
    def count(
        cls, df: DataFrame, buckets: Sequence[Bucket], max_bytes: int
    ) -> _HashRanges:
        min_bits = (MIN_CELLS // len(buckets)).bit_length()
        depths = (
            bucket.depth + max((2 * bucket.n_bytes // max_bytes).bit_length(), min_bits)
            for bucket in buckets
        )
        shifts = [max(HASH_BITS - depth, 0) for depth in depths]
        matched_df = df.withColumn(
            "shift", _lookup_bucket_value(buckets, shifts, "bigint", col("hash"))
        ).dropna()
        grouped = matched_df.groupBy(
            expr("shiftleft(shiftright(hash, shift), shift)").alias("cell")
        )
        stats = (
            grouped.agg(
                F.min("hash"), F.max("hash"), F.max("n_bytes"), F.sum("n_bytes")
            )
            .toArrow()
            .sort_by("cell")
        )
        _, *bounds, n_bytes = (column.to_numpy() for column in stats.columns)
        return cls(*bounds, lengths_to_offsets(n_bytes))

    def split(
        self, start: int, depth: int, max_bytes: int
    ) -> Iterator[tuple[Bucket, bool]]:
        """Split a bucket recursively, yielding `(bucket, is_final)`. Non-final buckets need a finer-grained pass."""
        first, stop = np.searchsorted(self.lowest, [start, Bucket(start, depth).stop])
        bucket = Bucket(
            start, depth, int(self.bytes_before[stop] - self.bytes_before[first])
        )
        if bucket.n_bytes <= max_bytes:
            yield bucket._replace(page_bytes=bucket.n_bytes), True
        elif self.lowest[first] == self.highest[stop - 1]:
            row_size = int(self.largest[first])
            yield bucket._replace(
                page_bytes=max(max_bytes // row_size, 1) * row_size
            ), True
        elif (
            self.lowest[first]
            < (midpoint := (start + bucket.stop) // 2)
            <= self.highest[first]
        ):
            yield bucket, False
        else:
            for child_start in (start, midpoint):
                yield from self.split(child_start, depth + 1, max_bytes)


def _lookup_bucket_value(
    buckets: Sequence[Bucket], values: Sequence, kind: str, hash_col: Column
) -> Column:
    """Map each hash to the value of its bucket, or null if no bucket contains it. `buckets` must be sorted."""
    starts, stops = np.array([(bucket.start, bucket.stop) for bucket in buckets]).T
    values = pa.array(values)

    def lookup_values(hashes: pa.Array) -> pa.Array:
        index = np.searchsorted(starts, hashes, side="right") - 1
        return values.take(
            pa.array(index, mask=(index < 0) | (hashes.to_numpy() >= stops[index]))
        )

    return arrow_udf(lookup_values, kind).asNondeterministic()(hash_col)


def _typed_columns(df: DataFrame) -> list[tuple[Column, str]]:
    return [
        (col("`" + name.replace("`", "``") + "`"), dtype) for name, dtype in df.dtypes
    ]
