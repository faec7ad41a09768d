"""Fixity audit of WARC replicas using Merkle trees.

Each replica is read once, and its tree can be persisted and compared later. The leaves are the records and any corrupt
byte ranges between them. The levels above are increasingly wide offset ranges, files, hash buckets of files (shelves)
and a single root. Matching roots prove that replicas are identical. Otherwise, the audit descends only into mismatched
nodes, so shuffle volume scales with the amount of corruption rather than the archive size. Files are hashed in splits,
so a large file is spread across multiple tasks.

Nodes are keyed by offset, so corruption that shifts the rest of a file causes mismatches in all subsequent records. An
empty file is equivalent to a missing file, and replicas with no files compare equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    explode,
    isnull,
    lit,
    map_from_entries,
    sha2,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from outskirts.arguments import validate_count
from outskirts.llm.arrays import as_batch
from outskirts.llm.warc import WarcFile, list_splits, open_file, parse_record
from outskirts.operators.joins import lookup, union_all
from outskirts.sources.scratch import checkpoint_with_count, write_scratch

# The two range levels above the records span 2**18 and 2**24 bytes per node.
RANGE_BITS = (18, 24)
N_SHELVES = 4_096

# Each task hashes the records that start within a split of this size. Must be a multiple of the widest range.
SPLIT_BYTES = 1 << 27

RECORD_LEVEL = 0
FILE_LEVEL = len(RANGE_BITS) + 1
ROOT_LEVEL = FILE_LEVEL + 2

NODE = pa.schema(
    {
        "level": pa.int32(),
        "node": pa.string(),
        "parent": pa.string(),
        "digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "is_readable": pa.bool_(),
        "url": pa.string(),
    }
)


def iter_split_nodes(name: str, file: WarcFile, start: int) -> Iterator[tuple]:
    """Yield the record and range nodes of one file split as rows matching the `NODE` schema."""
    stop = start + SPLIT_BYTES

    def get_node_id(level: int, offset: int) -> str:
        # Corrupt data after the last record may start past the end of the split. Assign it to the split's last range.
        return (
            f"{name}@{offset}",
            *(f"{name}@{min(offset, stop - 1) >> bits}" for bits in RANGE_BITS),
            name,
        )[level]

    level_nodes = []
    for offset, length, record in file.extents(start, stop):
        hasher = hashlib.sha256()
        for chunk in file.read(offset, offset + length):
            hasher.update(chunk)
        level_nodes.append((offset, digest := hasher.hexdigest()))
        url = record and parse_record(record)[0].get("warc-target-uri")
        yield RECORD_LEVEL, get_node_id(0, offset), get_node_id(
            1, offset
        ), digest, name, offset, length, bool(record), url

    for level in range(1, FILE_LEVEL):
        sibling_groups, level_nodes = [
            list(group)
            for _, group in groupby(
                level_nodes, lambda child: get_node_id(level, child[0])
            )
        ], []
        for children in sibling_groups:
            offset, hash_input = children[0][0], "".join(
                f"{child_offset} {digest}\n" for child_offset, digest in children
            )
            level_nodes.append(
                (offset, digest := hashlib.sha256(hash_input.encode()).hexdigest())
            )
            yield level, get_node_id(level, offset), get_node_id(
                level + 1, offset
            ), digest, name, offset, None, None, None


def build_merkle_tree(spark: SparkSession, path: str) -> DataFrame:
    """Build the Merkle tree of a replica directory as `NODE` rows. The `ROOT_LEVEL` node covers the entire replica."""

    def hash_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                with open_file(split["uri"]) as file:
                    yield as_batch(
                        list(iter_split_nodes(split["file"], file, split["start"])),
                        NODE,
                    )

    def build_parent_nodes(
        children: DataFrame, level: int, parent: Column
    ) -> DataFrame:
        hash_input = array_join(
            sort_array(collect_list(concat_ws(" ", "node", "digest"))), "\n"
        )
        parents = children.groupBy("parent").agg(sha2(hash_input, 256).alias("digest"))
        return parents.withColumnRenamed("parent", "node").withColumns(
            {"parent": parent, "level": lit(level)}
        )

    splits = list_splits(spark, path, SPLIT_BYTES)
    split_nodes = write_scratch(
        splits.mapInArrow(hash_splits, from_arrow_schema(NODE)), "level"
    )
    bucket_id = (crc32("node") % N_SHELVES).cast("string")
    file_nodes = build_parent_nodes(
        split_nodes.where(col("level") == FILE_LEVEL - 1), FILE_LEVEL, bucket_id
    )
    bucket_nodes = build_parent_nodes(file_nodes, FILE_LEVEL + 1, lit(""))
    return union_all(
        [
            split_nodes,
            file_nodes,
            bucket_nodes,
            build_parent_nodes(bucket_nodes, ROOT_LEVEL, lit("")),
        ],
        pad=True,
    )


def compare_trees(trees: Mapping[str, DataFrame]) -> DataFrame:
    """Return the differences between `build_merkle_tree` results, keyed by replica name. Empty if the roots match.

    Each mismatched `file` and `offset` has one row per `replica`, with the `length` and `digest` of the replica's data
    at that offset, the record's `url` if it is readable in any replica, and a `status`:

    - missing: nothing starts at this offset in the replica;
    - corrupt: the data at this offset is not a complete record;
    - intact: the record matches the majority of readable copies;
    - diverged: the record is complete but does not match a majority of readable copies.
    """
    validate_count("the number of replicas", len(trees), 2)
    nodes = union_all(
        tree.withColumn("replica", lit(name)) for name, tree in trees.items()
    )
    is_mismatch = (count("*") < len(trees)) | (F.min("digest") != F.max("digest"))

    frontier = nodes.where(col("level") == ROOT_LEVEL)
    for level in reversed(range(ROOT_LEVEL)):
        compared = frontier.groupBy(col("node").alias("parent")).agg(
            is_mismatch.alias("differs")
        )
        mismatched, n_mismatched = checkpoint_with_count(
            compared.where("differs").select("parent")
        )
        if not n_mismatched:
            frontier = nodes.limit(0)
            break
        frontier = lookup(
            nodes.where(col("level") == level),
            mismatched,
            ["parent"],
            "semi",
            table_rows=n_mismatched,
        )

    copies = collect_list(struct("replica", struct("length", "digest", "is_readable")))
    locations = frontier.groupBy("file", "offset").agg(
        is_mismatch.alias("differs"),
        map_from_entries(copies).alias("copies"),
        collect_list(when(col("is_readable"), col("digest"))).alias("votes"),
        F.min("url").alias("url"),
    )
    findings = locations.where("differs").withColumn(
        "replica", explode(lit(list(trees)))
    )
    findings = findings.withColumn("own", try_element_at("copies", "replica"))
    n_votes = size(F.filter("votes", lambda digest: digest == col("own.digest")))
    status = (
        when(isnull("own"), "missing")
        .when(~col("own.is_readable"), "corrupt")
        .when(2 * n_votes > size("votes"), "intact")
        .otherwise("diverged")
    )
    return findings.select(
        "file",
        "offset",
        "replica",
        status.alias("status"),
        "own.length",
        "own.digest",
        "url",
    )


def audit_replicas(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Build a Merkle tree for each replica and run `compare_trees`. `replicas` maps names to directories."""
    return compare_trees(
        {name: build_merkle_tree(spark, path) for name, path in replicas.items()}
    )
