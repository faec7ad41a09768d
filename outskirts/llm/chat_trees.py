"""Merging of conversations into prefix trees, so that shared prefixes are tokenized and trained on only once.

A conversation consists of the (`conv_id`, `turn`, `role`, `text`) rows with the same id, ordered by turn (nulls
last), role and text. Every row is a turn, including duplicates. A null role or text is treated as an empty string,
and rows with a null id are dropped. Conversations are never truncated or split, regardless of length.

Each tree is one training sequence, so its size must be bounded. When too many conversations share a prefix, such as
a common system prompt, their branches are hashed across several trees, each with one copy of the prefix. Trees are
assigned from digests, and identical conversations are deduplicated before their text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    first,
    isnull,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    posexplode,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from outskirts.arguments import validate_count
from outskirts.llm.arrays import iter_chunks
from outskirts.llm.chat_layout import PATH, TREE, TreeLayout, Turn
from outskirts.llm.tokenization import Tokenizer
from outskirts.operators.joins import lookup
from outskirts.sources.scratch import write_with_count, write_scratch

# Per-turn overhead for the delimiters, so that empty turns also count toward a tree's size.
TURN_BYTES = 16


@dataclass(frozen=True)
class ChatTrees:
    """The encoded `trees` (see `chat_layout`) and `members`, mapping each `conv_id` to its `tree_id` and `path_id`."""

    trees: DataFrame
    members: DataFrame


def build_trees(
    conversations: DataFrame, tokenizer: Tokenizer, tree_bytes: int = 1 << 17
) -> ChatTrees:
    """Merge `conversations` into trees, each covering up to about `tree_bytes` of text or a single conversation."""
    validate_count("tree_bytes", tree_bytes, 1)
    filled_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turns = conversations.select(
        "conv_id", isnull("turn").alias("is_last"), "turn", *filled_cols
    ).dropna(subset="conv_id")
    turns = turns.withColumn(
        "weight", octet_length("role") + octet_length("text") + TURN_BYTES
    )

    fingerprints = write_scratch(_fingerprint_conversations(turns))
    first_aggs = (first(name).alias(name) for name in ("weight", "steps"))
    paths = fingerprints.groupBy("content").agg(
        F.min("conv_id").alias("path_id"), *first_aggs
    )
    assignments, n_assignments = write_with_count(_assign_tree_ids(paths, tree_bytes))

    conv_to_tree = assignments.select(col("path_id").alias("conv_id"), "tree_id")
    deduped_turns = lookup(turns, conv_to_tree, ["conv_id"], table_rows=n_assignments)
    sorted_turns = sort_array(
        collect_list(struct("conv_id", "is_last", "turn", "role", "text"))
    )
    turns_by_tree = deduped_turns.groupBy("tree_id").agg(
        sorted_turns.alias("turns"), F.sum("weight").alias("weight")
    )
    codec = tokenizer.codec

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch, batch["weight"].to_numpy()):
                trees = zip(
                    chunk["tree_id"].to_pylist(),
                    map(_group_by_conversation, chunk["turns"]),
                )
                yield TreeLayout(codec.value).write(dict(trees))

    members = lookup(
        fingerprints.select("conv_id", "content"),
        assignments,
        ["content"],
        table_rows=n_assignments,
    )
    trees = turns_by_tree.mapInArrow(encode_batches, from_arrow_schema(TREE))
    return ChatTrees(trees, members.select("conv_id", "tree_id", "path_id"))


def decode_paths(trees: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `trees` into each `path_id`'s `formatted` text, `turns`, and the `loss_text` selected by the loss mask."""
    codec = tokenizer.codec

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(
                TreeLayout(codec.value).read,
                iter_chunks(batch, batch["token_ids"].value_lengths().to_numpy()),
            )

    return trees.select("token_ids", "loss_mask", "nodes", "paths").mapInArrow(
        decode_batches, from_arrow_schema(PATH)
    )


def _fingerprint_conversations(turns: DataFrame) -> DataFrame:
    """Compute each `conv_id`'s digest (`content`), size in bytes (`weight`) and per-turn hashes (`steps`)."""
    digest = sha2(to_json(struct("role", "text")), 256).alias("digest")
    sorted_turns = sort_array(collect_list(struct("is_last", "turn", digest))).alias(
        "turns"
    )
    turns_by_conv = turns.groupBy("conv_id").agg(
        sorted_turns, F.sum("weight").alias("weight")
    )
    turn_hashes = transform(
        "turns.digest", lambda turn_digest, depth: xxhash64(depth, turn_digest)
    )
    content_hash = unhex(sha2(to_json("turns"), 256))
    return turns_by_conv.select(
        "conv_id", content_hash.alias("content"), "weight", turn_hashes.alias("steps")
    )


def _assign_tree_ids(paths: DataFrame, tree_bytes: int) -> DataFrame:
    """Assign a `tree_id` to each distinct conversation, identified by `content` and `path_id`.

    A prefix is heavy if the conversations sharing it total more than `tree_bytes`. A conversation's `fork` is its
    longest heavy prefix, and its `branch` is the next longer prefix. Branches are never split, and each is hashed
    to one of its fork's trees.
    """
    turn_hashes = paths.select(
        "content", "path_id", "weight", posexplode("steps").alias("depth", "step")
    )
    prefix_window = Window.partitionBy("content").orderBy("depth")
    nodes = write_scratch(
        turn_hashes.withColumn("prefix", bit_xor("step").over(prefix_window)).drop(
            "step"
        )
    )
    prefixes = nodes.groupBy("prefix").agg(
        (F.sum("weight") > tree_bytes).alias("is_heavy")
    )
    flagged_nodes = lookup(nodes, prefixes.where("is_heavy"), ["prefix"], "left")
    path_forks = flagged_nodes.groupBy("content", "path_id", "weight").agg(
        max_by("prefix", when(col("is_heavy"), col("depth"))).alias("fork"),
        min_by("prefix", when(isnull("is_heavy"), col("depth"))).alias("branch"),
    )
    path_forks = write_scratch(
        path_forks.withColumn("fork", coalesce("fork", "branch"))
    )
    tree_counts = path_forks.groupBy("fork").agg(
        ceil(F.sum("weight") / tree_bytes).alias("n_trees")
    )
    with_counts = lookup(
        path_forks, tree_counts.where(col("n_trees") > 1), ["fork"], "left"
    )
    return with_counts.select(
        "content",
        "path_id",
        xxhash64("fork", pmod("branch", "n_trees")).alias("tree_id"),
    )


def _group_by_conversation(turns: pa.ListScalar) -> dict[int, list[Turn]]:
    conversations: dict[int, list[Turn]] = {}
    for conv_id, role, text in zip(
        *(turns.values.field(name).to_pylist() for name in ("conv_id", "role", "text"))
    ):
        conversations.setdefault(conv_id, []).append((role, text))
    return conversations
