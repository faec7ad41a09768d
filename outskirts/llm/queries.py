"""Predefined queries over a directory of corpus tables, using production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from outskirts.llm.chat_trees import build_trees, decode_paths
from outskirts.llm.jaccard_join import JaccardJoin
from outskirts.llm.licenses import builtin_licenses, scan_licenses
from outskirts.llm.mixing import Mix, repeating_weights
from outskirts.llm.quality_classifier import QualityModel, fit_quality_model
from outskirts.llm.quality_rules import plan_cascade
from outskirts.llm.sharding import row_bytes, write_shards
from outskirts.llm.tables import read_table
from outskirts.llm.tokenization import Tokenizer
from outskirts.llm.vector_search import VectorIndex
from outskirts.operators.joins import lookup
from outskirts.sources.scratch import new_scratch_path

# Minimum score for a document to be classified as good.
MIN_QUALITY = 0.7

SOURCE_WEIGHTS = repeating_weights(5, 2, 1)

MODEL_FILE = "piece_bpe_32k.model"


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout set used to measure accuracy."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the line quality model on the labels outside the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def standard_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load the `MODEL_FILE` tokenizer from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return Tokenizer(
        spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality `score`, `predicted` label and `held_out` flag."""
    score = quality_model(spark, data_dir).score("text").alias("score")
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics and whether it passes the quality rules (`kept`).

    `base_failed` flags documents that are too short or too repetitive, regardless of which rule rejected them first.
    """
    documents = read_table(spark, data_dir, "documents")
    reported = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = documents.select(
        "doc_id",
        plan_cascade(documents, reported=reported).judge("text").alias("verdict"),
    )
    base_failed = (col("n_words") < 50) | (
        100 * col("n_repeat_words") > 50 * col("n_words")
    )
    flags = base_failed.alias("base_failed"), col("rejected_by").isNull().alias("kept")
    return evaluated.select("doc_id", "verdict.*").select("doc_id", *reported, *flags)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, using five-word shingles and a Jaccard threshold of 0.8."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix weighted by `SOURCE_WEIGHTS`."""
    return Mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).usage()


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    round_trip = standard_tokenizer(spark).round_trip("text").alias("trip")
    encoded = (
        read_table(spark, data_dir, "documents")
        .select("doc_id", round_trip)
        .select("doc_id", "trip.*")
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and the built-in licenses it matches by full text or notice."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), builtin_licenses(spark)
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Return the `k` nearest neighbors by inner product for each embedding whose id is divisible by `query_step`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return VectorIndex(embeddings).search(
        embeddings.filter(col("vec_id") % query_step == 0), k
    )


def document_shards(
    spark: SparkSession, data_dir: str, max_bytes: int = 32 << 20
) -> DataFrame:
    """Write the documents as shards, then read back each document's `shard`, `n_bytes` and shard size."""
    documents = read_table(spark, data_dir, "documents").drop("shard")
    path = new_scratch_path(spark, "shards")
    directory = write_shards(documents, path, "doc_id", max_bytes)
    stored = spark.read.schema(documents.withColumn("shard", lit("")).schema).parquet(
        path
    )
    shards = directory.manifest(spark).select(
        "shard", "depth", col("n_bytes").alias("shard_bytes")
    )
    assignments = stored.select(
        "doc_id", "shard", row_bytes(documents).alias("n_bytes")
    )
    return lookup(assignments, shards, ["shard"], table_rows=directory.n_shards)


def chat_digests(conversations: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Format `conversations` as prefix trees and return sizes and digests for each decoded conversation."""
    forest = build_trees(conversations, tokenizer)
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    digests = decode_paths(forest.trees, tokenizer).select(
        "path_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("bigint").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )
    return lookup(forest.members, digests, ["path_id"]).select(
        "conv_id", *digests.columns[1:], "tree_id"
    )
