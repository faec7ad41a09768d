"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages except
the last preserve their input columns, and empty input produces empty output.

Submit the job with the input table directory and a new output directory as arguments.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from outskirts.llm.jaccard_join import drop_near_duplicates
from outskirts.llm.mixing import Mix
from outskirts.llm.quality_rules import plan_cascade
from outskirts.llm.queries import (
    MIN_QUALITY,
    SOURCE_WEIGHTS,
    quality_model,
    standard_tokenizer,
)
from outskirts.llm.tables import read_table
from outskirts.session import build_session
from outskirts.sources.scratch import write_scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the line-level quality model trained on the labels in `sf_dir`. Drops empty texts."""
    return docs.filter(quality_model(spark, sf_dir).score("text") >= MIN_QUALITY)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any default quality rule, including those with empty text."""
    return docs.filter(plan_cascade(docs).keeps("text"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source has its target share of the word count."""
    mixed = Mix(docs, SOURCE_WEIGHTS).documents()
    return (
        mixed.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else mixed
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning `doc_id`, `source`, `token_ids`, `n_tokens` and a lossless round-trip flag."""
    encoded = docs.select(
        "doc_id",
        "source",
        "text",
        standard_tokenizer(spark).round_trip("text").alias("trip"),
    )
    return encoded.select(
        "doc_id",
        "source",
        col("trip.ids").alias("token_ids"),
        size("trip.ids").cast("bigint").alias("n_tokens"),
        (col("trip.decoded") == coalesce("text", lit(""))).alias("is_lossless"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("quality_rules", apply_quality_rules),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents in `sf_dir`, writing intermediate results as Parquet to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = write_scratch(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and encode a corpus."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
