"""Mix sources at target weights into shards of fixed-length blocks, using words as tokens.

Each source's documents are concatenated in a seeded order and split into blocks. `block_schedule` assigns a block to
every slot of every shard, and the two are joined on source and block index. Only sizes are shuffled until the text is
requested, and no source is processed in a single task. The same rows and seed produce the same mix regardless of
partitioning.

A null source is treated as a separate source. A text without words has size 0 and is never sampled. Every row counts
as a document, including duplicates and rows without an id. Long documents span multiple blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from outskirts.arguments import ArgumentError, validate_count, validate_distance
from outskirts.functions.draws import DEFAULT_SEED
from outskirts.llm.block_schedule import SLOTS_SCHEMA, BlockSchedule
from outskirts.llm.texts import SPACE, WORD, Texts, map_texts
from outskirts.sources.scratch import write_scratch

# Weights by source, or a function that computes them from the source names (sorted by code point, None last).
Weights = (
    Mapping[str | None, float]
    | Callable[[list[str | None]], Mapping[str | None, float]]
)

# One row per source is collected to the driver, so inputs with more sources than this are rejected.
MAX_SOURCES = 100_000


def repeating_weights(*pattern: float) -> Weights:
    """Return a function that assigns weights to the sorted sources by cycling through `pattern`."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def capped_targets(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate `total` in proportion to `weights`, redistributing any excess over a cap to entries below theirs."""
    targets = [Fraction(0)] * len(caps)
    remaining_weight = sum(weights)
    for index in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: caps[i] / weights[i],
    ):
        targets[index] = min(total * weights[index] / remaining_weight, caps[index])
        total = total - targets[index]
        remaining_weight = remaining_weight - weights[index]
    return targets


class Mix:
    """A mix of `documents` (`doc_id`, `source`, `text`) with `scale` times their word count, allocated by `weights`.

    No word is sampled more than `max_epochs` times, and sources without a weight are excluded. Each source
    contributes its target word count, rounded to an integer.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: Weights,
        scale: float = 1,
        max_epochs: int = 3,
        block_words: int = 2_048,
        shard_blocks: int = 4_096,
        seed: int = DEFAULT_SEED,
    ) -> None:
        validate_distance("scale", scale)
        for name, value in {
            "max_epochs": max_epochs,
            "block_words": block_words,
            "shard_blocks": shard_blocks,
        }.items():
            validate_count(name, value, 1)
        validate_count("seed", seed, 0)
        self._documents = documents
        self._draw = xxhash64(lit(seed), "doc_id", "source", "text").alias("draw")

        size = map_texts(
            lambda texts: pa.array(Texts(texts).words.per_text), "bigint", "text"
        ).alias("size")
        doc_sizes = write_scratch(
            documents.select("doc_id", "source", self._draw, size)
        )
        totals = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("size"), count("*").alias("n_rows")
        )
        source_stats = sorted(
            totals.limit(MAX_SOURCES + 1).collect(),
            key=lambda row: (row.source is None, row.source),
        )
        if len(source_stats) > MAX_SOURCES:
            raise ArgumentError(f"a mix can have at most {MAX_SOURCES} sources")

        names = [row.source for row in source_stats]
        sizes = [row.size for row in source_stats]
        weights_by_source = weights(names) if callable(weights) else weights
        if not all(0 <= weight < float("inf") for weight in weights_by_source.values()):
            raise ArgumentError("weights must be finite and not negative")
        shares = [Fraction(str(weights_by_source.get(name, 0))) for name in names]
        targets = capped_targets(
            Fraction(str(scale)) * sum(sizes),
            shares,
            [max_epochs * size for size in sizes],
        )
        quotas = np.array([round(target) for target in targets], np.int64)
        self._schedule = BlockSchedule(
            np.array(sizes, np.int64), quotas, block_words, shard_blocks, seed
        )

        columns = {
            "source": pa.array(names, pa.string()),
            "source_index": np.arange(len(names)),
            "source_size": self._schedule.sizes,
            "target": np.array(targets, float),
            "bucket_bits": np.array(
                [(row.n_rows.bit_length() + 1) // 2 for row in source_stats], np.int32
            ),
        }
        self._sources = broadcast(
            documents.sparkSession.createDataFrame(pa.table(columns))
        )
        self._packed = write_scratch(self._pack(doc_sizes))

    def slots(self) -> DataFrame:
        """Return the `source_index`, `epoch`, `block` and `length` in words for each `shard` and `slot`."""
        schedule = self._schedule

        def generate_slots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from map(schedule.slots, batch["id"].to_pylist())

        return self._documents.sparkSession.range(schedule.n_shards).mapInArrow(
            generate_slots, SLOTS_SCHEMA
        )

    def spans(self) -> DataFrame:
        """Return the spans in each slot: `n_words` words of `doc_id` starting at `first_word`, placed at `offset`."""
        return self._spans().select(
            "shard",
            "slot",
            "offset",
            "source",
            "epoch",
            "doc_id",
            "first_word",
            "n_words",
        )

    def usage(self) -> DataFrame:
        """Return each input row's `doc_id`, `size` and words `taken`, with its `source`, `source_size` and `target`."""
        counts = self._spans("left").groupBy("source_index", "row_id", "doc_id", "size")
        counts = counts.agg(coalesce(F.sum("n_words"), lit(0)).alias("taken"))
        enriched = counts.join(self._sources, "source_index")
        return enriched.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return the `shard`, `slot`, `source` and `words` of each block in the mix."""
        spans = collect_list(
            struct("shard", "slot", "offset", "first_word", "n_words")
        ).alias("spans")
        rows = self._with_rows(
            self._spans().groupBy("row_id", "doc_id", "draw").agg(spans)
        )
        tokenized = rows.select(
            "row.source",
            "spans",
            regexp_extract_all("row.text", lit(WORD), 0).alias("words"),
        )
        # Wrap the words in an array so the text is tokenized once per document rather than once per span.
        sliced_spans = transform(
            array("words"),
            lambda words: transform(
                "spans", lambda span: span.withField("words", _slice_words(span, words))
            ),
        )
        ordered_words = sort_array(collect_list(struct("offset", "words")))["words"]
        exploded = tokenized.select("source", inline(sliced_spans[0]))
        return exploded.groupBy("shard", "slot", "source").agg(
            flatten(ordered_words).alias("words")
        )

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, with one row per document for each epoch that samples it.

        If a source's last epoch samples only some of a document's blocks, `text` contains only their words.
        """
        spans = sort_array(collect_list(struct("first_word", "n_words"))).alias("spans")
        grouped = self._spans().groupBy("row_id", "doc_id", "draw", "size", "epoch")
        rows = self._with_rows(grouped.agg(spans, F.sum("n_words").alias("taken")))
        excerpt = transform(
            array(regexp_extract_all("row.text", lit(f"{WORD}{SPACE}*"), 0)),
            lambda words: array_join(
                flatten(transform("spans", lambda span: _slice_words(span, words))), ""
            ),
        )
        text = when(col("taken") == col("size"), col("row.text")).otherwise(excerpt[0])
        return rows.select(inline(array(col("row").withField("text", text))))

    def _pack(self, doc_sizes: DataFrame) -> DataFrame:
        """Add each row's `start` offset within its source and a unique `row_id`.

        A source with n rows is split into about sqrt(n) buckets by the leading bits of the `draw` hash. Running sums
        within and across the buckets add up to the running sum over the whole source.
        """

        def exclusive_prefix_sum(partition_by: Sequence[str], *order_by: str) -> Column:
            window = (
                Window.partitionBy(*partition_by)
                .orderBy(*order_by)
                .rowsBetween(Window.unboundedPreceding, 0)
            )
            return F.sum("size").over(window) - col("size")

        sources = self._sources.select(
            col("source").alias("name"), "source_index", "bucket_bits"
        )
        rows = doc_sizes.join(sources, col("source").eqNullSafe(col("name")))
        rows = rows.withColumn("bucket", expr("shiftright(draw, 64 - bucket_bits)"))
        keys = ["source_index", "bucket"]
        buckets = rows.groupBy(*keys).agg(F.sum("size").alias("size"))
        buckets = buckets.select(
            *keys,
            exclusive_prefix_sum(["source_index"], "bucket").alias("bucket_start"),
        )
        start = col("bucket_start") + exclusive_prefix_sum(keys, "draw", "doc_id")
        packed = rows.join(buckets, keys).select(
            *doc_sizes.columns, "source_index", start.alias("start")
        )
        return packed.withColumn("row_id", monotonically_increasing_id())

    def _spans(self, how: str = "inner") -> DataFrame:
        block_words = self._schedule.block_words
        start = col("start")
        stop = col("start") + col("size")
        blocks = sequence(
            expr(f"start div {block_words}"),
            expr(f"(start + size - 1) div {block_words}"),
        )
        chunks = self._packed.withColumn(
            "block", explode_outer(when(stop > start, blocks))
        )
        block_start = col("block") * block_words
        chunks = chunks.withColumn("offset", greatest(start - block_start, lit(0)))
        # Empty documents have no block. Give them distinct join keys that match nothing, to avoid skew.
        chunks = chunks.withColumn("block", coalesce("block", -1 - col("row_id")))

        slots = self.slots().withColumnsRenamed(
            {"source_index": "slot_source", "block": "slot_block"}
        )
        same_block = (col("source_index") == col("slot_source")) & (
            col("block") == col("slot_block")
        )
        spans = chunks.join(
            slots.hint("merge"), same_block & (col("offset") < col("length")), how
        )
        n_words = when(
            col("length").isNotNull(),
            least(stop - block_start, "length") - col("offset"),
        )
        return spans.withColumns(
            {"first_word": block_start + col("offset") - start, "n_words": n_words}
        )

    def _with_rows(self, samples: DataFrame) -> DataFrame:
        """Join each sample to its full input `row`, deduplicating the input by id, source and text."""
        rows = self._documents.select(
            col("doc_id").alias("row_doc_id"), self._draw, struct("*").alias("row")
        )
        rows = rows.withColumnRenamed("draw", "row_draw").repartition("row_draw")
        rows = rows.dropDuplicates(["row_draw", "row_doc_id"])
        joined = samples.join(rows.hint("merge"), col("draw") == col("row_draw"))
        return joined.filter(coalesce(col("doc_id") == col("row_doc_id"), lit(True)))


def _slice_words(span: Column, words: Column) -> Column:
    return F.slice(
        words, span["first_word"].cast("int") + 1, span["n_words"].cast("int")
    )
