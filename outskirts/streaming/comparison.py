"""Exact counting, reservoir sampling and sticky sampling of the first n items, in one pass over a stream of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from outskirts.arguments import validate_count
from outskirts.functions.draws import DEFAULT_SEED
from outskirts.operators import sticky
from outskirts.operators.comparison import summarize_methods
from outskirts.operators.ranking import nth_largest
from outskirts.sources.lines import (
    BAD_ITEM_LINE_SCHEMA,
    bad_lines,
    filter_valid_lines,
    parse_item_lines,
    raise_on_bad_lines,
)
from outskirts.sources.results import ResultTable
from outskirts.sources.scratch import checkpoint_with_metrics, run_concurrently
from outskirts.streaming.item_summaries import ItemSummaries


class MethodComparison(ItemSummaries):
    """Runs all three methods on the same `n` items, then stops. Each batch updates all three summaries.

    The input has `line` and `seq` columns, and duplicates are counted once. If `seq` is missing, it is generated from
    the row order within each batch. Bad lines before the last item go to `quarantine`, or fail a `strict` run.

    Processed `seq` values are written to a table that is read for deduplication only when a later batch starts at
    or below the high-water mark.
    """

    progress = ("n_taken", "n_bad", "last_seq")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n: int,
        guarantee: sticky.ErrorBounds,
        strict: bool = False,
        seed: int = DEFAULT_SEED,
    ) -> None:
        validate_count("n", n, 1)
        super().__init__(spark, folder, n, guarantee, seed)
        self.strict = strict
        self.quarantine = ResultTable(
            spark, f"{folder}/bad_lines", BAD_ITEM_LINE_SCHEMA
        )
        self._arrivals = ResultTable(
            spark, f"{folder}/arrivals", "seq bigint, batch string"
        )
        self.n_taken, self.n_bad, self._last_seq = self._stored_progress() or (
            0,
            0,
            None,
        )

    @property
    def is_finished(self) -> bool:
        return self.n_taken >= self.n

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parse_item_lines(stream_df)

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        lines_df, metrics = self._consumed(batch_df, batch_name)
        if self.strict and metrics.n_bad:
            raise_on_bad_lines(lines_df)
        items_df = filter_valid_lines(lines_df).select("seq", "item")
        last_seq = max(
            (seq for seq in (self._last_seq, metrics.last_seq) if seq is not None),
            default=None,
        )
        progress = self.n_taken + metrics.n_items, self.n_bad + metrics.n_bad, last_seq

        samplers_df, *_ = run_concurrently(
            self.spark,
            lambda: self._table_after(items_df, *progress),
            lambda: self._add_counts(items_df, batch_name),
            lambda: self._arrivals.append(
                lines_df.withColumn("batch", lit(batch_name)), batch_name
            ),
            lambda: self.quarantine.append(bad_lines(lines_df), batch_name),
        )
        self.table.replace(samplers_df, batch_name)
        self.n_taken, self.n_bad, self._last_seq = progress

    def methods(self) -> DataFrame:
        """Return the same result as `comparison.run_methods` for the items processed so far."""
        samplers_df = self.table.read().filter(col("item").isNotNull())
        by_item = (
            self.counts.read()
            .unionByName(samplers_df, allowMissingColumns=True)
            .groupBy("item")
        )
        item_stats_df = by_item.agg(
            F.sum("freq").alias("freq"),
            count("priority").alias("n_sampled"),
            F.max("est_freq").alias("est_freq"),
        )
        return summarize_methods(item_stats_df, self.guarantee, self.n_taken)

    def _consumed(self, batch_df: DataFrame, batch_name: str) -> tuple[DataFrame, Row]:
        """Return the batch's deduplicated lines up to and including item n, with their `_checkpoint_lines` metrics."""
        seq = col("seq")
        n_remaining = self.n - self.n_taken
        if "seq" not in batch_df.columns:
            batch_df = batch_df.withColumn(
                "seq", (self._last_seq or 0) + 1 + monotonically_increasing_id()
            )
        lines_df, metrics = _checkpoint_lines(
            batch_df.select("seq", "item", "line", "fault").distinct()
        )
        if (
            None not in (self._last_seq, metrics.first_seq)
            and metrics.first_seq <= self._last_seq
        ):
            seen_df = self._arrivals.read().filter(
                (col("batch") != batch_name) & (seq >= metrics.first_seq)
            )
            lines_df, metrics = _checkpoint_lines(lines_df.join(seen_df, "seq", "anti"))
        if metrics.n_items >= n_remaining:
            cutoff_seq = nth_largest(
                filter_valid_lines(lines_df), "seq", metrics.n_items - n_remaining + 1
            )
            lines_df, metrics = _checkpoint_lines(lines_df.filter(seq <= cutoff_seq))
        return lines_df, metrics


def _checkpoint_lines(lines_df: DataFrame) -> tuple[DataFrame, Row]:
    return checkpoint_with_metrics(
        lines_df,
        n_items=count("item"),
        n_bad=count("fault"),
        first_seq=F.min("seq"),
        last_seq=F.max("seq"),
    )
