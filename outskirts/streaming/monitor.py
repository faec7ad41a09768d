"""Periodic snapshots that compare exact counts with the state of both samplers as a stream advances."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from outskirts.arguments import validate_count
from outskirts.functions.counting import total
from outskirts.functions.draws import DEFAULT_SEED
from outskirts.operators import sticky
from outskirts.operators.joins import lookup, union_all
from outskirts.operators.positions import lookup_by_position
from outskirts.sources.results import ResultTable
from outskirts.sources.scratch import checkpoint_with_count, run_concurrently
from outskirts.streaming.item_summaries import ItemSummaries

SNAPSHOT_COLUMNS = (
    "tenth",
    "item",
    "freq",
    "n_sampled",
    "est_freq",
    "n_seen",
    "n_distinct",
)


class DecileBoundary(NamedTuple):
    """The last row of a stream decile: the decile number (`tenth`), the row's position (`n_seen`) and its `seq`."""

    tenth: int
    n_seen: int
    seq: int


class SummaryMonitor(ItemSummaries):
    """Maintains all three summaries of a stream of `n` items, and appends them to `snapshots` after each decile.

    The input has a unique `seq` and an `item`; null items are ignored. Rows are ordered by batch arrival, then by
    `seq`, and the job stops at item `n`. Snapshots are taken exactly at the decile boundary, even mid-batch.

    A snapshot has a row for each item that is frequent, sampled or tracked: its exact `freq`, its `n_sampled`
    occurrences in the reservoir and its sticky sampling `est_freq`, along with the stream's `n_seen` occurrences
    and `n_distinct` items.
    """

    progress = ("n_seen",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n: int,
        guarantee: sticky.ErrorBounds,
        seed: int = DEFAULT_SEED,
    ) -> None:
        validate_count("the stream length", n, 0)
        super().__init__(spark, folder, n, guarantee, seed)
        schema = ", ".join(f"{name} bigint" for name in SNAPSHOT_COLUMNS)
        self.snapshots = ResultTable(spark, f"{folder}/snapshots", schema)
        (self.n_seen,) = self._stored_progress() or (0,)

    @property
    def is_finished(self) -> bool:
        return self.n_seen >= self.n

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(col("item").isNotNull()).select("seq", "item")

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        items_df, n_items = checkpoint_with_count(batch_df)
        boundaries = self._marks_in(items_df, n_items)
        n_seen = min(self.n_seen + n_items, self.n)
        if self.n_seen + n_items > self.n:
            items_df = items_df.filter(col("seq") <= boundaries[-1].seq)

        def write_summaries() -> None:
            # Snapshots are computed from the pre-batch counts, so they must be written first.
            if boundaries and not self.snapshots.has(batch_name):
                self.snapshots.append(
                    self._snapshots_at(boundaries, items_df), batch_name
                )
            self._add_counts(items_df, batch_name)

        samplers_df, _ = run_concurrently(
            self.spark, lambda: self._table_after(items_df, n_seen), write_summaries
        )
        self.table.replace(samplers_df, batch_name)
        self.n_seen = n_seen

    def _marks_in(self, items_df: DataFrame, n_items: int) -> list[DecileBoundary]:
        """Return the decile boundaries that fall within the next `n_items` items, in order."""
        offsets = {
            decile: math.ceil(Fraction(decile * self.n, 10)) - self.n_seen
            for decile in range(1, 11)
        }
        targets = [
            {"tenth": decile, "position": offset}
            for decile, offset in offsets.items()
            if 0 < offset <= n_items
        ]
        rows = (
            lookup_by_position(
                items_df, self.spark.createDataFrame(pa.Table.from_pylist(targets))
            ).collect()
            if targets
            else []
        )
        return sorted(
            DecileBoundary(row.tenth, self.n_seen + row.position, row.seq)
            for row in rows
        )

    def _snapshots_at(
        self, boundaries: Sequence[DecileBoundary], items_df: DataFrame
    ) -> DataFrame:
        """Compute all snapshots for a batch in a single aggregation over the stored summaries and `items_df`."""
        seq = col("seq")
        counted_df = sticky.counted_occurrences(
            self.tracked(), items_df, self.guarantee.rate(self.n), seed=self.seed
        )
        dfs = [self.counts.read(), items_df.withColumn("freq", lit(1))]
        dfs += [self.tracked(), counted_df.withColumn("est_freq", lit(1))]
        for boundary in boundaries:
            sample_df = self._sample_after(
                items_df.filter(seq <= boundary.seq), boundary.n_seen
            )
            dfs.append(
                sample_df.select("item", lit(boundary.tenth).alias("sampled_at"))
            )

        def aggregate_at(boundary: DecileBoundary) -> Column:
            is_seen = seq.isNull() | (seq <= boundary.seq)
            return struct(
                lit(boundary.tenth).alias("tenth"),
                lit(boundary.n_seen).cast("bigint").alias("n_seen"),
                lit(math.ceil(self.guarantee.phi * boundary.n_seen))
                .cast("bigint")
                .alias("threshold"),
                total("freq", is_seen).alias("freq"),
                count_if(col("sampled_at") == boundary.tenth).alias("n_sampled"),
                total("est_freq", is_seen).alias("est_freq"),
            )

        by_item = union_all(dfs, pad=True).groupBy("item")
        states_df = by_item.agg(
            array(*map(aggregate_at, boundaries)).alias("states")
        ).select("item", inline("states"))
        distinct_counts_df = states_df.groupBy("tenth").agg(
            count_if(col("freq") > 0).alias("n_distinct")
        )
        snapshots_df = states_df.filter(
            "freq >= threshold OR n_sampled > 0 OR est_freq > 0"
        )
        return lookup(
            snapshots_df, distinct_counts_df, ["tenth"], table_rows=len(boundaries)
        )
