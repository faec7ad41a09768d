"""Incremental maintenance of a stream's exact histogram, reservoir sample and sticky sampling table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from outskirts.operators import reservoir, sticky
from outskirts.operators.frequent import item_counts
from outskirts.sources.results import MAX_UPSERTS
from outskirts.streaming.job import StreamJob


class ItemSummaries(StreamJob):
    """Base class for jobs that compute all three summaries over the same `n` items.

    Each batch appends its partial counts to `counts`. Its final write overwrites `table` with the reservoir, the
    sticky sampling table and one row of the integer columns that a subclass lists in `progress`. A batch that is
    retried after a crash skips the writes it already completed.
    """

    progress: Sequence[str]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n: int,
        guarantee: sticky.ErrorBounds,
        seed: int,
        **arguments: object,
    ) -> None:
        super().__init__(
            spark, folder, n=n, seed=seed, **asdict(guarantee), **arguments
        )
        self.n = n
        self.guarantee = guarantee
        self.seed = seed
        self.counts = self.state_table("counts", "item bigint, freq bigint")
        bigint_fields = ", ".join(
            f"{name} bigint" for name in ("item", "est_freq", "seq", *self.progress)
        )
        self.table = self.state_table("samplers", f"{bigint_fields}, priority double")

    def histogram(self) -> DataFrame:
        """Return every `item` seen so far with its exact `freq`."""
        return self.counts.read().groupBy("item").agg(F.sum("freq").alias("freq"))

    def sample(self) -> DataFrame:
        """Return the `seq`, `item` and `priority` of each occurrence in the reservoir."""
        return self.table.read().select("seq", "item", "priority").dropna()

    def tracked(self) -> DataFrame:
        """Return the sticky sampling table: every tracked `item` with its `est_freq`."""
        return self.table.read().select("item", "est_freq").dropna()

    def _stored_progress(self) -> Row | None:
        return (
            self.table.read().select(*self.progress).dropna(how="all").first()
            if self.table.writes
            else None
        )

    def _sample_after(self, items_df: DataFrame, n_seen: int) -> DataFrame:
        """Return the reservoir updated with `items_df`. `n_seen` is the stream length including those items."""
        candidates_df = reservoir.with_priority(items_df, seed=self.seed).unionByName(
            self.sample()
        )
        return reservoir.sample_by_priority(
            candidates_df, min(reservoir.reservoir_size(self.guarantee.phi), n_seen)
        )

    def _table_after(
        self, items_df: DataFrame, n_seen: int, *extra_progress: int | None
    ) -> DataFrame:
        """Return the contents of `table` updated with `items_df`. The first `progress` value is the stream length."""
        tracked_df = sticky.update_counts(
            self.tracked(), items_df, self.guarantee.rate(self.n), seed=self.seed
        )
        samplers_df = tracked_df.unionByName(
            self._sample_after(items_df, n_seen), allowMissingColumns=True
        )
        progress_df = self.spark.range(1, numPartitions=1).select(
            *map(lit, (n_seen, *extra_progress))
        )
        return samplers_df.unionByName(
            progress_df.toDF(*self.progress), allowMissingColumns=True
        )

    def _add_counts(self, items_df: DataFrame, name: str) -> None:
        if len(self.counts.current_writes()) > MAX_UPSERTS and not self.counts.has(
            name
        ):
            self.counts.replace(self.histogram())
        self.counts.append(item_counts(items_df), name)
