"""Streaming samplers whose state stays small regardless of stream length.

Each batch is filtered against the state without shuffling by item, so frequent items do not become hot keys.
The input has a unique `seq` and an `item`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import asdict

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from outskirts.arguments import Share, validate_count
from outskirts.functions.draws import DEFAULT_SEED
from outskirts.operators import reservoir, sticky
from outskirts.operators.joins import lookup
from outskirts.sources.files import fingerprint
from outskirts.sources.scratch import checkpoint_with_count
from outskirts.streaming.job import StreamJob
from outskirts.streaming.summaries import SummaryJob


class ReservoirSampler(SummaryJob):
    """Maintains a uniform sample of size 1/phi over all items so far, identical to sampling the full table."""

    def __init__(
        self, spark: SparkSession, folder: str, phi: Share, seed: int = DEFAULT_SEED
    ) -> None:
        size = reservoir.reservoir_size(phi)

        def take_bottom_k(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sample_batches = []
            for batch in filter(len, batches):
                candidates = pa.Table.from_batches([*sample_batches, batch])
                sort_keys = [("priority", "ascending"), ("seq", "ascending")]
                sample_batches = candidates.take(
                    pc.select_k_unstable(candidates, size, sort_keys)
                ).to_batches()
            yield from sample_batches

        super().__init__(
            spark,
            folder,
            "seq bigint, item bigint, priority double",
            take_bottom_k,
            size=size,
            seed=seed,
        )
        self.seed = seed

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return super().transform(
            reservoir.with_priority(
                stream_df.filter(col("item").isNotNull()), seed=self.seed
            )
        )

    def sample(self) -> DataFrame:
        """Return the `seq` and `item` of the sampled occurrences."""
        return self.summary().drop("priority")


class StickySampler(StreamJob):
    """Maintains the sticky sampling table for a stream of known length `n_items`. Only tracked items have state."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        guarantee: sticky.ErrorBounds,
        n_items: int,
        seed: int = DEFAULT_SEED,
    ) -> None:
        validate_count("the stream length", n_items, 0)
        super().__init__(spark, folder, n_items=n_items, seed=seed, **asdict(guarantee))
        self.guarantee = guarantee
        self.n_items = n_items
        self.seed = seed
        self.table = self.state_table("tracked", "item bigint, est_freq bigint")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(col("item").isNotNull()).select("seq", "item")

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        rate = self.guarantee.rate(self.n_items)
        self.table.replace(
            sticky.update_counts(self.table.read(), batch_df, rate, seed=self.seed),
            batch_name,
        )

    def estimates(self) -> DataFrame:
        """Return every tracked `item` with its `est_freq`. `is_reported` flags the items reported as frequent."""
        return self.table.read().withColumn(
            "is_reported", self.guarantee.is_reported(self.n_items)
        )


class PortStickySampler(StreamJob):
    """Maintains one sticky sampling table per `port`. `lengths` provides the expected `n_items` for each port."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        guarantee: sticky.ErrorBounds,
        lengths: DataFrame,
        seed: int = DEFAULT_SEED,
    ) -> None:
        self.lengths, self.n_ports = checkpoint_with_count(
            lengths.select("port", "n_items")
        )
        super().__init__(
            spark,
            folder,
            lengths=fingerprint(self.lengths),
            seed=seed,
            **asdict(guarantee),
        )
        self.guarantee = guarantee
        self.seed = seed
        self.table = self.state_table(
            "tracked", "port bigint, item bigint, est_freq bigint"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(col("item").isNotNull()).select("seq", "port", "item")

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        rate = self.guarantee.rate(col("n_items"))
        self.table.replace(
            sticky.update_counts(
                self.table.read(), self._sized(batch_df), rate, ["port"], self.seed
            ),
            batch_name,
        )

    def frequent_items(self) -> DataFrame:
        """Return the items reported as frequent for each `port`, with `est_freq` and the port's `n_items`."""
        return self._sized(self.table.read()).filter(
            self.guarantee.is_reported(col("n_items"))
        )

    def _sized(self, df: DataFrame) -> DataFrame:
        return lookup(df, self.lengths, ["port"], table_rows=self.n_ports)
