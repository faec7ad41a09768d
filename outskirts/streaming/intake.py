"""Item ingestion: parse raw lines into a typed table, or take the first n items of a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from outskirts.arguments import validate_count
from outskirts.operators.positions import first_n
from outskirts.sources.lines import (
    BAD_ITEM_LINE_SCHEMA,
    bad_lines,
    filter_valid_lines,
    parse_item_lines,
    raise_on_bad_lines,
)
from outskirts.sources.results import ResultTable
from outskirts.sources.scratch import cached
from outskirts.streaming.job import StreamJob, deduplicate


class ItemIngest(StreamJob):
    """Appends each parsed item to `table` exactly once, and each bad line to `quarantine`.

    The input has `seq`, `received_at` and `line` columns and may arrive out of order. With `strict`, a bad line
    fails the batch.
    """

    def __init__(self, spark: SparkSession, folder: str, strict: bool = False) -> None:
        super().__init__(spark, folder)
        self.strict = strict
        self.quarantine = ResultTable(
            spark, f"{folder}/bad_lines", BAD_ITEM_LINE_SCHEMA
        )
        self.table = ResultTable(
            spark,
            f"{folder}/items",
            "seq bigint, received_at timestamp_ntz, item bigint",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate(parse_item_lines(stream_df), "seq")

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df):
            if self.strict:
                raise_on_bad_lines(batch_df)
            self.quarantine.append(bad_lines(batch_df), batch_name)
            self.table.append(filter_valid_lines(batch_df), batch_name)


class FirstNItems(StreamJob):
    """Appends the first `n` items to `table` with their global `position` in the stream, then stops.

    The input has a unique `seq` and an `item`. Rows are ordered by batch arrival, then by `seq` within a batch.
    """

    def __init__(self, spark: SparkSession, folder: str, n: int) -> None:
        validate_count("n", n, 1)
        super().__init__(spark, folder, n=n)
        self.n = n
        self.table = ResultTable(
            spark, f"{folder}/items", "seq bigint, position bigint, item bigint"
        )
        self.n_taken = self.table.read().count() if self.table.writes else 0

    @property
    def is_finished(self) -> bool:
        return self.n_taken >= self.n

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(col("item").isNotNull()).select("seq", "item")

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        observation = Observation()
        ranked_df = first_n(batch_df, self.n - self.n_taken).withColumn(
            "position", col("position") + self.n_taken
        )
        self.table.append(
            ranked_df.observe(observation, count("*").alias("n_rows")), batch_name
        )
        self.n_taken += observation.get["n_rows"]
