"""Streaming jobs whose entire state is a single mergeable summary of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructField, StructType

from outskirts.sources.files import Folder
from outskirts.sources.results import empty_dataframe
from outskirts.streaming.job import StreamJob

# Reduces rows to a bounded number with the same schema. Folding partial results must equal folding the full input.
Fold = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# The summary is small, so snapshot it and clean up old state versions on every commit. Spark's background
# maintenance would never run for a short-lived job that is started each time new data arrives.
SUMMARY_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.minDeltasForSnapshot": "0",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    "spark.sql.streaming.minBatchesToRetain": "2",
    "spark.sql.shuffle.partitions": "1",
}


class SummaryJob(StreamJob):
    """Pre-aggregates each partition of a micro-batch and merges the results into Spark's state store.

    Spark commits the state with each batch and cleans up old versions, so state size stays bounded across any
    number of batches and restarts.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        fold: Fold,
        **kwargs: object,
    ) -> None:
        super().__init__(spark, folder, **kwargs)
        self._schema = StructType.fromDDL(schema)
        self._fold = fold

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the stateful merge to `stream_df`, which must contain the summary's columns."""
        fold = self._fold
        arrow_schema = to_arrow_schema(self._schema)

        def update_state(
            _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            def iter_batches() -> Iterator[pa.RecordBatch]:
                if state.exists:
                    yield pa.record_batch(list(state.get), schema=arrow_schema)
                yield from (
                    pa.RecordBatch.from_pandas(
                        pdf, arrow_schema
                    ).replace_schema_metadata()
                    for pdf in pdfs
                )

            state.update(
                tuple(pa.Table.from_batches(fold(iter_batches())).to_pydict().values())
            )
            return iter(())

        state_schema = StructType(
            [
                StructField(field.name, ArrayType(field.dataType))
                for field in self._schema
            ]
        )
        partials = (
            stream_df.select(*self._schema.names)
            .mapInArrow(fold, self._schema)
            .withColumn("whole", lit(True))
        )
        return partials.groupBy("whole").applyInPandasWithState(
            update_state,
            "whole boolean",
            state_schema,
            self.output_mode,
            GroupStateTimeout.NoTimeout,
        )

    def has_processed(self, batch_name: str) -> bool:
        return False

    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        self.compute(batch_df)

    def summary(self) -> DataFrame:
        """Read the summary of all committed batches from the state store."""
        checkpoint_path = f"{self.folder}/checkpoint"
        if not any(
            map(str.isdigit, Folder(self.spark, f"{checkpoint_path}/commits").names())
        ):
            return empty_dataframe(self.spark, self._schema)
        state_df = self.spark.read.load(checkpoint_path, "statestore").select(
            "value.groupState.*"
        )
        return state_df.select(inline(arrays_zip(*self._schema.names)))

    def _settings(self) -> dict[str, str]:
        return super()._settings() | SUMMARY_SETTINGS
