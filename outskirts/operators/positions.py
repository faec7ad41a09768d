"""Consecutive row positions in arrival order, without a single-partition global sort.

Sequence numbers are unique, so a block of 2**20 consecutive numbers has at most that many rows. Rows are numbered
within their block, blocks within spans of 2**22 blocks, and spans among the 2**22 that 64 bits allow. Window
partitions are therefore limited to about four million rows, regardless of table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, row_number, sequence, shiftright

from outskirts.arguments import validate_count
from outskirts.limits import BROADCAST_ROWS, TASK_ROWS
from outskirts.operators.joins import lookup
from outskirts.sources.scratch import checkpoint_with_count

BLOCK_BITS = 20
SPAN_BITS = 22


def first_n(items: DataFrame, n: int) -> DataFrame:
    """Return the first `n` rows by `seq`, with their 1-based `position`."""
    validate_count("n", n, 0)
    blocks, n_blocks = _compute_block_offsets(items, [])
    return _with_position(
        items, blocks.filter(col("n_before") < n), n_blocks, []
    ).filter(col("position") <= n)


def lookup_by_position(
    items: DataFrame, requests: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each row of `requests` to the item at its `position`. Only blocks with a requested item are shuffled."""
    blocks, n_blocks = _compute_block_offsets(items, by)
    block_start = col("n_before") + 1
    block_end = col("n_before") + col("size")
    # Bin the positions to turn the range join into an equi-join. Each block overlaps at most two bins.
    bins = explode(
        sequence(shiftright(block_start, BLOCK_BITS), shiftright(block_end, BLOCK_BITS))
    )
    positions = requests.select(
        *by, "position", shiftright("position", BLOCK_BITS).alias("stretch")
    )
    candidates = blocks.withColumn("stretch", bins).join(positions, [*by, "stretch"])
    matched_blocks = (
        candidates.filter(col("position").between(block_start, block_end))
        .select(*blocks.columns)
        .distinct()
    )
    max_matched_blocks = n_blocks if n_blocks <= BROADCAST_ROWS.of(items) else None
    return _with_position(items, matched_blocks, max_matched_blocks, by).join(
        requests, [*by, "position"]
    )


def _with_block(items: DataFrame) -> DataFrame:
    return items.withColumn("block", shiftright("seq", BLOCK_BITS))


def _compute_block_offsets(
    items: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return each non-empty `block` with its `size` and row offset `n_before`, and the number of blocks."""

    def count_preceding_rows(order_by: str, *partition_by: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy(*by, *partition_by).orderBy(order_by)
        ) - col("size")

    blocks, n_blocks = checkpoint_with_count(
        _with_block(items).groupBy(*by, "block").agg(count("*").alias("size"))
    )
    if n_blocks <= TASK_ROWS.of(items):
        return (
            blocks.coalesce(1).withColumn("n_before", count_preceding_rows("block")),
            n_blocks,
        )
    blocks_with_span = blocks.withColumn("span", shiftright("block", SPAN_BITS))
    spans = blocks_with_span.groupBy(*by, "span").agg(F.sum("size").alias("size"))
    spans = spans.select(*by, "span", count_preceding_rows("span").alias("before_span"))
    offset = col("before_span") + count_preceding_rows("block", "span")
    return (
        blocks_with_span.join(spans, [*by, "span"]).select(
            *blocks.columns, offset.alias("n_before")
        ),
        n_blocks,
    )


def _with_position(
    items: DataFrame, blocks: DataFrame, n_blocks: int | None, by: Sequence[str]
) -> DataFrame:
    """Return the items in the given `blocks`, with their `position`."""
    block_items = lookup(
        _with_block(items), blocks.drop("size"), [*by, "block"], table_rows=n_blocks
    )
    position_in_block = row_number().over(
        Window.partitionBy(*by, "block").orderBy("seq")
    )
    return block_items.select(
        *items.columns, (col("n_before") + position_in_block).alias("position")
    )
