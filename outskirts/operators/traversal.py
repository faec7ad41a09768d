"""Exact farthest-first traversal (Gonzalez, 1985) of tables and groups of any size.

The traversal starts at the first point and repeatedly adds the point farthest from all centers selected so far. A
naive implementation scans the data once per center. This one iteratively refines a tentative sequence instead:

1. Each slice of the points is traversed with the tentative centers. Points selected from the slice become candidates.
2. The top candidates at each rank are added to a small pool, which is traversed to get the next tentative centers.

When no slice produces a candidate, the sequence is the exact traversal. Each pass corrects at least the first wrong
center, and in practice most of them: 30 centers take about 5 passes and 100 about 7, regardless of the input size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from outskirts.arguments import validate_count
from outskirts.kernels import traversal as kernel
from outskirts.limits import TASK_ROWS
from outskirts.operators.joins import lookup, union_all
from outskirts.operators.ranking import top_per_group
from outskirts.sources.results import empty_dataframe
from outskirts.sources.scratch import cached, checkpoint, checkpoint_with_count

# Candidates retained per rank and pass. One is enough for an exact result; more speed up convergence.
CHALLENGERS_PER_RANK = 32


def farthest_first(
    points: DataFrame,
    k: int,
    *,
    order: Sequence[str] = ("point_id",),
    max_rows: int | None = None,
) -> DataFrame:
    """Select up to `k` centers at distinct locations, with `rank` and the `squared_radius` after each selection.

    `order` lists numeric columns that identify a point; their sort order sets the starting point and breaks ties.
    `max_rows` is an upper bound on the number of points, if known; a small table needs a single pass.
    """
    validate_count("K", k, 1)
    slice_rows = TASK_ROWS.of(points)
    if max_rows is not None and max_rows <= slice_rows:
        return _traverse_groups(points, k, [], order).drop("gap")

    def find_candidates(centers: pa.Table | None) -> pa.Table:
        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for point_slice in kernel.coalesce_batches(batches, slice_rows):
                yield from kernel.farthest_first_traversal(
                    point_slice, k + 1, order, centers
                ).to_batches()

        return _strongest(
            points.mapInArrow(scan_partition, _pick_schema(points)), [], order
        ).toArrow()

    # Select one extra center, because its distance is the radius of the first k.
    centers, candidate_pool = None, []
    while (candidates := find_candidates(centers)).num_rows:
        candidate_pool.append(candidates)
        centers = kernel.farthest_first_traversal(
            pa.concat_tables(candidate_pool), k + 1, order
        )
    centers_df = points.sparkSession.createDataFrame(
        centers or [], _pick_schema(points)
    )
    return centers_df.filter(col("rank") <= k).drop("gap")


def farthest_first_by(
    points: DataFrame,
    k: int | str,
    by: Sequence[str],
    *,
    order: Sequence[str] = ("point_id",),
    max_rows: int | None = None,
) -> DataFrame:
    """Run `farthest_first` within each group. `k` is a number, or the name of the `by` column that holds it.

    Groups that fit in a task are traversed in one pass, and larger ones in slices. `max_rows` is an
    upper bound on the size of a group, if known.
    """
    if not isinstance(k, str):
        validate_count("K", k, 1)
    slice_rows = TASK_ROWS.of(points)
    n_large = 0
    if max_rows is None or max_rows > slice_rows:
        slice_counts = points.groupBy(*by).agg(
            ceil(count("*") / slice_rows).alias("n_slices")
        )
        large_groups, n_large = checkpoint_with_count(
            slice_counts.filter(col("n_slices") > 1)
        )
    if not n_large:
        return _traverse_groups(points, k, by, order).drop("gap")
    small_group_centers = _traverse_groups(
        lookup(points, large_groups, by, "anti", table_rows=n_large), k, by, order
    )
    return small_group_centers.unionByName(
        _traverse_in_slices(points, large_groups, n_large, k, by, order)
    ).drop("gap")


def _traverse_groups(
    points: DataFrame,
    k: int | str,
    by: Sequence[str],
    order: Sequence[str],
    n_extra: int = 0,
) -> DataFrame:
    """Traverse groups that each fit in a task, selecting up to `k + n_extra` centers per group.

    Groups are sorted and passed to the kernel in batches, because per-call overhead dominates for small groups.
    """
    partitioned = points.repartition(*by) if by else points.repartition(1)
    return partitioned.sortWithinPartitions(*by, *order).mapInArrow(
        lambda batches: kernel.traverse_groups(batches, k, by, n_extra),
        _pick_schema(points),
    )


def _traverse_in_slices(
    points: DataFrame,
    large_groups: DataFrame,
    n_large: int,
    k: int | str,
    by: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Refine the centers of all `large_groups` at once, keeping candidates and tentative centers distributed."""

    def traverse_slice(
        group_key: tuple[pa.Scalar, ...], point_slice: pa.Table, centers: pa.Table
    ) -> pa.Table:
        group_k = group_key[by.index(k)].as_py() if isinstance(k, str) else k
        return kernel.farthest_first_traversal(
            point_slice.drop_columns("slice"), group_k + 1, order, centers
        )

    with_slice_counts = lookup(points, large_groups, by, table_rows=n_large)
    sliced = with_slice_counts.select(
        *points.columns, pmod(xxhash64(*order), "n_slices").alias("slice")
    )
    slice_ids = explode(sequence(lit(0), col("n_slices") - 1)).alias("slice")
    # Re-alias the columns to avoid ambiguous references, since both sides of the cogroup share the same lineage.
    aliased_columns = [col(name).alias(name) for name in points.columns]
    centers, candidate_pool = (
        empty_dataframe(points.sparkSession, _pick_schema(points)),
        [],
    )
    active_groups = large_groups
    with cached(
        sliced.repartition(*by, "slice").sortWithinPartitions(*by, "slice")
    ) as slices:
        while True:
            active_slices = lookup(
                slices, active_groups, by, "semi", table_rows=n_large
            )
            replicated = lookup(centers, active_groups, by, table_rows=n_large).select(
                *aliased_columns, slice_ids
            )
            cogrouped = active_slices.groupBy(*by, "slice").cogroup(
                replicated.groupBy(*by, "slice")
            )
            candidates, n_candidates = checkpoint_with_count(
                _strongest(
                    cogrouped.applyInArrow(traverse_slice, centers.schema), by, order
                )
            )
            if not n_candidates:
                return centers.filter(
                    col("rank") <= (col(k) if isinstance(k, str) else k)
                )
            candidate_pool.append(candidates)
            centers = checkpoint(
                _traverse_groups(union_all(candidate_pool), k, by, order, n_extra=1)
            )
            active_groups = large_groups.join(candidates, list(by), "semi")


def _strongest(picked: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the candidates selected at the largest distances for each group and rank."""
    top_candidates = top_per_group(
        picked, CHALLENGERS_PER_RANK, [desc("gap"), *order], [*by, "rank"], "place"
    )
    return top_candidates.drop("place", "rank", "gap", "squared_radius")


def _pick_schema(points: DataFrame) -> StructType:
    return StructType(
        [*points.schema, *StructType.fromDDL(kernel.PICK_FIELDS)]
    ).toNullable()
