"""Nearest-neighbor search within k-d tree leaves (small groups of nearby points)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from outskirts.kernels.distances import coordinates, squared_distance_blocks


def split_into_leaves(points: pa.Table, m: int, leaf_size: int) -> pa.RecordBatch:
    """Partition the points into leaves and return each leaf's bounding box and `members`.

    A member is a row of `points` plus its `bound`: the squared distance to its `m`-th nearest neighbor in the leaf.
    """
    x, y = coordinates(points)

    def iter_leaves(rows: np.ndarray) -> Iterator[np.ndarray]:
        if len(rows) <= leaf_size:
            yield rows
        else:
            split_order = np.argpartition(
                max(x[rows], y[rows], key=np.ptp), len(rows) // 2
            )
            for half in np.split(rows[split_order], [len(rows) // 2]):
                yield from iter_leaves(half)

    leaves = list(iter_leaves(np.arange(len(x))))
    bounds = np.full(len(x), np.inf)
    for leaf in leaves:
        if len(leaf) > m:
            leaf_coords = x[leaf], y[leaf]
            for rows, block in squared_distance_blocks(leaf_coords, leaf_coords):
                bounds[leaf[rows]] = np.partition(block, m, axis=1)[:, m]

    order = np.concatenate(leaves)
    offsets = np.cumsum([0, *map(len, leaves)])
    bbox_columns = {
        f"{stat}_{axis}": ufunc.reduceat(values[order], offsets[:-1])
        for axis, values in zip("xy", (x, y))
        for stat, ufunc in (("min", np.minimum), ("max", np.maximum))
    }
    members = (
        points.append_column("bound", [bounds])
        .take(order)
        .to_struct_array()
        .combine_chunks()
    )
    return pa.record_batch(
        {**bbox_columns, "members": pa.ListArray.from_arrays(offsets, members)}
    )


def nearest_in_leaves(leaves: pa.RecordBatch, n: int) -> pa.RecordBatch:
    """Find the `n` nearest leaf members, plus ties, within the bound of each query point in `visitors`.

    Every other column of `leaves` lists one field of the members. Each output row has a member's fields, the query
    point id `visitor`, and the squared distance `d2` between the two.
    """
    candidates, member_offset = [], 0
    for queries, *axes in zip(leaves["visitors"], leaves["x"], leaves["y"]):
        ids, x, y, bounds = (
            queries.values.field(name).to_numpy()
            for name in ("visitor", "x", "y", "bound")
        )
        member_coords = tuple(axis.values.to_numpy() for axis in axes)
        kth = min(n, len(member_coords[0])) - 1
        for rows, block in squared_distance_blocks((x, y), member_coords):
            thresholds = np.minimum(
                np.partition(block, kth, axis=1)[:, kth], bounds[rows]
            )
            query_idx, member_idx = np.nonzero(block <= thresholds[:, None])
            candidates.append(
                (
                    ids[rows][query_idx],
                    member_offset + member_idx,
                    block[query_idx, member_idx],
                )
            )
        member_offset += len(member_coords[0])

    ids, members, sq_dists = map(np.concatenate, zip(*candidates))
    order = np.lexsort((sq_dists, ids))
    starts, ends = (
        np.searchsorted(ids[order], ids[order], side) for side in ("left", "right")
    )
    top_n = order[sq_dists[order] <= sq_dists[order[np.minimum(starts + n, ends) - 1]]]
    nearest = {
        name: leaves[name].flatten().take(members[top_n])
        for name in leaves.column_names
        if name != "visitors"
    }
    return pa.record_batch({**nearest, "visitor": ids[top_n], "d2": sq_dists[top_n]})
