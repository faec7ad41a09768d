"""Farthest-first traversal of the points within a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from outskirts.kernels.distances import coordinates

# `gap` is a center's squared distance to the nearest earlier center; `squared_radius` is the largest such distance
# remaining after it is selected.
PICK_FIELDS = "rank bigint, gap double, squared_radius double"


def farthest_first_traversal(
    points: pa.Table, k: int, order_by: Sequence[str], hints: pa.Table | None = None
) -> pa.Table:
    """Select up to `k` centers and append `PICK_FIELDS`. `order_by` determines the starting point and breaks ties.

    Points in `hints` join the traversal and take precedence over their duplicates, but are excluded from the result.
    """
    n_hints = hints.num_rows if hints else 0
    if n_hints:
        points = pa.concat_tables(
            [hints.select(points.column_names).cast(points.schema), points]
        )
    order = np.lexsort([points[name].to_numpy() for name in reversed(order_by)])
    x, y = coordinates(points)
    centers = [
        (order[row], *fields)
        for row, *fields in _iter_farthest_first(x[order], y[order], k)
    ]
    return _build_picks_table(
        points, [center for center in centers if center[0] >= n_hints]
    )


def traverse_groups(
    batches: Iterable[pa.RecordBatch],
    k: int | str,
    group_cols: Sequence[str],
    n_extra: int,
) -> Iterator[pa.RecordBatch]:
    """Select up to `k` + `n_extra` centers per group, where `k` is a number or a column name.

    The input must be sorted by group, then by tie-breaking order.
    """
    for points in _rebatch_by_group(batches, group_cols):
        x, y = coordinates(points)
        starts = _group_starts(points, group_cols)
        limits = (
            points[k].to_numpy()[starts].tolist()
            if isinstance(k, str)
            else [k] * len(starts)
        )
        centers = [
            (start + row, *fields)
            for start, end, limit in zip(starts, [*starts[1:], len(x)], limits)
            for row, *fields in _iter_farthest_first(
                x[start:end], y[start:end], limit + n_extra
            )
        ]
        yield from _build_picks_table(points, centers).to_batches()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Concatenate consecutive batches into tables of about `target_rows` rows."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def _iter_farthest_first(
    x: np.ndarray, y: np.ndarray, k: int
) -> Iterator[tuple[int, int, float, float]]:
    """Yield the row index and `PICK_FIELDS` values of each selected center."""
    sq_dists = np.full(len(x), np.inf)
    dx = np.empty(len(x))
    dy = np.empty(len(x))
    row, gap = 0, np.inf
    for rank in range(1, min(k, len(x)) + 1):
        np.square(np.subtract(x, x[row], out=dx), out=dx)
        np.square(np.subtract(y, y[row], out=dy), out=dy)
        farthest = np.minimum(sq_dists, np.add(dx, dy, out=dx), out=sq_dists).argmax()
        yield row, rank, gap, sq_dists[farthest]
        row, gap = farthest, sq_dists[farthest]
        if not gap:
            return


def _build_picks_table(points: pa.Table, centers: Sequence[tuple]) -> pa.Table:
    records = np.array(
        centers,
        [("row", "i8"), ("rank", "i8"), ("gap", "f8"), ("squared_radius", "f8")],
    )
    selected = points.take(records["row"])
    for name in records.dtype.names[1:]:
        selected = selected.append_column(name, [records[name]])
    return selected


def _group_starts(
    rows: pa.Table | pa.RecordBatch, group_cols: Sequence[str]
) -> np.ndarray:
    is_start = np.arange(rows.num_rows) == 0
    for name in group_cols:
        values = np.asarray(rows[name])
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], group_cols: Sequence[str]
) -> Iterator[pa.Table]:
    """Realign sorted batches on group boundaries. Buffers at most one batch and one incomplete group."""
    buffer = []
    for batch in filter(len, batches):
        last_start = _group_starts(batch, group_cols)[-1]
        if last_start:
            yield pa.Table.from_batches([*buffer, batch[:last_start]])
            buffer = []
        elif buffer and any(
            batch[name][0] != buffer[0][name][0] for name in group_cols
        ):
            yield pa.Table.from_batches(buffer)
            buffer = []
        buffer.append(batch[last_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)
