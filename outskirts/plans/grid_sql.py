"""Reference DuckDB SQL for the queries in `grid`."""

from outskirts.plans.common_sql import (
    NEW_POINTS,
    POINTS,
    cells,
    with_cells,
    neighborhoods,
)

_POINTS_WITH_COUNTS = (
    f"{with_cells(POINTS, 5)} JOIN {neighborhoods(POINTS, 5)} USING (i, j)"
)


def sure_and_uncertain(m: object) -> str:
    """Build the aggregate expressions that compute `n_sure` and `n_uncertain` from neighborhood counts."""
    return f"""
        coalesce(sum(size) FILTER (n7 <= {m}), 0)::BIGINT AS n_sure,
        coalesce(sum(size) FILTER (n3 <= {m} AND n7 > {m}), 0)::BIGINT AS n_uncertain
    """


GRID_CELL_ASSIGNMENT = f"SELECT point_id, x, y, i, j FROM {with_cells(POINTS, 5)}"

CELL_SIZES = f"SELECT i, j, size FROM {cells(POINTS, 5)}"

CELL_NEIGHBORHOODS = f"SELECT i, j, size, n3, n7 FROM {neighborhoods(POINTS, 5)}"

GRID_OUTLIER_TOTALS = f"""
    SELECT coalesce(sum(size), 0)::BIGINT AS n_points, {sure_and_uncertain(10)} FROM {neighborhoods(POINTS, 5)}
"""

SURE_OUTLIERS = f"SELECT point_id, x, y, n7 FROM {_POINTS_WITH_COUNTS} WHERE n7 <= 10"

UNCERTAIN_POINTS = f"SELECT point_id, x, y, n3, n7 FROM {_POINTS_WITH_COUNTS} WHERE n3 <= 10 AND n7 > 10"

SMALLEST_CELLS = f"""
    SELECT row_number() OVER (ORDER BY size, i, j) AS rank, i, j, size FROM {cells(POINTS, 50)}
    QUALIFY rank <= 100
"""

FREQUENT_CELLS = f"""
    SELECT i, j, size, size / sum(size) OVER () AS share FROM {cells(POINTS, 50)}
    QUALIFY 2000 * size >= sum(size) OVER ()
"""

GRID_OUTLIER_SWEEP = " UNION ALL ".join(
    f"""SELECT {d}::BIGINT AS d, {m}::BIGINT AS m, count(*) AS n_cells, {sure_and_uncertain(m)}
    FROM {neighborhoods(POINTS, d)}"""
    for d in (2, 5, 10, 20, 50)
    for m in (3, 10, 30)
)

MERGE_CELL_SIZES = f"""
    SELECT i, j, coalesce(a.size, 0) AS old_size, coalesce(b.size, 0) AS added, old_size + added AS size
    FROM {cells(POINTS, 5)} a FULL JOIN {cells(NEW_POINTS, 5)} b USING (i, j)
"""
