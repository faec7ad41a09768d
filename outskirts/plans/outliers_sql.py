"""DuckDB SQL reference queries for `outliers`."""

from outskirts.plans.common_sql import (
    SQUARED_DISTANCE,
    NEW_POINTS,
    POINTS,
    with_neighbor_counts,
    with_cells,
    neighborhoods,
    verdict,
    within,
)
from outskirts.plans.grid_sql import GRID_OUTLIER_TOTALS, sure_and_uncertain

_POINTS_WITH_COUNTS = with_neighbor_counts(POINTS, POINTS, 5)

DISTANCE_PAIRS = f"""
    WITH places AS (SELECT x, y, min(point_id) AS id, count(*) AS n FROM {POINTS} GROUP BY x, y)
    SELECT a.id AS id_a, b.id AS id_b, {SQUARED_DISTANCE} AS d2, a.n * b.n AS n_pairs
    FROM places a JOIN places b ON {within(5)}
    WHERE a.id::HUGEINT - b.id < 0
    UNION ALL
    SELECT id, id, 0, n * (n - 1) // 2 FROM places WHERE n >= 2
"""

NEIGHBOR_COUNTS = f"SELECT point_id, x, y, n_neighbors FROM {_POINTS_WITH_COUNTS}"

EXACT_OUTLIERS = f"{NEIGHBOR_COUNTS} WHERE n_neighbors <= 10"

OUTLIER_TOTALS = f"""
    SELECT n_points, (SELECT count(*) FROM ({EXACT_OUTLIERS})) AS n_outliers, n_sure, n_uncertain
    FROM ({GRID_OUTLIER_TOTALS})
"""

TOP_OUTLIERS = f"""
    SELECT row_number() OVER (ORDER BY n_neighbors, point_id) AS rank, point_id, x, y, n_neighbors
    FROM {with_neighbor_counts(POINTS, POINTS, 50)}
    WHERE n_neighbors <= 10
    QUALIFY rank <= 100
"""

EXACT_OUTLIER_CURVE = f"""
    SELECT m, count(point_id) AS n_exactly, (sum(count(point_id)) OVER (ORDER BY m))::BIGINT AS n_outliers
    FROM range(51) limits(m) LEFT JOIN {_POINTS_WITH_COUNTS} ON n_neighbors = m
    GROUP BY m
"""

GRID_VERDICT_ACCURACY = f"""
    SELECT verdict, count(point_id) AS n_points, count(*) FILTER (n_neighbors <= 10) AS n_outliers
    FROM (VALUES ('sure'), ('uncertain'), ('inlier')) verdicts(verdict)
    LEFT JOIN (
        SELECT *, {verdict(10)} AS verdict FROM {with_cells(_POINTS_WITH_COUNTS, 5)} JOIN {neighborhoods(POINTS, 5)} USING (i, j)
    ) USING (verdict)
    GROUP BY verdict
"""

_SET_OUTLIERS_CTES = f"""
    runs AS (SELECT * FROM point_sets WHERE isfinite(arg_d) AND arg_d BETWEEN 1e-3 AND 1e9 AND arg_m >= 0),
    members AS MATERIALIZED (SELECT * FROM {POINTS} JOIN runs USING (set_id)),
    lonely AS (FROM {with_neighbor_counts("members", "members", "a.arg_d", "a.set_id = b.set_id")} WHERE n_neighbors <= arg_m)
"""

OUTLIERS_PER_SET = f"""
    WITH {_SET_OUTLIERS_CTES}, exact AS (SELECT set_id, count(*) AS n FROM lonely GROUP BY set_id)
    SELECT set_id, 'ok' AS status, coalesce(sum(size), 0)::BIGINT AS n_points, coalesce(max(n), 0) AS n_outliers,
        {sure_and_uncertain("arg_m")}
    FROM runs LEFT JOIN exact USING (set_id) LEFT JOIN {neighborhoods("members", "arg_d", "set_id")} ON part = set_id
    GROUP BY set_id
    UNION ALL
    SELECT set_id, 'rejected', NULL, NULL, NULL, NULL FROM point_sets ANTI JOIN runs USING (set_id)
"""

TOP_OUTLIERS_PER_SET = f"""
    WITH {_SET_OUTLIERS_CTES}
    SELECT set_id, row_number() OVER (PARTITION BY set_id ORDER BY n_neighbors, point_id) AS rank,
        point_id, x, y, n_neighbors
    FROM lonely
    QUALIFY rank <= arg_k
"""

REMOVE_OUTLIERS = (
    f"SELECT point_id, set_id, x, y FROM {_POINTS_WITH_COUNTS} WHERE n_neighbors > 3"
)

SCORE_NEW_POINTS = f"""
    SELECT point_id AS arrival_id, n_neighbors + 1 AS n_neighbors, n_neighbors + 1 <= 10 AS is_outlier
    FROM {with_neighbor_counts(NEW_POINTS, POINTS, 5)}
"""

OUTLIER_STATUS_CHANGES = f"""
    WITH everyone AS (SELECT x, y FROM {POINTS} UNION ALL SELECT x, y FROM {NEW_POINTS})
    SELECT 'cleared' AS change, point_id AS id, earlier.n_neighbors AS n_before, later.n_neighbors AS n_after
    FROM {_POINTS_WITH_COUNTS} earlier JOIN {with_neighbor_counts(POINTS, "everyone", 5)} later USING (point_id)
    WHERE n_before <= 10 AND n_after > 10
    UNION ALL
    SELECT 'added', point_id, NULL, n_neighbors FROM {with_neighbor_counts(NEW_POINTS, "everyone", 5)} WHERE n_neighbors <= 10
"""

MOST_ISOLATED_POINTS = f"""
    SELECT row_number() OVER (ORDER BY d2 DESC, point_id) AS rank, point_id, x, y, sqrt(d2) AS reach
    FROM (
        SELECT a.point_id, a.x, a.y, min({SQUARED_DISTANCE}, 10)[10] AS d2
        FROM {POINTS} a JOIN {POINTS} b ON a.point_id <> b.point_id
        GROUP BY ALL
    )
    WHERE d2 IS NOT NULL
    QUALIFY rank <= 100
"""
