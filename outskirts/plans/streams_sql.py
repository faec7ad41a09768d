"""DuckDB SQL reference queries for the final results of `streams`."""

from outskirts.plans import common_sql as sql
from outskirts.plans.common_sql import (
    CENTERS,
    ITEMS,
    NEW_POINTS,
    PARSED_ITEM_LINES,
    POINTS,
)
from outskirts.plans.items_sql import FIRST_N_ITEMS, ITEM_COUNTS

INGEST_ITEM_STREAM = f"SELECT DISTINCT seq, received_at, item FROM {PARSED_ITEM_LINES} WHERE item IS NOT NULL"

STREAM_FIRST_N = FIRST_N_ITEMS

STREAM_ITEM_COUNTS = (
    f"SELECT *, 100 * freq >= sum(freq) OVER () AS is_frequent FROM ({ITEM_COUNTS})"
)

STREAM_WINDOW_FREQUENT_ITEMS = f"""
    SELECT *, (sum(freq) OVER (PARTITION BY hour_start))::BIGINT AS n_items
    FROM (
        SELECT date_trunc('hour', sent_at) AS hour_start, item, count(*) AS freq
        FROM {ITEMS}
        WHERE sent_at IS NOT NULL
        GROUP BY ALL
    )
    QUALIFY 20 * freq >= n_items
"""

STREAM_CELL_VERDICTS = f"""
    SELECT i, j, size, n3, n7, {sql.verdict(3)} AS verdict FROM {sql.neighborhoods(NEW_POINTS, 5)}
"""

STREAM_SCREEN_POINTS = f"""
    WITH arrivals AS (SELECT 0 AS part, * FROM {sql.with_cells(NEW_POINTS, 5)})
    SELECT *, {sql.verdict(10)} AS verdict
    FROM (
        SELECT point_id AS arrival_id, n3 + 1 AS n3, n7 + 1 AS n7
        FROM {sql.with_neighborhood_counts("arrivals", sql.cells(POINTS, 5))}
    )
"""

STREAM_DAILY_OUTLIERS = f"""
    WITH dated AS (SELECT *, measured_at::DATE AS day FROM {NEW_POINTS} WHERE measured_at IS NOT NULL)
    SELECT point_id AS arrival_id, day, n_neighbors
    FROM {sql.with_neighbor_counts("dated", "dated", 20, "a.day = b.day")}
    WHERE n_neighbors <= 3
"""

STREAM_CENTER_LOADS = f"""
    SELECT center_id, count(*) AS n_points, sqrt(max(d2)) AS radius
    FROM {sql.nearest(NEW_POINTS, CENTERS, "center_id")}
    GROUP BY center_id
"""
