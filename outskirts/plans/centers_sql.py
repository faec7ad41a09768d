"""Reference DuckDB SQL for the queries in `centers`."""

from outskirts.plans.common_sql import (
    CENTERS,
    SQUARED_DISTANCE,
    NEW_POINTS,
    POINTS,
    with_cells,
    nearest,
    neighborhoods,
    verdict,
)
from outskirts.plans.grid_sql import SURE_OUTLIERS, sure_and_uncertain


def _farthest_first(
    points: str, k: object, by: str = "true", order: str = "point_id"
) -> str:
    """Build SQL for each group's centers with `rank` and `squared_radius`. Each recursive step adds one center."""
    partition_clause = f"PARTITION BY {by}"
    return f"""(
        WITH RECURSIVE steps AS (
            SELECT *, 0::BIGINT AS rank, false AS is_pick, 'inf'::DOUBLE AS d2 FROM {points}
            UNION ALL
            SELECT a.* EXCLUDE (place, b) REPLACE (rank + 1 AS rank, place = 1 AS is_pick, least(d2, {SQUARED_DISTANCE}) AS d2)
            FROM (
                SELECT *, row_number() OVER farthest AS place, first(struct_pack(x, y, d2)) OVER farthest AS b
                FROM steps
                WINDOW farthest AS ({partition_clause} ORDER BY d2 DESC, {order})
            ) a
            WHERE rank < {k} AND b.d2 > 0
        )
        SELECT * EXCLUDE (is_pick, d2), max(d2) OVER ({partition_clause}, rank) AS squared_radius FROM steps QUALIFY is_pick
    )"""


def _bucket(n_buckets: object) -> str:
    return f"((point_id % {n_buckets}) + {n_buckets}) % {n_buckets}"


def _coreset(points: str, k: object, by: str) -> str:
    return f"(SELECT * EXCLUDE (rank, squared_radius) FROM {_farthest_first(points, k, by)})"


def _radius(points: str, centers: str) -> str:
    return f"(SELECT sqrt(max(d2)) FROM {nearest(points, centers, 'rank')})"


_PICKS_CTE = f"picks AS MATERIALIZED {_farthest_first(POINTS, 30)}"

FARTHEST_FIRST_CENTERS = f"WITH {_PICKS_CTE} SELECT rank, point_id, x, y, sqrt(squared_radius) AS radius FROM picks"

BUCKET_CORESETS = f"SELECT {_bucket(64)} AS bucket, rank, point_id, x, y FROM {_farthest_first(POINTS, 30, _bucket(64))}"

THREE_ROUND_KCENTER = f"""
    WITH coreset AS MATERIALIZED {_coreset(POINTS, 30, _bucket(64))},
    picks AS MATERIALIZED {_farthest_first("coreset", 30)}
    SELECT rank, point_id, x, y, {_radius(POINTS, "picks")} AS radius FROM picks
"""

NEAREST_CENTER = f"SELECT point_id, center_id, sqrt(d2) AS dist FROM {nearest(POINTS, CENTERS, 'center_id')}"

LAYOUT_RADII = f"""
    WITH layouts AS (SELECT layout_id, list(c) AS sites FROM {CENTERS} c GROUP BY layout_id)
    SELECT layout_id, len(sites) AS n_centers, sqrt(d2) AS radius, point_id AS farthest_id
    FROM (
        SELECT layout_id, sites, point_id, list_min([{SQUARED_DISTANCE} FOR b IN sites]) AS d2
        FROM layouts LEFT JOIN {POINTS} a ON true
    )
    QUALIFY row_number() OVER (PARTITION BY layout_id ORDER BY d2 DESC, point_id) = 1
"""

CLUSTER_PROFILES = f"""
    WITH {_PICKS_CTE}
    SELECT rank, picks.point_id, count(*) AS n_points, sqrt(max(d2)) AS max_dist, avg(sqrt(d2)) AS mean_dist
    FROM {nearest(POINTS, "picks", "rank")} JOIN picks USING (rank)
    GROUP BY ALL
"""

FARTHEST_POINTS_PER_CENTER = f"""
    SELECT center_id, row_number() OVER (PARTITION BY center_id ORDER BY d2 DESC, point_id) AS rank,
        point_id, sqrt(d2) AS dist
    FROM {nearest(POINTS, CENTERS, "center_id")}
    QUALIFY rank <= 5
"""

KCENTER_PARAMETER_SWEEP = " UNION ALL ".join(f"""(
        WITH coreset AS MATERIALIZED {_coreset(POINTS, k, _bucket(n_buckets))},
        picks AS MATERIALIZED {_farthest_first("coreset", k)}
        SELECT {k}::BIGINT AS k, {n_buckets}::BIGINT AS l, (SELECT count(*) FROM coreset) AS coreset_size,
            {_radius(POINTS, "picks")} AS radius
    )""" for k in (10, 30, 100) for n_buckets in (32, 128, 512))

OUTLIERS_AT_RADIUS = f"""
    WITH {_PICKS_CTE},
    members AS MATERIALIZED (SELECT *, (SELECT min(squared_radius) FROM picks) AS q FROM {POINTS} WHERE q > 0),
    doubted AS MATERIALIZED (
        SELECT * FROM {with_cells("members", "sqrt(q)")} JOIN {neighborhoods("members", "sqrt(q)")} USING (i, j)
        WHERE n3 <= 10
    )
    SELECT a.point_id, sqrt(a.q) AS radius, {verdict(10)} AS verdict, count(*) <= 10 AS is_outlier
    FROM doubted a JOIN members b ON {SQUARED_DISTANCE} <= a.q
    GROUP BY ALL
"""

KCENTER_PER_SET = f"""
    WITH members AS (SELECT * FROM {POINTS} JOIN point_sets USING (set_id) WHERE arg_k >= 1)
    SELECT set_id, rank, point_id, x, y, sqrt(min(squared_radius) OVER (PARTITION BY set_id)) AS radius
    FROM {_farthest_first("members", "arg_k", "set_id")}
"""

RADIUS_OUTLIERS_PER_SET = f"""
    WITH members AS MATERIALIZED (
        SELECT * FROM {POINTS} JOIN point_sets USING (set_id) WHERE arg_m >= 0 AND arg_k >= 1 AND arg_l >= 1
    ),
    coreset AS MATERIALIZED {_coreset("members", "arg_k", "set_id, " + _bucket("arg_l"))},
    picks AS MATERIALIZED {_farthest_first("coreset", "arg_k", "set_id")},
    radii AS MATERIALIZED (
        SELECT set_id, arg_m, count(*) AS n_points, sqrt(max(d2)) AS radius
        FROM (
            SELECT set_id, a.arg_m, a.point_id, min({SQUARED_DISTANCE}) AS d2 FROM members a JOIN picks b USING (set_id) GROUP BY ALL
        )
        GROUP BY ALL
    ),
    spread AS MATERIALIZED (SELECT set_id, x, y, radius FROM members JOIN radii USING (set_id) WHERE radius > 0)
    SELECT set_id, n_points, radius, n_sure, n_uncertain
    FROM radii LEFT JOIN (
        SELECT set_id, {sure_and_uncertain("arg_m")}
        FROM {neighborhoods("spread", "radius", "set_id")} JOIN radii ON part = set_id
        GROUP BY set_id
    ) USING (set_id)
"""

KCENTER_WITHOUT_OUTLIERS = f"""
    WITH removed AS MATERIALIZED ({SURE_OUTLIERS}),
    kept AS MATERIALIZED (SELECT * FROM {POINTS} ANTI JOIN removed USING (point_id))
    SELECT rank, point_id, x, y, (SELECT count(*) FROM removed) AS n_removed,
        sqrt(min(squared_radius) OVER ()) AS radius
    FROM {_farthest_first("kept", 30)}
"""

REFRESH_CENTERS = f"""
    WITH everyone AS (
        SELECT 'stored' AS origin, point_id, x, y FROM {POINTS}
        UNION ALL
        SELECT 'new', point_id, x, y FROM {NEW_POINTS}
    ),
    coreset AS MATERIALIZED {_coreset("everyone", 30, "origin, " + _bucket(64))},
    picks AS MATERIALIZED {_farthest_first("coreset", 30, order="origin DESC, point_id")}
    SELECT rank, origin, point_id AS id, x, y, {_radius("everyone", "picks")} AS radius FROM picks
"""

KCENTER_MODEL_SCORING = f"""
    WITH {_PICKS_CTE}
    SELECT point_id AS arrival_id, rank AS center_rank, sqrt(d2) AS dist,
        d2 > (SELECT min(squared_radius) FROM picks) AS is_novel
    FROM {nearest(NEW_POINTS, "picks", "rank")}
"""
