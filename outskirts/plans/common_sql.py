"""Shared DuckDB SQL fragments. They implement the definitions directly, without optimizations."""

HAS_VALID_COORDINATES = "abs(x) <= 1e9 AND abs(y) <= 1e9"

POINTS = f"(SELECT * FROM points WHERE {HAS_VALID_COORDINATES})"

NEW_POINTS = f"(SELECT DISTINCT arrival_id AS point_id, x, y, measured_at FROM point_feed WHERE {HAS_VALID_COORDINATES})"

CENTERS = f"(SELECT * FROM center_sites WHERE {HAS_VALID_COORDINATES})"

ITEMS = "(SELECT * FROM item_arrivals WHERE item IS NOT NULL)"

PARSED_ITEM_LINES = """(
    SELECT *, CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN try_cast(line AS BIGINT) END AS item
    FROM item_lines
)"""

# The squared distance between the rows `a` and `b`.
SQUARED_DISTANCE = "((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))"


def with_cells(points: str, d: object) -> str:
    """Build SQL that adds the cell indices `i` and `j` to each point."""
    cell_side = f"({d}::DOUBLE / (2 * sqrt(2::DOUBLE)))"
    return f"(SELECT *, floor(x / {cell_side})::BIGINT AS i, floor(y / {cell_side})::BIGINT AS j FROM {points})"


def cells(points: str, d: object, group_key: str = "0") -> str:
    """Build SQL for `i`, `j` and `size` of the non-empty cells per `group_key`, an expression aliased as `part`."""
    return f"(SELECT {group_key} AS part, i, j, count(*) AS size FROM {with_cells(points, d)} GROUP BY ALL)"


def with_neighborhood_counts(targets: str, cell_counts: str) -> str:
    """Build SQL that adds `n3` and `n7` to the distinct rows `targets`, from `cell_counts` of the same `part`."""
    return f"""(
        SELECT a.* EXCLUDE (di, dj),
            coalesce(sum(b.size) FILTER (abs(di) <= 1 AND abs(dj) <= 1), 0)::BIGINT AS n3,
            coalesce(sum(b.size), 0)::BIGINT AS n7
        FROM (SELECT *, unnest(range(-3, 4)) AS dj FROM (SELECT *, unnest(range(-3, 4)) AS di FROM {targets})) a
        LEFT JOIN {cell_counts} b ON a.part = b.part AND a.i + di = b.i AND a.j + dj = b.j
        GROUP BY ALL
    )"""


def neighborhoods(points: str, d: object, group_key: str = "0") -> str:
    """Build SQL for `cells` with their 3x3 and 7x7 neighborhood counts, `n3` and `n7`."""
    return with_neighborhood_counts(
        cells(points, d, group_key), cells(points, d, group_key)
    )


def verdict(m: object) -> str:
    """Build a CASE expression that classifies a row as sure outlier, inlier or uncertain from `n3` and `n7`."""
    return f"CASE WHEN n7 <= {m} THEN 'sure' WHEN n3 > {m} THEN 'inlier' ELSE 'uncertain' END"


def within(d: object) -> str:
    """Build a predicate for `a` and `b` being within distance `d`. The loose range on x only prunes distant pairs."""
    return f"b.x BETWEEN a.x - 2 * {d} AND a.x + 2 * {d} AND {SQUARED_DISTANCE} <= {d}::DOUBLE * {d}"


def with_neighbor_counts(
    points: str, candidates: str, d: object, condition: str = "true"
) -> str:
    """Build SQL that adds `n_neighbors`, the number of `candidates` within `d`, to the distinct rows `points`."""
    return f"""(
        SELECT a.*, coalesce(n, 0) AS n_neighbors
        FROM {points} a LEFT JOIN (
            SELECT a.point_id, count(*) AS n FROM {points} a JOIN {candidates} b ON {within(d)} AND {condition}
            GROUP BY ALL
        ) USING (point_id)
    )"""


def nearest(points: str, centers: str, key: str) -> str:
    """Build SQL for each `point_id`, the `key` of its nearest center and the squared distance `d2`."""
    return f"""(
        SELECT point_id, best.{key}, best.d2
        FROM (
            SELECT point_id, list_min([{{'d2': {SQUARED_DISTANCE}, '{key}': b.{key}}} FOR b IN sites]) AS best
            FROM (SELECT *, (SELECT list(c) FROM {centers} c) AS sites FROM {points}) a
        )
        WHERE best IS NOT NULL
    )"""
