"""Reference DuckDB SQL for the queries in `inputs`."""

from outskirts.plans.common_sql import PARSED_ITEM_LINES, POINTS, HAS_VALID_COORDINATES

_SPACE = r"[ \t\n\v\f\r]"


def _parse_field(position: int) -> str:
    trimmed = f"regexp_replace(split_part(line, ',', {position}), '^{_SPACE}+|{_SPACE}+$', '', 'g')"
    decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({trimmed}, '{decimal_pattern}') THEN try_cast({trimmed} AS DOUBLE) END"


_PARSED = f"(SELECT *, {_parse_field(1)} AS x, {_parse_field(2)} AS y FROM point_lines)"

LOAD_POINT_FILES = (
    f"SELECT line_id, file_name, x, y FROM {_PARSED} WHERE {HAS_VALID_COORDINATES}"
)

POINT_FILE_AUDIT = f"""
    SELECT file_name, count(*) AS n_lines,
        count(*) FILTER (kind = 'blank') AS n_blank, count(*) FILTER (kind = 'short') AS n_short,
        count(*) FILTER (kind = 'point') AS n_points, count(*) FILTER (kind = 'bad') AS n_bad_number
    FROM (
        SELECT file_name, CASE
            WHEN line IS NULL OR regexp_full_match(line, '{_SPACE}*') THEN 'blank'
            WHEN NOT contains(line, ',') THEN 'short'
            WHEN {HAS_VALID_COORDINATES} THEN 'point'
            ELSE 'bad' END AS kind
        FROM {_PARSED}
    )
    GROUP BY file_name
"""

POINT_SUMMARY = f"""
    SELECT (SELECT count(*) FROM points) AS n_rows, count(*) AS n_points,
        (SELECT count(*) FROM (SELECT DISTINCT x, y FROM {POINTS})) AS n_locations,
        min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
    FROM {POINTS}
"""

ITEM_LINE_AUDIT = f"""
    SELECT day, sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS n_replays,
        count(*) FILTER (kind = 'item') AS n_items, count(*) FILTER (kind = 'overflow') AS n_overflow,
        count(*) FILTER (kind = 'empty') AS n_empty, count(*) FILTER (kind = 'malformed') AS n_malformed
    FROM (
        SELECT seq, received_at::DATE AS day, count(*) AS copies, CASE
            WHEN item IS NOT NULL THEN 'item'
            WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN 'overflow'
            WHEN coalesce(line, '') = '' THEN 'empty'
            ELSE 'malformed' END AS kind
        FROM {PARSED_ITEM_LINES}
        GROUP BY ALL
    )
    GROUP BY day
"""
