"""Reference DuckDB SQL for the queries in `items`."""

from outskirts.plans.common_sql import ITEMS, PARSED_ITEM_LINES

_N_ITEMS = f"(SELECT count(*) FROM {ITEMS})"

_NUMBERED_ITEMS = (
    f"(SELECT seq, row_number() OVER (ORDER BY seq) AS position, item FROM {ITEMS})"
)

FIRST_N_ITEMS = (
    f"SELECT * FROM {_NUMBERED_ITEMS} WHERE position <= (4 * {_N_ITEMS} + 4) // 5"
)

ITEM_COUNTS = f"SELECT item, count(*) AS freq FROM {ITEMS} GROUP BY item"

DISTINCT_ITEM_COUNTS = f"""
    SELECT port, count(*) AS n_items, count(DISTINCT item) AS n_distinct,
        (SELECT count(DISTINCT item) FROM {ITEMS}) AS n_distinct_all
    FROM {ITEMS}
    GROUP BY port
"""

TRUE_FREQUENT_ITEMS = f"""
    SELECT item, row_number() OVER (ORDER BY item) AS rank, freq FROM ({ITEM_COUNTS}) WHERE 100 * freq >= {_N_ITEMS}
"""

FREQUENT_ITEMS_PER_PORT = f"""
    SELECT port, item, freq, (sum(freq) OVER (PARTITION BY port))::BIGINT AS n_items,
        100 * sum(freq) OVER (PARTITION BY item) >= {_N_ITEMS} AS frequent_overall
    FROM (SELECT port, item, count(*) AS freq FROM {ITEMS} GROUP BY ALL)
    QUALIFY 100 * freq >= n_items
"""

FREQUENT_ITEM_RUNS = f"""
    SELECT run_id, item, freq, (sum(freq) OVER (PARTITION BY run_id))::BIGINT AS n_seen
    FROM (
        SELECT run_id, phi, item, count(*) AS freq
        FROM (SELECT *, row_number() OVER (PARTITION BY port ORDER BY seq) AS position FROM {ITEMS})
        JOIN item_runs USING (port)
        WHERE position <= n AND phi > 0 AND phi < 1 AND epsilon > 0 AND epsilon < 1 AND delta > 0 AND delta < 1
        GROUP BY ALL
    )
    QUALIFY freq >= phi * n_seen
"""

FREQUENCY_THRESHOLD_SWEEP = f"""
    SELECT one_in::BIGINT AS one_in, count(item) AS n_frequent, coalesce(sum(freq), 0)::BIGINT AS n_covered
    FROM unnest([10, 20, 50, 100, 200, 1000, 10000, 100000]) thresholds(one_in)
    LEFT JOIN (SELECT *, {_N_ITEMS} AS n FROM ({ITEM_COUNTS})) ON one_in * freq >= n
    GROUP BY ALL
"""

FREQUENT_ITEMS_BY_PREFIX = f"""
    SELECT tenth, item, count(*) AS freq, n_seen
    FROM (SELECT tenth, (tenth * {_N_ITEMS} + 9) // 10 AS n_seen FROM range(1, 11) tenths(tenth))
    JOIN {_NUMBERED_ITEMS} ON position <= n_seen
    GROUP BY ALL
    HAVING 100 * freq >= n_seen
"""

FREQUENT_ITEM_CHANGES = f"""
    WITH daily AS (
        SELECT *, 100 * freq >= sum(freq) OVER (PARTITION BY day) AS is_frequent
        FROM (SELECT sent_at::DATE AS day, item, count(*) AS freq FROM {ITEMS} WHERE day IS NOT NULL GROUP BY ALL)
    )
    SELECT day, item, CASE WHEN later.is_frequent THEN 'entered' ELSE 'left' END AS change,
        coalesce(later.freq, 0) AS freq, coalesce(earlier.freq, 0) AS prev_freq
    FROM daily later FULL JOIN (SELECT * REPLACE (day + 1 AS day) FROM daily) earlier USING (day, item)
    WHERE coalesce(later.is_frequent, false) <> coalesce(earlier.is_frequent, false)
        AND day IN (SELECT day FROM daily) AND day - 1 IN (SELECT day FROM daily)
"""

MERGE_ITEM_COUNTS = f"""
    SELECT item, coalesce(a.freq, 0) AS old_freq, coalesce(b.n, 0) AS added, old_freq + added AS freq
    FROM ({ITEM_COUNTS}) a FULL JOIN (
        SELECT item, count(DISTINCT seq) AS n FROM {PARSED_ITEM_LINES} WHERE item IS NOT NULL GROUP BY item
    ) b USING (item)
"""
