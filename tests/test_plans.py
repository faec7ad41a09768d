"""Check built-in queries against their reference SQL on the input tables, edge-case rows and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from decimal import Decimal
from math import inf, nan

import pytest

from outskirts.cli import QUERIES
from outskirts.sources.tables import SCHEMAS, table_path
from tests import brute
from tests.sql_check import assert_matches_sql, get_reference_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


def _make_edge_case_rows():
    """Build synthetic rows with malformed lines, invalid values, ties, duplicates and extreme numbers."""
    # Cover the spring daylight saving transition in central Europe and a gap of several days.
    timestamps = [
        datetime(2025, 3, 29, 20) + timedelta(minutes=7 * i + 4000 * (i > 330))
        for i in range(400)
    ]
    invalid_coords = [
        (None, 1.0),
        (nan, 0.0),
        (0.0, inf),
        (-inf, None),
        (3.4e38, 3.4e38),
        (1e9 + 1, 0.0),
    ]
    stored_points = brute.make_edge_case_points(1, 40) + [
        (point_id, *xy) for point_id, xy in enumerate(invalid_coords, 1)
    ]
    new_points = brute.make_edge_case_points(2, 20) + [
        (point_id, *xy) for point_id, xy in enumerate(invalid_coords, 1)
    ]
    feed_rows = [
        (*point, None if i % 17 == 0 else timestamps[3 * i])
        for i, point in enumerate(new_points)
    ]
    raw_points = [
        "1,2",
        " +.5 ,\t-5.\r",
        "1e2,1E-2,x,,",
        "1,2",
        None,
        "",
        " \r",
        "7",
        "x,y",
        "1,",
        "NaN,1",
        "1e999,0",
    ]
    raw_points += [
        "\ufeff1,2",
        "\u22121,2",
        "1,\u00a02",
        '"1","2"',
        "1d,2",
        "0x1p3,1",
        "1 1,2",
        "1e9,-1e9",
        "1\n,2",
    ]
    raw_items = [
        "7",
        "+007",
        "-0",
        "7",
        None,
        "",
        " 7",
        "7\n",
        "7.0",
        "1e3",
        "\u0667",
        "-",
        "0" * 3000 + "7",
        "9" * 3000,
    ]
    raw_items += [
        str(value)
        for value in (2**63 - 1, 2**63, -(2**63), -(2**63) - 1, 2**53, 2**53 + 1)
    ]
    item_lines = [
        (2**40 + 5 * i, timestamps[19 * i], text) for i, text in enumerate(raw_items)
    ]
    half, tenth = Decimal("0.5"), Decimal("0.1")
    return {
        "points": [
            (point_id, [1, 1, 1, 2, 3, 4, 5, 99, None][point_id % 9], x, y)
            for point_id, x, y in stored_points
        ]
        + [(10, 6, 2.0, 2.0), (11, 6, 2.0, 2.0)],
        "point_sets": [
            (set_id, f"set {set_id}", *params)
            for set_id, params in enumerate(
                [
                    (5.0, 3, 4, 3),
                    (25.0, 0, 500, 16),
                    (nan, 2, 1, 1),
                    (0.0, -1, 0, 2),
                    (None, 1, 2, None),
                ]
                + [(2.0, 2, 3, 2), (2.0, 2, 3, 2)],
                1,
            )
        ],
        "point_feed": feed_rows + feed_rows[::3] + feed_rows[:1] * 60,
        "center_sites": [
            (9, 1, 5.0, 0.0),
            (4, 1, -5.0, 0.0),
            (7, 2, 5.0, 0.0),
            (1, 2, nan, 0.0),
            (2, 3, None, None),
        ],
        "point_lines": [
            (i, ["a.txt", "A.txt", "é f.txt"][i % 3], text)
            for i, text in enumerate(raw_points)
        ],
        "item_lines": item_lines + item_lines[::2] + item_lines[:1] * 15,
        "item_arrivals": [
            (
                seq,
                i % 5 // 2,
                None if i % 31 == 0 else item,
                None if i % 23 == 0 else timestamps[i],
            )
            for i, (seq, item) in enumerate(brute.make_skewed_items(400))
        ],
        "item_runs": [
            (run_id, *params)
            for run_id, params in enumerate(
                [
                    (0, 100, Decimal("0.07"), half, half),
                    (0, 20, tenth, tenth, tenth),
                    (0, 20, tenth, tenth, tenth),
                ]
                + [
                    (2, 2**40, tenth, tenth, tenth),
                    (8, 5, tenth, tenth, tenth),
                    (None, 5, tenth, tenth, tenth),
                ]
                + [
                    (1, 0, tenth, tenth, tenth),
                    (1, 5, Decimal(1), tenth, tenth),
                    (1, 5, tenth, None, tenth),
                ]
            )
        ],
    }


def _write_tables(spark, output_dir, rows_by_table):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows_by_table.get(name, []), schema).coalesce(
            2
        ).write.parquet(table_path(output_dir, name))
    return str(output_dir)


class _SqlComparisonBase:
    """Run a test class's selected queries concurrently, since each leaves most cores idle on such small tables."""

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, spark, tables, request):
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        names = [
            test.callspec.params["name"]
            for test in request.session.items
            if test.cls is request.cls
        ]
        pool = ThreadPoolExecutor(5)
        yield {
            name: pool.submit(
                lambda query: query(session, tables).toArrow(), QUERIES[name]
            )
            for name in names
        }
        pool.shutdown(cancel_futures=True)

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql(self, results, tables, name):
        assert_matches_sql(
            results[name].result(), get_reference_sql(QUERIES[name]), tables
        )


class TestGivenTables(_SqlComparisonBase):
    @pytest.fixture(scope="class")
    @classmethod
    def tables(cls, data_dir):
        return data_dir


class TestOddRows(_SqlComparisonBase):
    @pytest.fixture(scope="class")
    @classmethod
    def tables(cls, spark, tmp_path_factory):
        return _write_tables(
            spark, tmp_path_factory.mktemp("odd"), _make_edge_case_rows()
        )

    @pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
    def test_returns_rows(self, results, name):
        assert results[name].result().num_rows


class TestEmptyTables(_SqlComparisonBase):
    @pytest.fixture(scope="class")
    @classmethod
    def tables(cls, spark, tmp_path_factory):
        return _write_tables(spark, tmp_path_factory.mktemp("empty"), {})

    @pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
    def test_returns_only_fixed_rows(self, results, name):
        fixed_row_counts = {
            "outlier_share_estimate": 1,
            "sampler_comparison": 3,
            "sticky_epsilon_sweep": 4,
        }
        assert results[name].result().num_rows == fixed_row_counts.get(name, 0)
