"""Tests for the built-in queries on small tables with hand-computed expected results."""

from datetime import date, datetime
from math import nan

import pytest

from outskirts.plans import centers, inputs, items, outliers
from outskirts.sources.tables import SCHEMAS, table_path
from tests.brute import collect_sorted

MONDAY = datetime(2025, 5, 5, 23, 59)
TUESDAY = datetime(2025, 5, 6)

# Points 1 to 4 are all neighbors at D=5, point 5 is exactly 5 from point 4, and point 6 is isolated.
POINTS = [
    (1, 1, 0.0, 0.0),
    (2, 1, 0.0, 0.0),
    (3, 2, 1.0, 0.0),
    (4, 1, 2.0, 0.0),
    (5, 1, 7.0, 0.0),
    (6, 2, 100.0, 0.0),
]

# The malformed lines are synthetic test data.
ROWS = {
    "points": [*POINTS, (7, 1, nan, 3.0), (8, None, None, None)],
    "point_sets": [(1, "a", 5.0, 3, 2, 1), (2, "b", 200.0, 1, 5, 1)],
    "point_lines": [
        (line_id, "a", text)
        for line_id, text in enumerate(["1,2", " 3 , 4,x", "", None, "5", "x,y"])
    ]
    + [(9, "b", "1e99,0")],
    "item_lines": [
        (1, MONDAY, "7"),
        (1, MONDAY, "7"),
        (2, MONDAY, "7.5"),
        (3, TUESDAY, ""),
        (4, TUESDAY, "9" * 20),
    ],
    "item_arrivals": [
        (seq, port, item, time)
        for seq, (port, item, time) in enumerate(
            [
                *[(1, 7, MONDAY)] * 3,
                (1, 8, MONDAY),
                (1, None, MONDAY),
                (1, 7, TUESDAY),
                *[(2, 8, TUESDAY)] * 2,
            ]
            + [(2, 9, None)]
        )
    ],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("hand")
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            table_path(tables_dir, name)
        )
    return spark, str(tables_dir)


def test_point_file_audit(tables):
    actual = collect_sorted(
        inputs.point_file_audit(*tables),
        "file_name",
        "n_points",
        "n_blank",
        "n_short",
        "n_bad_number",
    )
    assert actual == [("a", 2, 2, 1, 1), ("b", 0, 0, 0, 1)]


def test_item_line_audit(tables):
    audit_df = inputs.item_line_audit(*tables)
    actual = collect_sorted(
        audit_df, "day", "n_replays", "n_items", "n_empty", "n_overflow", "n_malformed"
    )
    assert actual == [
        (date(2025, 5, 5), 1, 1, 0, 0, 1),
        (date(2025, 5, 6), 0, 0, 1, 1, 0),
    ]


def test_point_summary(tables):
    assert collect_sorted(inputs.point_summary(*tables)) == [(8, 6, 5, 0, 100, 0, 0)]


def test_exact_outlier_curve(tables):
    actual = collect_sorted(outliers.exact_outlier_curve(*tables, largest_m=5))
    assert actual == [(0, 0, 0), (1, 1, 1), (2, 1, 2), (3, 0, 2), (4, 3, 5), (5, 1, 6)]


def test_grid_verdict_accuracy(tables):
    actual = collect_sorted(outliers.grid_verdict_accuracy(*tables, m=1))
    assert actual == [("inlier", 4, 0), ("sure", 1, 1), ("uncertain", 1, 0)]


def test_top_outliers_per_set(tables):
    assert collect_sorted(outliers.top_outliers_per_set(*tables)) == [
        (1, 1, 5, 7, 0, 2),
        (1, 2, 1, 0, 0, 3),
    ]


def test_kcenter_parameter_sweep(tables):
    actual = collect_sorted(
        centers.kcenter_parameter_sweep(
            *tables, center_counts=[1, 3], bucket_counts=[1, 2]
        )
    )
    assert actual == [(1, 1, 1, 100), (1, 2, 2, 100), (3, 1, 3, 2), (3, 2, 6, 2)]


def test_kcenter_without_outliers(tables):
    assert collect_sorted(centers.kcenter_without_outliers(*tables, k=2, m=1)) == [
        (1, 1, 0, 0, 1, 2),
        (2, 5, 7, 0, 1, 2),
    ]


def test_outliers_at_radius(tables):
    assert collect_sorted(centers.outliers_at_radius(*tables, k=2, m=1)) == [
        (5, 7, "uncertain", False),
        (6, 7, "sure", True),
    ]


def test_distinct_item_counts(tables):
    assert collect_sorted(items.distinct_item_counts(*tables)) == [
        (1, 5, 2, 3),
        (2, 3, 2, 3),
    ]


def test_frequent_items_per_port(tables):
    frequent_df = items.frequent_items_per_port(*tables, phi=0.5)
    actual = collect_sorted(
        frequent_df, "port", "item", "freq", "n_items", "frequent_overall"
    )
    assert actual == [(1, 7, 4, 5, True), (2, 8, 2, 3, False)]


def test_frequency_threshold_sweep(tables):
    actual = collect_sorted(
        items.frequency_threshold_sweep(*tables, one_ins=[1, 2, 3, 8])
    )
    assert actual == [(1, 0, 0), (2, 1, 4), (3, 2, 7), (8, 3, 8)]


def test_frequent_item_changes(tables):
    actual = collect_sorted(items.frequent_item_changes(*tables, phi=0.5))
    assert actual == [
        (date(2025, 5, 6), 7, "left", 1, 3),
        (date(2025, 5, 6), 8, "entered", 2, 1),
    ]
