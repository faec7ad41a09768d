"""Test a worked example of 15 points and a short item stream, small enough to verify by hand."""

import pytest
from pyspark.sql.functions import sqrt

from outskirts.operators import (
    comparison,
    frequent,
    grid,
    neighbors,
    outliers,
    positions,
)
from outskirts.operators.sticky import ErrorBounds
from outskirts.operators.traversal import farthest_first
from tests.brute import ITEM_SCHEMA, make_df, collect_sorted

COORDINATES = [
    (0.4, 0.9),
    (0.5, 4.1),
    (0.8, 0.91),
    (0.81, 1.1),
    (1.1, 5.0),
    (1.11, 5.1),
    (1.5, 1.1),
    (1.52, 1.11),
    (1.53, 1.12),
    (1.54, 1.13),
    (1.51, 3.2),
    (1.52, 3.6),
    (3.21, 4.6),
    (4.11, 4.11),
    (4.32, 4.3),
]

STREAM = [7, 3, 7, 1, 7, 3, 9, 7, 2, 3, 7, 5, 3, 7, 4, 1, 7, 3, 8, 1, 9, 9, 9, 9]


@pytest.fixture(scope="module")
def points(spark):
    return make_df(
        spark, [(point_id, x, y) for point_id, (x, y) in enumerate(COORDINATES, 1)]
    )


@pytest.mark.parametrize(
    "d, m, n_outliers, n_sure, n_uncertain",
    [
        (1, 3, 9, 7, 4),
        (1, 2, 8, 0, 8),
        (1, 15, 15, 15, 0),
        (1, 0, 0, 0, 0),
        (0.5, 2, 8, 8, 3),
        (2, 5, 7, 3, 6),
    ],
)
def test_outlier_totals(points, d, m, n_outliers, n_sure, n_uncertain):
    assert collect_sorted(outliers.outlier_totals(points, d, m)) == [
        (15, n_outliers, n_sure, n_uncertain)
    ]


def test_neighbors_and_pairs(points):
    counts = collect_sorted(
        neighbors.neighbor_counts(points, 1), "point_id", "n_neighbors"
    )
    assert [n for _, n in counts] == [3, 1, 7, 7, 2, 2, 6, 6, 6, 6, 2, 2, 1, 2, 2]
    assert neighbors.distance_pairs(points, 1).count() == 20


def test_top_outliers_and_smallest_cells(points):
    top_outliers_df = outliers.top_outliers(outliers.exact_outliers(points, 1, 3), 5)
    assert [row[1] for row in collect_sorted(top_outliers_df)] == [2, 13, 5, 6, 11]
    smallest_cells_df = grid.smallest_cells(grid.cell_sizes(points, 1), 5)
    assert [row[1:3] for row in collect_sorted(smallest_cells_df)] == [
        (1, 2),
        (1, 11),
        (2, 2),
        (2, 3),
        (4, 9),
    ]


def test_centers_and_radii(points):
    centers = collect_sorted(
        farthest_first(points, 5), "rank", "point_id", sqrt("squared_radius")
    )
    assert [row[1] for row in centers] == [1, 15, 6, 11, 2]
    assert [row[2] for row in centers] == pytest.approx(
        [5.189065, 3.308187, 1.941649, 1.171367, 1.162970]
    )


def test_frequent_items_in_first_twenty_rows(spark):
    items_df = positions.first_n(
        make_df(spark, list(enumerate(STREAM, 1)), ITEM_SCHEMA), 20
    )
    assert collect_sorted(
        frequent.frequent_items(frequent.item_counts(items_df), 0.25)
    ) == [(3, 1, 5), (7, 2, 7)]
    exact, reservoir, sticky = collect_sorted(
        comparison.run_methods(items_df, ErrorBounds(0.25, 0.1, 0.5))
    )
    assert exact == ("exact", 8, [(3, "+"), (7, "+")])
    assert reservoir[:2] == ("reservoir", 4)
    assert sticky == ("sticky", 8, [(1, "-"), (3, "+"), (7, "+")])
