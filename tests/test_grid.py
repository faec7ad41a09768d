import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from outskirts.functions.geometry import cell_side
from outskirts.operators import grid
from tests import brute
from tests.brute import make_df, collect_sorted, with_ids


@pytest.mark.parametrize("d", [0.3, 5, 40])
def test_neighborhood_counts_match_brute_force(spark, d):
    points = brute.make_edge_case_points()
    actual = grid.count_neighborhoods(grid.cell_sizes(make_df(spark, points), d))
    assert {row[:2]: row[2:] for row in collect_sorted(actual)} == brute.neighborhoods(
        points, d
    )


def test_grid_counts_bound_exact_neighbor_counts(spark, any_limits):
    points = brute.make_edge_case_points(3)
    exact_counts = brute.neighbor_counts(points, 5)
    classified = grid.points_with_verdict(
        make_df(spark, points), 5, 4, grid.VERDICTS
    ).collect()
    assert len(classified) == len(points)
    assert {row.verdict for row in classified} == set(grid.VERDICTS)
    assert all(row.n3 <= exact_counts[row.point_id] <= row.n7 for row in classified)


def test_negative_coordinates_round_down(spark):
    points = make_df(spark, [(1, -0.1, -0.1), (2, 0.0, -0.0)])
    assert collect_sorted(grid.assign_cells(points, 1), "i", "j") == [(-1, -1), (0, 0)]


def test_7x7_neighborhood_includes_corner_cells(spark):
    points = make_df(spark, with_ids([(0.1, 0.1), (1.1, 1.1)]))
    assert collect_sorted(grid.outlier_bounds(points, 1, 1)) == [(2, 0, 2)]


def test_frequent_cells_threshold_is_inclusive(spark):
    points = make_df(
        spark, with_ids([(0, 0)] * 7 + [(10 * step, 50) for step in range(93)])
    )
    assert collect_sorted(grid.frequent_cells(points, 1, 0.07)) == [(0, 0, 7, 0.07)]


def test_sweep_supports_fractional_distances(spark):
    points = brute.make_edge_case_points(n=30)
    expected = [
        (
            d,
            m,
            len(brute.neighborhoods(points, d)),
            *brute.sure_and_uncertain(points, d, m),
        )
        for d in (0.5, 7.25)
        for m in (0, 2)
    ]
    assert (
        collect_sorted(grid.bounds_sweep(make_df(spark, points), [7.25, 0.5], [2, 0]))
        == expected
    )


def _expected_sweep(points, distances, thresholds):
    return [
        (
            d,
            m,
            len(brute.neighborhoods(points, d)),
            *brute.sure_and_uncertain(points, d, m),
        )
        for d in distances
        for m in thresholds
    ]


@pytest.mark.parametrize("n_partitions", [1, 8])
def test_sweep_counts_each_cell_once_across_tile_boundaries(
    spark, configure, n_partitions
):
    configure("spark.sql.shuffle.partitions", n_partitions)
    rng = np.random.default_rng(0)
    corners = rng.integers(-2, 3, (1500, 2)) * 2**grid.TILE_BITS
    points = with_ids((corners + rng.uniform(-6, 6, corners.shape)) * cell_side(2))
    sweep_args = [2, 4], [1, 3, 6, 12, 20, 30]
    assert collect_sorted(
        grid.bounds_sweep(make_df(spark, points), *sweep_args)
    ) == _expected_sweep(points, *sweep_args)


def test_sweep_counts_duplicate_rows_and_treats_null_coordinates_as_zero(spark):
    points = brute.make_edge_case_points(n=20) * 2 + [
        (7, 90.0, 90.0),
        (7, -90.0, 90.0),
        (None, 300.0, 1.0),
    ]
    actual = grid.bounds_sweep(
        make_df(spark, [*points, (8, None, 500.0), (9, None, None)]), [2, 50], [1, 3]
    )
    assert collect_sorted(actual) == _expected_sweep(
        [*points, (8, 0.0, 500.0), (9, 0.0, 0.0)], [2, 50], [1, 3]
    )


def test_sweep_on_empty_input_returns_zero_counts_per_combination(spark):
    assert collect_sorted(grid.bounds_sweep(make_df(spark, []), [2, 5], [3])) == [
        (2, 3, 0, 0, 0),
        (5, 3, 0, 0, 0),
    ]


def test_tiny_distance_requires_small_coordinates(spark):
    points = with_ids([(0, 0), (1e-15, 0), (9e-12, 0)])
    assert collect_sorted(grid.outlier_bounds(make_df(spark, points), 1e-12, 1)) == [
        (3, 1, 0)
    ]
    with pytest.raises(SparkRuntimeException, match="too small"):
        grid.cell_sizes(make_df(spark, with_ids([(1e9, 0)])), 1e-12).collect()
