from collections import Counter

import numpy as np
import pytest

from outskirts.limits import BOX_LOCATIONS, TREE_LOCATIONS
from outskirts.operators import neighbors
from outskirts.sources.scratch import checkpoint
from tests import brute
from tests.brute import make_df, collect_sorted, with_ids


def test_neighbor_counts_match_brute_force(spark, any_limits):
    points = brute.make_edge_case_points()
    actual_df = neighbors.neighbor_counts(make_df(spark, points), 5)
    assert collect_sorted(actual_df, "point_id", "n_neighbors") == sorted(
        brute.neighbor_counts(points, 5).items()
    )


def test_nested_dense_clusters_are_subdivided_recursively(spark, configure):
    configure(BOX_LOCATIONS.key, 12)
    configure(TREE_LOCATIONS.key, 12)
    rng = np.random.default_rng(1)
    points = with_ids(
        np.concatenate(
            [rng.normal((x, 0), scale, (25, 2)) for x in (0, 5) for scale in (1, 1e-3)]
        )
    )
    actual_df = neighbors.neighbor_counts(make_df(spark, points), 5)
    assert collect_sorted(actual_df, "point_id", "n_neighbors") == sorted(
        brute.neighbor_counts(points, 5).items()
    )


def test_dense_cluster_is_counted_without_materializing_pairs(spark):
    n = 30_000
    locations_df = checkpoint(
        spark.range(n).selectExpr(
            "id % 200 / 1e3 as x", "id div 200 / 1e3 as y", "1L as weight"
        )
    )
    assert (
        neighbors.join_dense(locations_df, locations_df, 5, pool_by=()).count()
        <= n * neighbors.PARTS_PER_AXIS**2
    )
    assert collect_sorted(
        neighbors.neighbor_weights(locations_df, locations_df, 5)
        .groupBy("n_neighbors")
        .count()
    ) == [(n, n)]


def test_new_points_are_not_counted_as_neighbors_of_each_other(spark, any_limits):
    stored_points = brute.make_edge_case_points(1, 60)
    new_points = brute.make_edge_case_points(2, 30) + [
        (5, 777.0, 777.0),
        (6, 777.0, 777.0),
    ]
    actual_df = neighbors.neighbor_counts_among(
        make_df(spark, new_points), make_df(spark, stored_points), 5
    )
    expected = [
        (point_id, n + 1)
        for point_id, n in brute.neighbor_counts(new_points, 5, stored_points).items()
    ]
    assert collect_sorted(actual_df, "point_id", "n_neighbors") == sorted(expected)


def assert_pairs_equal_brute_force(spark, points):
    points = sorted(points)
    min_id_by_location = {}
    for point_id, x, y in points:
        min_id_by_location.setdefault((x, y), point_id)
    sq_distances = brute.squared_distances(points, points)
    expected = Counter(
        (
            *sorted(
                (min_id_by_location[points[a][1:]], min_id_by_location[points[b][1:]])
            ),
            sq_distances[a, b],
        )
        for a, b in zip(*np.nonzero(np.triu(sq_distances <= 25, 1)))
    )
    actual = collect_sorted(neighbors.distance_pairs(make_df(spark, points), 5))
    assert actual == sorted((*pair, n) for pair, n in expected.items())


def test_distance_pairs_match_brute_force(spark, any_limits):
    assert_pairs_equal_brute_force(spark, brute.make_edge_case_points(n=45))


@pytest.mark.parametrize("n_partitions", [1, 8])
def test_pairs_across_tile_boundaries_are_emitted_once(spark, configure, n_partitions):
    configure("spark.sql.shuffle.partitions", n_partitions)
    rng = np.random.default_rng(0)
    corners = rng.choice([-1, 0, 1, 24_000_000], (900, 2)) * (
        5 * neighbors.BIN_SIDE * neighbors.TILE_BINS
    )
    assert_pairs_equal_brute_force(
        spark, with_ids(corners + rng.integers(-6, 7, corners.shape))
    )


def test_pairs_between_dense_and_sparse_bins_are_emitted_once(
    spark, any_limits, configure
):
    configure(BOX_LOCATIONS.key, 60)
    rng = np.random.default_rng(0)
    points = with_ids(
        np.concatenate([rng.normal(2, 0.3, (80, 2)), rng.uniform(-25, 25, (150, 2))])
    )
    assert_pairs_equal_brute_force(spark, points)


def test_distance_pairs_handle_duplicate_invalid_and_empty_input(spark):
    points_with_duplicates = [
        (1, -1.0, 0.0),
        (1, -1.0, 0.0),
        (1, 1.0, 0.0),
        (2, 0.0, -2.0),
    ]
    invalid_points = [(None, 0.0, 1.0), (3, None, 0.0), (4, 0.0, float("nan"))] * 2
    actual = collect_sorted(
        neighbors.distance_pairs(
            make_df(spark, points_with_duplicates + invalid_points), 5
        )
    )
    assert actual == [(1, 1, 0.0, 1), (1, 1, 4.0, 1), (1, 2, 5.0, 1), (1, 2, 5.0, 2)]
    assert neighbors.distance_pairs(make_df(spark, []), 5).isEmpty()


@pytest.mark.parametrize("origin", [0, -10.05, 999_999_990])
def test_distance_threshold_is_inclusive(spark, origin):
    points = with_ids(
        [
            (origin + dx, dy)
            for dx, dy in [(0, 0), (3, 4), (5, 0), (-5, 0), (0, -5.000001)]
        ]
    )
    actual_df = neighbors.neighbor_counts(make_df(spark, points), 5)
    assert collect_sorted(actual_df, "point_id", "n_neighbors") == sorted(
        brute.neighbor_counts(points, 5).items()
    )
