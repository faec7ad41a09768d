import math

import numpy as np
import pytest

from outskirts.limits import BOX_LOCATIONS, BROADCAST_ROWS, TASK_ROWS, TREE_LOCATIONS
from outskirts.operators import isolation, leaves, outliers, peeling, regions
from outskirts.operators.components import connected_components
from outskirts.operators.peeling import peel_outliers
from outskirts.operators.point_sets import outliers_per_set
from outskirts.sources.tables import SCHEMAS
from tests import brute
from tests.brute import make_df, collect_sorted, with_ids


@pytest.mark.parametrize("d, m", [(5, 0), (5, 4), (0.2, 3), (30, 250)])
def test_exact_outliers_match_brute_force(spark, any_limits, d, m):
    points = brute.make_edge_case_points()
    result_df = outliers.exact_outliers(make_df(spark, points), d, m)
    assert collect_sorted(result_df, "point_id", "n_neighbors") == sorted(
        brute.outliers(points, d, m).items()
    )


@pytest.mark.parametrize("m, n_outliers", [(2, 0), (3, 3)])
def test_exactly_m_coincident_points_are_still_outliers(spark, m, n_outliers):
    assert (
        outliers.exact_outliers(make_df(spark, with_ids([(1, 1)] * 3)), 1, m).count()
        == n_outliers
    )


def test_exact_outliers_preserve_signed_zero(spark):
    (row,) = outliers.exact_outliers(make_df(spark, [(1, -0.0, 0.0)]), 1, 1).collect()
    assert (str(row.x), str(row.y)) == ("-0.0", "0.0")


def test_point_sets_are_evaluated_independently_with_per_set_parameters(
    spark, tight_limits
):
    points = brute.make_edge_case_points(n=40)
    points_by_set = {1: points[::2], 2: points[1::2]}
    rows = [
        (*point, set_id) for set_id, subset in points_by_set.items() for point in subset
    ]
    sets = [
        (1, "a", 5.0, 3, 1, 1),
        (2, "b", 11.0, 6, 1, 1),
        (3, "c", 1.0, 1, 1, 1),
        (4, "d", 1.0, 1, 1, 1),
    ]
    result_df = outliers_per_set(
        make_df(spark, rows, f"{brute.POINT_SCHEMA}, set_id bigint"),
        make_df(spark, sets, SCHEMAS["point_sets"]),
    )
    expected = []
    for set_id, _, d, m, _, _ in sets:
        subset = points_by_set.get(set_id, [])
        expected.append(
            (
                set_id,
                "ok",
                len(subset),
                len(brute.outliers(subset, d, m)),
                *brute.sure_and_uncertain(subset, d, m),
            )
        )
    assert collect_sorted(result_df) == expected


def test_share_estimate_is_exact_for_full_sample_and_approximate_otherwise(spark):
    points = with_ids(np.random.default_rng(0).normal(0, 40, (3000, 2)))
    share = len(brute.outliers(points, 5, 10)) / len(points)
    points_df = make_df(spark, points)
    assert collect_sorted(outliers.estimate_outlier_share(points_df, 5, 10, 5000)) == [
        (3000, 3000, share)
    ]
    estimate = collect_sorted(outliers.estimate_outlier_share(points_df, 5, 10, 1000))
    assert estimate == [(3000, 1000, pytest.approx(share, abs=0.05))]
    assert (
        collect_sorted(
            outliers.estimate_outlier_share(points_df.repartition(5), 5, 10, 1000)
        )
        == estimate
    )


ISOLATION_CASES = {
    "mixed": (brute.make_edge_case_points(), 3, 40),
    "tied lattice": (with_ids([(x, y) for x in range(12) for y in range(12)]), 4, 60),
    "mostly heaps": (
        with_ids([(0, 0)] * 30 + [(9, 9)] * 30 + [(1e-20, 0), (50, 50)]),
        5,
        10,
    ),
    "one location": (with_ids([(2, 2)] * 5), 3, 100),
}


@pytest.mark.parametrize("case", ISOLATION_CASES)
def test_top_knn_outliers_match_brute_force(spark, configure, case):
    configure(BROADCAST_ROWS.key, 40)
    points, m, k = ISOLATION_CASES[case]
    assert collect_sorted(
        isolation.top_knn_outliers(make_df(spark, points), m, k)
    ) == brute.most_isolated(points, m, k)


def test_second_pass_compensates_for_loose_bounds(spark, tight_limits, monkeypatch):
    monkeypatch.setattr(isolation, "FIRST_PASS_FACTOR", 1)
    monkeypatch.setattr(leaves, "LEAF_NEIGHBORHOODS", 2)
    points = brute.make_edge_case_points()
    assert collect_sorted(
        isolation.top_knn_outliers(make_df(spark, points), 6, 150)
    ) == brute.most_isolated(points, 6, 150)


def test_knn_results_are_empty_with_only_m_points(spark):
    points_df = make_df(spark, with_ids([(0, 0), (1, 1), (2, 2)]))
    assert isolation.top_knn_outliers(points_df, 3, 5).isEmpty()
    assert isolation.distances_for_outlier_rates(points_df, 3, [5]).isEmpty()


@pytest.mark.parametrize("n", [12, 2000])
def test_distances_for_outlier_rates_match_knn_distance_quantiles(spark, n):
    points = with_ids(np.random.default_rng(n).standard_t(2, (n, 2)).round(1))
    knn_distances = np.sort(brute.knn_distances(points, 4))[::-1]
    actual = collect_sorted(
        isolation.distances_for_outlier_rates(make_df(spark, points), 4, [1, 2, 5, 30])
    )
    assert actual == [
        (percent, knn_distances[math.ceil(percent * n / 100) - 1])
        for percent in (1, 2, 5, 30)
    ]


@pytest.mark.parametrize("m", [0, 3, 7])
def test_peeling_matches_brute_force(spark, m):
    points = brute.make_edge_case_points() + [
        (i, 100 + i % 40 * 1.7, i % 23 * 3.1) for i in range(1, 400)
    ]
    result_df = peel_outliers(make_df(spark, points), 5, m)
    assert collect_sorted(result_df, "point_id", "n_neighbors") == brute.peeled(
        points, 5, m
    )


def test_peeling_propagates_across_tiles_and_stops_at_dense_core(spark, configure):
    configure(TASK_ROWS.key, 60_000)
    points = with_ids([(4 * i, 0) for i in range(200)] + [(0, 1)] * 3)
    expected = brute.peeled(points, 5, 2)
    assert len(expected) == 5
    assert (
        collect_sorted(
            peel_outliers(make_df(spark, points), 5, 2), "point_id", "n_neighbors"
        )
        == expected
    )


def test_plan_size_estimate_stays_bounded_across_peeling_passes(
    spark, configure, monkeypatch
):
    configure(TASK_ROWS.key, 10_000)
    size_digits, peel_tiles = [], peeling._peel_tiles

    def peel_tiles_spy(locations_df, *args):
        size_digits.append(
            len(
                str(
                    locations_df._jdf.queryExecution()
                    .optimizedPlan()
                    .stats()
                    .sizeInBytes()
                )
            )
        )
        return peel_tiles(locations_df, *args)

    monkeypatch.setattr(peeling, "_peel_tiles", peel_tiles_spy)
    points = with_ids([(2.4 * i, 1) for i in range(350)] + [(0, 0)] * 4)
    assert collect_sorted(
        peel_outliers(make_df(spark, points), 5, 3), "point_id", "n_neighbors"
    ) == brute.peeled(points, 5, 3)
    assert len(size_digits) >= 15 and max(size_digits) <= size_digits[1] + 2


@pytest.mark.parametrize("box_locations", [BOX_LOCATIONS.default, 60])
def test_inlier_clusters_match_brute_force(spark, configure, box_locations):
    configure(BOX_LOCATIONS.key, box_locations)
    configure(TREE_LOCATIONS.key, box_locations)
    ring = [(i, 400 * math.cos(i / 90), 400 * math.sin(i / 90)) for i in range(1, 540)]
    points = brute.make_edge_case_points() + ring
    assert collect_sorted(
        regions.inlier_clusters(make_df(spark, points), 5, 2)
    ) == brute.clusters(points, 5, 2)


def test_connected_components_contracts_graph_exceeding_task_limit(spark, configure):
    configure(TASK_ROWS.key, 60)
    path = [(node, node + 1) for node in range(200)]
    star = [(1000, leaf) for leaf in range(1001, 1100)]
    edges_df = make_df(
        spark,
        [*path, *star, (-5, -6), (-6, -5), (7777, 7777)],
        "node bigint, other bigint",
    )
    nodes_by_component = {}
    for node, component in collect_sorted(connected_components(edges_df)):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        [-6, -5],
        list(range(201)),
        list(range(1000, 1100)),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())
