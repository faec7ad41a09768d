import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import sqrt

from outskirts.operators import kcenter, nearest, traversal
from outskirts.operators.covering import select_covering_centers
from outskirts.operators.outline import build_outline, outline_error_bound
from outskirts.operators.point_sets import radius_outliers_per_set
from outskirts.operators.robust_kcenter import kcenter_with_budget
from outskirts.operators.traversal import farthest_first, farthest_first_by
from outskirts.sources.scratch import checkpoint
from outskirts.sources.tables import SCHEMAS
from tests import brute
from tests.brute import make_df, collect_sorted, with_ids

LATTICE = with_ids([(x, y) for x in range(13) for y in range(13)] * 2)
CENTER_SCHEMA = "center_id bigint, layout_id bigint, x double, y double"


def _expected_traversal(points, k):
    centers = brute.farthest_first(points, k)
    return [
        (rank, *center, brute.radius(points, centers[:rank]))
        for rank, center in enumerate(centers, 1)
    ]


def _collect_centers(centers, *group_cols):
    return collect_sorted(
        centers, *group_cols, *kcenter.CENTER_COLUMNS, sqrt("squared_radius")
    )


@pytest.mark.parametrize(
    "points", [brute.make_edge_case_points(), LATTICE], ids=["mixed", "ties"]
)
def test_traversal_matches_sequential_reference(spark, any_limits, points):
    assert _collect_centers(
        farthest_first(make_df(spark, points), 14)
    ) == _expected_traversal(points, 14)


@pytest.mark.parametrize("k", [1, 3, 9])
def test_traversal_skips_duplicate_locations(spark, k):
    points = with_ids([(1, 1), (2, 2), (7, 0)] * 9)
    assert _collect_centers(
        farthest_first(make_df(spark, points), k)
    ) == _expected_traversal(points, k)


def test_traversal_selects_multiple_centers_per_pass(spark, monkeypatch):
    passes = []
    original_strongest = traversal._strongest
    monkeypatch.setattr(
        traversal,
        "_strongest",
        lambda *args: passes.append(1) or original_strongest(*args),
    )
    points = with_ids(np.random.default_rng(0).standard_t(3, (20_000, 2)))
    assert farthest_first(make_df(spark, points, n_partitions=8), 60).count() == 60
    assert len(passes) <= 15


def test_grouped_traversal_uses_per_group_k_for_any_group_size(spark, any_limits):
    groups = {
        (1, 6): LATTICE,
        (2, 4): brute.make_edge_case_points(n=20),
        (3, 5): LATTICE[:3],
        (4, 3): with_ids([(0, 0)] * 90),
    }
    rows = [(*group, *point) for group, points in groups.items() for point in points]
    df = make_df(spark, rows, f"name bigint, k int, {brute.POINT_SCHEMA}")
    expected = [
        (name, *row)
        for (name, k), points in groups.items()
        for row in _expected_traversal(points, k)
    ]
    assert (
        _collect_centers(farthest_first_by(df, "k", ["name", "k"]), "name") == expected
    )


@pytest.mark.parametrize("n_buckets", [1, 5, 1000])
def test_kcenter_matches_sequential_reference(spark, any_limits, n_buckets):
    points = brute.make_edge_case_points(n=50)
    centers = brute.farthest_first(brute.coreset(points, 6, n_buckets), 6)
    expected = [
        (rank, *center, brute.radius(points, centers))
        for rank, center in enumerate(centers, 1)
    ]
    assert (
        collect_sorted(kcenter.kcenter(make_df(spark, points), 6, n_buckets))
        == expected
    )


def test_radii_satisfy_approximation_bounds(spark):
    points = with_ids(np.random.default_rng(5).normal(0, 10, (24, 2)))
    optimal_radius = min(
        brute.radius(points, centers) for centers in combinations(points, 3)
    )
    assert (
        _collect_centers(farthest_first(make_df(spark, points), 3))[-1][-1]
        <= 2 * optimal_radius
    )
    assert (
        kcenter.kcenter(make_df(spark, points), 3, 4).first().radius
        <= 4 * optimal_radius
    )


def test_restarts_vary_within_approximation_bound_and_are_reproducible(spark):
    points = with_ids(np.random.default_rng(5).normal(0, 10, (24, 2)))
    optimal_radius = min(
        brute.radius(points, centers) for centers in combinations(points, 3)
    )
    rows = collect_sorted(kcenter.kcenter_restarts(make_df(spark, points), 3, 2, 6))
    trials = [[row for row in rows if row[0] == trial] for trial in range(1, 7)]
    for trial_rows in trials:
        centers = [row[2:5] for row in trial_rows]
        assert len(centers) == 3 and set(centers) <= set(points)
        assert trial_rows[0][5] == brute.radius(points, centers) <= 4 * optimal_radius
    assert len({trial_rows[0][2] for trial_rows in trials}) > 1
    assert (
        collect_sorted(kcenter.kcenter_restarts(make_df(spark, points[::-1]), 3, 2, 6))
        == rows
    )


def test_large_point_set_matches_standalone_clustering(spark, tight_limits):
    points = brute.make_edge_case_points(n=30)
    points_df = make_df(
        spark, [(*point, 1) for point in points], f"{brute.POINT_SCHEMA}, set_id bigint"
    )
    sets_df = make_df(spark, [(1, "a", None, 3, 7, 2)], SCHEMAS["point_sets"])
    radius = brute.radius(points, brute.farthest_first(brute.coreset(points, 7, 2), 7))
    expected = (1, len(points), radius, *brute.sure_and_uncertain(points, radius, 3))
    assert collect_sorted(radius_outliers_per_set(points_df, sets_df)) == [expected]


def _make_centers():
    """Build centers in two layouts, with duplicate locations and many distance ties on the lattice."""
    return [(i, i % 2, float(i * 4 % 12), float(i * 2 % 6)) for i in range(-3, 9)]


def test_assign_nearest_breaks_ties_by_smallest_center_id(spark, any_limits):
    sq_dists = brute.squared_distances(LATTICE, _make_centers())
    expected = [
        (point[0], _make_centers()[row.argmin()][0], row.min())
        for point, row in zip(LATTICE, sq_dists)
    ]
    actual = nearest.assign_nearest(
        make_df(spark, LATTICE), make_df(spark, _make_centers()[::-1], CENTER_SCHEMA)
    )
    assert collect_sorted(actual, "point_id", "center_id", "d2") == sorted(expected)


def test_layout_radii_are_computed_over_all_points(spark, any_limits):
    points, expected = sorted(LATTICE), []
    for layout in (0, 1):
        sq_dists = brute.squared_distances(
            points, [center for center in _make_centers() if center[1] == layout]
        ).min(axis=1)
        expected.append(
            (layout, 6, math.sqrt(sq_dists.max()), points[sq_dists.argmax()][0])
        )
    actual = nearest.layout_radii(
        make_df(spark, LATTICE),
        make_df(spark, _make_centers(), CENTER_SCHEMA),
        ["layout_id"],
    )
    assert collect_sorted(actual) == expected


def test_small_layouts_share_scans_when_another_exceeds_page_size(spark, tight_limits):
    layouts = [-7, 0, 0, 3, 4, 4, 4, 4, 4, 9, 2**40, 2**40]
    centers = [(i, layout, 1.5 * i, i % 3 * 2.0) for i, layout in enumerate(layouts)]
    expected = []
    points = sorted(LATTICE)
    centers_df = make_df(spark, centers, CENTER_SCHEMA)
    for layout in sorted(set(layouts)):
        sq_dists = brute.squared_distances(
            points, [center for center in centers if center[1] == layout]
        ).min(axis=1)
        expected.append(
            (
                layout,
                layouts.count(layout),
                math.sqrt(sq_dists.max()),
                points[sq_dists.argmax()][0],
            )
        )
    assert (
        collect_sorted(
            nearest.layout_radii(make_df(spark, LATTICE), centers_df, ["layout_id"])
        )
        == expected
    )
    assert [
        n for *_, n in nearest._layout_page_ranges(centers_df, ["layout_id"], 4)
    ] == [4, 5, 3]


@pytest.mark.parametrize(
    "points", [brute.make_edge_case_points(), LATTICE], ids=["mixed", "ties"]
)
def test_covering_centers_satisfy_coverage_and_separation(spark, points):
    centers = collect_sorted(select_covering_centers(make_df(spark, points), 5))
    assert set(centers) <= set(points)
    assert brute.radius(points, centers) <= 5
    assert set(brute.neighbor_counts(centers, 5).values()) == {1}


def test_covering_centers_are_independent_of_execution_strategy(spark, request):
    expected = collect_sorted(select_covering_centers(make_df(spark, LATTICE), 2))
    request.getfixturevalue("tight_limits")
    assert (
        collect_sorted(
            select_covering_centers(make_df(spark, LATTICE[::-1], n_partitions=5), 2)
        )
        == expected
    )


def test_outline_has_bounded_size_and_error_and_is_mergeable(spark, any_limits):
    points = with_ids(np.random.default_rng(2).normal(0, 30, (700, 2)))
    full_outline = checkpoint(build_outline(make_df(spark, points, n_partitions=7), 20))
    rows = collect_sorted(full_outline)
    assert 5 <= len(rows) <= 20
    assert sum(row[3] for row in rows) == len(points)
    assert (
        brute.radius(points, [row[:3] for row in rows])
        <= full_outline.select(outline_error_bound()).first()[0]
    )
    partial_outline = checkpoint(build_outline(make_df(spark, points[:15]), 20))
    assert (
        collect_sorted(build_outline(make_df(spark, points[15:]), 20, partial_outline))
        == rows
    )


def test_outliers_within_budget_are_excluded_from_radius(spark):
    rng = np.random.default_rng(4)
    true_centers = [(0, 0), (100, 0), (0, 100), (300, 300)]
    clusters = [
        np.add(center, rng.uniform(-5, 5, (size, 2)))
        for center, size in zip(true_centers, (900, 300, 40, 25))
    ]
    points = with_ids(np.concatenate([*clusters, rng.uniform(-1e5, 1e5, (12, 2))]))
    actual = kcenter_with_budget(make_df(spark, points), 4, 12).collect()
    centers = [(row.point_id, row.x, row.y) for row in actual]
    assert len(set(centers)) == 4 and set(centers) <= set(points)
    assert {(row.radius, row.n_uncovered) for row in actual} == {
        (brute.radius(points, centers, 12), 12)
    }
    assert actual[0].radius <= 1.25 * brute.radius(points, true_centers, 12)


def test_recovers_planted_clusters_with_large_outlier_budget(spark):
    def uniform_expr(axis, width):
        return f"(pmod(xxhash64(id, '{axis}'), 1000003) / 1000003 - 0.5) * {width}"

    outliers = spark.range(60_000).selectExpr(
        "id as point_id", *(f"{uniform_expr(axis, 1e6)} as {axis}" for axis in "xy")
    )
    clusters = spark.range(-3000, 0).selectExpr(
        "id", f"pmod(id, 3) * 100 + {uniform_expr('x', 10)}", uniform_expr("y", 10)
    )
    actual = kcenter_with_budget(outliers.union(clusters), 3, 60_000).collect()
    assert sorted((round(row.x, -1), round(row.y, -1)) for row in actual) == [
        (0, 0),
        (100, 0),
        (200, 0),
    ]
    assert (
        actual[0].radius <= 1.25 * math.hypot(5, 5) and actual[0].n_uncovered == 60_000
    )


@pytest.mark.parametrize("k, budget", [(2, 3), (3, 0), (30, 2), (1, 40)])
def test_radius_with_outlier_budget_is_within_three_times_optimal(spark, k, budget):
    points = with_ids(np.random.default_rng(k).standard_t(1, (18, 2)))
    n_outliers = min(budget, len(points) - 1)
    optimal_radius = min(
        brute.radius(points, centers, n_outliers)
        for centers in combinations(points, min(k, len(points)))
    )
    actual = kcenter_with_budget(make_df(spark, points), k, budget).collect()
    assert 1 <= len(actual) <= k
    assert actual[0].radius <= 3 * optimal_radius
    assert actual[0].n_uncovered <= budget
