"""Check built-in queries with no SQL equivalent against brute-force results or error bounds on the input tables."""

import math
from collections import Counter

import pytest

from outskirts.plans import centers, inputs, items, outliers, samplers, streams
from outskirts.plans.common_sql import ITEMS, NEW_POINTS, PARSED_ITEM_LINES, POINTS
from tests import brute
from tests.brute import assert_uniform, collect_sorted
from tests.sql_check import run_sql


def _rows(statement, data_dir):
    return [tuple(row.values()) for row in run_sql(statement, data_dir).to_pylist()]


@pytest.fixture(scope="module")
def points(data_dir):
    return _rows(f"SELECT point_id, x, y FROM {POINTS} ORDER BY point_id", data_dir)


@pytest.fixture(scope="module")
def arrivals(data_dir):
    return _rows(f"SELECT seq, item, port FROM {ITEMS} ORDER BY seq", data_dir)


@pytest.fixture(scope="module")
def freq(arrivals):
    return Counter(item for _, item, _ in arrivals)


def _frequent_items(freq):
    n_items = freq.total()
    return sorted(item for item, n in freq.items() if 100 * n >= n_items)


def _sampling_rate(freq, phi=0.01, epsilon=0.005, delta=0.001):
    return min(1, math.log(1 / (phi * delta)) / (epsilon * freq.total()))


def _expected_table_size(freq, rate):
    size = sum(1 - (1 - rate) ** n for n in freq.values())
    return pytest.approx(size, abs=4 * math.sqrt(size))


def test_split_points_into_buckets(spark, data_dir, points):
    rows = collect_sorted(inputs.split_points_into_buckets(spark, data_dir))
    mean_size = len(points) / 16
    assert [row[:3] for row in rows] == points
    assert Counter(row[3] for row in rows) == dict.fromkeys(
        range(16), pytest.approx(mean_size, abs=4 * math.sqrt(mean_size))
    )


def test_distance_for_outlier_share(spark, data_dir, points):
    knn_distances = brute.knn_distances(points, 10)
    actual = collect_sorted(outliers.distance_for_outlier_share(spark, data_dir))
    assert [percent for percent, _ in actual] == [1, 2, 5]
    for percent, d in actual:
        assert (
            100 * (knn_distances > d).mean() - 0.01
            <= percent
            <= 100 * (knn_distances >= d).mean() + 0.01
        )


def test_outlier_share_estimate(spark, data_dir, points):
    share = pytest.approx(len(brute.outliers(points, 5, 10)) / len(points), abs=0.015)
    assert collect_sorted(outliers.outlier_share_estimate(spark, data_dir)) == [
        (len(points), min(len(points), 10_000), share)
    ]


def test_outlier_peeling(spark, data_dir, points):
    assert collect_sorted(outliers.outlier_peeling(spark, data_dir)) == brute.peeled(
        points, 5, 3
    )


def test_inlier_clusters(spark, data_dir, points):
    assert collect_sorted(outliers.inlier_clusters(spark, data_dir)) == brute.clusters(
        points, 5, 10
    )


def test_centers_for_target_radius(spark, data_dir, points):
    selected_centers = collect_sorted(
        centers.centers_for_target_radius(spark, data_dir)
    )
    assert set(selected_centers) <= set(points)
    assert brute.radius(points, selected_centers) <= 100
    assert set(brute.neighbor_counts(selected_centers, 100).values()) == {1}


def test_kcenter_with_outlier_budget_has_smaller_radius_than_farthest_first(
    spark, data_dir, points
):
    rows = collect_sorted(centers.kcenter_with_outlier_budget(spark, data_dir))
    radius = brute.radius(points, [row[1:4] for row in rows], 100)
    assert len(rows) == 30
    assert (
        rows[0][4]
        == radius
        < brute.radius(points, brute.farthest_first(points, 30), 100)
    )


def test_stream_kcenter(spark, data_dir):
    new_points = _rows(f"SELECT point_id, x, y FROM {NEW_POINTS}", data_dir)
    rows = collect_sorted(streams.stream_kcenter(spark, data_dir))
    selected_centers = [row[:3] for row in rows]
    assert len({center[1:] for center in selected_centers}) == 30 and set(
        selected_centers
    ) <= set(new_points)
    assert (
        brute.radius(new_points, selected_centers)
        <= rows[0][3]
        <= 1.5 * brute.radius(new_points, brute.farthest_first(new_points, 30))
    )


def test_approx_distinct_items(spark, data_dir):
    daily_sql = f"SELECT sent_at::DATE AS day, list(item) FROM {ITEMS} WHERE day IS NOT NULL GROUP BY day ORDER BY day"
    expected, cumulative_items = [], set()
    for day, daily_items in _rows(daily_sql, data_dir):
        cumulative_items.update(daily_items)
        expected.append(
            (
                day,
                len(daily_items),
                *(
                    pytest.approx(len(item_set), rel=0.03)
                    for item_set in (set(daily_items), cumulative_items)
                ),
            )
        )
    assert collect_sorted(items.approx_distinct_items(spark, data_dir)) == expected


def test_reservoir_sample_is_uniform_and_matches_streaming_and_merged_samples(
    spark, data_dir, arrivals
):
    decile_by_row = {
        row[:2]: 10 * position // len(arrivals) for position, row in enumerate(arrivals)
    }
    sample = collect_sorted(samplers.reservoir_sample(spark, data_dir))
    assert len(set(sample)) == 1000
    assert_uniform(sample, decile_by_row, decile_by_row.__getitem__)
    assert_uniform(sample, decile_by_row, lambda row: row[1])
    assert collect_sorted(streams.stream_reservoir_sample(spark, data_dir)) == sample
    assert (
        collect_sorted(
            samplers.merge_port_reservoirs(spark, data_dir).filter("in_merged"),
            "seq",
            "item",
        )
        == sample
    )


def test_reservoir_hit_rates(spark, data_dir, freq):
    n_items = freq.total()
    inclusion_probs = {
        item: 1 - math.comb(n_items - freq[item], 100) / math.comb(n_items, 100)
        for item in _frequent_items(freq)
    }
    expected = [
        (item, freq[item], pytest.approx(400 * prob, abs=40))
        for item, prob in inclusion_probs.items()
    ]
    assert collect_sorted(samplers.reservoir_hit_rates(spark, data_dir)) == expected


@pytest.mark.parametrize("query", [samplers.sticky_table, streams.stream_sticky_table])
def test_sticky_tables(spark, data_dir, freq, query):
    estimates = Counter(
        dict(collect_sorted(query(spark, data_dir), "item", "est_freq"))
    )
    rate = _sampling_rate(freq)
    assert len(estimates) == _expected_table_size(freq, rate)
    assert all(0 <= n - estimates[item] <= 20 / rate for item, n in freq.items())


def test_sampler_comparison_and_sweep(spark, data_dir, freq):
    exact, reservoir, sticky = collect_sorted(
        samplers.sampler_comparison(spark, data_dir)
    )
    assert exact == ("exact", len(freq), _frequent_items(freq), 0, 0)
    assert reservoir[2] == [
        row[0]
        for row in collect_sorted(samplers.reservoir_frequent_items(spark, data_dir))
    ]
    assert sticky[2] == [
        row[0]
        for row in collect_sorted(samplers.sticky_frequent_items(spark, data_dir))
    ]
    n_frequent = len(_frequent_items(freq))
    assert [
        row[:4]
        for row in collect_sorted(samplers.sticky_epsilon_sweep(spark, data_dir))
    ] == [
        (
            permille,
            n_frequent,
            _expected_table_size(freq, _sampling_rate(freq, epsilon=permille / 1000)),
            n_frequent,
        )
        for permille in (1, 2, 5, 8)
    ]


def test_stream_sticky_per_port(spark, data_dir, arrivals):
    freq = Counter((port, item) for _, item, port in arrivals)
    port_counts = Counter(port for *_, port in arrivals)
    rows = collect_sorted(streams.stream_sticky_per_port(spark, data_dir))
    assert {row[:2] for row in rows} >= {
        key for key, n in freq.items() if 100 * n >= 3 * port_counts[key[0]]
    }
    assert all(
        port_counts[port] == n_items <= 50 * n <= 50 * freq[port, item]
        for port, item, n, n_items in rows
    )


def test_frequent_items_job(spark, data_dir):
    lines = _rows(
        f"SELECT DISTINCT seq, item FROM {PARSED_ITEM_LINES} WHERE item IS NOT NULL ORDER BY seq",
        data_dir,
    )
    freq = Counter(item for _, item in lines[: (4 * len(lines) + 4) // 5])
    rows = collect_sorted(streams.frequent_items_job(spark, data_dir))
    expected_sizes = {
        "exact": len(freq),
        "reservoir": 100,
        "sticky": _expected_table_size(freq, _sampling_rate(freq)),
    }
    assert {row[0]: row[4] for row in rows} == expected_sizes
    assert {row[0]: row[5] for row in rows} == Counter(row[0] for row in rows)
    for method in ("exact", "sticky"):
        assert [
            row[1] for row in rows if row[0] == method and row[3] == "+"
        ] == _frequent_items(freq)
