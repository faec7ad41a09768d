import numpy as np
import pytest

from outskirts.arguments import ArgumentError
from outskirts.limits import TASK_ROWS
from outskirts.operators import leaves, local_outliers
from outskirts.operators.local_outliers import local_outlier_scores
from outskirts.plans import outliers
from outskirts.sources.scratch import write_scratch
from outskirts.sources.tables import SCHEMAS, read_points, table_path
from tests import brute
from tests.brute import make_df, collect_sorted, with_ids


def assert_equals_brute_force(scores_df, points, m):
    actual = collect_sorted(scores_df)
    expected = brute.local_outlier_scores(points, m)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    np.testing.assert_allclose(
        np.array([row[2] for row in actual], float),
        [row[2] for row in expected],
        rtol=1e-12,
    )


def test_scores_match_brute_force_with_duplicates_ties_and_outliers(spark, any_limits):
    points = brute.make_edge_case_points()
    assert_equals_brute_force(
        local_outlier_scores(make_df(spark, points), 3), points, 3
    )


def test_scores_are_independent_of_leaf_batch_size(spark, monkeypatch):
    monkeypatch.setattr(leaves, "LEAVES_AT_ONCE", 2)
    points = brute.make_edge_case_points()
    assert_equals_brute_force(
        local_outlier_scores(make_df(spark, points), 1), points, 1
    )


def test_search_for_ten_neighbors_emits_fewer_than_three_rows_per_point(
    spark, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", 2)
    original_search = leaves.LeafIndex.search
    candidate_counts = []

    def spy_search(*args):
        queries_df, candidates_df = original_search(*args)
        candidate_counts.append(candidates_df.count())
        return queries_df, candidates_df

    monkeypatch.setattr(leaves.LeafIndex, "search", spy_search)
    points = with_ids(np.random.default_rng(0).uniform(-100, 100, (40_000, 2)))
    assert local_outlier_scores(make_df(spark, points), 10).filter(
        "score > 0"
    ).count() == len(points)
    assert 0 < sum(candidate_counts) < 3 * len(points)


def test_neighbor_pairs_are_not_written_to_scratch(spark, monkeypatch):
    scratch_dfs = []

    def spy_write_scratch(df):
        scratch_dfs.append(write_scratch(df))
        return scratch_dfs[-1]

    monkeypatch.setattr(local_outliers, "write_scratch", spy_write_scratch)
    points = brute.make_edge_case_points()
    assert local_outlier_scores(make_df(spark, points), 10).count() == len(points)
    assert sum(scratch_df.count() for scratch_df in scratch_dfs) <= len(
        {point[1:] for point in points}
    )


def test_input_is_scanned_twice_even_when_duplicates_exceed_broadcast_limit(
    spark, tight_limits
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    points = brute.make_edge_case_points()
    points_df = make_df(spark, points).mapInArrow(count_rows, brute.POINT_SCHEMA)
    assert_equals_brute_force(local_outlier_scores(points_df, 3), points, 3)
    assert rows_read.value == 2 * len(points)


def test_duplicate_rows_are_counted_and_invalid_rows_are_ignored(
    spark, any_limits, tmp_path
):
    points = brute.make_edge_case_points(n=30) * 2
    invalid_points = [
        (1, None, 1.0),
        (2, 1.0, None),
        (3, float("nan"), 0.0),
        (4, 0.0, 3.4e38),
    ]
    rows = [(point_id, None, x, y) for point_id, x, y in points + invalid_points]
    spark.createDataFrame(rows, SCHEMAS["points"]).write.parquet(
        table_path(tmp_path, "points")
    )
    assert_equals_brute_force(
        outliers.local_outlier_scores(spark, str(tmp_path)), points, 10
    )


def test_locations_with_duplicate_ids_each_return_a_row(spark):
    points = [
        (1, 0.0, 0.0),
        (2, 1.0, 0.0),
        (3, 3.0, 0.0),
        (1, 50.0, 0.0),
        (4, 52.0, 0.0),
        (5, 57.0, 0.0),
    ]
    ids, k_distances, scores = zip(
        *collect_sorted(local_outlier_scores(make_df(spark, points), 2))
    )
    assert (ids, k_distances) == ((1, 1, 2, 3, 4, 5), (1, 1, 2, 3, 5, 7))
    assert scores == pytest.approx(
        (6 / 5, 6 / 5, 35 / 48, 22 / 15, 275 / 228, 323 / 132)
    )


LATTICE = [(x, y) for x in range(-22, 22) for y in range(-22, 22)]
RING = [(x, y) for x in range(-75, 76) for y in range(-75, 76) if x * x + y * y == 5525]
CLOUD = np.random.default_rng(1).standard_t(2, (2000, 2)).round(2)

STRETCH_CASES = {
    "unequal density": CLOUD,
    "tied lattice with heaps": LATTICE + LATTICE[::7] * 2,
    "one place on the curve": [*(CLOUD / 1e4 + 0.5), (1e9, -1e9)],
    "a center tied with a whole ring": [
        (0, 0),
        *RING,
        *(CLOUD[:300] - 400),
        *(CLOUD[:900] + 400),
    ],
}


@pytest.mark.parametrize("case", STRETCH_CASES)
def test_scores_match_brute_force_across_partition_boundaries(spark, configure, case):
    configure(TASK_ROWS.key, 500)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    points = with_ids(STRETCH_CASES[case])
    assert_equals_brute_force(
        local_outlier_scores(make_df(spark, points), 3), points, 3
    )


def test_query_matches_brute_force_on_sample_data(spark, data_dir):
    scores_df = outliers.local_outlier_scores(spark, data_dir)
    assert_equals_brute_force(
        scores_df, collect_sorted(read_points(spark, data_dir)), 10
    )


def test_scores_match_hand_computed_values(spark):
    points = [(1, 0.0, 0.0), (2, -0.0, 0.0), (3, 1.0, 0.0), (4, 5.0, 0.0)]
    actual = collect_sorted(local_outlier_scores(make_df(spark, points), 1))
    assert actual == [(1, 1.0, 1.0), (2, 1.0, 1.0), (3, 1.0, 1.0), (4, 4.0, 4.0)]


def test_score_is_null_when_neighbor_distance_underflows(spark):
    points = [
        (1, 0.0, 0.0),
        (2, 1e-200, 0.0),
        (3, 1.0, 0.0),
        (4, 50.0, 0.0),
        (5, 52.0, 0.0),
    ]
    actual = collect_sorted(local_outlier_scores(make_df(spark, points), 1))
    assert actual == [
        (1, 0.0, None),
        (2, 0.0, None),
        (3, 1.0, None),
        (4, 2.0, 1.0),
        (5, 2.0, 1.0),
    ]


def test_too_few_distinct_locations_return_no_rows(spark):
    points_df = make_df(spark, with_ids([(0, 0)] * 20 + [(1, 1)]))
    assert local_outlier_scores(points_df, 2).isEmpty()
    with pytest.raises(ArgumentError):
        local_outlier_scores(points_df, 0)
