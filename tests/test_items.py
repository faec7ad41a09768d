import math
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, least, lit, pmod, when

from outskirts.jobs.items import merge_reservoirs, process_runs, store_port_reservoirs
from outskirts.operators import (
    comparison,
    frequent,
    item_runs,
    positions,
    reservoir,
    sticky,
)
from outskirts.operators.ranking import nth_largest
from outskirts.sources.tables import SCHEMAS
from tests.brute import (
    ITEM_SCHEMA,
    assert_uniform,
    make_df,
    make_skewed_items,
    collect_sorted,
)

ITEMS = make_skewed_items(20_000)
FREQ = Counter(item for _, item in ITEMS)
FREQUENT = sorted(item for item, freq in FREQ.items() if 50 * freq >= len(ITEMS))
ERROR_BOUNDS = sticky.ErrorBounds(0.02, 0.01, 0.001)


@pytest.fixture(scope="module")
def items(spark):
    shuffled = [
        ITEMS[index] for index in np.random.default_rng(0).permutation(len(ITEMS))
    ]
    return make_df(spark, shuffled, ITEM_SCHEMA)


@pytest.mark.parametrize("n", [0, 1, 12_345, 10**12])
def test_first_n_assigns_positions_across_blocks_and_spans(items, n):
    expected = [
        (seq, item, position) for position, (seq, item) in enumerate(ITEMS[:n], 1)
    ]
    assert collect_sorted(positions.first_n(items, n)) == expected


def test_first_n_supports_full_bigint_seq_range(spark):
    seqs = [-(2**63), -1, 0, 2**20 - 1, 2**20, 2**42, 2**63 - 1]
    items_df = make_df(spark, [(seq, 0) for seq in seqs], ITEM_SCHEMA)
    assert collect_sorted(positions.first_n(items_df, 9), "position", "seq") == list(
        enumerate(seqs, 1)
    )


def test_lookup_by_position_returns_matching_rows(spark, items, any_limits):
    valid_positions = [1, 2, 777, 777, 19_999, 20_000]
    positions_df = make_df(
        spark,
        [(position,) for position in [0, *valid_positions, 20_001]],
        "position bigint",
    )
    assert collect_sorted(positions.lookup_by_position(items, positions_df)) == [
        (position, *ITEMS[position - 1]) for position in valid_positions
    ]


@pytest.mark.parametrize("phi, count", [(0.07, 7), (0.15, 15), ("0.29", 29)])
def test_frequency_threshold_is_inclusive(spark, phi, count):
    values = [-1] * count + [-2] * (count - 1) + list(range(101 - 2 * count))
    counts_df = frequent.item_counts(
        make_df(spark, list(enumerate(values)), ITEM_SCHEMA)
    )
    assert collect_sorted(frequent.frequent_items(counts_df, phi)) == [(-1, 1, count)]


def test_tiny_phi_makes_every_item_frequent(items):
    assert collect_sorted(
        frequent.frequent_items(frequent.item_counts(items), 1e-10), "item", "freq"
    ) == sorted(FREQ.items())
    assert collect_sorted(
        reservoir.estimate_frequent(items, 1e-10), "item", "n_sampled"
    ) == sorted(FREQ.items())


@pytest.mark.parametrize("column", ["seq", "item", "double(item) / 7"])
def test_order_statistics_are_exact(items, any_limits, column):
    numbers_df = items.selectExpr(f"{column} as number")
    descending = [number for (number,) in collect_sorted(numbers_df)][::-1]
    assert all(
        nth_largest(numbers_df, "number", n) == descending[n - 1]
        for n in (1, 9_000, len(ITEMS))
    )


def test_prefixes_repeat_when_steps_exceed_stream_length(spark):
    actual_df = frequent.frequent_by_prefix(
        make_df(spark, [(5, 1), (9, 2)], ITEM_SCHEMA), 0.5, 3
    )
    assert collect_sorted(actual_df) == [
        (1, 1, 1, 1),
        (2, 1, 1, 2),
        (2, 2, 1, 2),
        (3, 1, 1, 2),
        (3, 2, 1, 2),
    ]


def test_distinct_estimates_count_recurring_items_once(spark):
    daily_items_df = spark.range(90_000).selectExpr(
        "date_add(date'2025-05-05', int(id div 30000)) as day", "id % 50000 as item"
    )
    actual = collect_sorted(frequent.cumulative_distinct_counts(daily_items_df))
    assert [row[1] for row in actual] == [30_000] * 3
    assert [row[2] for row in actual] == pytest.approx([30_000] * 3, rel=0.03)
    assert [row[3] for row in actual] == pytest.approx(
        [30_000, 50_000, 50_000], rel=0.03
    )


def test_invalid_runs_are_quarantined_with_reason(spark, items, tmp_path):
    rows = [
        (1, 0, 3, 0.5, 0.9, 0.1),
        (2, None, 3, 0.5, 0.1, 0.1),
        (3, 0, None, 1.0, 0.1, 0.1),
    ]
    runs_df = make_df(
        spark,
        rows,
        "run_id bigint, port bigint, n bigint, phi double, epsilon double, delta double",
    )
    results_df = process_runs(items.withColumn("port", lit(0)), runs_df, str(tmp_path))
    assert {row.run_id for row in results_df.collect()} <= {1}
    assert collect_sorted(spark.read.parquet(str(tmp_path)), "run_id", "reason") == [
        (2, "port is missing"),
        (3, "n must be at least 1; phi must be strictly between 0 and 1"),
    ]


def test_reservoir_sample_is_uniform_and_deterministic_per_seed(items):
    samples = [
        collect_sorted(
            reservoir.uniform_sample(items, 2000, len(ITEMS), seed=seed), "seq", "item"
        )
        for seed in (1, 2)
    ]
    decile_by_row = {
        row: 10 * position // len(ITEMS) for position, row in enumerate(ITEMS)
    }
    for sample in samples:
        assert len(set(sample)) == 2000
        assert_uniform(sample, ITEMS, decile_by_row.__getitem__)
        assert_uniform(sample, ITEMS, lambda row: row[1])
    assert_uniform(samples[1], ITEMS, set(samples[0]).__contains__)
    resampled_df = reservoir.uniform_sample(
        items.repartition(7), 2000, len(ITEMS), seed=1
    )
    assert collect_sorted(resampled_df, "seq", "item") == samples[0]


def test_stream_shorter_than_reservoir_is_fully_sampled(spark):
    assert (
        collect_sorted(
            reservoir.uniform_sample(make_df(spark, ITEMS[:3], ITEM_SCHEMA), 4, 3),
            "seq",
            "item",
        )
        == ITEMS[:3]
    )


def test_reservoir_estimates_are_labeled_against_ground_truth(items):
    rows = reservoir.estimate_frequent(items, 0.02).collect()
    assert sum(row.n_sampled for row in rows) == 50
    assert [row.rank for row in sorted(rows)] == list(range(1, len(rows) + 1))
    assert all(
        row.freq == FREQ[row.item] and (row.sign == "+") == (row.item in FREQUENT)
        for row in rows
    )


def test_hit_counts_match_inclusion_probability(items):
    rows = collect_sorted(reservoir.hit_counts(items, 0.02, 1000))
    assert [row[:2] for row in rows] == [(item, FREQ[item]) for item in FREQUENT]
    for _, freq, n_hits in rows:
        probability = 1 - math.comb(len(ITEMS) - freq, 50) / math.comb(len(ITEMS), 50)
        assert n_hits / 1000 == pytest.approx(probability, abs=0.06)


def test_merged_port_reservoirs_match_global_sample(items, any_limits, tmp_path):
    port_col = when(col("seq") < ITEMS[40][0], 9).otherwise(
        least(pmod("seq", lit(10)), lit(3))
    )
    port_items_df = items.withColumn("port", port_col)
    merged_df = merge_reservoirs(
        store_port_reservoirs(port_items_df, 300, str(tmp_path)), 300
    )
    port_counts = collect_sorted(port_items_df.groupBy("port").count())
    assert collect_sorted(merged_df.groupBy("port", "n_items").count()) == [
        (port, n, min(n, 300)) for port, n in port_counts
    ]
    assert collect_sorted(merged_df.filter("in_merged"), "seq") == collect_sorted(
        reservoir.uniform_sample(items, 300, len(ITEMS)), "seq"
    )


def _expected_table_size(error_bounds):
    rate = min(1, error_bounds.admissions / len(ITEMS))
    size = sum(1 - (1 - rate) ** freq for freq in FREQ.values())
    return pytest.approx(size, abs=4 * math.sqrt(size))


def test_sticky_counts_start_at_admission(items, any_limits):
    rows = sticky.sticky_table(items, ERROR_BOUNDS.rate(len(ITEMS))).collect()
    admitted_seqs = {row.item: row.admitted_seq for row in rows}
    counts_since_admission = Counter(
        item for seq, item in ITEMS if seq >= admitted_seqs.get(item, math.inf)
    )
    assert {(seq, item) for item, seq in admitted_seqs.items()} <= set(ITEMS)
    assert {row.item: row.est_freq for row in rows} == counts_since_admission
    assert len(rows) == _expected_table_size(ERROR_BOUNDS)
    assert (
        max(freq - counts_since_admission[item] for item, freq in FREQ.items())
        <= 20 * len(ITEMS) / ERROR_BOUNDS.admissions
    )


def test_sticky_counts_are_exact_when_all_items_are_admitted(items):
    sticky_df = sticky.sticky_table(
        items, sticky.ErrorBounds(0.02, 0.0001, 0.001).rate(len(ITEMS))
    )
    assert dict(collect_sorted(sticky_df, "item", "est_freq")) == FREQ


def test_sticky_estimates_satisfy_error_bounds(items):
    rows = sorted(sticky.estimate_frequent(items, ERROR_BOUNDS).collect())
    assert [row.item for row in rows if row.sign == "+"] == FREQUENT
    assert all(len(ITEMS) <= 100 * row.est_freq <= 100 * FREQ[row.item] for row in rows)
    assert [row.rank for row in rows] == list(range(1, len(rows) + 1))


def test_epsilon_above_phi_reports_all_tracked_items(items):
    error_bounds = sticky.ErrorBounds(0.02, 0.5, 0.1)
    sticky_df = sticky.sticky_table(items, error_bounds.rate(len(ITEMS)))
    assert collect_sorted(
        sticky.estimate_frequent(items, error_bounds), "item"
    ) == collect_sorted(sticky_df, "item")


def test_epsilon_sweep_matches_individual_runs(items):
    rows = collect_sorted(sticky.epsilon_sweep(items, 0.02, [2, 10], 0.001))
    assert [row[0] for row in rows] == [2, 10]
    for permille, n_frequent, table_size, n_found, n_false in rows:
        error_bounds = sticky.ErrorBounds(0.02, permille / 1000, 0.001)
        assert n_frequent == n_found == len(FREQUENT)
        assert (
            n_found + n_false == sticky.estimate_frequent(items, error_bounds).count()
        )
        assert table_size == _expected_table_size(error_bounds)


def test_methods_are_scored_against_ground_truth(items):
    scores = {
        row.method: row
        for row in comparison.score_methods(
            comparison.run_methods(items, ERROR_BOUNDS)
        ).collect()
    }
    assert (scores["exact"].structure_size, scores["exact"].reported) == (
        len(FREQ),
        FREQUENT,
    )
    assert scores["reservoir"].structure_size == 50
    assert (scores["sticky"].structure_size, scores["sticky"].n_missed) == (
        _expected_table_size(ERROR_BOUNDS),
        0,
    )
    for row in scores.values():
        assert row.reported == sorted(set(row.reported))
        assert row.n_false == len(set(row.reported) - set(FREQUENT))
        assert row.n_missed == len(set(FREQUENT) - set(row.reported))


def test_estimate_runs_matches_standalone_estimates(spark, items):
    run_params = {
        1: (0, 3000, "0.03", "0.01", "0.1"),
        2: (0, 10**9, "0.07", "0.2", "0.5"),
        3: (1, 7, "0.01", "0.001", "0.1"),
    }
    rows = [
        (run_id, port, n, *map(Decimal, bounds))
        for run_id, (port, n, *bounds) in run_params.items()
    ]
    runs_df = make_df(spark, [*rows, (4, 0, 0, *rows[0][3:])], SCHEMAS["item_runs"])
    expected = []
    for run_id, (port, n, *bounds) in run_params.items():
        prefix_df = make_df(
            spark, [row for row in ITEMS if row[0] % 2 == port][:n], ITEM_SCHEMA
        )
        estimates_by_method = {
            "reservoir": reservoir.estimate_frequent(prefix_df, bounds[0]),
            "sticky": sticky.estimate_frequent(prefix_df, sticky.ErrorBounds(*bounds)),
        }
        expected += [
            (run_id, method, *row)
            for method, df in estimates_by_method.items()
            for row in collect_sorted(df.drop("rank"))
        ]
    assert (
        collect_sorted(
            item_runs.estimate_runs(
                items.withColumn("port", pmod("seq", lit(2))), runs_df
            )
        )
        == expected
    )
