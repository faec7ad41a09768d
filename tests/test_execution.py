"""Tests for query execution: physical plans and recovery from executor loss."""

import re
import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from outskirts.cli import QUERIES
from tests.sql_check import assert_matches_sql, get_reference_sql

FIRST_PAUSE_SECONDS = 0.1


def _final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name",
    [
        "distance_pairs",
        "neighbor_counts",
        "exact_outliers",
        "nearest_center",
        "frequent_item_runs",
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_join(spark, data_dir, capsys, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin",
        _final_plan(QUERIES[name](spark, data_dir), capsys),
    )


def test_grid_scans_once_with_column_pruning_and_filter_pushdown(
    spark, data_dir, capsys
):
    plan = _final_plan(QUERIES["grid_outlier_totals"](spark, data_dir), capsys)
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<x:double,y:double>" in plan
    assert "GreaterThanOrEqual(x,-1.0E9)" in plan


def test_sweep_shuffles_only_to_count_cells_repartition_and_aggregate(
    spark, data_dir, capsys
):
    plan = _final_plan(QUERIES["grid_outlier_sweep"](spark, data_dir), capsys)
    assert plan.count("FileScan") == 1
    assert plan.count("- Exchange") == 3
    assert not re.search("Exchange.*block_i", plan)


def test_distance_pairs_self_join_reuses_one_shuffle(spark, data_dir, capsys):
    plan = _final_plan(QUERIES["distance_pairs"](spark, data_dir), capsys)
    assert plan.count("- Exchange") == 1
    assert not re.search("Exchange.*bin_x|Broadcast", plan)


def test_nearest_center_does_not_shuffle(spark, data_dir, capsys):
    assert "Exchange" not in _final_plan(
        QUERIES["nearest_center"](spark, data_dir), capsys
    )


def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, capsys):
    plan = _final_plan(QUERIES["farthest_points_per_center"](spark, data_dir), capsys)
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@contextmanager
def _simulate_executor_loss(spark):
    """Periodically drop all shuffle output and cached blocks to simulate repeated loss of the only executor."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def inject_failures():
        # Back off exponentially so that every job eventually completes, even on a slow machine.
        delay = FIRST_PAUSE_SECONDS
        while not stop_event.wait(delay := delay * 1.2):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize(
    "name",
    ["exact_outliers", "kcenter_per_set", "stream_first_n", "ingest_item_stream"],
)
def test_queries_recover_from_executor_loss(spark, data_dir, tight_limits, name):
    with _simulate_executor_loss(spark):
        result = QUERIES[name](spark, data_dir).toArrow()
    assert_matches_sql(result, get_reference_sql(QUERIES[name]), data_dir)
