"""Tests for argument validation. Jobs get nonexistent paths to verify that validation runs before any read."""

import math
from fractions import Fraction

import pytest

from outskirts.arguments import ArgumentError, validate_fraction
from outskirts.cli import QUERIES
from outskirts.jobs.frequent_report import run_frequent_items_job
from outskirts.jobs.kcenter_report import run_kcenter_job
from outskirts.jobs.outlier_report import run_outlier_job
from outskirts.sources.streams import read_item_lines

MISSING_PATH = "/no/such/input"


@pytest.mark.parametrize(
    "job, arguments",
    [
        (run_outlier_job, ("", 1, 1, 1, 1)),
        *(
            (run_outlier_job, (MISSING_PATH, d, 1, 1, 1))
            for d in (0, -1, math.nan, math.inf, None, "5")
        ),
        (run_outlier_job, (MISSING_PATH, 1, -1, 1, 1)),
        (run_outlier_job, (MISSING_PATH, 1, 1.5, 1, 1)),
        (run_outlier_job, (MISSING_PATH, 1, 1, -1, 1)),
        (run_outlier_job, (MISSING_PATH, 1, 1, 1, 0)),
        (run_kcenter_job, (None, 1, 1, 1)),
        (run_kcenter_job, (MISSING_PATH, -1, 1, 1)),
        (run_kcenter_job, (MISSING_PATH, 1, 0, 1)),
        (run_kcenter_job, (MISSING_PATH, 1, 1, 0)),
        (run_frequent_items_job, (0, 0.1, 0.1, 0.1, MISSING_PATH)),
        (run_frequent_items_job, (1, 1, 0.1, 0.1, MISSING_PATH)),
        (run_frequent_items_job, (1, 0.1, 0, 0.1, MISSING_PATH)),
        (run_frequent_items_job, (1, 0.1, 0.1, math.nan, MISSING_PATH)),
        (run_frequent_items_job, (1, 0.1, 0.1, 0.1, None)),
    ],
)
def test_jobs_reject_invalid_arguments(spark, job, arguments):
    with pytest.raises(ArgumentError):
        job(spark, *arguments)


@pytest.mark.parametrize(
    "name, parameters",
    [
        ("grid_outlier_totals", {"d": 0}),
        ("grid_outlier_totals", {"m": -1}),
        ("exact_outliers", {"d": -2}),
        ("exact_outliers", {"m": -1}),
        ("split_points_into_buckets", {"n_buckets": 0}),
        ("farthest_first_centers", {"k": 0}),
        ("three_round_kcenter", {"k": 0}),
        ("three_round_kcenter", {"n_buckets": 0}),
        ("true_frequent_items", {"phi": 1}),
        ("reservoir_sample", {"phi": 0}),
        ("sticky_table", {"epsilon": 1}),
        ("sticky_frequent_items", {"delta": 0}),
        ("stream_sticky_table", {"phi": None}),
        ("stream_first_n", {"n": 0}),
    ],
)
def test_queries_reject_invalid_arguments(spark, data_dir, name, parameters):
    with pytest.raises(ArgumentError):
        QUERIES[name](spark, data_dir, **parameters)


@pytest.mark.parametrize(
    "source", ["localhost", ":9999", "localhost:port", "localhost:70000"]
)
def test_socket_source_requires_valid_host_and_port(spark, source):
    with pytest.raises(ArgumentError):
        read_item_lines(spark, source, "socket")


def test_socket_source_returns_streaming_dataframe_of_lines(spark):
    lines = read_item_lines(spark, "localhost:9999", "socket")
    assert lines.isStreaming and lines.columns == ["line"]


def test_fractions_are_parsed_as_exact_decimals():
    assert (
        validate_fraction("phi", 0.07)
        == validate_fraction("phi", "7e-2")
        == Fraction(7, 100)
    )
