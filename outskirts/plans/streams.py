"""Queries that replay a stored table through a streaming job and return the job's final result.

Rerunning a query with the same `output` directory resumes the previous run.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from outskirts.arguments import Share
from outskirts.functions.draws import DEFAULT_SEED
from outskirts.jobs.frequent_report import run_frequent_items_job
from outskirts.operators.frequent import group_lengths
from outskirts.operators.sticky import ErrorBounds
from outskirts.plans.items import DEFAULT_PREFIX
from outskirts.sources.lines import filter_valid_lines, parse_item_lines
from outskirts.sources.scratch import new_scratch_path
from outskirts.sources.streams import (
    count_replay_batches,
    replay_in_order,
    replay_table,
)
from outskirts.sources.tables import (
    SCHEMAS,
    read_centers,
    read_items,
    read_points,
    read_table,
    table_path,
)
from outskirts.streaming import counts, intake, monitor, points, samplers
from outskirts.streaming.job import StreamJob


def frequent_items_job(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int | None = None,
    phi: Share = 0.01,
    epsilon: Share = 0.005,
    delta: Share = 0.001,
    output: str | None = None,
) -> DataFrame:
    """Find frequent items among the first `n` items in the raw lines, using exact counting and both samplers."""
    if n is None:
        items = filter_valid_lines(
            parse_item_lines(read_table(spark, data_dir, "item_lines"))
        )
        n = _default_length(items.select("seq").distinct())
    return run_frequent_items_job(
        spark, n, phi, epsilon, delta, table_path(data_dir, "item_lines"), output=output
    )


def stream_summaries_job(
    spark: SparkSession,
    data_dir: str,
    *,
    phi: Share = 0.01,
    epsilon: Share = 0.005,
    delta: Share = 0.001,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Maintain a histogram, reservoir and sticky sampling table, with a snapshot after every 10% of the stream."""
    bounds = ErrorBounds(phi, epsilon, delta)
    job = monitor.SummaryMonitor(
        spark, _folder(spark, output), read_items(spark, data_dir).count(), bounds, seed
    )
    _run_ordered_item_replay(job, data_dir)
    return job.snapshots.read()


def ingest_item_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Parse raw lines into a typed item table, deduplicating arrivals and quarantining malformed lines."""
    job = intake.ItemIngest(spark, _folder(spark, output), strict)
    _run_replay(job, data_dir, "item_lines")
    return job.table.read()


def stream_first_n(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Ingest the first `n` items (80% of the stream by default), numbered across batches, then stop."""
    n = _default_length(read_items(spark, data_dir)) if n is None else n
    job = intake.FirstNItems(spark, _folder(spark, output), n)
    _run_ordered_item_replay(job, data_dir)
    return job.table.read()


def stream_item_counts(
    spark: SparkSession, data_dir: str, *, phi: Share = 0.01, output: str | None = None
) -> DataFrame:
    """Maintain exact running counts per item, and flag the frequent items at the end."""
    job = counts.ItemCounter(spark, _folder(spark, output))
    _run_replay(job, data_dir, "item_arrivals", "item")
    return job.flagged_counts(phi)


def stream_window_frequent_items(
    spark: SparkSession, data_dir: str, *, phi: Share = 0.05, output: str | None = None
) -> DataFrame:
    """Report the frequent items per hourly event-time window, including late-arriving rows."""
    job = counts.HourlyItemCounter(spark, _folder(spark, output))
    _run_replay(job, data_dir, "item_arrivals", "item", "sent_at")
    return job.frequent_items(phi)


def stream_reservoir_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    phi: Share = 0.001,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Maintain a uniform sample of 1/`phi` occurrences from a stream of unknown length."""
    job = samplers.ReservoirSampler(spark, _folder(spark, output), phi, seed)
    _run_replay(job, data_dir, "item_arrivals", "seq", "item")
    return job.sample()


def stream_sticky_table(
    spark: SparkSession,
    data_dir: str,
    *,
    phi: Share = 0.01,
    epsilon: Share = 0.005,
    delta: Share = 0.001,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Run sticky sampling across batches, and flag the items that it reports as frequent."""
    bounds = ErrorBounds(phi, epsilon, delta)
    job = samplers.StickySampler(
        spark, _folder(spark, output), bounds, read_items(spark, data_dir).count(), seed
    )
    _run_replay(job, data_dir, "item_arrivals", "seq", "item")
    return job.estimates()


def stream_sticky_per_port(
    spark: SparkSession,
    data_dir: str,
    *,
    phi: Share = 0.03,
    epsilon: Share = 0.01,
    delta: Share = 0.0001,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Track frequent items for all ports in one job, with a small sticky sampling table per port."""
    bounds = ErrorBounds(phi, epsilon, delta)
    stream_lengths = group_lengths(read_items(spark, data_dir, "port"), ["port"])
    job = samplers.PortStickySampler(
        spark, _folder(spark, output), bounds, stream_lengths, seed
    )
    _run_replay(job, data_dir, "item_arrivals", "seq", "port", "item")
    return job.frequent_items()


def stream_cell_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    d: float = 5,
    m: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Update the feed's grid incrementally, clearing the outlier status of cells as nearby points arrive."""
    job = points.CellTracker(spark, _folder(spark, output), d, m)
    _run_replay(job, data_dir, "point_feed")
    return job.verdicts()


def stream_screen_points(
    spark: SparkSession,
    data_dir: str,
    *,
    d: float = 5,
    m: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Classify each incoming point as a sure outlier, uncertain or an inlier using the grid of existing points."""
    job = points.PointClassifier(
        spark, _folder(spark, output), read_points(spark, data_dir), d, m
    )
    _run_replay(job, data_dir, "point_feed")
    return job.table.read()


def stream_daily_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    d: float = 20,
    m: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Find the exact outliers per daily event-time window, including late-arriving points."""
    job = points.DailyOutliers(spark, _folder(spark, output), d, m)
    _run_replay(job, data_dir, "point_feed")
    return job.outliers()


def stream_center_loads(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Assign incoming points to the nearest proposed center, and track each center's point count and radius."""
    job = points.CenterLoads(
        spark, _folder(spark, output), read_centers(spark, data_dir)
    )
    _run_replay(job, data_dir, "point_feed")
    return job.table.read()


def stream_kcenter(
    spark: SparkSession, data_dir: str, *, k: int = 30, output: str | None = None
) -> DataFrame:
    """Run single-pass k-center clustering on the feed in bounded memory, with a guaranteed covering radius."""
    job = points.StreamingKCenter(spark, _folder(spark, output), k)
    _run_replay(job, data_dir, "point_feed")
    return job.centers()


def _folder(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_path(spark, "stream")


def _run_replay(job: StreamJob, data_dir: str, table_name: str, *columns: str) -> None:
    path = table_path(data_dir, table_name)
    job.run(
        replay_table(
            job.spark,
            path,
            SCHEMAS[table_name],
            columns or ["*"],
            f"{job.folder}/replay",
        )
    )


def _run_ordered_item_replay(job: StreamJob, data_dir: str) -> None:
    arrivals = read_table(job.spark, data_dir, "item_arrivals").select("seq", "item")
    n_batches = count_replay_batches(job.spark, table_path(data_dir, "item_arrivals"))
    job.run_steps(replay_in_order(arrivals, f"{job.folder}/replay", n_batches))


def _default_length(items: DataFrame) -> int:
    return max(1, math.ceil(DEFAULT_PREFIX * items.count()))
