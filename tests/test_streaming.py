"""Test streaming jobs one micro-batch at a time, using a new job instance per batch to simulate restarts."""

from collections import Counter
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest

from outskirts.arguments import ArgumentError
from outskirts.limits import BATCH_BYTES
from outskirts.operators import reservoir, sticky
from outskirts.operators.comparison import run_methods
from outskirts.sources.lines import BadLineError
from outskirts.sources.streams import replay, replay_in_order, replay_table
from outskirts.sources.tables import SCHEMAS
from outskirts.streaming import (
    comparison,
    counts,
    intake,
    item_summaries,
    monitor,
    points,
    samplers,
)
from tests import brute
from tests.brute import ITEM_SCHEMA, make_df, make_skewed_items, collect_sorted

ITEMS = make_skewed_items(3000)
MICRO_BATCHES = [
    ITEMS[:10],
    [*ITEMS[10:2200], (ITEMS[9][0] - 2**50, None)],
    ITEMS[2200:],
]
GUARANTEE = sticky.ErrorBounds(0.05, 0.02, 0.1)
BASE_TIMESTAMP = datetime(2025, 5, 5, 12)


class FileStreamSource:
    """A streaming source directory that receives one Parquet file per micro-batch."""

    def __init__(self, spark, base_dir, schema):
        self.spark = spark
        self.path = str(base_dir / "inbox")
        self.schema = schema

    def deliver(self, rows):
        """Append the rows as one file and return a stream that reads all files, one per micro-batch."""
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.mode(
            "append"
        ).parquet(self.path)
        return (
            self.spark.readStream.schema(self.schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(self.path)
        )


def power_cut(*_):
    raise RuntimeError("power cut")


def fail_before_commit(job, stream):
    """Complete a micro-batch's writes, then fail before Spark commits the batch to the checkpoint."""
    process = job.process

    def process_then_fail(batch_df, batch_name):
        process(batch_df, batch_name)
        raise RuntimeError("power cut")

    job.process = process_then_fail
    with pytest.raises(RuntimeError, match="power cut"):
        job.run(stream)


def test_ingest_is_exactly_once_across_replays_and_crash(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, SCHEMAS["item_lines"])
    first_batch = [
        (5, BASE_TIMESTAMP, "7"),
        (9, BASE_TIMESTAMP, "oops"),
        *[(2, BASE_TIMESTAMP, "+007")] * 50,
    ]
    fail_before_commit(
        intake.ItemIngest(spark, str(tmp_path)), source.deliver(first_batch)
    )
    job = intake.ItemIngest(spark, str(tmp_path))
    job.run(
        source.deliver(
            [*first_batch, (1, BASE_TIMESTAMP, "-3"), (3, BASE_TIMESTAMP, None)]
        )
    )
    assert collect_sorted(job.table.read()) == [
        (1, BASE_TIMESTAMP, -3),
        (2, BASE_TIMESTAMP, 7),
        (5, BASE_TIMESTAMP, 7),
    ]
    assert collect_sorted(job.quarantine.read()) == [
        (3, None, "empty"),
        (9, "oops", "malformed"),
    ]


def test_strict_ingest_fails_and_lenient_restart_loses_no_data(spark, tmp_path):
    stream = FileStreamSource(spark, tmp_path, SCHEMAS["item_lines"]).deliver(
        [(1, BASE_TIMESTAMP, "7"), (2, BASE_TIMESTAMP, "7.5")]
    )
    strict_job = intake.ItemIngest(spark, str(tmp_path), strict=True)
    with pytest.raises(BadLineError, match="7.5"):
        strict_job.run(stream)
    assert strict_job.table.read().isEmpty()
    lenient_job = intake.ItemIngest(spark, str(tmp_path))
    lenient_job.run(stream)
    assert collect_sorted(lenient_job.table.read(), "item") == [(7,)]


@pytest.mark.parametrize("n, n_writes", [(10, 1), (1500, 2), (5000, 3)])
def test_first_n_items_truncates_batch_at_limit(spark, tmp_path, n, n_writes):
    source = FileStreamSource(spark, tmp_path, ITEM_SCHEMA)
    intake.FirstNItems(spark, str(tmp_path), n).run(source.deliver(MICRO_BATCHES[0]))
    source.deliver(MICRO_BATCHES[1])
    job = intake.FirstNItems(spark, str(tmp_path), n)
    job.run(source.deliver(MICRO_BATCHES[2]))
    assert collect_sorted(job.table.read()) == [
        (seq, position, item) for position, (seq, item) in enumerate(ITEMS[:n], 1)
    ]
    assert len(job.table.writes) == n_writes
    assert not spark.streams.active


def test_replayed_lines_are_deduplicated(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "seq bigint, line string")
    first_batch = [(4, "7"), (4, "7"), (5, "oops"), (8, "3")]
    fail_before_commit(
        comparison.MethodComparison(spark, str(tmp_path), 4, GUARANTEE),
        source.deliver(first_batch),
    )
    job = comparison.MethodComparison(spark, str(tmp_path), 4, GUARANTEE)
    job.run(
        source.deliver(
            [
                *first_batch,
                (6, "1"),
                (9, ""),
                (10, "2"),
                (11, "after the cut"),
                (12, "9"),
            ]
        )
    )
    assert collect_sorted(job.counts.read()) == [(1, 1), (2, 1), (3, 1), (7, 1)]
    assert collect_sorted(job.quarantine.read(), "seq") == [(5,), (9,)]
    assert (job.n_taken, job.n_bad) == (4, 2)


def test_all_summaries_recover_from_crashes_between_writes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(item_summaries, "MAX_UPSERTS", 1)
    source = FileStreamSource(spark, tmp_path, "seq bigint, line string")
    crashes = [
        (0, 10, "table", "replace"),
        (5, 2200, "table", "replace"),
        (2200, None, "counts", "append"),
    ]
    for start, stop, table_attr, write_method in crashes:
        stream = source.deliver([(seq, str(item)) for seq, item in ITEMS[start:stop]])
        job = comparison.MethodComparison(spark, str(tmp_path), 2900, GUARANTEE)
        setattr(getattr(job, table_attr), write_method, power_cut)
        with pytest.raises(RuntimeError, match="power cut"):
            job.run(stream)
        job = comparison.MethodComparison(spark, str(tmp_path), 2900, GUARANTEE)
        job.run(stream)

        seen_df = make_df(spark, ITEMS[: stop or 2900], ITEM_SCHEMA)
        state_df = job.table.read()
        assert collect_sorted(
            job.counts.read().groupBy("item").sum("freq")
        ) == collect_sorted(seen_df.groupBy("item").count())
        assert collect_sorted(state_df.select("seq").dropna()) == collect_sorted(
            reservoir.uniform_sample(seen_df, 20, job.n_taken), "seq"
        )
        expected_df = sticky.sticky_table(seen_df, GUARANTEE.rate(2900))
        assert collect_sorted(
            state_df.select("item", "est_freq").dropna()
        ) == collect_sorted(expected_df, "item", "est_freq")
    assert collect_sorted(job.methods()) == collect_sorted(
        run_methods(seen_df, GUARANTEE)
    )


def compute_expected_snapshots(spark, rows):
    """Compute the expected snapshots in a sequential loop, using the same random draws as the monitor."""
    n = len(rows)
    priority_df = reservoir.with_priority(make_df(spark, rows, ITEM_SCHEMA))
    draws = collect_sorted(
        priority_df.withColumn("admits", sticky.is_sampled(GUARANTEE.rate(n)))
    )
    freq, sticky_counts, sample, snapshots = Counter(), Counter(), [], []
    for n_seen, (_, item, priority, is_sampled) in enumerate(draws, 1):
        freq[item] += 1
        if is_sampled or item in sticky_counts:
            sticky_counts[item] += 1
        sample = sorted([*sample, (priority, item)])[:20]
        reservoir_counts = Counter(sampled_item for _, sampled_item in sample)
        snapshots += [
            (
                decile,
                seen_item,
                count,
                reservoir_counts[seen_item],
                sticky_counts[seen_item],
                n_seen,
                len(freq),
            )
            for decile in range(1, 11)
            if n_seen == (decile * n + 9) // 10
            for seen_item, count in freq.items()
            if 20 * count >= n_seen
            or seen_item in reservoir_counts
            or seen_item in sticky_counts
        ]
    return sorted(snapshots)


def test_snapshots_are_logged_incrementally_despite_crash_before_each_write(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(item_summaries, "MAX_UPSERTS", 1)
    source = FileStreamSource(spark, tmp_path, ITEM_SCHEMA)
    expected = compute_expected_snapshots(spark, ITEMS[:2900])
    crashes = [
        (0, 580, "snapshots", "append"),
        (580, 2200, "counts", "append"),
        (2200, 3000, "table", "replace"),
    ]
    for start, stop, table_attr, write_method in crashes:
        stream = source.deliver([*ITEMS[start:stop][::-1], (start - 2**50, None)])
        job = monitor.SummaryMonitor(spark, str(tmp_path), 2900, GUARANTEE)
        setattr(getattr(job, table_attr), write_method, power_cut)
        with pytest.raises(RuntimeError, match="power cut"):
            job.run(stream)
        job = monitor.SummaryMonitor(spark, str(tmp_path), 2900, GUARANTEE)
        job.run(stream)
        assert collect_sorted(job.snapshots.read()) == [
            row for row in expected if row[5] <= stop
        ]
        assert collect_sorted(job.histogram()) == sorted(
            Counter(item for _, item in ITEMS[: min(stop, 2900)]).items()
        )
    assert job.is_finished


def test_stream_with_fewer_than_ten_items_has_ten_snapshots(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, ITEM_SCHEMA)
    job = monitor.SummaryMonitor(spark, str(tmp_path), 3, GUARANTEE)
    job.run(source.deliver([(-(2**50), None)]))
    job.run(source.deliver(ITEMS[:3]))
    assert collect_sorted(job.snapshots.read()) == compute_expected_snapshots(
        spark, ITEMS[:3]
    )


def test_resume_rejects_changed_arguments(spark, tmp_path):
    samplers.StickySampler(
        spark, str(tmp_path), sticky.ErrorBounds(0.1, 0.05, 0.5), 100
    )
    samplers.StickySampler(
        spark, str(tmp_path), sticky.ErrorBounds("1/10", "0.050", 0.5), 100
    )
    with pytest.raises(ArgumentError, match="phi=1/10"):
        samplers.StickySampler(
            spark, str(tmp_path), sticky.ErrorBounds(0.2, 0.05, 0.5), 100
        )
    with pytest.raises(ArgumentError, match="job=StickySampler"):
        counts.ItemCounter(spark, str(tmp_path))


def test_resume_rejects_changed_centers_seeds_or_stream_lengths(spark, tmp_path):
    centers_df = make_df(
        spark, [(8, 0.0, 0.0), (9, 100.0, 0.0)], "center_id bigint, x double, y double"
    )
    lengths_df = make_df(spark, [(1, 10), (2, 20)], "port bigint, n_items bigint")
    cases = [
        (points.CenterLoads, [centers_df], [centers_df.replace(100.0, 99.0)]),
        (samplers.StickySampler, [GUARANTEE, 9, 1], [GUARANTEE, 9, 2]),
        (
            samplers.PortStickySampler,
            [GUARANTEE, lengths_df, 1],
            [GUARANTEE, lengths_df, 2],
        ),
        (
            samplers.PortStickySampler,
            [GUARANTEE, lengths_df],
            [GUARANTEE, lengths_df.replace(20, 21)],
        ),
    ]
    for case_id, (job_cls, original_args, changed_args) in enumerate(cases):
        for _ in range(2):
            job_cls(spark, f"{tmp_path}/{case_id}", *original_args)
        with pytest.raises(ArgumentError, match="use a new folder"):
            job_cls(spark, f"{tmp_path}/{case_id}", *changed_args)


def test_follow_mode_stops_after_n_items(spark, tmp_path):
    job = intake.FirstNItems(spark, str(tmp_path), 4)
    job.run(
        FileStreamSource(spark, tmp_path, ITEM_SCHEMA).deliver(ITEMS[:10]), follow=True
    )
    assert job.table.read().count() == 4


def test_counts_are_updated_after_each_batch(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, ITEM_SCHEMA)
    expected_counts = Counter()
    for batch_id, rows in enumerate(MICRO_BATCHES):
        stream = source.deliver(rows)
        if batch_id == 1:
            fail_before_commit(counts.ItemCounter(spark, str(tmp_path)), stream)
        job = counts.ItemCounter(spark, str(tmp_path))
        job.run(stream)
        expected_counts.update(item for _, item in rows if item is not None)
        assert collect_sorted(job.table.read()) == sorted(expected_counts.items())


def test_late_rows_update_their_hourly_window(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "item bigint, sent_at timestamp_ntz")
    next_week = datetime(2025, 5, 12, 13)
    job = counts.HourlyItemCounter(spark, str(tmp_path))
    job.run(source.deliver([(1, BASE_TIMESTAMP), (3, next_week), (4, None)]))
    assert collect_sorted(job.frequent_items(0.5)) == [
        (BASE_TIMESTAMP, 1, 1, 1),
        (next_week, 3, 1, 1),
    ]
    job = counts.HourlyItemCounter(spark, str(tmp_path))
    job.run(source.deliver([(2, datetime(2025, 5, 5, 12, 59, 59, 999_999))] * 2))
    assert collect_sorted(job.frequent_items(0.5)) == [
        (BASE_TIMESTAMP, 2, 2, 3),
        (next_week, 3, 1, 1),
    ]


def test_streaming_reservoir_matches_batch_sample(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, ITEM_SCHEMA)
    seen_rows = []
    for rows in MICRO_BATCHES:
        stream = source.deliver(rows)
        fail_before_commit(
            samplers.ReservoirSampler(spark, str(tmp_path), 0.02), stream
        )
        job = samplers.ReservoirSampler(spark, str(tmp_path), 0.02)
        job.run(stream)
        seen_rows += [row for row in rows if row[1] is not None]
        expected_df = reservoir.uniform_sample(
            make_df(spark, seen_rows, ITEM_SCHEMA), 50, len(seen_rows)
        )
        assert collect_sorted(job.sample()) == collect_sorted(
            expected_df, "seq", "item"
        )


def test_summary_file_count_stays_bounded_across_restarts(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, ITEM_SCHEMA)
    file_counts = []
    for start in range(0, 900, 100):
        samplers.ReservoirSampler(spark, str(tmp_path / "job"), 0.02).run(
            source.deliver(ITEMS[start : start + 100])
        )
        file_counts.append(
            sum("sources" not in path.parts for path in (tmp_path / "job").rglob("*"))
        )
    assert len(set(file_counts[-5:])) == 1, file_counts


def test_streaming_sticky_table_matches_batch_result(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, ITEM_SCHEMA)
    error_bounds = sticky.ErrorBounds(0.05, 0.02, 0.1)
    for batch_id, rows in enumerate(MICRO_BATCHES):
        stream = source.deliver(rows)
        if batch_id == 1:
            fail_before_commit(
                samplers.StickySampler(spark, str(tmp_path), error_bounds, len(ITEMS)),
                stream,
            )
        job = samplers.StickySampler(spark, str(tmp_path), error_bounds, len(ITEMS))
        job.run(stream)
    expected_df = sticky.sticky_table(
        make_df(spark, ITEMS, ITEM_SCHEMA), error_bounds.rate(len(ITEMS))
    )
    assert collect_sorted(job.estimates()) == [
        (item, n, n >= 90)
        for item, n in collect_sorted(expected_df, "item", "est_freq")
    ]


def test_each_port_is_sampled_at_its_own_rate(spark, tmp_path, any_limits):
    error_bounds = sticky.ErrorBounds(0.05, 0.02, 0.1)
    rows_by_port = {
        1: [row for row in ITEMS if row[0] % 4],
        2: [row for row in ITEMS if not row[0] % 4],
    }
    lengths_df = make_df(
        spark,
        [(port, len(rows)) for port, rows in rows_by_port.items()],
        "port bigint, n_items bigint",
    )
    source = FileStreamSource(spark, tmp_path, f"{ITEM_SCHEMA}, port bigint")
    for rows in (ITEMS[:900], ITEMS[900:]):
        job = samplers.PortStickySampler(spark, str(tmp_path), error_bounds, lengths_df)
        job.run(
            source.deliver([(seq, item, 1 if seq % 4 else 2) for seq, item in rows])
        )
    expected = [
        (port, *row, len(rows))
        for port, rows in rows_by_port.items()
        for row in collect_sorted(
            sticky.estimate_frequent(make_df(spark, rows, ITEM_SCHEMA), error_bounds),
            "item",
            "est_freq",
        )
    ]
    assert collect_sorted(job.frequent_items()) == expected


def _create_point_source(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, SCHEMAS["point_feed"])


def test_outlier_cells_are_reclassified_as_points_arrive(spark, tmp_path):
    source = _create_point_source(spark, tmp_path)
    first_batch = [(1, 0.1, 0.1, None), (2, float("nan"), 0.0, None)]
    job = points.CellTracker(spark, str(tmp_path), 5, 1)
    job.run(source.deliver(first_batch))
    assert collect_sorted(job.verdicts()) == [(0, 0, 1, 1, 1, "sure")]
    job = points.CellTracker(spark, str(tmp_path), 5, 1)
    job.run(source.deliver([*first_batch, (3, 4.0, 0.1, None), (4, 4.0, 0.1, None)]))
    assert collect_sorted(job.verdicts()) == [
        (0, 0, 1, 1, 3, "uncertain"),
        (2, 0, 2, 2, 3, "inlier"),
    ]


def test_redelivered_point_is_classified_once(spark, tmp_path, any_limits):
    source = _create_point_source(spark, tmp_path)
    stored_df = make_df(spark, brute.with_ids([(0.1, 0.1)] * 3))
    first_batch = [(1, 0.2, 0.2, None), (2, 90.0, 0.0, None)]
    fail_before_commit(
        points.PointClassifier(spark, str(tmp_path), stored_df, 5, 2),
        source.deliver(first_batch),
    )
    job = points.PointClassifier(spark, str(tmp_path), stored_df, 5, 2)
    job.run(source.deliver([*first_batch, (3, 90.0, 0.0, None), (4, 4.0, 0.1, None)]))
    actual = collect_sorted(job.table.read())
    assert actual == [
        (1, 4, 4, "inlier"),
        (2, 1, 1, "sure"),
        (3, 1, 1, "sure"),
        (4, 1, 4, "uncertain"),
    ]


def test_late_point_reclassifies_only_same_day_outliers(spark, tmp_path):
    source = _create_point_source(spark, tmp_path)
    later_ts = datetime(2025, 5, 11)
    first_batch = [
        (1, 0.0, 0.0, BASE_TIMESTAMP),
        (2, 0.0, 0.0, later_ts),
        (3, 0.0, 0.0, None),
    ]
    points.DailyOutliers(spark, str(tmp_path), 5, 1).run(source.deliver(first_batch))
    job = points.DailyOutliers(spark, str(tmp_path), 5, 1)
    job.run(source.deliver([*first_batch, (4, 3.0, 4.0, BASE_TIMESTAMP)]))
    assert collect_sorted(job.outliers()) == [(2, later_ts.date(), 1)]


def test_late_point_reads_and_updates_only_its_day_partition(spark, tmp_path):
    source = _create_point_source(spark, tmp_path)
    later_ts = datetime(2025, 5, 11)
    points.DailyOutliers(spark, str(tmp_path), 5, 2).run(
        source.deliver([(1, 0.0, 0.0, BASE_TIMESTAMP), (2, 0.0, 0.0, later_ts)])
    )
    # Corrupt the other day's partition so that any attempt to read it fails.
    (other_day_file,) = tmp_path.glob(f"points/*/day={later_ts.date()}/*.parquet")
    other_day_file.write_bytes(b"no longer Parquet")
    job = points.DailyOutliers(spark, str(tmp_path), 5, 2)
    job.run(source.deliver([(4, 3.0, 4.0, BASE_TIMESTAMP)]))
    assert collect_sorted(job.table.changes("batch-1"), "point_id") == [(1,), (4,)]
    assert collect_sorted(job.outliers(), "arrival_id", "n_neighbors") == [
        (1, 2),
        (2, 1),
        (4, 2),
    ]


def test_center_loads_recover_from_crash(spark, tmp_path):
    centers_df = make_df(
        spark, [(8, 0.0, 0.0), (9, 100.0, 0.0)], "center_id bigint, x double, y double"
    )
    source = _create_point_source(spark, tmp_path)
    first_batch = [(1, 3.0, 4.0, None)]
    fail_before_commit(
        points.CenterLoads(spark, str(tmp_path), centers_df),
        source.deliver(first_batch),
    )
    job = points.CenterLoads(spark, str(tmp_path), centers_df)
    job.run(source.deliver([*first_batch, (2, 1.0, 0.0, None)]))
    assert collect_sorted(job.table.read()) == [(8, 2, 5.0)]


def test_streaming_kcenter_meets_approximation_bound_with_bounded_state(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    all_points = brute.with_ids(
        [
            (1, 1),
            (1, 1),
            (2, 2),
            *rng.normal(0, 1, (60, 2)),
            *rng.normal(50, 20, (120, 2)),
        ]
    )
    source, n_seen = _create_point_source(spark, tmp_path), 0
    for end in (3, 63, len(all_points)):
        job = points.StreamingKCenter(spark, str(tmp_path), 2)
        job.run(source.deliver([(*point, None) for point in all_points[n_seen:end]]))
        seen_points, n_seen = all_points[:end], end
        rows = collect_sorted(job.centers())
        centers = [row[:3] for row in rows]
        radius_bound = rows[0][3]
        optimal_radius = min(
            brute.radius(seen_points, pair) for pair in combinations(seen_points, 2)
        )
        assert len(centers) == 2 and set(centers) <= set(seen_points)
        assert brute.radius(seen_points, centers) <= radius_bound <= 3 * optimal_radius
        assert job.summary().count() <= job.max_cells < len(all_points)


def test_replay_emits_each_row_once_across_batches(spark, tmp_path):
    job = counts.ItemCounter(spark, str(tmp_path))
    for _ in range(2):
        job.run(
            replay(make_df(spark, ITEMS, ITEM_SCHEMA, 1), str(tmp_path / "replay"), 4)
        )
    assert job.table.latest_name == "batch-3"
    assert collect_sorted(job.table.read()) == sorted(
        Counter(item for _, item in ITEMS).items()
    )


def test_multi_file_table_is_streamed_in_place_within_batch_byte_limit(
    spark, tmp_path, configure
):
    table_dir = tmp_path / "table"
    staging_dir = tmp_path / "copy"
    make_df(spark, ITEMS, ITEM_SCHEMA).repartition(10).write.parquet(str(table_dir))
    configure(
        BATCH_BYTES.key,
        sum(path.stat().st_size for path in table_dir.glob("*.parquet")) // 4 + 1,
    )
    job = counts.ItemCounter(spark, str(tmp_path / "job"))
    job.run(
        replay_table(spark, str(table_dir), ITEM_SCHEMA, ["item"], str(staging_dir))
    )
    assert job.table.latest_name == "batch-4" and not staging_dir.exists()
    assert collect_sorted(job.table.read()) == sorted(
        Counter(item for _, item in ITEMS).items()
    )


def test_ordered_replay_resumes_from_checkpoint(spark, tmp_path):
    items_df = make_df(spark, ITEMS[::-1], ITEM_SCHEMA)
    replay_dir = str(tmp_path / "replay")
    intake.FirstNItems(spark, str(tmp_path), 2900).run(
        next(replay_in_order(items_df, replay_dir))
    )
    job = intake.FirstNItems(spark, str(tmp_path), 2900)
    job.run_steps(replay_in_order(items_df.repartition(2), replay_dir))
    assert len(job.table.writes) == 3
    assert collect_sorted(job.table.read(), "position", "seq") == list(
        enumerate((seq for seq, _ in ITEMS[:2900]), 1)
    )
