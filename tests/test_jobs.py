import math
from collections import Counter

import pytest

from outskirts.arguments import ArgumentError
from outskirts.cli import main
from outskirts.jobs import loading
from outskirts.jobs.clustering import KCenterModel, profile_clusters
from outskirts.jobs.frequent_report import run_frequent_items_job
from outskirts.jobs.kcenter_report import run_kcenter_job
from outskirts.jobs.merging import (
    CellTable,
    CoresetTable,
    CountTable,
    OutlierTable,
    merge_item_lines,
)
from outskirts.jobs.outlier_report import run_outlier_job
from outskirts.limits import TASK_ROWS
from outskirts.sources.lines import BadLineError
from outskirts.sources.results import ResultTable
from outskirts.sources.tables import SCHEMAS, table_path
from tests import brute
from tests.brute import make_df, collect_sorted
from tests.sql_check import run_sql

POINTS = brute.make_edge_case_points(n=30)


@pytest.fixture
def point_file(tmp_path):
    path = tmp_path / "points.txt"
    path.write_bytes("\r\n".join(["x,y", *(f"{x},{y}" for _, x, y in POINTS)]).encode())
    return str(path)


def test_loading_directory_is_idempotent(spark, tmp_path):
    input_dir = tmp_path / "in put"
    output_dir = str(tmp_path / "out")
    (input_dir / "küste").mkdir(parents=True)
    # The malformed lines are synthetic test data.
    (input_dir / "a+b 100%.txt").write_text("1,2\n\n1,2,extra\n7\n")
    (input_dir / "küste" / "c.txt").write_text(" -.5 ,\t5.e1\nNaN,1")
    for _ in range(2):
        loaded = loading.load_point_files(spark, str(input_dir), output_dir)
    assert collect_sorted(loaded.points, "file_name", "x", "y") == [
        ("a+b 100%.txt", 1, 2)
    ] * 2 + [("küste/c.txt", -0.5, 50)]
    assert collect_sorted(loaded.bad_lines, "file_name", "line", "fault") == [
        ("a+b 100%.txt", "", "blank"),
        ("a+b 100%.txt", "7", "short"),
        ("küste/c.txt", "NaN,1", "bad_number"),
    ]
    assert [
        spark.read.parquet(f"{output_dir}/{name}").count()
        for name in ("points", "bad_lines")
    ] == [3, 3]


def test_text_and_parquet_inputs_parse_identically(spark, tmp_path):
    # Synthetic edge cases: carriage returns within lines, and a byte order mark.
    lines = ["3,3\r4,4", "6\r,6", "\ufeff1,1", "7,7\r"]
    (tmp_path / "a.txt").write_bytes("\n".join(lines).encode())
    lines_df = make_df(
        spark,
        [(line_id, "a.txt", line) for line_id, line in enumerate(lines)],
        SCHEMAS["point_lines"],
    )
    lines_df.write.parquet(str(tmp_path / "a.parquet"))
    for name in ("a.txt", "a.parquet"):
        loaded = loading.load_point_files(
            spark, str(tmp_path / name), str(tmp_path / f"from {name}")
        )
        assert collect_sorted(loaded.points, "x", "y") == [(6, 6), (7, 7)]
        assert collect_sorted(loaded.bad_lines, "line") == [(lines[0],), (lines[2],)]


def test_strict_loading_fails_before_writing(spark, point_file, tmp_path):
    with pytest.raises(BadLineError, match="x,y"):
        loading.load_point_files(spark, point_file, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_buckets_are_balanced_and_deterministic_for_strided_ids(spark, tmp_path):
    points_df = spark.range(8000).selectExpr(
        "id * 1024 as point_id", "0d as x", "0d as y"
    )
    bucketed_df = loading.split_into_buckets(points_df, 16, str(tmp_path))
    assert all(
        abs(size - 500) < 5 * math.sqrt(500)
        for _, size in collect_sorted(bucketed_df.groupBy("bucket").count())
    )
    expected = collect_sorted(bucketed_df)
    loading.split_into_buckets(points_df.repartition(3), 16, str(tmp_path))
    assert collect_sorted(spark.read.parquet(str(tmp_path))) == expected
    assert len(list(tmp_path.glob("bucket=*"))) == 16


def test_remove_outliers_writes_each_row_to_exactly_one_table(spark, tmp_path):
    points_df = make_df(
        spark, [*POINTS, (1, None, 0.0), (2, math.nan, 0.0), (3, 0.0, 2e9)]
    )
    loading.remove_outliers(points_df, 5, 9, str(tmp_path))
    tables = loading.remove_outliers(points_df, 5, 3, str(tmp_path))
    outliers = brute.outliers(POINTS, 5, 3)
    assert collect_sorted(tables.cleaned) == sorted(
        point for point in POINTS if point[0] not in outliers
    )
    assert collect_sorted(tables.outliers, "point_id", "n_neighbors") == sorted(
        outliers.items()
    )
    assert collect_sorted(tables.unusable, "point_id") == [(1,), (2,), (3,)]
    assert (
        sum(spark.read.parquet(str(tmp_path / name)).count() for name in tables._fields)
        == points_df.count()
    )


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_outlier_report_is_independent_of_partition_count(
    spark, point_file, capsys, n_partitions
):
    report_df = run_outlier_job(spark, point_file, 5, 3, 4, n_partitions)
    outliers = brute.outliers(POINTS, 5, 3)
    n_sure, n_uncertain = brute.sure_and_uncertain(POINTS, 5, 3)
    counts = {
        "points": len(POINTS),
        "outliers": len(outliers),
        "sure": n_sure,
        "uncertain": n_uncertain,
    }
    top_outliers = sorted(
        (outliers[point_id], x, y) for point_id, x, y in POINTS if point_id in outliers
    )[:4]
    smallest_cells = sorted(
        (size, *cell) for cell, (size, _, _) in brute.neighborhoods(POINTS, 5).items()
    )[:4]
    assert collect_sorted(report_df) == sorted(
        [(section, 1, n, None, None, None, None) for section, n in counts.items()]
        + [
            ("top_outlier", rank, *row, None, None)
            for rank, row in enumerate(top_outliers, 1)
        ]
        + [
            ("small_cell", rank, n, None, None, i, j)
            for rank, (n, i, j) in enumerate(smallest_cells, 1)
        ]
    )
    stdout_lines = capsys.readouterr().out.splitlines()
    assert stdout_lines[:2] == [
        f"{point_file} D=5 M=3 K=4 L={n_partitions}",
        "Bad lines set aside: 1",
    ]
    assert f"Exact outliers: {len(outliers)}" in stdout_lines


def test_kcenter_job_counts_outliers_at_clustering_radius(spark, point_file, capsys):
    rows = sorted(run_kcenter_job(spark, point_file, 3, 6, 500).collect())
    centers = [(row.x, row.y) for row in rows]
    radius = brute.radius(POINTS, centers)
    assert [row.rank for row in rows] == [1, 2, 3, 4, 5, 6]
    assert set(centers) <= {point[1:] for point in POINTS}
    assert {row[3:] for row in rows} == {
        (len(POINTS), radius, *brute.sure_and_uncertain(POINTS, radius, 3))
    }
    assert capsys.readouterr().out.startswith(f"{point_file} M=3 K=6 L=500\n")


def test_kcenter_job_is_independent_of_task_size(spark, point_file, configure):
    expected = collect_sorted(run_kcenter_job(spark, point_file, 3, 4, 2))
    configure(TASK_ROWS.key, 40)
    assert collect_sorted(run_kcenter_job(spark, point_file, 3, 4, 2)) == expected


def test_kcenter_job_returns_null_outlier_counts_at_zero_radius(spark, tmp_path):
    (tmp_path / "same.txt").write_text("1,1\n1,1\n1,1\n")
    assert collect_sorted(run_kcenter_job(spark, str(tmp_path), 2, 2, 8)) == [
        (1, 1, 1, 3, 0, None, None)
    ]


def test_frequent_items_job_replays_table_and_resumes(spark, data_dir, tmp_path):
    arrivals = run_sql(
        """SELECT DISTINCT seq, try_cast(line AS BIGINT) AS item FROM item_lines
        WHERE regexp_full_match(line, '[+-]?[0-9]+') AND item IS NOT NULL ORDER BY seq LIMIT 700""",
        data_dir,
    )
    freq = Counter(arrivals["item"].to_pylist())
    job_args = (spark, 700, 0.02, 0.01, 0.1, table_path(data_dir, "item_lines"))
    rows = collect_sorted(run_frequent_items_job(*job_args, output=str(tmp_path)))
    frequent = sorted(item for item, n in freq.items() if n >= 14)
    assert [row for row in rows if row[0] == "exact"] == [
        ("exact", item, rank, "+", len(freq), len(frequent))
        for rank, item in enumerate(frequent, 1)
    ]
    assert {row[4] for row in rows if row[0] == "reservoir"} == {50}
    assert [row[1] for row in rows if row[0] == "sticky" and row[3] == "+"] == frequent
    assert all(freq[row[1]] >= 7 for row in rows if row[0] == "sticky")
    assert all((row[3] == "+") == (row[1] in frequent) for row in rows)
    assert (
        collect_sorted(run_frequent_items_job(*job_args, output=str(tmp_path))) == rows
    )


def test_frequent_items_job_preserves_text_line_order(spark, tmp_path, capsys):
    (tmp_path / "items.txt").write_text("7\n3\n7\n1\n9\n9\n9\nbad, but after the cut\n")
    assert (
        main(
            [
                "frequent-items",
                "4",
                "0.5",
                "0.1",
                "0.1",
                str(tmp_path),
                "--format=text",
                "--strict",
            ],
            spark,
        )
        == 0
    )
    assert capsys.readouterr().out.splitlines()[:5] == [
        f"{tmp_path} n=4 phi=0.5 epsilon=0.1 delta=0.1",
        "Items read: 4",
        "Bad lines set aside: 0",
        "Method exact: holds 3, reports 1",
        "  7 +",
    ]


def test_count_table_merge_is_idempotent(spark, tmp_path):
    lines_df = make_df(
        spark,
        [(1, "7"), (1, "7"), (2, "+07"), (3, "8"), (4, "eight")],
        "seq bigint, line string",
    )
    for _ in range(2):
        histogram = CountTable(spark, str(tmp_path / "counts"), ["item"], "freq")
        histogram.merge(
            make_df(spark, [(7, 10), (9, 1)], "item bigint, freq bigint"), "monday"
        )
        merge_item_lines(histogram, lines_df, "tuesday", str(tmp_path / "bad"))
        assert collect_sorted(histogram.read()) == [
            (7, 10, 2, 12),
            (8, 0, 1, 1),
            (9, 1, 0, 1),
        ]
    assert collect_sorted(
        ResultTable(spark, str(tmp_path / "bad"), "seq bigint, line string").read()
    ) == [(4, "eight")]


def test_cell_table_merges_idempotently_and_rejects_distance_mismatch(spark, tmp_path):
    for batch_id, batch in [
        ("first", POINTS[:70]),
        ("second", POINTS[70:]),
        ("first", POINTS[:70]),
    ]:
        CellTable(spark, str(tmp_path), 5).merge_points(make_df(spark, batch), batch_id)
    expected = Counter(brute.cell(point, 5) for point in POINTS)
    assert {
        (row.i, row.j): row.size
        for row in CellTable(spark, str(tmp_path), 5.0).read().collect()
    } == expected
    with pytest.raises(ArgumentError):
        CellTable(spark, str(tmp_path), 6)


def test_outlier_table_matches_full_recompute_after_each_batch(spark, tmp_path):
    existing_points = []
    for batch_index in range(3):
        new_points = POINTS[batch_index::3]
        for _ in range(2):
            table = OutlierTable(spark, str(tmp_path), 5, 3)
            table.merge(
                make_df(spark, new_points),
                f"part-{batch_index}",
                make_df(spark, existing_points) if existing_points else None,
            )
        existing_points += new_points
        assert collect_sorted(table.table.read(), "point_id", "n_neighbors") == sorted(
            brute.outliers(existing_points, 5, 3).items()
        )


def test_coreset_merge_is_idempotent(spark, tmp_path):
    stored_points = [(5, 0.0, 0.0), (6, 9.0, 0.0)]
    new_points = [(1, 9.0, 0.0), (5, 0.0, 4.0)]
    for _ in range(2):
        table = CoresetTable(spark, str(tmp_path), 5, 2)
        table.merge(make_df(spark, stored_points), "stored")
        table.merge(make_df(spark, new_points), "new")
    assert table.table.read().count() == 4
    assert collect_sorted(table.centers()) == [
        (1, "stored", *stored_points[0]),
        (2, "stored", *stored_points[1]),
        (3, "new", *new_points[1]),
    ]


def test_cluster_members_are_stored(spark, tmp_path):
    points = [(1, 0.0, 0.0), (2, 10.0, 0.0), (3, 5.0, 0.0), (4, 9.0, 0.0)]
    assert collect_sorted(
        profile_clusters(make_df(spark, points), 2, str(tmp_path))
    ) == [(1, 1, 2, 5, 2.5), (2, 2, 2, 1, 0.5)]
    members_df = spark.read.parquet(str(tmp_path)).select("point_id", "rank")
    assert collect_sorted(members_df) == [(1, 1), (2, 2), (3, 1), (4, 2)]


def test_model_does_not_flag_training_points_as_novel(spark, tmp_path):
    KCenterModel(spark, str(tmp_path)).fit(make_df(spark, POINTS), 5)
    scored_df = KCenterModel(spark, str(tmp_path)).score(
        make_df(spark, [*POINTS, (1, 5e8, 5e8)])
    )
    assert collect_sorted(scored_df.filter("is_novel"), "point_id") == [(1,)]


def test_cli_runs_query_with_parameters(spark, data_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "smallest_cells",
                data_dir,
                "d=12.5",
                "k=3",
                "--save",
                str(tmp_path / "out"),
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_cli_reports_errors_by_exit_code(spark, point_file, data_dir, capsys):
    assert main(["outliers", point_file, "0", "3", "4", "2"], spark) == 2
    assert main(["query", "cell_sizes", data_dir, "m=3"], spark) == 2
    assert main(["kcenter", point_file, "3", "4", "2", "--strict"], spark) == 1
    assert "D must be" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["outliers", point_file, "5"], spark)
