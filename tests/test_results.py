from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, nullif, raise_error

from outskirts.arguments import ArgumentError
from outskirts.sources import results, scratch
from outskirts.sources.results import KeyedTable, ResultTable, publish
from tests.brute import collect_sorted


def test_named_writes_are_idempotent(spark, tmp_path):
    for _ in range(2):
        table = ResultTable(spark, str(tmp_path), "id bigint")
        table.append(spark.range(2), "first")
        table.append(spark.range(1), "second")
    assert (
        collect_sorted(table.read())
        == collect_sorted(spark.read.parquet(str(tmp_path)), "id")
        == [(0,), (0,), (1,)]
    )


def test_republish_replaces_parquet_table_and_archives_previous_version(
    spark, tmp_path
):
    for n_rows in (3, 2):
        publish(spark.range(n_rows), str(tmp_path))
    assert collect_sorted(spark.read.parquet(str(tmp_path))) == [(0,), (1,)]
    (archived_path,) = tmp_path.glob("_superseded/*")
    assert spark.read.parquet(str(archived_path)).count() == 3


def test_failed_rerun_leaves_published_table_readable(spark, tmp_path):
    publish(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="disk on fire"):
        publish(
            spark.range(1).select(
                raise_error("disk on fire").cast("bigint").alias("id")
            ),
            str(tmp_path),
        )
    assert collect_sorted(spark.read.parquet(str(tmp_path))) == [(0,), (1,)]


def test_publish_can_overwrite_its_source_table(spark, tmp_path):
    published_df = publish(
        spark.range(4).withColumn("bucket", col("id") % 2), str(tmp_path), ["bucket"]
    )
    assert collect_sorted(
        publish(published_df.filter("bucket = 1"), str(tmp_path), ["bucket"])
    ) == [(1, 1), (3, 1)]
    assert [path.name for path in tmp_path.glob("bucket=*")] == ["bucket=1"]


def test_publish_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ArgumentError):
        publish(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_failed_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = ResultTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            spark.range(9).select(raise_error("disk on fire").alias("id")), "next"
        )
    table = ResultTable(spark, str(tmp_path), "id bigint")
    assert collect_sorted(table.read()) == [(0,)]
    table.replace(spark.range(5, 6), "next")
    assert collect_sorted(table.read()) == [(5,)]


def test_batch_and_streaming_reads_ignore_writes_without_success_marker(
    spark, tmp_path
):
    path = str(tmp_path / "table")
    no_marker_writer = spark.range(5, 9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{path}/write=0000000000.part.first.abc")
    table = ResultTable(spark, path, "id bigint")
    streamed_rows = []
    table.append(spark.range(2), "first")
    writer = table.read_stream().writeStream.foreachBatch(
        lambda batch_df, _: streamed_rows.extend(collect_sorted(batch_df))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert streamed_rows == collect_sorted(table.read()) == [(0,), (1,)]


def test_rejects_path_traversal_in_write_name(spark, tmp_path):
    with pytest.raises(ArgumentError):
        ResultTable(spark, str(tmp_path), "id bigint").append(
            spark.range(1), "../elsewhere"
        )


def test_pruning_removes_only_writes_from_current_run(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    ResultTable(spark, str(tmp_path), "id bigint", prune=True).replace(
        spark.range(1), "earlier"
    )
    table = ResultTable(spark, str(tmp_path), "id bigint", prune=True)
    for batch_id in range(4):
        table.replace(spark.range(batch_id, batch_id + 1), f"batch-{batch_id}")
    assert collect_sorted(table.read()) == [(3,)]
    remaining_writes = ResultTable(spark, str(tmp_path), "id bigint").writes
    assert [write.name for write in remaining_writes] == [
        "earlier",
        "batch-2",
        "batch-3",
    ]
    assert (tmp_path / "notes.txt").exists()


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(results, "MAX_UPSERTS", 2)
    expected = {}
    for step in range(6):
        table = KeyedTable(spark, str(tmp_path), "id bigint, value bigint", ["id"])
        updates_df = spark.range(step, step + 3).withColumn(
            "value", nullif(lit(step), lit(4))
        )
        table.upsert(updates_df, f"step-{step}", delete=col("id") == 2 * step)
        expected.update(
            dict.fromkeys(range(step, step + 3), None if step == 4 else step)
        )
        if 2 * step < step + 3:
            del expected[2 * step]
        assert dict(collect_sorted(table.read())) == expected
    assert list(tmp_path.glob("*.whole.*"))


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    paths = {scratch.new_scratch_path(spark, "test") for _ in range(2)}
    assert len(paths) == 2
    assert all(path.startswith(spark.sparkContext.getCheckpointDir()) for path in paths)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_dir_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(session)
