"""Tests for WARC fixity checks, using synthetic pages and deliberately corrupted replicas."""

import gzip
import shutil

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from outskirts.arguments import ArgumentError
from outskirts.llm import fixity, warc
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    make_prose,
    collect_sorted,
    table,
)

SCHEMA = "page_id bigint, url string, html string"
DATE = "2031-01-01T00:00:00Z"


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("fixity") / "first copy 100%"
    pages = [
        (page_id, f"https://example.org/{page_id}", make_prose(3000, page_id))
        for page_id in range(200)
    ]
    assert warc.write_warc(table(spark, pages, SCHEMA), str(path), DATE) == 3
    records_df = warc.read_warc(spark, str(path)).select(
        "file", "offset", "length", col("fields")["warc-target-uri"]
    )
    return path, collect_sorted(records_df)


def copy_with_changes(source_dir, target_dir, mutations):
    shutil.copytree(source_dir, target_dir)
    for name, mutate in mutations.items():
        (target_dir / name).write_bytes(mutate((target_dir / name).read_bytes()))
    return str(target_dir)


def test_edge_case_pages_are_written_as_valid_records(spark, tmp_path):
    pages = [
        (1, "https://example.org/a b\r\nWARC-Type: x", html)
        for html in [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n"]
    ]
    pages += [(None, None, make_prose(1_500_000, 0)), pages[0]]
    warc.write_warc(table(spark, pages, SCHEMA, 1), str(tmp_path), DATE)
    assert gzip.decompress(next(tmp_path.glob("*.warc.gz")).read_bytes()).startswith(
        b"WARC/1.1\r\n"
    )
    records = warc.read_warc(spark, str(tmp_path)).collect()
    bodies = sorted(
        bytes(record.block).partition(b"\r\n\r\n")[2].decode() for record in records
    )
    assert bodies == sorted(html or "" for _, _, html in pages)
    assert all(
        (r.fields["warc-type"], r.fields["content-length"])
        == ("response", str(len(r.block)))
        for r in records
    )
    with pytest.raises(ArgumentError):
        warc.write_warc(table(spark, pages, SCHEMA), str(tmp_path), DATE)


def test_comparison_traverses_only_mismatched_branch(
    spark, archive, tmp_path, monkeypatch
):
    path, records = archive
    name, offset, length, url = records[100]
    flipped = bytearray((path / name).read_bytes())
    flipped[offset + length // 2] ^= 1
    copies = copy_with_changes(path, tmp_path / "a", {}), copy_with_changes(
        path, tmp_path / "b", {name: lambda _: flipped}
    )
    original, identical, corrupted = (
        fixity.build_merkle_tree(spark, folder) for folder in (str(path), *copies)
    )

    lookup_sizes, lookup = [], fixity.lookup
    monkeypatch.setattr(
        fixity,
        "lookup",
        lambda *args, table_rows: lookup_sizes.append(table_rows) or lookup(*args),
    )
    assert (
        fixity.compare_trees({"original": original, "twin": identical}).isEmpty()
        and not lookup_sizes
    )
    diff_df = fixity.compare_trees({"original": original, "damaged": corrupted})
    assert lookup_sizes == [1] * fixity.ROOT_LEVEL
    assert collect_sorted(diff_df.drop("digest")) == [
        (name, offset, "damaged", "corrupt", length, url),
        (name, offset, "original", "intact", length, url),
    ]


def test_majority_vote_identifies_corrupt_diverged_and_missing_records(
    spark, archive, tmp_path
):
    path, records = archive
    first, second, third = (
        [row for row in records if row[0] == name]
        for name in sorted({row[0] for row in records})
    )
    forged = warc.compress(warc.build_response_record(0, first[-1][3], "forged", DATE))
    mutations = {
        first[0][0]: lambda data: b"??" + data[2 : first[-1][1]] + forged,
        second[0][0]: lambda data: data[: second[-2][1] + 10],
        third[0][0]: lambda data: b"",
    }
    replicas = {
        "a": str(path),
        "b": copy_with_changes(path, tmp_path / "b", {}),
        "c": copy_with_changes(path, tmp_path / "c", mutations),
    }
    expected_statuses = {
        first[0]: "corrupt",
        first[-1]: "diverged",
        second[-2]: "corrupt",
    }
    expected_statuses |= dict.fromkeys([second[-1], *third], "missing")
    assert collect_sorted(
        fixity.audit_replicas(spark, replicas), "file", "offset", "replica", "status"
    ) == sort_rows(
        (*record[:2], replica, status if replica == "c" else "intact")
        for record, status in expected_statuses.items()
        for replica in replicas
    )


_WARC_MEMBER = warc.compress(
    warc.build_response_record(0, "https://example.org/", "a page", DATE)
)


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [_WARC_MEMBER, _WARC_MEMBER[:-1], _WARC_MEMBER[:3], b"?" * 500]
        ),
        max_size=8,
    ),
    st.integers(1, 900),
)
def test_split_reads_match_full_file_read(chunks, split_bytes):
    content = b"".join(chunks)
    file = warc.WarcFile(pa.BufferReader(content))
    extents = [
        e
        for start in range(0, len(content), split_bytes)
        for e in file.extents(start, start + split_bytes)
    ]
    assert extents == list(file.extents())
    assert b"".join(content[e.offset : e.offset + e.length] for e in extents) == content
    assert sum(e.record is not None for e in extents) == chunks.count(_WARC_MEMBER)


def test_locates_corruption_at_split_boundaries(spark, archive, tmp_path, monkeypatch):
    monkeypatch.setattr(fixity, "RANGE_BITS", (14, 16))
    monkeypatch.setattr(fixity, "SPLIT_BYTES", split_bytes := 1 << 16)
    path, records = archive
    name = records[0][0]
    last_in_split = max(
        row for row in records if row[0] == name and row[1] < split_bytes
    )
    first_in_split = min(
        row for row in records if row[0] == name and row[1] >= 3 * split_bytes
    )
    flipped = bytearray((path / name).read_bytes())
    for _, offset, length, _ in (last_in_split, first_in_split):
        flipped[offset + length - 8] ^= 1
    replicas = {
        "original": str(path),
        "damaged": copy_with_changes(path, tmp_path / "a", {name: lambda _: flipped}),
    }
    assert (
        warc.list_splits(spark, str(path), split_bytes).rdd.getNumPartitions()
        > len(flipped) // split_bytes
    )
    assert collect_sorted(
        fixity.audit_replicas(spark, replicas),
        "file",
        "offset",
        "length",
        "replica",
        "status",
    ) == [
        (*record[:3], *replica_status)
        for record in (last_in_split, first_in_split)
        for replica_status in (("damaged", "corrupt"), ("original", "intact"))
    ]


def test_empty_replicas_match_each_other_and_report_all_records_missing(
    spark, archive, tmp_path
):
    assert warc.write_warc(table(spark, [], SCHEMA), str(tmp_path), DATE) == 0
    empty_tree = fixity.build_merkle_tree(spark, str(tmp_path))
    assert fixity.compare_trees({"a": empty_tree, "b": empty_tree}).isEmpty()
    diff_df = fixity.compare_trees(
        {"a": empty_tree, "b": fixity.build_merkle_tree(spark, str(archive[0]))}
    )
    assert collect_sorted(diff_df.groupBy("replica", "status").count()) == [
        ("a", "missing", 200),
        ("b", "intact", 200),
    ]
