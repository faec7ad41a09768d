import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, lit

from outskirts.arguments import ArgumentError
from outskirts.llm import queries, sharding
from outskirts.llm.sharding import (
    HASH_BITS,
    Directory,
    plan_shards,
    row_bytes,
    row_hash,
    write_shards,
)
from outskirts.llm.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, table


def reference_extendible_hashing(df, max_bytes):
    """Run textbook extendible hashing and return each bucket's size in bytes, keyed by name."""
    buckets = {"s": []}
    for hash_value, size in df.select(row_hash(df, "doc_id"), row_bytes(df)).collect():
        bits = f"s{hash_value:0{HASH_BITS}b}"
        name = next(name for name in buckets if bits.startswith(name))
        buckets[name].append((bits, size))
        pending = [name]
        while pending:
            entries = buckets[name := pending.pop()]
            if (
                sum(size for _, size in entries) > max_bytes
                and len({bits for bits, _ in entries}) > 1
            ):
                del buckets[name]
                pending += [name + "0", name + "1"]
                buckets |= {
                    prefix: [row for row in entries if row[0].startswith(prefix)]
                    for prefix in pending[-2:]
                }
    return {name: sum(size for _, size in entries) for name, entries in buckets.items()}


def get_bucket_sizes(directory):
    return {bucket.name: bucket.n_bytes for bucket in directory.buckets}


@pytest.mark.parametrize("min_cells", [4, 4096])
def test_only_oversized_buckets_split_even_with_a_hot_key(
    spark, monkeypatch, min_cells
):
    monkeypatch.setattr(sharding, "MIN_CELLS", min_cells)
    df = table(spark, [(i if i % 3 else 7, str(i) * (i % 17) ** 2) for i in range(600)])
    sizes = get_bucket_sizes(plan_shards(df, "doc_id", 3000))
    assert (
        sizes == reference_extendible_hashing(df, 3000) and max(sizes.values()) <= 3000
    )


def test_incremental_plan_preserves_shards_within_size_limit(spark, tmp_path):
    rows = [(doc_id, "x" * 100) for doc_id in range(330)]
    before = write_shards(table(spark, rows[:300]), str(tmp_path / "a"), "doc_id", 5000)
    assert (
        Directory.of_manifest(spark.read.parquet(f"{tmp_path}/a/_manifest")) == before
    )
    after = plan_shards(table(spark, rows), "doc_id", 5000, before)
    assert get_bucket_sizes(after) == reference_extendible_hashing(
        table(spark, rows), 5000
    )
    assert set(get_bucket_sizes(after)) & set(get_bucket_sizes(before))
    assert set(
        get_bucket_sizes(plan_shards(table(spark, rows[:9]), "doc_id", 5000, after))
    ) == set(get_bucket_sizes(after))


def test_writes_all_edge_case_rows_and_only_oversized_row_exceeds_limit(
    spark, tmp_path
):
    df = table(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, "a"),
            (None, "b"),
            (9, "x" * 2_000_000),
            *[(10, "same")] * 20,
        ],
    )
    df = df.withColumns({"a.b": create_map(lit(1), lit(2)), "shard": lit("old")})
    directory = write_shards(df, str(tmp_path / "out"), "doc_id", 500)
    stored = spark.read.parquet(str(tmp_path / "out"))
    assert stored.columns == df.columns and collect_sorted(
        stored, "doc_id", "text"
    ) == collect_sorted(df, "doc_id", "text")
    assert all(
        len(list(shard_dir.glob("*.parquet"))) == 1
        for shard_dir in tmp_path.glob("out/shard=*")
    )
    manifest = spark.read.parquet(f"{tmp_path}/out/_manifest")
    sizes = stored.groupBy("shard").agg(F.sum(row_bytes(df.drop("shard"))))
    assert collect_sorted(sizes) == collect_sorted(
        manifest.filter("n_bytes > 0"), "shard", "n_bytes"
    )
    assert collect_sorted(
        stored.join(manifest.filter("n_bytes > 500"), "shard", "semi"), "doc_id"
    ) == [(9,)]
    assert Directory.of_manifest(manifest) == directory


def test_empty_input_produces_one_empty_shard(spark, tmp_path):
    assert get_bucket_sizes(
        write_shards(table(spark, []), str(tmp_path / "out"), "doc_id", 10)
    ) == {"s": 0}


def test_rejects_size_limit_requiring_too_many_shards(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MAX_SHARDS", 100)
    with pytest.raises(ArgumentError):
        plan_shards(spark.range(50_000), "id", 8)


def test_document_shards_contain_all_documents_within_size_limit(spark, data_dir):
    assignments = queries.document_shards(spark, data_dir, max_bytes=40_000)
    assert collect_sorted(assignments, "doc_id") == collect_sorted(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    shards = collect_sorted(
        assignments.groupBy("shard", "depth", "shard_bytes").agg(F.sum("n_bytes"))
    )
    assert all(
        len(name) == 1 + depth and planned == actual <= 40_000
        for name, depth, planned, actual in shards
    )
