import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from outskirts.limits import HOT_KEY_ROWS
from outskirts.operators.joins import find_hot_keys, lookup, salted_join
from outskirts.operators.ranking import MAX_K_BEFORE_SHUFFLE, top_per_group
from tests.brute import make_df, collect_sorted


def _make_skewed_df(spark, n_rows):
    return spark.range(n_rows).select(
        "id", when(col("id") % 3 == 0, 0).otherwise(col("id") % 500).alias("key")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_plain_join(spark, any_limits, how):
    skewed_df = _make_skewed_df(spark, 900)
    lookup_df = make_df(
        spark,
        [(0, 100), (0, 700), (1, 0), (2, 999), (777, 1), (None, 1)],
        "key bigint, bound bigint",
    )
    actual_df = lookup(
        skewed_df, lookup_df, ["key"], how, where=col("id") < col("bound")
    )
    expected_df = skewed_df.join(
        lookup_df,
        (skewed_df.key == lookup_df.key) & (skewed_df.id < lookup_df.bound),
        how,
    ).drop(lookup_df.key)
    assert sorted(actual_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )


def test_lookup_table_over_limit_is_not_broadcast(spark, tight_limits, capsys):
    df = spark.range(100)
    lookup(df, spark.range(4), ["id"]).explain()
    assert "Broadcast" not in capsys.readouterr().out
    lookup(df, spark.range(3), ["id"]).explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_salted_join_spreads_hot_key_across_partitions(spark, configure):
    configure(HOT_KEY_ROWS.key, 200)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    joined_df = salted_join(
        _make_skewed_df(spark, 60_000), spark.range(500).toDF("key"), ["key"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 60_000 / 5


def test_salted_join_spreads_hot_key_using_size_column(spark, configure):
    configure(HOT_KEY_ROWS.key, 200)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    skewed_df = _make_skewed_df(spark, 60_000)
    joined_df = salted_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], size="count"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 60_000 / 5


def test_find_hot_keys_returns_key_and_salt_count(spark):
    ((key, n_salts),) = collect_sorted(
        find_hot_keys(_make_skewed_df(spark, 60_000), ["key"], 1000)
    )
    assert key == 0
    assert 17 <= n_salts <= 24


@pytest.mark.parametrize("k", [2, MAX_K_BEFORE_SHUFFLE + 1])
def test_top_per_group_handles_skewed_group(spark, k):
    actual_df = top_per_group(_make_skewed_df(spark, 9000), k, ["id"], ["key"]).filter(
        "key = 0"
    )
    expected = [
        row_id for row_id in range(9000) if row_id % 3 == 0 or row_id % 500 == 0
    ][:k]
    assert collect_sorted(actual_df, "rank", "id") == list(enumerate(expected, 1))
