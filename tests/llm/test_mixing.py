from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from outskirts.arguments import ArgumentError
from outskirts.llm import queries
from outskirts.llm.block_schedule import BlockSchedule, permute
from outskirts.llm.mixing import Mix, capped_targets, repeating_weights
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, table, words

SCHEMA = "doc_id bigint, source string, text string"

# Each word encodes its document id and position.
SIZES = {
    "b": [400, 3, 77, 150] * 3,
    "a": [10, 9],
    None: [50, 61],
    "Z": [33] * 7,
    "é": [0],
}
ROWS = [
    (doc_id, source, " \n".join(f"{doc_id}:{pos}" for pos in range(size)))
    for doc_id, (source, size) in enumerate(
        (source, size) for source, sizes in SIZES.items() for size in sizes
    )
]


def make_small_mix(spark, rows=ROWS, n_partitions=3, **options):
    documents_df = table(spark, rows, SCHEMA, n_partitions)
    return Mix(
        documents_df,
        repeating_weights(5, 2, 1),
        block_words=16,
        shard_blocks=20,
        **options,
    )


@pytest.fixture(scope="module")
def mix(spark):
    return make_small_mix(spark)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000])
def test_permute_returns_key_dependent_permutation(size):
    permutations = [
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (0, 1)
    ]
    assert sorted(permutations[0]) == sorted(permutations[1]) == list(range(size))
    assert size < 16 or (permutations[0] == permutations[1]).mean() < 0.3


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    weights = [Fraction(weight) for weight in (5, 2, 1, 1, 0)]
    assert capped_targets(Fraction(90), weights, [10, 30, 99, 99, 99]) == [
        10,
        30,
        25,
        25,
        0,
    ]
    assert capped_targets(Fraction(90), weights, [1, 2, 3, 0, 99]) == [1, 2, 3, 0, 0]


def test_shards_are_full_and_source_counts_are_multinomial():
    schedule = BlockSchedule(
        np.array([100_001, 500_000, 0, 7]),
        np.array([250_000, 150_003, 0, 21]),
        4,
        200,
        0,
    )
    slots = pa.Table.from_batches(
        map(schedule.slots, range(schedule.n_shards))
    ).to_pandas()
    assert slots.groupby("source_index")["length"].sum().to_dict() == {
        0: 250_000,
        1: 150_003,
        3: 21,
    }
    assert not slots.duplicated(["source_index", "epoch", "block"]).any()
    assert slots.groupby("shard")["slot"].nunique().tolist()[:-1] == [200] * (
        schedule.n_shards - 1
    )
    counts = slots[slots.source_index == 0].groupby("shard").size()[:-1]
    assert counts.mean() == pytest.approx(
        125, abs=0.5
    ) and counts.var() == pytest.approx(125 * 3 / 8, rel=0.25)


def test_each_source_meets_its_target_word_count(mix):
    usage = mix.usage().collect()
    # Sources sort as Z, a, b, é, null. All except b are capped at three times their size.
    targets = {"Z": 693, "a": 57, "b": 1168, "é": 0, None: 333}
    assert {row.source: row.target for row in usage} == targets
    assert {
        source: sum(row.taken for row in usage if row.source == source)
        for source in SIZES
    } == targets
    assert sorted((row.doc_id, row.size) for row in usage) == [
        (doc_id, len(words(text))) for doc_id, _, text in ROWS
    ]
    assert all(
        row.taken <= 3 * row.size and row.source_size == sum(SIZES[row.source])
        for row in usage
    )


def test_blocks_spans_documents_and_usage_are_consistent(mix):
    blocks = {(row.shard, row.slot): row.words for row in mix.blocks().collect()}
    blocks_from_spans = {}
    for span in sorted(mix.spans().collect(), key=lambda span: span.offset):
        positions = range(span.first_word, span.first_word + span.n_words)
        blocks_from_spans.setdefault((span.shard, span.slot), []).extend(
            f"{span.doc_id}:{pos}" for pos in positions
        )
    assert blocks == blocks_from_spans
    assert sum(len(block) != 16 for block in blocks.values()) <= 3 * len(SIZES)

    word_counts = Counter(word for block in blocks.values() for word in block)
    documents = mix.documents().collect()
    assert Counter(word for row in documents for word in words(row.text)) == word_counts
    assert {row[:3] for row in documents if row.source == "Z"} == {
        row for row in ROWS if row[1] == "Z"
    }
    assert {row.size for row in documents} == {"extra"}
    counts_by_doc = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert collect_sorted(mix.usage().where("taken > 0"), "doc_id", "taken") == sorted(
        counts_by_doc.items()
    )


def test_mix_depends_on_seed_not_row_order_or_partitioning(spark, mix, tight_limits):
    assert collect_sorted(
        make_small_mix(spark, ROWS[::-1], 5).spans()
    ) == collect_sorted(mix.spans())
    assert collect_sorted(make_small_mix(spark, seed=1).spans()) != collect_sorted(
        mix.spans()
    )


def test_counts_every_edge_case_and_duplicate_row(spark):
    rows = [
        (doc_id or None, "s", text)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "w " * 300_000])
    ]
    rows += [(None, "s", "a b")] * 3
    mix = Mix(table(spark, rows, SCHEMA), {"s": 1, "absent": 4}, scale=2)
    assert collect_sorted(mix.usage(), "size", "taken") == sorted(
        (len(words(row[2])), 2 * len(words(row[2]))) for row in rows
    )
    assert Counter(
        collect_sorted(mix.documents(), "doc_id", "source", "text")
    ) == Counter(r for r in rows * 2 if words(r[2]))


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert make_small_mix(spark, []).usage().isEmpty()
    assert collect_sorted(make_small_mix(spark, [(1, None, None)]).usage()) == [
        (1, 0, 0, 0, 0, None)
    ]
    with pytest.raises(ArgumentError):
        Mix(table(spark, [], SCHEMA), {"s": -1})


def test_query_allocates_full_word_budget(spark, data_dir):
    usage = queries.source_mix(spark, data_dir).toPandas()
    by_source = usage.groupby("source").agg({"target": "first", "taken": "sum"})
    assert by_source.target.sum() == pytest.approx(usage["size"].sum())
    assert (by_source.target - by_source.taken).abs().max() <= 0.5 and (
        usage.taken <= 3 * usage["size"]
    ).all()
