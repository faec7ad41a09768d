import math

import numpy as np
import pytest

from outskirts.llm import queries
from outskirts.llm.hamming_index import CODE_BITS, BinaryCoder, MultiIndex, ShardSearch
from outskirts.llm.tables import read_table
from outskirts.llm.vector_search import BLOCK_QUERIES, VectorIndex
from tests.llm.corpus import collect_sorted, table

SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force(vectors, query_ids, k):
    scored = {
        query_id: sorted(
            (-math.sumprod(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        for query_id in sorted(query_ids)
    }
    return [
        (query_id, rank, vec_id, -score)
        for query_id in scored
        for rank, (score, vec_id) in enumerate(scored[query_id][:k], 1)
    ]


def clustered(rng, n_dimensions):
    centers = rng.normal(size=(60, n_dimensions))
    vectors = (
        centers[rng.integers(60, size=3000)]
        + 0.2 * rng.normal(size=(3000, n_dimensions))
        + 2
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("n_codes", [1, 40, 5000, 40_000])
def test_multi_index_returns_exactly_the_codes_within_hamming_radius(n_codes):
    rng = np.random.default_rng(0)
    bit_flips = rng.random((n_codes, CODE_BITS)) < rng.random((n_codes, 1))
    code = np.uint64(0xF0E1D2C3B4A59687)
    index = MultiIndex(np.packbits(bit_flips, axis=1).view(np.uint64).ravel() ^ code)
    for radius in range(CODE_BITS + 1):
        assert np.array_equal(
            index.within(code, radius), np.flatnonzero(bit_flips.sum(axis=1) <= radius)
        )


def test_learned_rotation_has_lower_quantization_error_than_random_rotation():
    rng = np.random.default_rng(0)
    vectors = clustered(rng, CODE_BITS)
    coder = BinaryCoder.learn(vectors, 0)
    random_rotation = np.linalg.qr(rng.normal(size=(CODE_BITS, CODE_BITS)))[0]
    assert coder.projection.T @ coder.projection == pytest.approx(
        np.eye(CODE_BITS), abs=1e-9
    )
    centered = vectors - coder.center
    assert (
        np.abs(centered @ coder.projection).sum()
        > 1.1 * np.abs(centered @ random_rotation).sum()
    )


@pytest.mark.parametrize(
    "kind, max_opened",
    [("clustered", 0.1), ("uniform", 0.7), ("unequal", 1), ("flat", 1)],
)
def test_meets_recall_target_across_vector_distributions(kind, max_opened, monkeypatch):
    rng = np.random.default_rng(1)
    vectors = (
        clustered(rng, 200)
        if kind == "clustered"
        else rng.normal(size=(3000, 3 if kind == "flat" else 64))
    )
    vectors *= (
        rng.lognormal(size=(3000, 1))
        if kind == "unequal"
        else 1 / np.linalg.norm(vectors, axis=1)[:, None]
    )
    search = ShardSearch(
        np.arange(3000), vectors, BinaryCoder.learn(vectors[:999], 0), 0.95
    )
    candidates = {}
    n_hits = 0
    original_within = search._index.within

    def spy_within(code, radius):
        candidates[code] = original_within(code, radius)
        return candidates[code]

    monkeypatch.setattr(search._index, "within", spy_within)
    for query_id in range(100):
        scores = np.where(
            np.arange(3000) == query_id, -np.inf, vectors @ vectors[query_id]
        )
        n_hits += len(
            set(search.nearest(query_id, vectors[query_id], 20)[0])
            & set(np.argsort(-scores)[:20])
        )
    assert (
        n_hits / 2000 >= 0.95
        and np.mean(list(map(len, candidates.values()))) <= max_opened * 3000
    )


def test_search_handles_edge_case_vectors_and_ties_across_shards(spark, configure):
    configure(BLOCK_QUERIES.key, 2)
    valid = {
        **{vec_id: [1.0, 2.0, 0.5] for vec_id in range(10, 40)},
        1: [-1.0, 0, 0],
        2: [0, 8.0, 0],
        3: [0, 0, 1e-30],
    }
    invalid = [
        (4, None),
        (5, [0, -0.0, 0]),
        (6, [1, None, 0]),
        (7, [math.nan, 1, 1]),
        (8, [math.inf, 1, 1]),
        (9, []),
    ]
    rows = [
        *{**valid, 2: [0, 8.0]}.items(),
        *invalid,
        (None, [9, 9, 9]),
        (10, valid[10]),
        (1, [5, 5, 5]),
    ]
    vectors = table(spark, rows, SCHEMA)
    index = VectorIndex(vectors, shard_rows=10)
    for k in (5, 100):
        actual = collect_sorted(index.search(vectors.filter("vec_id < 12"), k))
        assert [row[:3] for row in actual] == [
            row[:3] for row in brute_force(valid, [1, 2, 3, 10, 11], k)
        ]
    assert index.search(vectors.limit(0), 3).isEmpty()


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    assert (
        VectorIndex(table(spark, rows, SCHEMA))
        .search(table(spark, [(0, [1.0])], SCHEMA), 3)
        .isEmpty()
    )


def test_nearest_embeddings_meets_recall_target_with_exact_scores(spark, data_dir):
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = dict(collect_sorted(embeddings, "vec_id", "embedding"))
    exact = brute_force(vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20)
    actual = collect_sorted(queries.nearest_embeddings(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    dot_products = [
        math.sumprod(vectors[query_id], vectors[neighbor_id])
        for query_id, _, neighbor_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(dot_products, rel=1e-13)
    recall = len({row[::2] for row in actual} & {row[::2] for row in exact}) / len(
        exact
    )
    assert (
        VectorIndex(embeddings).measure_recall(embeddings.filter("vec_id % 20 = 0"), 20)
        == recall
        >= 0.95
    )
