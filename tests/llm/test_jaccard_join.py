import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from outskirts.llm import queries, queries_sql
from outskirts.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from outskirts.llm.shingles import _build_shingle_sets
from outskirts.llm.token_groups import GROUP_TOKENS, TokenGroups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    make_prose,
    collect_sorted,
    shingles,
    run_sql,
    table,
    words,
)


def brute_force(rows, threshold=Fraction(4, 5), width=5):
    """Compute the expected `components` and `links` rows by comparing all pairs."""
    doc_shingles = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    min_ids = {}
    for doc_id, ngrams in doc_shingles:
        if ngrams and doc_id is not None:
            min_ids[ngrams] = min(doc_id, min_ids.get(ngrams, doc_id))
    edges = [
        (a, b)
        for a, b in combinations(min_ids, 2)
        if len(a & b) >= threshold * len(a | b)
    ]
    roots = dict(min_ids)
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    labels = [
        (
            doc_id,
            len(ngrams),
            *(
                (min_ids[ngrams], roots[ngrams])
                if ngrams and doc_id is not None
                else (doc_id, doc_id)
            ),
        )
        for doc_id, ngrams in doc_shingles
    ]
    return sort_rows(labels), sort_rows(
        (*sorted((min_ids[a], min_ids[b])), len(a & b) / len(a | b)) for a, b in edges
    )


def make_near_duplicates(seed):
    """Generate texts with similarities on both sides of any threshold: chained edits, excerpts and boilerplate."""
    rng, texts = random.Random(seed), []
    boilerplate = words(make_prose(60, -1))
    for cluster_id in range(8):
        versions = [
            words(make_prose(rng.choice([8, 30, 70, 150]), 100 * seed + cluster_id))
        ]
        for _ in range(14):
            edited = list(rng.choice(versions))
            position = rng.randrange(len(versions[0]))
            edited[position : position + rng.randint(0, 2)] = [
                f"w{rng.randrange(4)}"
            ] * rng.randint(0, 2)
            versions.append(edited[: len(edited) - rng.randint(0, 3)])
        texts += versions
    texts += [boilerplate + [f"own{i}x{k}" for k in range(i % 14)] for i in range(40)]
    texts += [
        [f"step{k}" for k in range(start, start + 49)] for start in range(0, 100, 5)
    ]
    return list(zip(rng.sample(range(-50, 5000), len(texts)), map(" ".join, texts)))


@given(st.lists(st.text("aAÉé \n\xa0", max_size=40)), st.integers(1, 5))
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts, width):
    tokens, sizes = _build_shingle_sets(pa.array(texts, pa.string()), width)
    hashed = [
        set(tokens[stop - size : stop]) for size, stop in zip(sizes, sizes.cumsum())
    ]
    expected = [shingles(text, width) for text in texts]
    assert sizes.tolist() == list(map(len, expected))
    assert [len(a & b) for a, b in combinations(hashed, 2)] == [
        len(a & b) for a, b in combinations(expected, 2)
    ]


@pytest.mark.parametrize(
    "seed, threshold, width, group_tokens",
    [(1, "0.8", 5, 65_536), (2, "0.55", 2, 1_024)],
)
def test_links_and_components_match_brute_force(
    spark, configure, seed, threshold, width, group_tokens
):
    configure(GROUP_TOKENS.key, group_tokens)
    rows = make_near_duplicates(seed)
    join = JaccardJoin(table(spark, rows), threshold, width)
    assert (
        collect_sorted(join.components()),
        collect_sorted(join.links()),
    ) == brute_force(rows, Fraction(threshold), width)


def test_large_table_strategies_handle_edge_case_rows(spark, configure, tight_limits):
    configure(GROUP_TOKENS.key, 1_024)
    long = make_prose(30_000, 1)
    short = make_prose(40, 2)
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS * 2, 6000),
        (7000, long),
        (7001, long[9000:] + " end"),
        (7002, long[:9000]),
    ]
    duplicates = [
        (None, short),
        (7003, short),
        (7003, short),
        (7004, short.upper()),
        (7004, make_prose(40, 3)),
    ]
    rows = [*make_near_duplicates(3), *edge_cases, *duplicates]
    assert (
        collect_sorted(JaccardJoin(table(spark, rows)).components())
        == brute_force(rows)[0]
    )


def test_large_duplicate_cluster_needs_few_probes_per_document(spark, monkeypatch):
    base = words(make_prose(150, 0))
    rng = random.Random(0)
    # Most of these variants are connected only through the original, document 0.
    edit_positions = [rng.sample(range(150), 2 * bool(i)) for i in range(3000)]
    rows = [
        (
            i,
            " ".join(
                f"w{i}" if pos in edit_positions[i] else base[pos] for pos in range(150)
            ),
        )
        for i in range(3000)
    ]
    # These documents share a passage but stay below the similarity threshold.
    rows += [
        (i, f"{make_prose(100, 1)} {make_prose(rng.randint(16, 22), i)} w{i}")
        for i in range(3000, 4000)
    ]
    n_probes, original = [], TokenGroups._away
    monkeypatch.setattr(
        TokenGroups,
        "_away",
        lambda *args: n_probes.append(args[1].distinct().count()) or original(*args),
    )
    components_df = JaccardJoin(table(spark, rows)).components()
    assert collect_sorted(components_df, "doc_id", "component_id") == [
        (i, i if i >= 3000 else 0) for i in range(4000)
    ]
    assert sum(n_probes) < 3 * len(rows)


def test_deduplication_keeps_one_complete_row_per_component(spark):
    text = make_prose(200, 0)
    rows = [
        (5, text),
        (5, text),
        (3, text + " more"),
        (8, text.upper()),
        (9, "x"),
        (9, "y z"),
        (1, None),
        (None, "x"),
    ]
    documents_df = table(spark, rows)
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert collect_sorted(deduped_df, "doc_id", "text") == [
        (1, None),
        (3, text + " more"),
        (9, "y z"),
        (None, "x"),
    ]


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_COMPONENTS, data_dir)
    assert (
        collect_sorted(queries.near_duplicate_components(spark, data_dir)) == expected
    )
