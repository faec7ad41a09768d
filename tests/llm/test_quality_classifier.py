from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from outskirts.llm import queries
from outskirts.llm.line_chain import Chains
from outskirts.llm.quality_classifier import fit_quality_model
from outskirts.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    make_prose,
    collect_sorted,
    table,
    words,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_corrupted_prose(n_words, seed):
    """Generate low-quality text by appending symbols to every word."""
    return " ".join(f"{word}###" for word in words(make_prose(n_words, seed)))


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (i, make_corrupted_prose(60, i) if i % 3 == 0 else make_prose(120, i))
        for i in range(90)
    ]
    return fit_quality_model(
        table(spark, texts),
        table(spark, [(i, int(i % 3 > 0)) for i in range(90)], LABEL_SCHEMA),
    )


@pytest.fixture
def chains():
    rng = np.random.default_rng(0)
    n_lines = np.array([4, 0, 1, 6, 2])
    chains = Chains(
        n_lines, rng.normal(size=(n_lines.sum(), 2)), rng.integers(1, 50, n_lines.sum())
    )
    return chains, rng.normal(size=chains.inputs.shape[1] + 1)


def test_marginals_match_brute_force_enumeration(chains):
    chains, parameters = chains
    unary_scores = chains.inputs @ parameters[:-1]
    marginals = chains.marginals(parameters)[0]
    for doc_index in set(chains.owner):
        mask = chains.owner == doc_index
        labelings = np.array(list(product([0, 1], repeat=mask.sum())))
        agreements = np.array(
            [sum(a == b for a, b in pairwise(labels)) for labels in labelings]
        )
        weights = np.exp(labelings @ unary_scores[mask] + parameters[-1] * agreements)
        assert marginals[mask] == pytest.approx(weights @ labelings / weights.sum())
        assert chains.scores(parameters)[doc_index] == pytest.approx(
            marginals[mask] @ chains.shares[mask]
        )


def test_gradients_match_finite_differences(chains):
    chains, parameters = chains
    steps = 1e-6 * np.eye(len(parameters))
    expected = [
        (chains.scores(parameters + step) - chains.scores(parameters - step)) / 2e-6
        for step in steps
    ]
    assert chains.score_slopes(parameters) == pytest.approx(
        np.transpose(expected), abs=1e-6
    )


def test_held_out_documents_are_classified_correctly(spark, data_dir):
    data_dir = data_dir.replace("sf0.001", "sf0.01")
    scored = queries.quality_scores(spark, data_dir)
    assert get_executed_plan(scored).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(scored)
    held_out = scored.filter("held_out").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    by_label = held_out.groupBy("quality").agg(
        avg((col("predicted") == col("quality")).cast("int"))
    )
    assert [accuracy >= 0.95 for _, accuracy in collect_sorted(by_label)] == [
        True,
        True,
    ]


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    flipped = when(queries.is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    read_table(spark, data_dir, "labels").withColumn("quality", flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, data_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert queries.quality_model(spark, str(tmp_path)) == queries.quality_model(
        spark, data_dir
    )


def test_score_is_length_weighted_mean_over_all_lines(spark, model):
    good = [make_prose(40, seed).replace("\n", " ") for seed in range(300)]
    bad = [make_corrupted_prose(40, seed) for seed in range(300)]
    documents = table(spark, [(1, "\n".join(good + bad))])
    score, lines = documents.select(
        model.score("text"), model.label_lines("text")
    ).first()
    assert [line.line for line in lines] == good + bad
    assert all(line.is_good for line in lines[:298]) and not any(
        line.is_good for line in lines[302:]
    )
    lengths = [len(line.line.replace(" ", "")) for line in lines]
    assert score == pytest.approx(
        np.average([line.p_good for line in lines], weights=lengths)
    )


def test_edge_case_texts_get_valid_scores(spark, model):
    texts = [*EDGE_CASE_TEXTS, "x" * 3_000_000, "a b.\n" * 20_000]
    scores = collect_sorted(
        table(spark, [*enumerate(texts)] * 2).select("doc_id", model.score("text"))
    )
    assert scores[::2] == scores[1::2] and len(scores) == 2 * len(texts)
    assert all(0 <= score <= 1 for _, score in scores) and {
        score for _, score in scores[:6]
    } == {0}


def test_invalid_labels_fall_back_to_good_quality_prior(spark):
    documents = table(
        spark,
        [
            (1, make_corrupted_prose(50, 1)),
            (2, make_corrupted_prose(50, 2)),
            (3, None),
            (None, make_corrupted_prose(50, 3)),
        ],
    )
    invalid_labels = table(
        spark, [(1, None), (2, 0), (2, 1), (3, 0), (4, 0), (None, 0)], LABEL_SCHEMA
    )
    model = fit_quality_model(documents, invalid_labels)
    assert model == fit_quality_model(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert (
        documents.filter("doc_id = 1").select(model.score("text")).first()[0]
        > queries.MIN_QUALITY
    )
    assert table(spark, []).select(model.score("text")).isEmpty()
