import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from outskirts.arguments import ArgumentError
from outskirts.llm import queries, queries_sql
from outskirts.llm.quality_rules import (
    DEFAULT_RULES,
    MEASURES,
    Cascade,
    Measures,
    Rule,
    greedy_order,
    plan_cascade,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    make_prose,
    collect_sorted,
    run_sql,
    table,
    words,
)


def expected_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    char_classes = {
        "n_symbols": "[#*$%&|<>]",
        "n_capitals": "[A-Z]",
        "n_digits": "[0-9]",
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        **{
            name: len(re.findall(pattern, text or ""))
            for name, pattern in char_classes.items()
        },
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for k in range(3)
            }
        ),
    }


@given(
    st.lists(
        st.lists(
            st.sampled_from([*"aB7#é😀 \n\r\t\v\f\x00\x1c\xa0", "a ", "a a "])
        ).map("".join),
        min_size=2,
    )
)
def test_metrics_match_reference_implementation(texts):
    metrics = Measures(pa.array(texts)[1:])
    for index, text in enumerate(texts[1:]):
        assert {name: metrics[name][index] for name in MEASURES} == expected_metrics(
            text
        )


def test_edge_case_and_long_texts_are_measured_without_truncation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(400_000, 0) + " the end is near" * 2,
        "x" * 3_000_000,
    ]
    documents = table(spark, [*enumerate(texts), (3, texts[3])])
    evaluated = documents.select(
        "doc_id",
        plan_cascade(documents, reported=MEASURES).judge("text").alias("found"),
    )
    rows = evaluated.collect()
    assert len(rows) == len(texts) + 1
    for doc_id, result in rows:
        assert {name: result[name] for name in MEASURES} == expected_metrics(
            texts[doc_id]
        )
        assert (result.rejected_by is None) == (doc_id == len(EDGE_CASE_TEXTS))


def test_each_rule_rejects_its_violation_and_accepts_clean_text():
    clean = words(make_prose(200, 1))
    # Corrupted variants of one synthetic text, keyed by the rule that should reject them.
    cases = {
        None: clean[:50],
        "too_few_words": clean[:49],
        "repeated_phrases": clean[:60] * 2,
        "repeated_lines": [*clean, "\nmore" * 4],
        "many_symbols": [f"{word}#" for word in clean],
        "mostly_capitals": [word.upper() for word in clean],
        "mostly_digits": [str(1000 + i) for i in range(60)],
        "short_words": [chr(0x100 + i) for i in range(60)],
        "long_words": [word * 6 for word in clean],
    }
    texts = pa.array(map(" ".join, cases.values()))
    for rules in (DEFAULT_RULES, DEFAULT_RULES[::-1]):
        assert Cascade(rules)._run(texts).field("rejected_by").to_pylist() == list(
            cases
        )


def test_cascade_short_circuits_after_rejection():
    seen_word_counts = []
    spy_rule = Rule(
        "watcher",
        lambda metrics: seen_word_counts.extend(metrics["n_words"])
        or metrics["n_words"] < 0,
    )
    Cascade((DEFAULT_RULES[0], spy_rule))._run(
        pa.array([make_prose(10, 0), make_prose(70, 0), ""])
    )
    assert seen_word_counts == [70]


def test_greedy_order_ranks_by_rejections_per_cost_on_remaining_texts():
    rejections = np.array(
        [[1, 1, 0, 0], [1, 1, 0, 0], [1, 1, 0, 0], [0, 0, 1, 0]], bool
    )
    assert greedy_order(rejections, np.array([2.0, 1.0, 5.0, 0.5])) == [1, 2, 3, 0]
    assert greedy_order(rejections, np.array([2.0, 9.0, 0.1, 0.5])) == [2, 0, 3, 1]


def test_plan_cascade_puts_cheap_selective_rule_first(spark):
    def slow_predicate(metrics):
        deadline = time.thread_time() + 0.2
        while time.thread_time() < deadline:
            pass
        return metrics["n_words"] < 60

    rules = [
        Rule("slow", slow_predicate),
        Rule("idle", lambda metrics: metrics["n_words"] < 0),
        DEFAULT_RULES[0],
    ]
    documents = table(spark, [(i, make_prose(i, i)) for i in range(100)])
    assert [rule.name for rule in plan_cascade(documents, rules).rules] == [
        "too_few_words",
        "slow",
        "idle",
    ]
    assert plan_cascade(table(spark, []), rules).rules == tuple(rules)
    with pytest.raises(ArgumentError):
        plan_cascade(documents, reported=["beauty"])


def test_quality_verdicts_match_sql_without_shuffle(spark, data_dir):
    verdicts = queries.quality_verdicts(spark, data_dir)
    assert get_executed_plan(verdicts).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(verdicts)
    assert collect_sorted(verdicts) == run_sql(queries_sql.QUALITY_VERDICTS, data_dir)
