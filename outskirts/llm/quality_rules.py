"""Heuristic quality filters, applied as a cascade that short-circuits at the first rule to reject a text.

`plan_cascade` times each rule on a sample and records which texts it rejects. It then repeatedly picks the rule that
rejects the most remaining texts per second (Babu et al., SIGMOD 2004). The order affects the cost and which rule is
reported, but never whether a text is kept. Applying a cascade takes a single pass with no shuffle.

Each row is evaluated independently and without truncation. A null text is treated as empty: all its metrics are 0,
so it is rejected for having too few words.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from outskirts.arguments import ArgumentError, validate_count
from outskirts.functions.draws import DEFAULT_SEED
from outskirts.llm.arrays import as_lists, as_structs
from outskirts.llm.texts import (
    CAPITALS,
    DIGITS,
    SYMBOLS,
    Texts,
    in_repeated_window,
    map_texts,
)

MEASURES: dict[str, Callable[[Texts], np.ndarray]] = {
    "n_words": lambda texts: texts.words.per_text,
    "word_chars": lambda texts: texts.word_chars,
    "n_symbols": lambda texts: texts.count(SYMBOLS),
    "n_capitals": lambda texts: texts.count(CAPITALS),
    "n_digits": lambda texts: texts.count(DIGITS),
    "n_lines": lambda texts: texts.lines.per_text,
    "n_dup_lines": lambda texts: texts.lines.total(texts.lines.seen_before()),
    "n_repeat_words": lambda texts: texts.words.total(
        in_repeated_window(texts.words.hashes, texts.words.owner, 3)
    ),
}


class Measures(dict):
    """The `MEASURES` for a batch of texts, computed lazily and cached by name."""

    def __init__(
        self, texts: pa.Array, precomputed: dict[str, np.ndarray] | None = None
    ) -> None:
        super().__init__(precomputed or {})
        self._texts = Texts(texts)

    def __missing__(self, name: str) -> np.ndarray:
        self[name] = MEASURES[name](self._texts).astype(np.int64)
        return self[name]

    def narrowed(self, mask: np.ndarray) -> Measures:
        """Return the metrics for the texts selected by `mask`."""
        return Measures(
            self._texts.array.filter(mask),
            {name: values[mask] for name, values in self.items()},
        )


@dataclass(frozen=True)
class Rule:
    """A named predicate that flags the texts to reject."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


TOO_FEW_WORDS = Rule("too_few_words", lambda m: m["n_words"] < 50)
REPEATED_PHRASES = Rule(
    "repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]
)

DEFAULT_RULES = (
    TOO_FEW_WORDS,
    REPEATED_PHRASES,
    Rule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    Rule("many_symbols", lambda m: 100 * m["n_symbols"] > 25 * m["n_words"]),
    Rule("mostly_capitals", lambda m: 100 * m["n_capitals"] > 50 * m["word_chars"]),
    Rule("mostly_digits", lambda m: 100 * m["n_digits"] > 50 * m["word_chars"]),
    Rule("short_words", lambda m: m["word_chars"] < 2 * m["n_words"]),
    Rule("long_words", lambda m: m["word_chars"] > 15 * m["n_words"]),
)


@dataclass(frozen=True)
class Cascade:
    """The `rules` in evaluation order, and the metrics `reported` for every text."""

    rules: tuple[Rule, ...]
    reported: tuple[str, ...] = ()

    def judge(self, text: Column | str) -> Column:
        """Return a struct of the reported metrics and `rejected_by`: the first rule to reject the text, or null."""
        fields = [*(f"{name} bigint" for name in self.reported), "rejected_by string"]
        return map_texts(self._run, f"struct<{', '.join(fields)}>", text)

    def keeps(self, text: Column | str) -> Column:
        """Return whether the text passes all rules."""
        return self.judge(text)["rejected_by"].isNull()

    def _run(self, texts: pa.Array) -> pa.Array:
        metrics = Measures(texts)
        reported = {name: metrics[name] for name in self.reported}
        rejected_by = np.full(len(texts), None)
        remaining = np.arange(len(texts))
        for rule in self.rules:
            if len(remaining) and (rejected := rule.rejects(metrics)).any():
                rejected_by[remaining[rejected]] = rule.name
                remaining, metrics = remaining[~rejected], metrics.narrowed(~rejected)
        return as_structs(**reported, rejected_by=pa.array(rejected_by, pa.string()))


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    reported: Sequence[str] = (),
    sample_rows: int = 2_000,
    seed: int = DEFAULT_SEED,
) -> Cascade:
    """Order `rules` by profiling them on at most `sample_rows` values of the `text` column.

    The `reported` metrics are computed for every text anyway, so they don't count toward a rule's cost. If the input
    is empty, the rules keep their given order.
    """
    validate_count("sample_rows", sample_rows, 1)
    validate_count("the number of rules", len(rules), 1)
    if unknown := set(reported) - set(MEASURES):
        raise ArgumentError(f"there are no measures named {sorted(unknown)}")

    def profile_rules(texts: pa.Array) -> pa.Array:
        metrics = Measures(texts)
        precomputed = {name: metrics[name] for name in reported}
        rejects = np.empty((len(texts), len(rules)), bool)
        seconds = np.empty((len(texts), len(rules)))
        for index, rule in enumerate(rules):
            start_time = time.thread_time()
            rejects[:, index] = rule.rejects(Measures(texts, precomputed))
            seconds[:, index] = (time.thread_time() - start_time) / len(texts)
        return as_lists(
            as_structs(rejects=rejects.ravel(), seconds=seconds.ravel()),
            [len(rules)] * len(texts),
        )

    texts = documents.select("text")
    sample = texts.sample(sample_rows / max(texts.count(), sample_rows), seed)
    profiles = sample.select(
        map_texts(
            profile_rules, "array<struct<rejects boolean, seconds double>>", "text"
        )
    )
    results = pc.list_flatten(profiles.toArrow().column(0)[:sample_rows])
    rejects, seconds = (
        field.to_numpy().reshape(-1, len(rules)) for field in results.flatten()
    )
    return Cascade(
        tuple(rules[index] for index in greedy_order(rejects, seconds.sum(axis=0))),
        tuple(reported),
    )


def greedy_order(rejects: np.ndarray, costs: np.ndarray) -> list[int]:
    """Order the column indices of a texts-by-rules matrix by rejections per unit cost, skipping texts already rejected.

    Rules that reject no additional texts come last, cheapest first.
    """
    costs = np.maximum(costs, 1e-9)
    order, remaining = [], list(range(len(costs)))
    while remaining:
        rejections_per_cost = rejects.sum(axis=0) / costs
        best = max(
            remaining, key=lambda rule: (rejections_per_cost[rule], -costs[rule])
        )
        order.append(best)
        remaining.remove(best)
        rejects = rejects[~rejects[:, best]]
    return order
