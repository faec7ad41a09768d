"""Score document quality with a conditional random field that labels each line good or bad.

The model is fitted on a bounded sample of labeled documents. Scoring takes a single pass with no shuffle and reads
only the text. Lines without words are skipped, so a null, empty or blank text has no lines and scores 0.
Identical texts get identical scores, and texts are never truncated.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, xxhash64

from outskirts.arguments import validate_count
from outskirts.llm.arrays import as_lists, as_structs
from outskirts.llm.line_chain import Chains, fit_parameters
from outskirts.llm.texts import (
    CAPITALS,
    DIGITS,
    SYMBOLS,
    TextSegments,
    Texts,
    byte_class,
    in_repeated_window,
    map_texts,
)
from outskirts.operators.joins import lookup

_PAUSE_PUNCTUATION = byte_class(b".,;:")
_EMPHATIC_PUNCTUATION = byte_class(b"!?")
_MARKUP = byte_class(b"{}[]=_~^@/\\+")
_SENTENCE_ENDS = list(".!?\"'”»。")

N_FEATURES = 14


def line_features(lines: TextSegments) -> np.ndarray:
    """Compute `N_FEATURES` roughly unit-scale features per line. None depends on a language's vocabulary."""
    words = lines.words
    n_words = lines.words.per_text
    n_chars = lines.word_chars
    repeats_previous = (words.hashes == np.roll(words.hashes, 1)) & (
        np.diff(words.owner, prepend=-1) == 0
    )
    last_char = pc.utf8_slice_codeunits(pc.ascii_rtrim_whitespace(lines.array), -1)
    char_classes = (
        CAPITALS,
        DIGITS,
        SYMBOLS,
        _PAUSE_PUNCTUATION,
        _EMPHATIC_PUNCTUATION,
        _MARKUP,
    )
    return np.column_stack(
        [
            *(
                np.sqrt(lines.count(char_class) / n_chars)
                for char_class in char_classes
            ),
            np.log(n_words) / 5,
            np.log(n_chars / n_words) / 2,
            words.total(words.n_bytes <= 3) / n_words,
            words.total(repeats_previous) / n_words,
            words.total(words.seen_before()) / n_words,
            words.total(in_repeated_window(words.hashes, lines.owner[words.owner], 3))
            / n_words,
            lines.seen_before(),
            pc.is_in(last_char, pa.array(_SENTENCE_ENDS)).to_numpy(
                zero_copy_only=False
            ),
        ]
    )


def _build_chains(lines: TextSegments) -> Chains:
    return Chains(lines.per_text, line_features(lines), lines.word_chars)


@dataclass(frozen=True)
class QualityModel:
    """A fitted line quality model. See `line_chain` for its parameters."""

    parameters: tuple[float, ...]

    def score(self, text: Column | str) -> Column:
        """Return a score from 0 to 1: the length-weighted mean probability that a line is good."""
        parameters = np.array(self.parameters)
        return map_texts(
            lambda texts: pa.array(
                _build_chains(Texts(texts).lines).scores(parameters)
            ),
            "double",
            text,
        )

    def label_lines(self, text: Column | str) -> Column:
        """Return each `line` with its marginal probability of being good (`p_good`) and its label (`is_good`)."""
        parameters = np.array(self.parameters)

        def label_batch(texts: pa.Array) -> pa.Array:
            lines = Texts(texts).lines
            p_good = _build_chains(lines).marginals(parameters)[0]
            return as_lists(
                as_structs(line=lines.array, p_good=p_good, is_good=p_good >= 0.5),
                lines.per_text,
            )

        return map_texts(
            label_batch,
            "array<struct<line string, p_good double, is_good boolean>>",
            text,
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 500,
) -> QualityModel:
    """Fit a model on `documents` (`doc_id`, `text`) and their `labels` (`doc_id`, `quality` 0 or 1).

    Documents are sampled by a hash of the id. The sample has at most `max_documents` documents of at most `max_lines`
    lines each, and only their line features leave the executors. Null, conflicting and unmatched labels are ignored,
    as are texts without words. Duplicate rows count once. With no training examples, every line is predicted good.
    """
    validate_count("max_documents", max_documents, 1)
    validate_count("max_lines", max_lines, 1)
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    consensus = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter(col("quality").isin(0, 1))
    )
    sampled_labels = consensus.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    examples = lookup(
        documents.select("doc_id", "text"),
        sampled_labels,
        ["doc_id"],
        table_rows=max_documents,
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        lines = Texts(texts).lines
        within_limit = lines.per_text <= max_lines
        rows = np.column_stack([lines.word_chars, line_features(lines)])[
            within_limit[lines.owner]
        ]
        return as_lists(
            rows.astype(np.float32).ravel(),
            lines.per_text * within_limit * (1 + N_FEATURES),
        )

    features = examples.select(
        "doc_id",
        "quality",
        map_texts(extract_features, "array<float>", "text").alias("lines"),
    )
    sample = (
        features.groupBy("doc_id", "quality")
        .agg(F.max("lines").alias("lines"))
        .toArrow()
        .sort_by("doc_id")
    )
    sample = sample.filter(pc.greater(pc.list_value_length(sample["lines"]), 0))
    rows = (
        pc.list_flatten(sample["lines"])
        .to_numpy()
        .astype(float)
        .reshape(-1, 1 + N_FEATURES)
    )
    n_lines = pc.list_value_length(sample["lines"]).to_numpy() // (1 + N_FEATURES)
    parameters = fit_parameters(
        Chains(n_lines, rows[:, 1:], rows[:, 0]), sample["quality"].to_numpy() == 1
    )
    return QualityModel(tuple(parameters.tolist()))
