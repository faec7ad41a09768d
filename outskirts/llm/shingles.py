"""Word shingle sets, represented as sorted lists of 64-bit hashes called tokens.

Only ASCII letters are lowercased. A text with fewer words than the shingle width produces a single shingle of all its
words, and a text with no words produces the empty set.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from outskirts.llm.arrays import as_lists, as_structs, lengths_to_offsets, concat_ranges
from outskirts.llm.texts import Texts, map_texts, window_hashes


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct tokens in one flat array, and the size of each set."""
    words = Texts(pc.ascii_lower(texts)).words
    padded_lengths = np.maximum(words.per_text, width)
    starts = lengths_to_offsets(padded_lengths)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.per_text)] = words.hashes

    n_windows = np.where(words.per_text > 0, padded_lengths - width + 1, 0)
    tokens = window_hashes(padded, width)[concat_ranges(starts[:-1], n_windows)].view(
        np.int64
    )
    offsets = lengths_to_offsets(n_windows)
    for start, stop in pairwise(offsets.tolist()):
        tokens[start:stop].sort()
    is_first_occurrence = tokens != np.roll(tokens, 1)
    is_first_occurrence[offsets[:-1][n_windows > 0]] = True
    return tokens[is_first_occurrence], np.diff(
        lengths_to_offsets(is_first_occurrence)[offsets]
    )


def prefix_tokens(
    text_col: Column | str, width: int, length_fn: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Return the smallest tokens of each shingle set. `length_fn` maps set sizes to prefix lengths."""

    def extract_prefixes(texts: pa.Array) -> pa.Array:
        tokens, sizes = _build_shingle_sets(texts, width)
        return as_lists(
            tokens[concat_ranges(lengths_to_offsets(sizes)[:-1], length_fn(sizes))],
            length_fn(sizes),
        )

    return map_texts(extract_prefixes, "array<bigint>", text_col)


def shingle_set(text_col: Column | str, width: int, with_tokens: bool = True) -> Column:
    """Return a struct of the set's size `n_shingles`, 128-bit `digest`, smallest token `min_hash` and `tokens`."""

    def build_structs(texts: pa.Array) -> pa.Array:
        tokens, sizes = _build_shingle_sets(texts, width)
        offsets = lengths_to_offsets(sizes)
        digests = [
            xxhash.xxh3_128_digest(tokens[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ]
        return as_structs(
            n_shingles=sizes,
            digest=pa.array(digests, pa.binary()),
            min_hash=pa.array(np.append(tokens, 0)[offsets[:-1]], mask=sizes == 0),
            tokens=(
                as_lists(tokens, sizes)
                if with_tokens
                else pa.nulls(len(sizes), pa.list_(pa.int64()))
            ),
        )

    return map_texts(
        build_structs,
        "struct<n_shingles bigint, digest binary, min_hash bigint, tokens array<bigint>>",
        text_col,
    )
