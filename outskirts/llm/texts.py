"""Words, lines and word windows of a batch of texts, as flat arrays inside a task.

A word is a run of anything but ASCII white space. A null text counts as empty. Words and windows are compared by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from outskirts.llm.arrays import iter_chunks, lengths_to_offsets, mix64

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def byte_class(members: Iterable[int]) -> bytes:
    """A translation table that maps the `members` to 1 and all other bytes to 0."""
    members = set(members)
    return bytes(byte in members for byte in range(256))


WHITE_SPACE = byte_class(b" \t\n\v\f\r")
CAPITALS = byte_class(range(ord("A"), ord("Z") + 1))
DIGITS = byte_class(b"0123456789")
SYMBOLS = byte_class(b"#*$%&|<>")


def map_texts(
    function: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """The values of `function`, which gets whole texts chunk by chunk, with nulls made empty."""

    def by_chunk(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunks(
                texts, pc.binary_length(texts).fill_null(0).to_numpy()
            ):
                yield function(chunk.fill_null(""))
        # The worker lives on beside the stages that follow, which need the executor's memory themselves.
        pa.default_memory_pool().release_unused()

    # Marked so that the optimizer neither repeats the call for each use of its value nor moves it ahead of a join.
    return arrow_udf(by_chunk, return_type).asNondeterministic()(text)


class Texts:
    """Texts without nulls. Whatever is derived from them is computed when it is first asked for."""

    def __init__(self, array: pa.Array) -> None:
        self.array = array

    def __len__(self) -> int:
        return len(self.array)

    @cached_property
    def n_bytes(self) -> np.ndarray:
        """The length of each text in UTF-8."""
        return pc.binary_length(self.array).to_numpy()

    @cached_property
    def joined(self) -> bytes:
        """All texts in UTF-8, laid end to end."""
        if not len(self):
            return b""
        _, offsets, data = self.array.buffers()
        is_large = self.array.type in (pa.large_string(), pa.large_binary())
        offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32)[
            self.array.offset :
        ]
        return data[offsets[0] : offsets[len(self)]].to_pybytes()

    def count(self, members: bytes) -> np.ndarray:
        """How many bytes of each text are in a `byte_class`."""
        flags = np.frombuffer(self.joined.translate(members) + b"\0", np.uint8)
        counts = np.add.reduceat(
            flags, lengths_to_offsets(self.n_bytes)[:-1], dtype=np.int64
        )
        return np.where(self.n_bytes > 0, counts, 0)

    @cached_property
    def word_chars(self) -> np.ndarray:
        """The code points in the words of each text."""
        return pc.utf8_length(self.array).to_numpy() - self.count(WHITE_SPACE)

    @cached_property
    def words(self) -> TextSegments:
        """The words of all texts."""
        split = pc.ascii_split_whitespace(self.array)
        return TextSegments(split, pc.binary_length(split.flatten()).to_numpy() > 0)

    @cached_property
    def lines(self) -> TextSegments:
        """The lines, split at line feeds, that hold a word."""
        split = pc.split_pattern(self.array, "\n")
        return TextSegments(
            split,
            pc.binary_length(pc.ascii_ltrim_whitespace(split.flatten())).to_numpy() > 0,
        )


class TextSegments(Texts):
    """The words or lines of some texts, in order, each with the index of its text as `owner`."""

    def __init__(self, split: pa.ListArray, keep: np.ndarray) -> None:
        super().__init__(split.flatten().filter(keep))
        self.owner = np.repeat(np.arange(len(split)), split.value_lengths())[keep]
        self.per_text = np.bincount(self.owner, minlength=len(split))

    def total(self, flags: np.ndarray) -> np.ndarray:
        """How many parts of each text are flagged."""
        return np.bincount(self.owner[flags], minlength=len(self.per_text))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A hash of each part."""
        coded = self.array.cast(pa.binary()).dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )[coded.indices]

    def seen_before(self) -> np.ndarray:
        """Which parts equal an earlier part of their text."""
        return pd.Index(self.hashes + mix64(self.owner.astype(np.uint64))).duplicated()


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of `width` consecutive `hashes`."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = np.zeros(n_windows, np.uint64)
    for shift in range(width):
        windows = mix64(windows + hashes[shift : shift + n_windows])
    return windows


def in_repeated_window(hashes: np.ndarray, owner: np.ndarray, width: int) -> np.ndarray:
    """Which words lie in a window of `width` words that their `owner` has more than once, the first included."""
    windows = window_hashes(hashes, width)
    starts = np.flatnonzero(owner[: len(windows)] == owner[width - 1 :])
    keys = windows[starts] + mix64(owner[starts].astype(np.uint64))
    repeated = starts[pd.Index(keys).duplicated(keep=False)]
    flags = np.zeros(len(hashes), bool)
    for shift in range(width):
        flags[repeated + shift] = True
    return flags
