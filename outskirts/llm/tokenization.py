"""SentencePiece encoding and decoding of columns, matching the output of the sentencepiece library.

Neither operation needs a shuffle. Each task splits a chunk of texts into words at boundaries that no piece can span,
encodes each distinct word once with `prefix_table`, and assembles the token ids of each text from the results. Runtime
is linear in the length of a text or word. Null texts are treated as empty and produce no ids; null ids are skipped.
Rows are processed independently, so duplicates are preserved.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from outskirts.llm.arrays import as_lists, as_structs, iter_chunks, lengths_to_offsets
from outskirts.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
    read_model,
)
from outskirts.llm.prefix_table import PrefixTableEncoder
from outskirts.llm.texts import Texts, map_texts


class Tokenizer:
    """A column tokenizer that loads the model at `model_path` and broadcasts it to the executors."""

    def __init__(self, spark: SparkSession, model_path: str) -> None:
        self.codec = spark.sparkContext.broadcast(Codec(read_model(model_path)))

    def encode(self, text_col: Column | str) -> Column:
        """Encode text as token ids, without BOS or EOS tokens."""
        codec = self.codec
        return map_texts(
            lambda texts: codec.value.encode(texts), "array<int>", text_col
        )

    def decode(self, ids_col: Column | str) -> Column:
        """Decode token ids to text. An out-of-vocabulary id raises an error."""
        codec = self.codec

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield from map(
                    codec.value.decode,
                    iter_chunks(batch, batch.value_lengths().fill_null(0).to_numpy()),
                )

        return arrow_udf(decode, "string")(ids_col)

    def round_trip(self, text_col: Column | str) -> Column:
        """Encode and decode text in a single Python UDF, returning a struct of token `ids` and `decoded` text."""
        codec = self.codec

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec.value.encode(texts)
            return as_structs(ids=ids, decoded=codec.value.decode(ids))

        return map_texts(
            encode_and_decode, "struct<ids array<int>, decoded string>", text_col
        )


class Codec:
    """Encodes and decodes Arrow arrays inside a task.

    A `fragment` continues other text, so the model's leading space (dummy prefix) is neither added nor stripped.
    """

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self._types = np.array(model.types)

    def encode(self, texts: pa.Array, fragment: bool = False) -> pa.ListArray:
        """Encode each text as a list of token ids. `texts` must not contain nulls."""
        prefix = " " if self.model.adds_leading_space and not fragment else ""
        normalized = [
            (text and prefix + text).replace(SPACE_MARK, " ").encode()
            for text in texts.to_pylist()
        ]
        text_offsets = lengths_to_offsets([len(text) for text in normalized])
        data = b"".join(normalized)

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[self._encoder.word_starts(np.frombuffer(data, np.uint8))] = True
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, *map(pa.py_buffer, (offsets, data))],
        )

        dict_array = words.dictionary_encode()
        unique_words = Texts(dict_array.dictionary)
        encoded = as_lists(
            *self._encoder.encode(
                np.frombuffer(unique_words.joined, np.uint8), unique_words.n_bytes
            )
        )
        tokens = encoded.take(dict_array.indices)
        return pa.ListArray.from_arrays(
            tokens.offsets.take(np.searchsorted(offsets, text_offsets)), tokens.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids. Control tokens are dropped, and invalid UTF-8 becomes replacement characters."""
        return pa.array(
            [self._text(ids.values) if ids.is_valid else "" for ids in id_lists],
            pa.string(),
        )

    def _text(self, ids: pa.Array) -> str:
        ids = ids.drop_null().to_numpy() if ids.null_count else ids.to_numpy()
        is_control = self._types[ids] == CONTROL
        text = "".join(map(self.spell, np.split(ids, np.flatnonzero(is_control))))
        if (
            text
            and self.model.adds_leading_space
            and self._types[ids[is_control.argmin()]] == NORMAL
        ):
            return text.removeprefix(" ")
        return text

    def spell(self, ids: np.ndarray) -> str:
        """Decode the token ids of a fragment, preserving any leading space."""
        raw_bytes = Texts(self._surfaces.take(ids)).joined
        try:
            return raw_bytes.decode()
        except UnicodeDecodeError:
            return re.sub(
                "[\udc80-\udcff]", "�", raw_bytes.decode(errors="surrogateescape")
            )

    @cached_property
    def _encoder(self) -> PrefixTableEncoder:
        return PrefixTableEncoder(self.model)

    @cached_property
    def _surfaces(self) -> pa.Array:
        def piece_to_bytes(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([int(piece[1:-1], 16)])
            return (
                {CONTROL: "", UNKNOWN: self.model.unknown_surface}
                .get(kind, piece.replace(SPACE_MARK, " "))
                .encode()
            )

        return pa.array(
            map(piece_to_bytes, self.model.pieces, self.model.types), pa.binary()
        )
