import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from outskirts.arguments import ArgumentError
from outskirts.llm import queries
from outskirts.llm.piece_model import read_model
from outskirts.llm.tables import read_table
from outskirts.llm.tokenization import Codec
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    make_prose,
    collect_sorted,
    table,
)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def codec(model_path):
    return Codec(read_model(model_path))


def assert_matches_library(codec, library, texts):
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert [
        text
        for text, ids in zip(texts, encoded.to_pylist(), strict=True)
        if ids != library.encode(text)
    ] == []
    assert codec.decode(encoded).to_pylist() == [
        library.decode(library.encode(text)) or "" for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text() | st.text("ab=-. ▁\n\r\té字😀", max_size=200), max_size=5))
def test_encode_matches_sentencepiece(codec, library, texts):
    assert_matches_library(codec, library, texts)


def test_all_pieces_and_random_piece_sequences_match_sentencepiece(codec, library):
    pieces, rng = codec.model.pieces, random.Random(0)
    subwords = [
        piece
        for piece in pieces
        if piece.isascii() and piece.isalpha() and piece.islower()
    ]
    sequences = [
        "".join(rng.choices(vocab, k=k))
        for vocab in (pieces, subwords)
        for k in (2, 3, 60)
        for _ in range(1500)
    ]
    assert_matches_library(codec, library, [*pieces, *sequences])


def test_tie_breaking_on_repeated_characters_matches_sentencepiece(codec, library):
    patterns = " ", "a", "=", "-", ".", "*", "ab", "\r", "/"
    assert_matches_library(
        codec,
        library,
        [
            pattern * n + suffix
            for pattern in patterns
            for n in range(140)
            for suffix in ("", "the")
        ],
    )


@pytest.mark.parametrize(
    "word", [" unbelievableness", " " + "internationalization" * 5]
)
def test_last_pieces_returns_final_token_of_every_prefix(codec, library, word):
    last_ids = codec._encoder.last_pieces(
        np.frombuffer(word.encode(), np.uint8), np.array([len(word)])
    )
    assert last_ids[1:].tolist() == [
        library.encode(word[1:end])[-1] for end in range(2, len(word) + 1)
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.integers(0, 300)
        | st.sampled_from([0, 1, 2, 35, 229, 153, 132, 198, 172, 28705]),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece(codec, library, ids):
    assert codec.decode(pa.array([ids])).to_pylist() == [library.decode(ids)]


def test_edge_case_and_long_texts_round_trip_in_dataframe(spark, tokenizer, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s></s><unk><0x41>",
        make_prose(500_000, 0),
        "ha" * 200_000,
    ]
    encoded = table(spark, [*enumerate(texts), (3, texts[3])]).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    rows = encoded.withColumn("decoded", tokenizer.decode("ids")).toArrow().to_pylist()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode(text) and row["decoded"] == text.replace(
            "▁", " "
        )


def test_null_ids_are_skipped_and_empty_tables_stay_empty(spark, tokenizer):
    ids = table(spark, [(None,), ([None, 272],)], "ids array<bigint>")
    assert collect_sorted(ids.select(tokenizer.decode("ids"))) == [("",), ("the",)]
    assert table(spark, []).select(tokenizer.encode("text")).isEmpty()


def test_rejects_non_bpe_model(model_path, tmp_path):
    # Synthetic model: append a trainer spec that only sets the model type to "unigram".
    (tmp_path / "unigram.model").write_bytes(
        Path(model_path).read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ArgumentError, match="not a byte-pair model"):
        read_model(str(tmp_path / "unigram.model"))


def test_token_round_trip_hashes_match_sentencepiece(spark, data_dir, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    documents = collect_sorted(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    encoded = [(doc_id, library.encode(text)) for doc_id, text in documents]
    result = queries.token_round_trip(spark, data_dir)
    assert get_executed_plan(result).count(
        "by_chunk("
    ) == 1 and "Exchange" not in get_executed_plan(result)
    assert collect_sorted(result) == [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
