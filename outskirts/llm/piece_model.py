"""Read the vocabulary and options from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

from outskirts.arguments import ArgumentError

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Piece types and field numbers from the published schema, sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC, _DENORMALIZER_SPEC = 1, 2, 3, 5
_PIECE, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE, _WHITESPACE_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 24, 35, 44
_CHARACTER_MAP, _ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACE, _ESCAPE_WHITESPACE = (
    2,
    3,
    4,
    5,
)
_BPE = 2


@dataclass(frozen=True)
class PieceModel:
    """Piece texts, scores and types indexed by id, plus the leading-space option and the text for unknown ids."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    types: tuple[int, ...]
    adds_leading_space: bool
    unknown_surface: str


def read_model(path: str) -> PieceModel:
    """Load a BPE model with byte fallback and no normalization. Raise `ArgumentError` for unsupported models."""
    fields = list(_fields(Path(path).read_bytes()))
    entries = [dict(_fields(value)) for number, value in fields if number == _PIECES]
    trainer, normalizer, denormalizer = (
        dict(_fields(dict(fields).get(spec, b"")))
        for spec in (_TRAINER_SPEC, _NORMALIZER_SPEC, _DENORMALIZER_SPEC)
    )
    model = PieceModel(
        pieces=tuple(entry[_PIECE].decode() for entry in entries),
        scores=tuple(
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ),
        types=tuple(entry.get(_TYPE, NORMAL) for entry in entries),
        adds_leading_space=bool(normalizer.get(_ADD_DUMMY_PREFIX, True)),
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
    )
    normal_pieces = {
        piece for piece, kind in zip(model.pieces, model.types) if kind == NORMAL
    }
    checks = {
        "is not a byte-pair model": trainer.get(_MODEL_TYPE) != _BPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "rewrites characters": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "removes white space": normalizer.get(_REMOVE_EXTRA_WHITESPACE, True),
        "does not mark word starts": trainer.get(_WHITESPACE_AS_SUFFIX)
        or not normalizer.get(_ESCAPE_WHITESPACE, True),
        "has user-defined or unused pieces": {USER_DEFINED, UNUSED} & set(model.types),
        "lacks characters of its own pieces": not set(
            SPACE_MARK + "".join(normal_pieces)
        )
        <= normal_pieces,
    }
    if errors := [reason for reason, failed in checks.items() if failed]:
        raise ArgumentError(
            f"the model {path} is not supported: it {' and '.join(errors)}"
        )
    return model


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield number, message[pos : pos + size]
            pos += size
