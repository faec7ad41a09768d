"""Byte-pair encoding in a single pass over each word, without applying merges.

Two pieces are compatible if their concatenation encodes to exactly those two pieces. A sequence of pieces is the
encoding of its text if and only if all adjacent pairs are compatible, so exactly one of the pieces ending at a given
position is compatible with the last piece of the preceding prefix. A table of these last pieces is filled from left to
right, and backtracking recovers the encoding (Berglund and van der Merwe, NCMA 2023; van Antwerpen and Neubeck, 2024).
"""

from __future__ import annotations

import math
from functools import cache
from itertools import pairwise

import numpy as np

from outskirts.llm.arrays import lengths_to_offsets
from outskirts.llm.piece_model import BYTE, NORMAL, SPACE_MARK, PieceModel

# Words up to this many bytes are encoded as a vectorized batch. Longer words are too rare to benefit.
LOCKSTEP_BYTES = 64

# Number of slots in the compatibility cache; a prime.
PAIR_SLOTS = 2_097_143


class PieceAutomaton:
    """An Aho-Corasick automaton built from a mapping of piece bytes to ids.

    `moves[state, byte]` is the next state, and 0 is the initial state. `longest[state]` is the longest piece ending
    at that state, and `shorter[piece]` is the next longest; -1 means no match.
    """

    def __init__(self, ids: dict[bytes, int], vocab_size: int) -> None:
        prefixes = sorted(
            {piece[:end] for piece in ids for end in range(len(piece) + 1)}, key=len
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        depth, parent, byte, piece_ids = np.array(
            [
                (
                    len(prefix),
                    states[prefix[:-1]],
                    sum(prefix[-1:]),
                    ids.get(prefix, -1),
                )
                for prefix in prefixes
            ]
        ).T
        self.moves = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
        self.longest = piece_ids.copy()
        failure_links = np.zeros(len(states), np.int32)
        for level in (
            np.flatnonzero(depth == length) for length in range(1, depth[-1] + 1)
        ):
            failure_links[level] = self.moves[parent[level], byte[level]]
            self.moves[parent[level], byte[level]] = level
            self.moves[level] = self.moves[failure_links[level]]
            self.longest[level] = np.where(
                piece_ids[level] < 0,
                self.longest[failure_links[level]],
                piece_ids[level],
            )
        self.shorter = np.full(vocab_size, -1)
        self.shorter[piece_ids[piece_ids >= 0]] = self.longest[
            failure_links[piece_ids >= 0]
        ]


class PrefixTableEncoder:
    """Encodes UTF-8 words, with spaces left unescaped, using a model's vocabulary."""

    def __init__(self, model: PieceModel) -> None:
        vocab = list(enumerate(zip(model.pieces, model.types)))
        self._texts = {
            id_: piece.replace(SPACE_MARK, " ")
            for id_, (piece, kind) in vocab
            if kind == NORMAL
        }
        self._ranks = {text: -model.scores[id_] for id_, text in self._texts.items()}
        self._histories: dict[int, list[tuple[float, str, str]]] = {}
        self._nothing = len(vocab)

        byte_ids = {
            int(piece[1:-1], 16): id_ for id_, (piece, kind) in vocab if kind == BYTE
        }
        self._byte_ids = np.array([byte_ids[byte] for byte in range(256)])
        ids = {text.encode(): id_ for id_, text in self._texts.items()}
        self._automaton = PieceAutomaton(ids, len(vocab))
        self._sizes = np.ones(len(vocab), np.int64)
        self._sizes[list(ids.values())] = list(map(len, ids))
        self._is_bridged = np.zeros(1 << 16, bool)
        self._is_bridged[
            [first << 8 | second for piece in ids for first, second in pairwise(piece)]
        ] = True
        self._tested_pairs = np.full(PAIR_SLOTS, -1)
        self._outcomes = np.zeros(PAIR_SLOTS, bool)

    def word_starts(self, text: np.ndarray) -> np.ndarray:
        """Return the byte offsets that no piece can span, where the two sides can be encoded independently."""
        return (
            np.flatnonzero(
                ~self._is_bridged[text[:-1].astype(np.uint16) << 8 | text[1:]]
            )
            + 1
        )

    def encode(
        self, text: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-word token counts for words of the given `lengths`, concatenated in `text`."""
        last_ids = self.last_pieces(text, lengths)
        offsets = lengths_to_offsets(lengths)
        is_piece_end = np.zeros(len(text), bool)
        starts, pos = offsets[:-1], offsets[1:] - 1
        while (in_bounds := pos >= starts).any():
            starts, pos = starts[in_bounds], pos[in_bounds]
            is_piece_end[pos] = True
            pos = pos - self._sizes[last_ids[pos]]
        return last_ids[is_piece_end].astype(np.int32), np.diff(
            lengths_to_offsets(is_piece_end)[offsets]
        )

    def last_pieces(self, text: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the last token id of the word prefix ending at each byte, or the byte's id if no piece ends there."""
        last_ids = self._byte_ids[text]
        starts = lengths_to_offsets(lengths)[:-1]
        is_long = lengths > LOCKSTEP_BYTES
        self._fill_in_lockstep(last_ids, text, starts[~is_long], lengths[~is_long])
        for start, length in zip(starts[is_long], lengths[is_long]):
            self._fill_alone(
                memoryview(last_ids[start : start + length]),
                text[start : start + length].tobytes(),
            )
        return last_ids

    def _fill_in_lockstep(
        self,
        table: np.ndarray,
        text: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        states = np.zeros(len(starts), np.int32)
        for step in range(lengths.max(initial=0)):
            is_active = lengths > step
            starts = starts[is_active]
            lengths = lengths[is_active]
            pos = starts + step
            states = self._automaton.moves[states[is_active], text[pos]]
            pieces = self._automaton.longest[states]
            while (has_candidate := pieces >= 0).any():
                pos = pos[has_candidate]
                pieces = pieces[has_candidate]
                sizes = self._sizes[pieces]
                is_compatible = self._test_all(
                    np.where(sizes > step, self._nothing, table[pos - sizes]), pieces
                )
                table[pos[is_compatible]] = pieces[is_compatible]
                pieces = np.where(is_compatible, -1, self._automaton.shorter[pieces])

    def _fill_alone(self, table: memoryview, word: bytes) -> None:
        automaton = self._automaton
        state = 0
        check = cache(self.are_compatible)
        transitions, longest, shorter = map(
            memoryview, (automaton.moves, automaton.longest, automaton.shorter)
        )
        sizes = memoryview(self._sizes)
        for pos, byte in enumerate(word):
            state = transitions[state, byte]
            piece = longest[state]
            while piece >= 0 and not check(
                self._nothing if sizes[piece] > pos else table[pos - sizes[piece]],
                piece,
            ):
                piece = shorter[piece]
            if piece >= 0:
                table[pos] = piece

    def _test_all(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Evaluate `are_compatible` for a batch of pairs, caching the results because most pairs recur."""
        pairs = left_ids * self._nothing + right_ids
        slots = pairs % PAIR_SLOTS
        results = self._outcomes[slots]
        if (is_cache_miss := self._tested_pairs[slots] != pairs).any():
            new_pairs, inverse = np.unique(pairs[is_cache_miss], return_inverse=True)
            new_results = np.array(
                [
                    self.are_compatible(*divmod(pair, self._nothing))
                    for pair in new_pairs.tolist()
                ]
            )
            results[is_cache_miss] = new_results[inverse]
            (
                self._tested_pairs[new_pairs % PAIR_SLOTS],
                self._outcomes[new_pairs % PAIR_SLOTS],
            ) = (new_pairs, new_results)
        return results

    def are_compatible(self, left: int, right: int) -> bool:
        """Return whether the piece `right` can follow `left`.

        After a byte token or at the start of a word, `right` only needs to encode to itself. Otherwise, the merges
        that build both pieces are replayed in rank order, leftmost first on ties. The pieces are compatible unless
        a merge across their boundary would be applied.
        """
        right_history = self._history(right)
        if left not in self._texts or not right_history:
            return bool(right_history)
        left_history = self._history(left)
        left_step = right_step = 0
        while True:
            (left_rank, _, tail), (right_rank, head, _) = (
                left_history[left_step],
                right_history[right_step],
            )
            boundary_rank = self._ranks.get(tail + head, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_step += 1
            else:
                right_step += 1

    def _history(self, id_: int) -> list[tuple[float, str, str]]:
        if id_ not in self._histories:
            self._histories[id_] = self._replay(id_)
        return self._histories[id_]

    def _replay(self, id_: int) -> list[tuple[float, str, str]]:
        """Return (next merge rank, first part, last part) for each step of building a piece from its characters.

        Return an empty list if merging never produces the piece.
        """
        parts, states = list(self._texts[id_]), []
        while len(parts) > 1:
            rank, pos = min(
                (self._ranks.get(a + b, math.inf), pos)
                for pos, (a, b) in enumerate(pairwise(parts))
            )
            if rank == math.inf:
                return []
            states.append((rank, parts[0], parts[-1]))
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return [*states, (math.inf, parts[0], parts[0])]
