"""Encoding of a prefix tree as a training sequence, and decoding back to conversations.

Each turn is a tree node, and node tokens are concatenated in depth-first order. A token may attend to earlier
tokens in its node and to the node's `ancestors`, a list of intervals. Its position id counts only those tokens,
so a model sees each conversation exactly as it would in a standalone sequence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from outskirts.llm import chat_template
from outskirts.llm.arrays import as_batch, as_lists, lengths_to_offsets, concat_ranges
from outskirts.llm.chat_template import TRAINED_ROLE, TURN_END, TURN_START
from outskirts.llm.tokenization import Codec

Turn = tuple[str, str]

_INTERVAL = [("start", pa.int32()), ("stop", pa.int32())]

TREE = pa.schema(
    {
        "tree_id": pa.int64(),
        "token_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(
            pa.struct([*_INTERVAL, ("ancestors", pa.list_(pa.struct(_INTERVAL)))])
        ),
        "paths": pa.list_(
            pa.struct([("path_id", pa.int64()), ("last_node", pa.int32())])
        ),
    }
)

PATH = pa.schema(
    {
        "path_id": pa.int64(),
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])),
        "loss_text": pa.string(),
    }
)


def build_prefix_tree(
    conversations: dict[int, list[Turn]],
) -> tuple[list[Turn], list[int], list[tuple[int, int]]]:
    """Return the nodes in depth-first order, their parents (-1 for roots), and each conversation's id and last node."""
    turns, parents, path_ends, path = [], [], [], []
    for path_id, conversation in sorted(
        conversations.items(), key=lambda item: item[::-1]
    ):
        for depth, turn in enumerate(conversation):
            if depth >= len(path) or turns[path[depth]] != turn:
                path[depth:] = [len(turns)]
                parents.append(path[depth - 1] if depth else -1)
                turns.append(turn)
        path_ends.append((path_id, path[len(conversation) - 1]))
    return turns, parents, path_ends


def _append_interval(
    intervals: list[tuple[int, int]], start: int, stop: int
) -> list[tuple[int, int]]:
    if intervals and intervals[-1][1] == start:
        return [*intervals[:-1], (intervals[-1][0], stop)]
    return [*intervals, (start, stop)]


class TreeLayout:
    """Encodes and decodes prefix trees as token sequences using `codec`."""

    def __init__(self, codec: Codec) -> None:
        self._codec = codec
        self._start_id, self._end_id = map(
            codec.model.pieces.index, (TURN_START, TURN_END)
        )

    def write(self, trees: dict[int, dict[int, list[Turn]]]) -> pa.RecordBatch:
        """Encode each tree as a `TREE` row. The loss mask covers the text and end token of `TRAINED_ROLE` turns."""
        prefix_trees = [
            build_prefix_tree(conversations) for conversations in trees.values()
        ]
        turns = [turn for tree_turns, _, _ in prefix_trees for turn in tree_turns]
        token_ids, loss_mask, sizes = self._tokenize(turns)

        size_iter = iter(sizes.tolist())
        start_positions = []
        nodes = []
        for _, parents, _ in prefix_trees:
            tree_nodes, start = [], 0
            for parent, size in zip(parents, size_iter):
                ancestors = (
                    _append_interval(tree_nodes[parent][2], *tree_nodes[parent][:2])
                    if parent >= 0
                    else []
                )
                start_positions.append(
                    sum(span_stop - span_start for span_start, span_stop in ancestors)
                )
                tree_nodes.append((start, start + size, ancestors))
                start += size
            nodes.append(tree_nodes)

        position_ids = concat_ranges(np.array(start_positions), sizes).astype(np.int32)
        lengths = [tree_nodes[-1][1] for tree_nodes in nodes]
        token_columns = [
            as_lists(values, lengths) for values in (token_ids, position_ids, loss_mask)
        ]
        return pa.record_batch(
            [list(trees), *token_columns, nodes, [ends for _, _, ends in prefix_trees]],
            schema=TREE,
        )

    def read(self, trees: pa.RecordBatch) -> pa.RecordBatch:
        """Decode `TREE` rows into one `PATH` row per conversation, using the tokens its last node may attend to."""
        rows = []
        for path_id, token_ids, loss_mask in self._paths(trees):
            starts, ends = (
                np.flatnonzero(token_ids == id_)
                for id_ in (self._start_id, self._end_id)
            )
            spans = [
                slice(start + 1, end) for start, end in zip(starts, ends, strict=True)
            ]
            formatted = "".join(
                TURN_START + self._codec.spell(token_ids[span]) + TURN_END
                for span in spans
            )
            targets = (
                self._codec.spell(token_ids[span][loss_mask[span]])
                for span in spans
                if loss_mask[span.stop]
            )
            loss_text = "".join(map(chat_template.unescape, targets))
            rows.append((path_id, formatted, chat_template.parse(formatted), loss_text))
        return as_batch(rows, PATH)

    def _tokenize(
        self, turns: Sequence[Turn]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids and loss mask of all turns, and each turn's token count."""
        roles = self._codec.encode(
            pa.array([chat_template.role_header(role) for role, _ in turns]),
            fragment=True,
        )
        texts = self._codec.encode(
            pa.array([chat_template.escape(text) for _, text in turns]), fragment=True
        )
        role_lengths, text_lengths = (
            encoded.value_lengths().to_numpy() for encoded in (roles, texts)
        )
        sizes = 1 + role_lengths + text_lengths + 1
        starts = lengths_to_offsets(sizes)[:-1]

        token_ids = np.full(sizes.sum(), self._end_id, np.int32)
        token_ids[starts] = self._start_id
        token_ids[concat_ranges(starts + 1, role_lengths)] = roles.flatten()
        token_ids[concat_ranges(starts + 1 + role_lengths, text_lengths)] = (
            texts.flatten()
        )
        loss_mask = np.zeros(len(token_ids), bool)
        is_target = np.array([role == TRAINED_ROLE for role, _ in turns])
        loss_mask[
            concat_ranges(starts + 1 + role_lengths, (text_lengths + 1) * is_target)
        ] = True
        return token_ids, loss_mask, sizes

    @staticmethod
    def _paths(trees: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        columns = (
            trees["token_ids"],
            trees["loss_mask"],
            trees["nodes"].to_pylist(),
            trees["paths"].to_pylist(),
        )
        for token_ids, loss_mask, nodes, paths in zip(*columns):
            token_ids = token_ids.values.to_numpy()
            loss_mask = loss_mask.values.to_numpy(zero_copy_only=False)
            for path in paths:
                node = nodes[path["last_node"]]
                indices = np.concatenate(
                    [
                        np.arange(span["start"], span["stop"])
                        for span in (*node["ancestors"], node)
                    ]
                )
                yield path["path_id"], token_ids[indices], loss_mask[indices]
