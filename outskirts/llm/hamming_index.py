"""Learned binary codes and per-shard multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

Each code is split into m substrings, each indexed in its own hash table. If two codes are within Hamming distance
m * q + a, then by the pigeonhole principle one of the first a + 1 substrings differs in at most q bits, or one of the
others in fewer than q. Probing the tables up to those distances therefore finds every code within the radius.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from outskirts.llm.arrays import lengths_to_offsets, concat_ranges

CODE_BITS = 64
ROTATION_STEPS = 30


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes vectors as binary codes by subtracting `center`, applying `projection` and taking the signs."""

    center: np.ndarray
    projection: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, seed: int) -> BinaryCoder:
        """Fit a coder with iterative quantization (ITQ), rotating the principal axes to minimize quantization error.

        See Gong and Lazebnik, CVPR 2011. With fewer dimensions than bits, the rotation spreads them over all bits.
        """
        center = sample.mean(axis=0)
        centered = sample - center
        axes = np.linalg.eigh(centered.T @ centered)[1][:, ::-1][:, :CODE_BITS]
        axes = np.pad(axes, [(0, 0), (0, CODE_BITS - axes.shape[1])])
        projected = centered @ axes
        rotation = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(CODE_BITS, CODE_BITS))
        )[0]
        for _ in range(ROTATION_STEPS):
            u, _, vt = np.linalg.svd(
                projected.T @ np.sign(projected @ rotation) + 1e-9 * rotation
            )
            rotation = u @ vt
        return cls(center, axes @ rotation)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each row as an unsigned 64-bit code."""
        bits = (vectors - self.center) @ self.projection > 0
        return np.packbits(bits, axis=1).view(np.uint64).ravel()


class MultiIndex:
    """Hash tables over the substrings of `codes`. The substring width targets roughly one code per bucket."""

    def __init__(self, codes: np.ndarray) -> None:
        self._codes = codes
        n_tables = math.ceil(CODE_BITS / np.clip(len(codes).bit_length(), 4, 16))
        widths = np.array(
            [len(bits) for bits in np.array_split(range(CODE_BITS), n_tables)]
        )
        self._shifts = lengths_to_offsets(widths)[:-1].astype(np.uint64)
        self._masks = (2**widths - 1).astype(np.uint64)
        self._tables = np.arange(n_tables) << widths[0]

        buckets = self._buckets(codes[:, None]).ravel()
        self._rows = np.argsort(buckets) // n_tables
        self._sizes = np.bincount(buckets, minlength=n_tables << widths[0])
        self._starts = lengths_to_offsets(self._sizes)

        # Precompute all probes as (table, bit-flip mask) pairs, sorted by the minimum radius that requires them.
        table_ids = np.repeat(np.arange(n_tables), 2**widths)
        flip_masks = concat_ranges(np.zeros_like(widths), 2**widths)
        min_radius = (
            np.bitwise_count(flip_masks).astype(np.int64) * n_tables + table_ids
        )
        order = np.argsort(min_radius, kind="stable")
        self._probed_table = table_ids[order]
        self._flips = flip_masks[order]
        self._n_probes = np.searchsorted(
            min_radius[order], np.arange(CODE_BITS + 1), side="right"
        )

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return the sorted row indices of all codes within Hamming distance `radius` of `code`, inclusive."""
        probes = slice(self._n_probes[radius])
        buckets = self._buckets(code)[self._probed_table[probes]] ^ self._flips[probes]
        candidates = self._rows[
            concat_ranges(self._starts[buckets], self._sizes[buckets])
        ]
        matches = np.sort(
            candidates[np.bitwise_count(self._codes[candidates] ^ code) <= radius]
        )
        return matches[np.diff(matches, prepend=-1) > 0]

    def _buckets(self, codes: np.ndarray) -> np.ndarray:
        return (codes >> self._shifts & self._masks).astype(np.int64) | self._tables


def top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top `k` scores, highest first, breaking ties by smallest id."""
    candidates = np.flatnonzero(
        scores >= (np.partition(scores, -k)[-k] if len(scores) > k else -np.inf)
    )
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]


class ShardSearch:
    """Approximate maximum inner product search over `vectors`, with an expected recall of about `recall` or higher."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, coder: BinaryCoder, recall: float
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._coder = coder
        self._index = MultiIndex(coder.encode(vectors))
        self._safety = NormalDist().inv_cdf(recall)
        self._max_square = np.einsum("ij,ij->i", vectors, vectors).max()
        centered_norms = np.linalg.norm(vectors - coder.center, axis=1)
        self._offset_range = centered_norms.min(), centered_norms.max()

    def nearest(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top `k` vectors in the query's Hamming ball, excluding `query_id`.

        The radius expands until it is very likely to include any vector that scores above the current k-th result.
        """
        code = self._coder.encode(query[None])[0]
        radius = CODE_BITS // 8
        while True:
            rows = self._index.within(code, radius)
            rows = rows[self._ids[rows] != query_id]
            scores = np.einsum("ij,j->i", self._vectors[rows], query)
            top_k = top_k_indices(scores, self._ids[rows], k)
            required_radius = (
                self._radius_for(query, scores[top_k[-1]])
                if len(top_k) == k
                else CODE_BITS
            )
            if radius >= required_radius:
                return self._ids[rows[top_k]], scores[top_k]
            radius = min(required_radius, radius + CODE_BITS // 8)

    def _radius_for(self, query: np.ndarray, score: float) -> int:
        """Estimate the Hamming radius needed to find vectors scoring above `score` at the target recall.

        The score bounds the distance to the query, and hence the angle at the center. Each bit differs with
        probability angle / pi.
        """
        query_norm = np.linalg.norm(query - self._coder.center)
        slack = query_norm**2 - (query @ query + self._max_square - 2 * score)
        neighbor_norm = min(
            max(math.sqrt(max(slack, 0)), self._offset_range[0]), self._offset_range[1]
        )
        if not query_norm * neighbor_norm:
            return CODE_BITS
        p_flip = (
            math.acos(
                min(
                    max(
                        (slack + neighbor_norm**2) / (2 * query_norm * neighbor_norm),
                        -1,
                    ),
                    1,
                )
            )
            / math.pi
        )
        return min(
            math.ceil(
                CODE_BITS * p_flip
                + self._safety * math.sqrt(CODE_BITS * p_flip * (1 - p_flip))
            ),
            CODE_BITS,
        )
