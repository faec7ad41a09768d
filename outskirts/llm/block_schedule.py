"""Assignment of source blocks to the slots of a data mix. Each shard can be computed independently from the seed."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from outskirts.llm.arrays import concat_ranges, mix64

SLOTS_SCHEMA = "shard bigint, slot bigint, source_index bigint, epoch bigint, block bigint, length bigint"

FEISTEL_ROUNDS = 6

RUNS_PER_LEVEL = 128


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of `range(size)` determined by its key.

    Uses a Feistel network over the next power of four, cycle-walking until the value is in range (Black and
    Rogaway, CT-RSA 2002). The permutation is never materialized.
    """
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = np.ceil(np.log2(np.maximum(sizes, 2)) / 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        key = keys[pending]
        for _ in range(FEISTEL_ROUNDS):
            key = mix64(key + np.uint64(1))
            left, right = right, left ^ (mix64(mix64(right + key)) & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def capped_multinomial(
    quotas: np.ndarray, n_draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample multinomial counts proportional to `quotas`. Draws over a quota are resampled among the rest."""
    counts = np.zeros_like(quotas)
    while n_remaining := n_draws - counts.sum():
        capacity = quotas - counts
        counts += np.minimum(
            rng.multinomial(n_remaining, capacity / capacity.sum()), capacity
        )
    return counts


@dataclass(frozen=True)
class BlockSchedule:
    """Samples `quotas` words from sources of `sizes` words, in blocks of `block_words` and shards of `shard_blocks`.

    Each source is read in epochs and reshuffled every epoch, so no block repeats until all have been used. Only
    a source's last block and the block that completes its quota can be partial.
    """

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def n_draws(self) -> np.ndarray:
        """The number of slots each source fills."""
        full_epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return full_epochs * self._n_blocks(self.sizes) + self._n_blocks(remainder)

    @property
    def n_shards(self) -> int:
        """The number of shards. All but the last are full."""
        return -(-int(self.n_draws.sum()) // self.shard_blocks)

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of slots each source fills before `shard` and within it.

        Runs of consecutive shards sample their counts in sequence from the remaining slots, then subdivide
        recursively down to single shards. This takes logarithmic time and keeps every source's total exact.
        """
        preceding = np.zeros_like(self.quotas)
        remaining = self.n_draws
        run_start = 0
        run_length = 1
        while run_length < self.n_shards:
            run_length *= RUNS_PER_LEVEL
        while run_length > 1:
            rng = np.random.default_rng([self.seed, run_start, run_length])
            run_length = run_length // RUNS_PER_LEVEL
            while run_start + run_length <= shard:
                counts = capped_multinomial(
                    remaining, run_length * self.shard_blocks, rng
                )
                preceding = preceding + counts
                remaining = remaining - counts
                run_start = run_start + run_length
            remaining = capped_multinomial(
                remaining, min(run_length * self.shard_blocks, remaining.sum()), rng
            )
        return preceding, remaining

    def slots(self, shard: int) -> pa.RecordBatch:
        """Return the `SLOTS_SCHEMA` rows for one shard, with the sources shuffled across its slots."""
        preceding, counts = self.source_counts(shard)
        source = np.repeat(np.arange(len(counts)), counts)
        size = self.sizes[source]
        epoch, index_in_epoch = np.divmod(
            concat_ranges(preceding, counts), self._n_blocks(size)
        )
        remaining_words = (
            np.minimum(size, self.quotas[source] - epoch * size)
            - index_in_epoch * self.block_words
        )

        key = np.full(len(source), self.seed, np.uint64)
        for key_part in (source, epoch):
            key = mix64(key) + key_part.astype(np.uint64)
        n_full_blocks = size // self.block_words
        block = index_in_epoch.copy()
        is_full = index_in_epoch < n_full_blocks
        block[is_full] = permute(
            index_in_epoch[is_full], n_full_blocks[is_full], key[is_full]
        )
        return pa.record_batch(
            {
                "shard": np.full(len(source), shard),
                "slot": np.random.default_rng([self.seed, shard, 1]).permutation(
                    len(source)
                ),
                "source_index": source,
                "epoch": epoch,
                "block": block,
                "length": np.minimum(remaining_words, self.block_words),
            }
        )

    def _n_blocks(self, n_words: np.ndarray) -> np.ndarray:
        return -(-n_words // self.block_words)
