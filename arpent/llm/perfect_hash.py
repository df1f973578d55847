"""Minimal perfect hashing of 128-bit keys, at about three bits per key (Limasset et al., 2017).

Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys move to
the next, smaller level. A key's slot is the number of set bits before its own, so n keys map to
slots 0 to n - 1. Keys are not stored, so an unknown key gets an arbitrary slot or none.
"""

from collections.abc import Sequence

import numpy as np

from arpent.llm.text import mix64

_BITS_PER_KEY = 2
_WORD_BITS = 64


def build_levels(high: np.ndarray, low: np.ndarray) -> list[bytes]:
    """Build the per-level bit arrays for a shard of distinct keys, given as two `uint64` halves."""
    levels = []
    while len(high):
        n_bits = -(-len(high) * _BITS_PER_KEY // _WORD_BITS) * _WORD_BITS
        position = _bit_position(high, low, len(levels), np.uint64(n_bits))
        is_unique = np.bincount(position, minlength=n_bits) == 1
        levels.append(np.packbits(is_unique, bitorder="little").tobytes())
        high = high[~is_unique[position]]
        low = low[~is_unique[position]]
    return levels


class PerfectHash:
    """Concatenated per-shard perfect hashes, with slots numbered consecutively across shards."""

    def __init__(self, shards: Sequence[Sequence[bytes]]):
        # A shard's missing levels point to the all-zero sentinel word at the start of the buffer.
        shape = (max(map(len, shards)), len(shards))
        self._first_bit = np.zeros(shape, np.int64)
        self._n_bits = np.ones(shape, np.uint64)
        buffer = bytearray(_WORD_BITS // 8)
        for shard, levels in enumerate(shards):
            for level, bits in enumerate(levels):
                self._first_bit[level, shard] = 8 * len(buffer)
                self._n_bits[level, shard] = 8 * len(bits)
                buffer += bits
        self._words = np.frombuffer(buffer, "<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts

    def slots(
        self, shard_ids: np.ndarray, high: np.ndarray, low: np.ndarray
    ) -> np.ndarray:
        """Return each key's slot, given its shard. Unknown keys get -1 or an arbitrary slot."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        for level, (first_bit, n_bits) in enumerate(zip(self._first_bit, self._n_bits)):
            pending_shards = shard_ids[pending]
            position = first_bit[pending_shards] + _bit_position(
                high[pending], low[pending], level, n_bits[pending_shards]
            )
            word, bit = np.divmod(position, _WORD_BITS)
            mask = 1 << bit.astype(np.uint64)
            rank = self._ones_before[word] + np.bitwise_count(
                self._words[word] & (mask - 1)
            )
            is_set = (self._words[word] & mask) != 0
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
        return slots


def _bit_position(
    high: np.ndarray, low: np.ndarray, level: int, n_bits: np.ndarray
) -> np.ndarray:
    return (mix64(mix64(high, level) ^ low) % n_bits).astype(np.int64)
