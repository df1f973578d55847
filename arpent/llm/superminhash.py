"""SuperMinHash signatures (Ertl, 2017) and their LSH band keys.

As in MinHash, two sets match in a signature slot with probability equal to their Jaccard
similarity. Instead of drawing an independent value per slot, each element iterates over a random
permutation of the slots, with j plus a random fraction as its candidate value for the j-th slot.
This spreads the slots evenly over the elements, which lowers the variance, and lets an element stop
early once j exceeds every value in the signature. Large sets need only a single step.
"""

from collections.abc import Sequence

import numpy as np

from arpent.llm.text import mix64

MAX_SLOTS = 256

# Each value packs the step into its upper 32 bits and the fraction into its lower 32 bits.
_HALF_BITS = 32
_LOWER_HALF_MASK = np.uint64((1 << _HALF_BITS) - 1)
_EMPTY_SLOT = np.iinfo(np.uint64).max
_ELEMENT_BATCH_SIZE = 1 << 16


def compute_signatures(sets: Sequence[np.ndarray], n_slots: int) -> np.ndarray:
    """Return a signature row of `n_slots` values (at most `MAX_SLOTS`) for each `uint64` set."""
    signatures = np.full((len(sets), n_slots), _EMPTY_SLOT, np.uint64)
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
        batch = slice(start, start + _ELEMENT_BATCH_SIZE)
        first, last = set_ids[batch][[0, -1]]
        _update_signatures(
            elements[batch], set_ids[batch] - first, signatures[first : last + 1]
        )
    return signatures


def compute_band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each band of `band_size` values to a signed 64-bit key that no other band shares."""
    n_bands = signatures.shape[1] // band_size
    keys = mix64(np.arange(n_bands, dtype=np.uint64))
    for slot in range(band_size):
        keys = mix64(keys ^ signatures[:, slot * n_bands : (slot + 1) * n_bands])
    return keys.view(np.int64)


def choose_band_size(threshold: float, n_slots: int, max_miss_rate: float) -> int:
    """Return the largest band size with a false negative rate <= `max_miss_rate` at `threshold`."""
    valid_sizes = (
        r
        for r in range(1, n_slots + 1)
        if (1 - threshold**r) ** (n_slots // r) <= max_miss_rate
    )
    return max(valid_sizes, default=1)


def _update_signatures(
    elements: np.ndarray, set_ids: np.ndarray, signatures: np.ndarray
) -> None:
    """Update slot minimums in place, with a lazy Fisher-Yates shuffle vectorized over elements."""
    n_slots = signatures.shape[1]
    flat_signatures = signatures.reshape(-1)
    permutations = np.tile(np.arange(n_slots, dtype=np.uint8), len(elements))
    offsets = np.arange(0, len(permutations), n_slots)
    for step in range(n_slots):
        hashes = mix64(elements, step)
        swap_distance = (
            (hashes >> _HALF_BITS) * np.uint64(n_slots - step) >> _HALF_BITS
        ).astype(np.intp)
        current_indices = offsets + step
        swap_indices = current_indices + swap_distance
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[current_indices]
        values = (hashes & _LOWER_HALF_MASK) | np.uint64(step << _HALF_BITS)
        np.minimum.at(flat_signatures, set_ids * n_slots + slots, values)
        active = np.flatnonzero((signatures.max(axis=1) >> _HALF_BITS > step)[set_ids])
        if not active.size:
            return
        if active.size < len(elements):
            elements = elements[active]
            set_ids = set_ids[active]
            offsets = offsets[active]
