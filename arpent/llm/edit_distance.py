"""Myers' bit-parallel edit distance between a pattern and its best match inside a text."""

from collections.abc import Iterable, Iterator

import numpy as np

Bits = int | np.ndarray


def iter_distance_deltas(masks: Iterable[Bits], last_bit: Bits) -> Iterator[Bits]:
    """Yield the change in edit distance of the best match ending at each successive character.

    The initial distance is the pattern length. `masks` gives a bitmask of matching pattern
    positions for each text character, and `last_bit` is the bit for the last pattern position.
    Python integers support patterns of any length. With `uint64` arrays, each element tracks an
    independent (pattern, text) pair, with patterns limited to 64 characters.
    """
    full_mask = last_bit | (last_bit - 1)
    vert_pos, vert_neg = full_mask, 0
    for match_mask in masks:
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        yield 1 * ((horiz_pos & last_bit) != 0) - ((horiz_neg & last_bit) != 0)
        horiz_pos <<= 1
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask


def position_masks(pattern: str) -> dict[str, int]:
    """Map each character in the pattern to a bitmask of its positions."""
    masks: dict[str, int] = {}
    for position, character in enumerate(pattern):
        masks[character] = masks.get(character, 0) | 1 << position
    return masks


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`."""
    if pattern in text:
        return 0
    masks = position_masks(pattern)
    min_distance = distance = len(pattern)
    for delta in iter_distance_deltas(
        (masks.get(c, 0) for c in text), 1 << len(pattern) - 1
    ):
        distance += delta
        min_distance = min(min_distance, distance)
    return min_distance
