"""Task-local word shingle sets: hashed for sketching, dictionary-encoded for exact comparison."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import count

import numpy as np

from arpent.llm.text import hash_ngrams, hash_words, sorted_distinct


def split_words(text: bytes | None) -> list[bytes]:
    """Lowercase A-Z and split on ASCII whitespace."""
    return (text or b"").lower().split()


def hash_shingles(words: Sequence[bytes], n_words: int) -> np.ndarray:
    """Return a 64-bit hash per distinct shingle of `n_words` words, or of all words if fewer."""
    return sorted_distinct(hash_ngrams(hash_words(words), n_words))


def encode_shingles(texts: Sequence[bytes | None], n_words: int) -> list[np.ndarray]:
    """Dictionary-encode each text's shingle set as integer ids, avoiding hash collisions."""
    shingle_ids = {}
    id_counter = count()
    shingle_sets = []
    for text in texts:
        words = split_words(text)
        shingles = set(
            zip(*(words[shift:] for shift in range(min(n_words, len(words)))))
        )
        shingle_sets.append(
            np.fromiter(
                map(shingle_ids.setdefault, shingles, id_counter),
                np.intp,
                len(shingles),
            )
        )
    return shingle_sets


def merge_similar(
    shingle_sets: list[np.ndarray], roots: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Union the groups, identified by `roots`, of sets with Jaccard similarity >= `threshold`."""
    sizes = np.array(list(map(len, shingle_sets)))
    elements = np.concatenate(shingle_sets)
    offsets = np.cumsum(sizes) - sizes
    in_pivot = np.zeros(len(elements), bool)
    is_pending = sizes > 0
    while len(pending := np.flatnonzero(is_pending)) > 1:
        unique_roots, group_indices, group_sizes = np.unique(
            roots[pending], return_inverse=True, return_counts=True
        )
        if len(unique_roots) == 1:
            break
        # Pick the pivot from the smallest group, so sets in the largest never need to be pivots.
        pivot = pending[group_sizes[group_indices].argmin()]
        is_pending[pivot], in_pivot[shingle_sets[pivot]] = False, True
        intersection_sizes = np.add.reduceat(
            np.append(in_pivot[elements], False), offsets, dtype=np.int64
        )
        in_pivot[shingle_sets[pivot]] = False
        union_sizes = sizes + sizes[pivot] - intersection_sizes
        is_similar = (sizes > 0) & (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
        roots[np.isin(roots, roots[is_similar])] = roots[is_similar].min()
    return roots
