"""Executor-side helpers to normalize and hash batches of text. Null texts are treated as empty."""

import unicodedata
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes, on which `lower`, `split` and `strip` are ASCII-only."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Decode the texts to strings, replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def count_words(texts: pa.Array) -> list[int]:
    """Count the words in each text, using ASCII whitespace as the delimiter."""
    encoded = as_bytes(texts)
    codes = np.frombuffer(b" ".join([b"", *encoded, b""]), np.uint8)
    is_space = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    is_word_start = is_space[:-1] & ~is_space[1:]
    offsets = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    return [
        np.count_nonzero(is_word_start[start:stop]) for start, stop in pairwise(offsets)
    ]


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray, stream: int = 0) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to uint64 values, independently for each `stream`."""
    values = values + np.uint64((stream + 1) * _GOLDEN_GAMMA % 2**64)
    values ^= values >> 30
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each n-gram of `hashes`, or the whole array if it is shorter than `ngram_size`."""
    ngram_hashes = hashes
    for shift in range(1, min(ngram_size, len(hashes))):
        ngram_hashes = mix64(ngram_hashes[:-1]) + hashes[shift:]
    return ngram_hashes


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than `np.unique` on short arrays."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


class CodePointBatch:
    """Concatenated code points of a text batch; text `i` is `codes[bounds[i]:bounds[i + 1]]`."""

    def __init__(self, texts: Sequence[str]):
        self.codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        self.bounds = np.cumsum([0, *map(len, texts)])

    def map(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Apply `func` to every character, calling it only once per distinct character."""
        counts = np.bincount(self.codes)
        distinct_codes = np.flatnonzero(counts)
        lookup_table = np.zeros(len(counts), dtype)
        lookup_table[distinct_codes] = [func(chr(code)) for code in distinct_codes]
        return lookup_table[self.codes]


def normalize_texts(texts: pa.Array) -> list[str]:
    """NFKC-normalize and case-fold each text, then join its words with single spaces.

    A word is a run of letters, digits and combining marks.
    """
    code_points = CodePointBatch(
        [
            unicodedata.normalize("NFKC", text).casefold() + " "
            for text in as_strings(texts)
        ]
    )
    is_word_char = code_points.map(
        lambda char: unicodedata.category(char)[0] in "LMN", bool
    )
    keep_mask = is_word_char | np.roll(is_word_char, 1)
    normalized_codes = np.where(is_word_char, code_points.codes, ord(" ")).astype(
        "<u4"
    )[keep_mask]
    joined = normalized_codes.tobytes().decode("utf-32-le")
    lengths = [
        np.count_nonzero(keep_mask[start:stop])
        for start, stop in pairwise(code_points.bounds)
    ]
    return [
        joined[start:stop].rstrip(" ")
        for start, stop in pairwise(np.cumsum([0, *lengths]))
    ]
