"""Tokenizers that return the character offsets of each token."""

import base64
import os
from pathlib import Path
from typing import Protocol

import numpy as np
import regex
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from arpent.errors import InputError

# Pre-tokenization pattern used by GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class SpanTokenizer(Protocol):
    """A tokenizer that reports token offsets. It must be serializable to run on executors."""

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and stop offsets in code points. Both arrays are non-decreasing."""


def load_tokenizer(filename: str, tokenizer_dir: str | None = None) -> SpanTokenizer:
    """Load a `.tiktoken` rank file, a `tokenizers` `.json` file or a SentencePiece `.model`.

    The file is read on the submitting machine. A relative `filename` is resolved against
    `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable. Special tokens that
    appear literally in a text are encoded as ordinary text.
    """
    path = Path(tokenizer_dir or os.environ.get("TOKENIZER_DIR", "."), filename)
    if path.suffix == ".tiktoken":
        return RankFileTokenizer(path)
    if path.suffix == ".json":
        return JsonTokenizer(path)
    if path.suffix == ".model":
        return SentencePieceTokenizer(path)
    raise InputError(f"{path} is not a .tiktoken, .json or .model file")


class RankFileTokenizer:
    """Byte-level BPE. A token containing part of a multibyte character spans that character."""

    def __init__(self, path: Path, pattern: str = SPLIT_PATTERN):
        pairs = (line.split(b" ") for line in path.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._pattern = pattern
        self._encoding = tiktoken.Encoding(
            path.name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._n_new_characters = np.zeros(max(ranks.values()) + 1, np.int32)
        self._starts_inside = np.zeros_like(self._n_new_characters)
        for token, rank in ranks.items():
            is_continuation = [byte & 0xC0 == 0x80 for byte in token]
            self._n_new_characters[rank] = is_continuation.count(False)
            self._starts_inside[rank] = any(is_continuation[:1])

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """See `SpanTokenizer`."""
        token_ids = self._encode(text).astype(np.intp)
        n_new_chars = self._n_new_characters[token_ids]
        stops = np.cumsum(n_new_chars)
        return stops - n_new_chars - self._starts_inside[token_ids], stops

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # A million consecutive spaces overflow tiktoken's pre-tokenizer; fall back to `regex`.
            pieces = map(
                self._encoding._encode_single_piece, regex.findall(self._pattern, text)
            )
            return np.array([token for piece in pieces for token in piece])


class JsonTokenizer:
    """A wrapper for a Hugging Face `tokenizers` tokenizer, using its built-in offset mapping."""

    def __init__(self, path: Path):
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Post-processors trim whitespace from offsets, which would give some tokens empty spans.
        self._tokenizer.post_processor = None

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """See `SpanTokenizer`."""
        self._tokenizer.encode_special_tokens = True
        offsets = self._tokenizer.encode(text, add_special_tokens=False).offsets
        starts, stops = np.array(offsets, np.int64).reshape(-1, 2).T
        return starts, stops


class SentencePieceTokenizer:
    """A SentencePiece model. Byte-fallback tokens and the dummy prefix span the next character."""

    def __init__(self, path: Path):
        self._processor = SentencePieceProcessor(model_proto=path.read_bytes())

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """See `SpanTokenizer`."""
        offsets = self._processor.encode(text, return_type="offset_mapping")["offsets"]
        starts, stops = np.array(offsets, np.int64).reshape(-1, 2).T
        return starts, np.maximum(stops, np.minimum(starts + 1, len(text)))
