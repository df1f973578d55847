"""Count the tokens that each section or field contributes to a document.

Tokenizing sections separately gives the wrong total, because tokens merge across their boundaries.
Instead, each document is tokenized once and the token spans are interval-joined to the section
spans. A token that crosses a boundary is attributed by one of these rules:

- `first`: to the first section that it overlaps.
- `majority`: to the section with the largest character overlap; ties go to the earlier section.
- `proportional`: split across sections in proportion to their character overlap.

A token that overlaps no section, such as a separator, is unassigned. Under every rule, the section
counts and the unassigned count sum to the document total. No shuffle is required.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.errors import InputError
from arpent.llm.frames import with_arrow_columns
from arpent.llm.text import as_strings
from arpent.llm.token_spans import SpanTokenizer

ATTRIBUTION_RULES = ("first", "majority", "proportional")
# Matches a sentence with its trailing spaces, or the rest of a line.
SENTENCE_PATTERN = r"[^\n.!?]*+[.!?]+ *|[^\n.!?]+"

_RESULT_COLUMNS = {
    "n_tokens": "bigint",
    "n_crossing": "bigint",
    "n_unassigned": "bigint",
    "sections": "array<struct<start: int, stop: int, n_tokens: double>>",
}


def count_section_tokens(
    docs: DataFrame,
    tokenizer: SpanTokenizer,
    pattern: str = SENTENCE_PATTERN,
    rule: str = "majority",
) -> DataFrame:
    """Attribute the tokens of each `text` to its sections, which are the matches of `pattern`.

    Adds `n_tokens`, `n_crossing` (tokens that overlap multiple sections), `n_unassigned`, and
    `sections`, which holds each section's `start` and `stop` code point offsets and `n_tokens`.

    A null or empty text has no tokens. Texts are never truncated, and duplicate rows are counted
    independently. Existing columns with the same names as the four outputs are overwritten.
    """
    _validate_rule(rule)
    section_regex = re.compile(pattern)

    def count_tokens(texts: pa.Array) -> tuple:
        strings = as_strings(texts)
        spans = [
            [match.span() for match in section_regex.finditer(text)] for text in strings
        ]
        return _attribute_tokens(strings, spans, tokenizer, rule)

    return with_arrow_columns(docs, ["text"], count_tokens, _RESULT_COLUMNS)


def count_field_tokens(
    df: DataFrame,
    fields: Sequence[str],
    tokenizer: SpanTokenizer,
    separator: str = "\n",
    rule: str = "majority",
) -> DataFrame:
    """Concatenate the text columns `fields` with `separator` and count the tokens per field.

    The output matches `count_section_tokens`, with one section per field, in order. Null fields
    are treated as empty strings.
    """
    _validate_rule(rule)
    field_cols = [F.coalesce(F.col(field), F.lit("")) for field in fields]

    def count_tokens(texts: pa.Array, lengths: pa.Array) -> tuple:
        lengths = lengths.flatten().to_numpy().reshape(-1, len(fields))
        stops = np.cumsum(lengths + len(separator), axis=1) - len(separator)
        spans = np.stack([stops - lengths, stops], axis=2).tolist()
        return _attribute_tokens(as_strings(texts), spans, tokenizer, rule)

    input_cols = [
        F.concat_ws(separator, *field_cols),
        F.array(*map(F.length, field_cols)),
    ]
    return with_arrow_columns(df, input_cols, count_tokens, _RESULT_COLUMNS)


def _validate_rule(rule: str) -> None:
    if rule not in ATTRIBUTION_RULES:
        raise InputError(f"the rule must be one of {ATTRIBUTION_RULES}")


def _attribute_tokens(
    texts: list[str], spans: list[list], tokenizer: SpanTokenizer, rule: str
) -> tuple:
    """Compute the result columns for a batch of texts, shifting spans to batch-wide offsets."""
    text_offsets = np.cumsum([0, *map(len, texts[:-1])])
    encoded = [tokenizer.spans(text) for text in texts]
    n_tokens = np.array([len(starts) for starts, _ in encoded])
    token_spans = np.concatenate(encoded, axis=1) + np.repeat(text_offsets, n_tokens)
    n_sections = list(map(len, spans))
    local_spans = (
        np.array([span for text_spans in spans for span in text_spans], np.int32)
        .reshape(-1, 2)
        .T
    )
    section_spans = local_spans + np.repeat(text_offsets, n_sections)

    token_idx, section_idx, overlap_lengths = _find_overlaps(token_spans, section_spans)
    sections_per_token = np.bincount(token_idx, minlength=token_spans.shape[1])
    shares = np.ones(len(token_idx))
    is_crossing = sections_per_token[token_idx] > 1
    shares[is_crossing] = _allocate_token_shares(
        token_idx[is_crossing], overlap_lengths[is_crossing], rule
    )
    counts = np.bincount(section_idx, shares, minlength=local_spans.shape[1]).astype(
        float
    )

    def count_per_text(token_mask: np.ndarray) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(token_mask), np.cumsum([0, *n_tokens]))
        )

    sections = pa.ListArray.from_arrays(
        np.cumsum([0, *n_sections]),
        pa.StructArray.from_arrays(
            [local_spans[0], local_spans[1], counts], ["start", "stop", "n_tokens"]
        ),
    )
    return (
        n_tokens,
        count_per_text(sections_per_token > 1),
        count_per_text(sections_per_token == 0),
        sections,
    )


def _find_overlaps(
    token_spans: np.ndarray, section_spans: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Interval-join sorted spans; return each overlap's token index, section index and length."""
    first_token = np.searchsorted(token_spans[1], section_spans[0], side="right")
    n_overlaps = np.maximum(
        np.searchsorted(token_spans[0], section_spans[1]) - first_token, 0
    )
    n_overlaps[section_spans[0] == section_spans[1]] = 0
    section_idx = np.repeat(np.arange(len(first_token)), n_overlaps)
    token_idx = np.arange(len(section_idx)) + np.repeat(
        first_token - (np.cumsum(n_overlaps) - n_overlaps), n_overlaps
    )
    stops = np.minimum(token_spans[1][token_idx], section_spans[1][section_idx])
    return (
        token_idx,
        section_idx,
        stops - np.maximum(token_spans[0][token_idx], section_spans[0][section_idx]),
    )


def _allocate_token_shares(
    token_idx: np.ndarray, overlap_lengths: np.ndarray, rule: str
) -> np.ndarray:
    """Return the token fraction attributed to each overlap. Overlaps must be in section order."""
    _, selected_idx, group_idx = np.unique(
        token_idx, return_index=True, return_inverse=True
    )
    if rule == "proportional":
        return overlap_lengths / np.bincount(group_idx, overlap_lengths)[group_idx]
    if rule == "majority":
        largest_first = np.argsort(-overlap_lengths, kind="stable")
        selected_idx = largest_first[
            np.unique(token_idx[largest_first], return_index=True)[1]
        ]
    return np.bincount(selected_idx, minlength=len(token_idx))
