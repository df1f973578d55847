"""Score document quality with gradient-boosted trees over text features.

The features are language-agnostic character, word and line statistics. The model is trained on a
bounded sample of labelled documents; scoring takes a single pass with no shuffle.
"""

import math
import unicodedata
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.llm.boosting import BoostingTrainer, Forest
from arpent.llm.frames import with_arrow_columns
from arpent.llm.labels import get_consistent_labels
from arpent.llm.text import (
    CodePointBatch,
    as_bytes,
    as_strings,
    hash_ngrams,
    hash_words,
    sorted_distinct,
)
from arpent.operators.scratch import materialize
from arpent.operators.skew import lookup_join

_CHARACTER_KINDS = (
    "letter",
    "capital",
    "digit",
    "space",
    "stop",
    "comma",
    "symbol",
    "control",
)
FEATURE_NAMES = (
    *(f"{kind}_share" for kind in _CHARACTER_KINDS),
    "log_words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "distinct_trigram_share",
    "words_per_line",
    "distinct_line_share",
    "finished_line_share",
    "short_line_share",
)
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 25
_SHORT_LINE_BYTES = 30


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    trainer: BoostingTrainer = BoostingTrainer(),
) -> Forest:
    """Train a model on the `quality` column (0 or 1) of `labels`, joined to `docs` on `doc_id`.

    At most `max_examples` labelled documents are sampled by id hash, and only their features are
    collected to the driver. Examples with identical features and label are deduplicated. See
    `get_consistent_labels` for null and conflicting labels. With no examples, every score is 0.5.
    """
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    matched_labels = get_consistent_labels(labels, "quality").join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = materialize(
        matched_labels.orderBy(*sample_order).limit(max_examples)
    )
    examples = with_arrow_columns(
        lookup_join(docs.select("doc_id", "text"), sampled_labels, ["doc_id"]),
        ["text"],
        lambda texts: extract_document_features(texts).T,
        dict.fromkeys(FEATURE_NAMES, "double"),
    )
    deduplicated = examples.select("label", *FEATURE_NAMES).distinct()
    # Multiple rows may share an id, so apply the limit again at row level.
    sample = (
        deduplicated.orderBy(F.xxhash64(*deduplicated.columns))
        .limit(max_examples)
        .toArrow()
    )
    features = np.column_stack([sample[name].to_numpy() for name in FEATURE_NAMES])
    return trainer.fit(features, sample["label"].to_numpy())


def score_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Add `score`, the probability that the whole `text` is of good quality.

    Texts that are null or have no words are scored with all-zero features. Identical texts get
    identical scores. An existing `score` column is overwritten.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [model.predict(extract_document_features(texts))]

    return with_arrow_columns(docs, ["text"], score_batch, {"score": "double"})


def extract_document_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in `FEATURE_NAMES` order."""
    code_points = CodePointBatch(as_strings(texts))
    kinds = code_points.map(
        lambda c: _CHARACTER_KINDS.index(_classify_character(c)), np.intp
    )
    features = np.zeros((len(texts), len(FEATURE_NAMES)))
    for row, text, (start, stop) in zip(
        features, as_bytes(texts), pairwise(code_points.bounds)
    ):
        if words := text.lower().split():
            counts = np.bincount(kinds[start:stop], minlength=len(_CHARACTER_KINDS))
            lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
            row[:] = (
                *(counts / (stop - start)).tolist(),
                *_extract_word_features(words),
                len(words) / len(lines),
                len(set(lines)) / len(lines),
                sum(line[-1] in b".!?\"'" for line in lines) / len(lines),
                sum(len(line) <= _SHORT_LINE_BYTES for line in lines) / len(lines),
            )
    return features


def _extract_word_features(words: list[bytes]) -> tuple[float, ...]:
    n_words, hashes = len(words), hash_words(words)
    lengths = np.fromiter(map(len, words), np.int64, n_words)
    _, frequencies = np.unique(hashes, return_counts=True)
    trigrams = hash_ngrams(hashes, 3)
    return (
        math.log1p(n_words),
        lengths.sum() / n_words,
        np.count_nonzero(lengths <= _SHORT_WORD_BYTES) / n_words,
        np.count_nonzero(lengths >= _LONG_WORD_BYTES) / n_words,
        len(frequencies) / n_words,
        frequencies.max() / n_words,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / n_words,
        len(sorted_distinct(trigrams)) / len(trigrams),
    )


def _classify_character(character: str) -> str:
    if character.isspace():
        return "space"
    if character.isupper():
        return "capital"
    if character in ".!?":
        return "stop"
    if character in ",;:":
        return "comma"
    kind_by_category = {"L": "letter", "M": "letter", "N": "digit", "C": "control"}
    return kind_by_category.get(unicodedata.category(character)[0], "symbol")
