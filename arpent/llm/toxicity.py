"""Score toxicity by the log-likelihood ratio between toxic and non-toxic language models.

Both are Kneser-Ney bigram models with shared backoff counts (see `kneser_ney`), aggregated in Spark
over all labelled documents. The vocabulary contains the words and word prefixes whose frequencies
differ significantly between the classes; a rare word falls back to its prefix. All other words map
to one out-of-vocabulary (OOV) symbol. The word distribution within that symbol is assumed to be the
same in both classes, so it cancels out.

The per-word log-likelihood ratio is calibrated to a probability by isotonic regression on held-out
labelled documents.

The vocabulary and bigram tables grow with the corpus. If they are small enough, each task holds
them in memory and scoring takes one pass with no shuffle. Otherwise, each text's terms and bigrams
are joined to the tables, which gives the same scores.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.errors import InputError
from arpent.llm.frames import with_arrow_columns, with_lookup_columns, map_slices
from arpent.llm.kneser_ney import KneserNey, fit_kneser_ney
from arpent.llm.labels import get_consistent_labels
from arpent.llm.text import normalize_texts, sorted_distinct
from arpent.operators.scratch import materialize
from arpent.operators.skew import fits_broadcast, lookup_join, salted_join
from arpent.sources.tables import create_local_table

_CLASSES = ["ordinary", "toxic"]
_MODEL_TABLES = ("bigrams", "symbols", "curve")
_CALIBRATION_COLUMNS = {"log_ratio": "double", "chance": "double"}
# Reserved symbols that cannot collide with any word or prefix.
_OTHER_WORD, _START_OF_TEXT = _RESERVED = "?", "^"
_STEM_CHARS = 6
# One of this many folds of the labelled documents is held out for calibration.
_CALIBRATION_FOLDS = 4
# Log-likelihood ratios are binned on a scale that is linear up to this value and then logarithmic.
_RATIO_SCALE, _BINS_PER_UNIT = 0.001, 16


@dataclass(frozen=True)
class ToxicityModel:
    """The language models and the monotonic calibration curve from log-ratio to probability.

    A newly trained model is backed by scratch tables; call `write` to save it for later runs.
    """

    languages: KneserNey
    curve: list[tuple[float, float]]

    def write(self, model_dir: str) -> None:
        """Save the model as three tables in `model_dir`, which must not already contain a model."""
        bigrams = self.languages.bigrams
        symbols = self.languages.symbols
        curve = create_local_table(
            bigrams.sparkSession, _CALIBRATION_COLUMNS, self.curve
        )
        for name, table in zip(_MODEL_TABLES, (bigrams, symbols, curve)):
            table.write.parquet(f"{model_dir}/{name}")

    @classmethod
    def read(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the model that `write` saved in `model_dir`."""
        bigrams, symbols, curve = (
            spark.read.parquet(f"{model_dir}/{name}") for name in _MODEL_TABLES
        )
        return cls(KneserNey(bigrams, symbols), sorted(map(tuple, curve.collect())))


class _CalibrationBin(NamedTuple):
    """Summary statistics for the examples in a range of log-ratios."""

    lowest: float
    highest: float
    toxic_share: float
    size: int


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, discount: float = 0.75
) -> ToxicityModel:
    """Train on the `docs` that have a `toxic` value of 0 or 1 in `labels`, joined on `doc_id`.

    Examples are deduplicated by text and label. See `get_consistent_labels` for how null and
    conflicting labels are handled. Without toxic examples, every score is 0.
    """
    if not 0 < discount <= 1:
        raise InputError("the discount must be in (0, 1]")
    labelled_docs = lookup_join(
        docs.select("doc_id", "text"),
        materialize(get_consistent_labels(labels, "toxic")),
        ["doc_id"],
    )
    examples = materialize(labelled_docs.select("text", "label").dropna().distinct())
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    curve = _calibrate(
        _fit_language_models(examples.filter(~is_holdout), discount),
        examples.filter(is_holdout),
    )
    language_models = _fit_language_models(examples, discount)
    if len({probability for _, probability in curve}) < 2:
        # The holdout set is too small to separate the classes, so calibrate on all examples.
        curve = _calibrate(language_models, examples) or [(0.0, 0.0)]
    return ToxicityModel(language_models, curve)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the whole `text` is toxic, and the underlying `log_ratio`.

    A text that is null or has no words gets 0 for both. Identical texts get identical scores.
    Existing columns with the same names as the two outputs are overwritten.
    """
    log_ratio, (min_log_ratio, min_probability) = F.col("log_ratio"), model.curve[0]
    score = F.when(log_ratio.isNull(), 0.0).when(
        log_ratio <= min_log_ratio, min_probability
    )
    for (x0, y0), (x1, y1) in pairwise(model.curve):
        if x0 < x1:
            score = score.when(
                log_ratio < x1, y0 + (log_ratio - x0) / (x1 - x0) * (y1 - y0)
            )
    return _with_log_ratios(docs, model.languages).withColumns(
        {
            "score": score.otherwise(model.curve[-1][1]),
            "log_ratio": F.zeroifnull(log_ratio),
        }
    )


def _with_log_ratios(docs: DataFrame, language_models: KneserNey) -> DataFrame:
    """Add `log_ratio`: toxic minus non-toxic log-likelihood per word, or null without words."""
    if (local_models := language_models.load()) is None:
        return _with_joined_log_ratios(docs, language_models)

    def compute_log_ratios(texts: pa.Array) -> list[pa.Array]:
        row_idx, previous_ids, symbol_ids = _encode_bigrams(texts, local_models.symbols)
        ordinary_prob, toxic_prob = local_models.probabilities(
            previous_ids, symbol_ids
        ).T
        log_ratio_sums = np.bincount(
            row_idx, np.log(toxic_prob / ordinary_prob), len(texts)
        )
        n_words = np.bincount(row_idx, minlength=len(texts))
        return [pa.array(log_ratio_sums / np.maximum(n_words, 1), mask=n_words == 0)]

    return with_arrow_columns(
        docs, ["text"], compute_log_ratios, {"log_ratio": "double"}
    )


def _with_joined_log_ratios(docs: DataFrame, language_models: KneserNey) -> DataFrame:
    """Add `log_ratio` using joins. Duplicate texts are grouped, which does not change the mean."""
    texts_df = docs.select("text", _digest().alias("digest"))
    bigrams = materialize(
        _count_bigrams(texts_df, language_models.symbols.select("symbol"))
    )
    ordinary_prob, toxic_prob = (
        F.col("probabilities")[label] for label in range(len(_CLASSES))
    )
    weights = language_models.probabilities(bigrams).select(
        "previous", "symbol", F.log(toxic_prob / ordinary_prob).alias("weight")
    )
    mean_log_ratios = materialize(
        lookup_join(bigrams, materialize(weights), ["previous", "symbol"])
        .groupBy("digest")
        .agg((F.sum(F.col("n") * F.col("weight")) / F.sum("n")).alias("mean"))
    )
    return with_lookup_columns(
        docs, mean_log_ratios, {"digest": _digest()}, {"log_ratio": F.col("mean")}
    )


def _digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return row indices, word ids and the word dictionary, collapsing consecutive duplicates."""
    word_lists = pc.split_pattern(
        pa.array([text or None for text in normalize_texts(texts)], pa.string()), " "
    )
    encoded = word_lists.flatten().dictionary_encode()
    row_idx = pc.list_parent_indices(word_lists).to_numpy()
    word_ids = encoded.indices.to_numpy()
    is_run_start = (np.diff(row_idx, prepend=-1) != 0) | (
        np.diff(word_ids, prepend=-1) != 0
    )
    return row_idx[is_run_start], word_ids[is_run_start], encoded.dictionary


def _extract_terms(words: pa.Array) -> pa.Array:
    """Return the words, then their hyphen-terminated prefixes; a short word is its own prefix."""
    prefixes = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, _STEM_CHARS), "-", ""
    )
    is_long = pc.greater(pc.utf8_length(words), _STEM_CHARS)
    return pa.concat_arrays([words, pc.if_else(is_long, prefixes, words)])


def _encode_distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return row indices, term ids and the term dictionary for each text's distinct terms."""
    row_idx, word_ids, words = _words(texts)
    encoded = _extract_terms(words).dictionary_encode()
    n_terms = len(encoded.dictionary)
    term_ids = encoded.indices.to_numpy().reshape(2, -1)[:, word_ids]
    return (
        *np.divmod(sorted_distinct((row_idx * n_terms + term_ids).ravel()), n_terms),
        encoded.dictionary,
    )


def _encode_bigrams(texts: pa.Array, symbols: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each bigram's row index and the `symbols` indices of its previous and current word."""
    row_idx, word_ids, words = _words(texts)
    oov_id, start_id = (
        symbols.index(symbol).as_py() for symbol in (_OTHER_WORD, _START_OF_TEXT)
    )
    term_symbol_ids = pc.index_in(_extract_terms(words), symbols)
    word_symbol_ids = pc.coalesce(
        term_symbol_ids[: len(words)], term_symbol_ids[len(words) :]
    )
    symbol_ids = word_symbol_ids.fill_null(oov_id).to_numpy().astype(np.int64)[word_ids]
    return (
        row_idx,
        np.where(np.diff(row_idx, prepend=-1) > 0, start_id, np.roll(symbol_ids, 1)),
        symbol_ids,
    )


def _count_bigrams(texts_df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count the occurrences (`n`) of each (`previous`, `symbol`) bigram in each `text`.

    `text` must be the first column. The other columns are passed through to each bigram row.
    """
    columns = {
        **dict(texts_df.dtypes[1:]),
        "previous": "string",
        "symbol": "string",
        "n": "bigint",
    }

    def count_batch(
        symbols: pa.Array, texts: pa.Array, *passthrough_cols: pa.Array
    ) -> tuple:
        row_idx, previous_ids, symbol_ids = _encode_bigrams(texts, symbols)
        bigram_keys, bigram_idx = np.unique(
            previous_ids * len(symbols) + symbol_ids, return_inverse=True
        )
        group_keys, counts = np.unique(
            row_idx * len(bigram_keys) + bigram_idx, return_counts=True
        )
        row_idx, bigram_idx = np.divmod(group_keys, len(bigram_keys))
        bigram_cols = map(
            symbols.take, np.divmod(bigram_keys[bigram_idx], len(symbols))
        )
        return (
            *(column.take(row_idx) for column in passthrough_cols),
            *bigram_cols,
            counts,
        )

    def count_with_document_symbols(*arrays: pa.Array) -> tuple:
        symbols = pa.concat_arrays([pa.array(_RESERVED), arrays[-1].flatten().unique()])
        return count_batch(symbols, *arrays[:-1])

    if fits_broadcast(vocabulary):
        symbols = vocabulary.toArrow()["symbol"].combine_chunks()
        return map_slices(texts_df, partial(count_batch, symbols), columns)
    return map_slices(
        _with_document_symbols(texts_df, vocabulary),
        count_with_document_symbols,
        columns,
    )


def _with_document_symbols(texts_df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add `symbols`: the vocabulary entries that occur in each `text`."""

    def explode_terms(texts: pa.Array, digests: pa.Array) -> tuple:
        row_idx, term_ids, terms = _encode_distinct_terms(texts)
        return digests.take(row_idx), terms.take(term_ids)

    columns = {"digest": "binary", "symbol": "string"}
    doc_terms = materialize(
        map_slices(texts_df.select("text", _digest()), explode_terms, columns)
    )
    doc_symbols = materialize(
        salted_join(doc_terms, vocabulary, ["symbol"], "left_semi")
        .groupBy("digest")
        .agg(F.collect_set("symbol").alias("symbols"))
    )
    return with_lookup_columns(
        texts_df, doc_symbols, {"digest": _digest()}, {"symbols": F.col("symbols")}
    )


def _fit_language_models(examples: DataFrame, discount: float) -> KneserNey:
    """Build a vocabulary and fit per-class bigram models from rows of `text` and `label`."""
    vocabulary = _build_vocabulary(examples)
    count_exprs = (
        F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0)).alias(name)
        for label, name in enumerate(_CLASSES)
    )
    bigrams = (
        _count_bigrams(examples, vocabulary)
        .groupBy("previous", "symbol")
        .agg(*count_exprs)
    )
    return fit_kneser_ney(materialize(bigrams), vocabulary, _CLASSES, discount)


def _build_vocabulary(examples: DataFrame) -> DataFrame:
    """Return a `symbol` for each term whose document frequency is better fit by per-class rates.

    Terms are selected by the Bayesian information criterion, with no cap on vocabulary size.
    """

    def count_documents(texts: pa.Array, labels: pa.Array) -> tuple:
        row_idx, term_ids, terms = _encode_distinct_terms(texts)
        counts = np.bincount(
            2 * term_ids + labels.to_numpy()[row_idx], minlength=2 * len(terms)
        )
        return terms, *counts.reshape(-1, 2).T

    columns = {"symbol": "string", **dict.fromkeys(_CLASSES, "bigint")}
    sum_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in _CLASSES]
    doc_counts = map_slices(examples, count_documents, columns)
    doc_counts = materialize(doc_counts.groupBy("symbol").agg(*sum_exprs))
    class_totals = doc_counts.agg(*sum_exprs).first()
    n_observed = max(sum(class_totals), 1)

    def compute_g_test_term(name: str, class_total: int) -> Column:
        expected = sum(map(F.col, _CLASSES)) * (class_total / n_observed)
        return F.when(
            F.col(name) > 0, F.col(name) * F.log(F.col(name) / expected)
        ).otherwise(0)

    selected_terms = doc_counts.filter(
        2 * sum(map(compute_g_test_term, _CLASSES, class_totals)) > math.log(n_observed)
    )
    reserved = create_local_table(
        examples.sparkSession, {"symbol": "string"}, list(zip(_RESERVED))
    )
    return materialize(selected_terms.select("symbol").union(reserved))


def _calibrate(
    language_models: KneserNey, examples: DataFrame
) -> list[tuple[float, float]]:
    """Fit an isotonic (log-ratio, toxic rate) curve with the pool adjacent violators algorithm."""
    histogram = (
        _with_log_ratios(examples, language_models)
        .dropna(subset="log_ratio")
        .groupBy(F.round(F.asinh(F.col("log_ratio") / _RATIO_SCALE) * _BINS_PER_UNIT))
        .agg(F.min("log_ratio"), F.max("log_ratio"), F.avg("label"), F.count("*"))
    )
    pools: list[_CalibrationBin] = []
    for _, *bin_stats in sorted(histogram.collect()):
        pool = _CalibrationBin(*bin_stats)
        while pools and pools[-1].toxic_share >= pool.toxic_share:
            previous_pool = pools.pop()
            size = previous_pool.size + pool.size
            n_toxic = (
                previous_pool.toxic_share * previous_pool.size
                + pool.toxic_share * pool.size
            )
            pool = _CalibrationBin(
                previous_pool.lowest, pool.highest, n_toxic / size, size
            )
        pools.append(pool)
    return [
        (log_ratio, pool.toxic_share)
        for pool in pools
        for log_ratio in (pool.lowest, pool.highest)
    ]
