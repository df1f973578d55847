"""Per-class interpolated Kneser-Ney bigram models with a shared lowest-order distribution.

    P(w | v, class) = discounted count of (v, w) in the class       + backoff * P(w | class)
    P(w | class)    = discounted continuation count of w in class   + backoff * P(w)
    P(w)            = discounted continuation count of w overall    + backoff / vocabulary size

An n-gram that is rare or unseen in a class backs off to counts shared by all classes, so it is not
strong evidence for or against that class.

A model consists of a bigram table and a symbol table; neither is pruned.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.operators.scratch import materialize
from arpent.operators.skew import fits_broadcast, lookup_join


@dataclass(frozen=True)
class InMemoryKneserNey:
    """An array-backed model for use within a task. The last array axis indexes the classes."""

    symbols: pa.Array
    # Sorted bigram keys (`previous * len(symbols) + symbol`), followed by a larger sentinel.
    keys: np.ndarray
    discounted: np.ndarray
    leftover: np.ndarray
    lower_order: np.ndarray

    def probabilities(self, previous: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Return P(symbol | previous) for each class. Both arguments are indices into `symbols`."""
        query_keys = previous * len(self.symbols) + symbol
        indices = np.searchsorted(self.keys, query_keys)
        indices[self.keys[indices] != query_keys] = -1
        return (
            self.discounted[indices]
            + self.leftover[previous] * self.lower_order[symbol]
        )


@dataclass(frozen=True)
class KneserNey:
    """A DataFrame-backed model of any size. Each statistic is an array with one value per class."""

    # Columns: `previous`, `symbol` and `kept` (the discounted count).
    bigrams: DataFrame
    # Columns: `symbol`, its `lower_order` probability, and its `total` count and `leftover`
    # (backoff weight) as a context.
    symbols: DataFrame

    def probabilities(self, pairs: DataFrame) -> DataFrame:
        """Compute `probabilities` for each distinct in-vocabulary (`previous`, `symbol`) pair."""
        join_keys = ["previous", "symbol"]
        contexts = self.symbols.select(
            F.col("symbol").alias("previous"), "total", "leftover"
        )
        pairs = materialize(pairs.select(join_keys).distinct())
        pairs = materialize(lookup_join(pairs, contexts, ["previous"]))
        pairs = lookup_join(
            pairs, self.symbols.select("symbol", "lower_order"), ["symbol"]
        )

        def interpolate(lower_prob: Column, class_idx: Column) -> Column:
            discounted = F.zeroifnull(F.get("kept", class_idx)) / F.get(
                "total", class_idx
            )
            return discounted + F.get("leftover", class_idx) * lower_prob

        return pairs.join(self.bigrams, join_keys, "left").select(
            *join_keys, F.transform("lower_order", interpolate).alias("probabilities")
        )

    def load(self) -> InMemoryKneserNey | None:
        """Collect the model into memory, or return None if it is too large to broadcast."""
        if not (fits_broadcast(self.bigrams) and fits_broadcast(self.symbols)):
            return None
        bigrams = self.bigrams.toArrow()
        symbols = self.symbols.toArrow().sort_by("symbol")
        vocab = symbols["symbol"].combine_chunks()
        n_classes = len(symbols["total"][0])

        def to_matrix(column: pa.ChunkedArray) -> np.ndarray:
            return pc.list_flatten(column).to_numpy().reshape(-1, n_classes)

        previous, symbol = (
            pc.index_in(bigrams[name], vocab).to_numpy().astype(np.int64)
            for name in ("previous", "symbol")
        )
        keys = previous * len(vocab) + symbol
        discounted = to_matrix(bigrams["kept"]) / to_matrix(symbols["total"])[previous]
        sort_order = np.argsort(keys)
        return InMemoryKneserNey(
            vocab,
            np.append(keys[sort_order], len(vocab) ** 2),
            np.pad(discounted[sort_order], ((0, 1), (0, 0))),
            to_matrix(symbols["leftover"]),
            to_matrix(symbols["lower_order"]),
        )


def fit_kneser_ney(
    bigrams: DataFrame, symbols: DataFrame, classes: list[str], discount: float
) -> KneserNey:
    """Fit the models from a materialized table of `previous`, `symbol` and one count per class.

    `symbols` is the vocabulary: every `symbol` that may be queried, including unseen ones.
    """

    def apply_discount(count: Column) -> Column:
        return F.greatest(count - discount, F.lit(0.0))

    def sum_as_context(value: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("leads"), value)))

    counts = [F.col(name) for name in classes]
    totals = [F.greatest(sum_as_context(count), F.lit(1)) for count in counts]
    backoff_weights = [
        1 - sum_as_context(apply_discount(count)) / total
        for count, total in zip(counts, totals)
    ]
    # The last element is for the continuation count across all classes.
    seen = [*(count > 0 for count in counts), F.lit(True)]
    stacked_symbols = F.stack(F.lit(2), "previous", F.lit(True), "symbol", F.lit(False))
    symbol_stats = materialize(
        bigrams.select(stacked_symbols.alias("symbol", "leads"), *classes)
        .unionByName(symbols.select("symbol"), allowMissingColumns=True)
        .groupBy("symbol")
        .agg(
            F.array(totals).alias("total"),
            F.array(backoff_weights).alias("leftover"),
            F.array([F.count_if(~F.col("leads") & is_seen) for is_seen in seen]).alias(
                "contexts"
            ),
        )
    )
    continuation_counts = [F.col("contexts")[i] for i in range(len(seen))]
    n_symbols, n_contexts, discounted_totals = symbol_stats.agg(
        F.count("*"),
        F.array([F.greatest(F.sum(count), F.lit(1)) for count in continuation_counts]),
        F.array([F.sum(apply_discount(count)) for count in continuation_counts]),
    ).first()

    def interpolate(class_idx: int, lower_prob: Column | float) -> Column:
        backoff = 1 - discounted_totals[class_idx] / n_contexts[class_idx]
        return (
            apply_discount(continuation_counts[class_idx]) / n_contexts[class_idx]
            + backoff * lower_prob
        )

    shared_prob = interpolate(len(classes), 1 / n_symbols)
    lower_order = F.array([interpolate(i, shared_prob) for i in range(len(classes))])
    return KneserNey(
        bigrams.select(
            "previous", "symbol", F.array(*map(apply_discount, counts)).alias("kept")
        ),
        symbol_stats.select(
            "symbol", "total", "leftover", lower_order.alias("lower_order")
        ),
    )
