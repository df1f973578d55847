"""Mix sources to target weights by Pareto order sampling (Rosén, 1997).

A source whose target is 1.3 times its word count first contributes one full copy of every document.
The remaining 0.3 is sampled without replacement. Each document has an inclusion probability
proportional to its priority, and is ranked by its random odds divided by its inclusion odds. The
sample is a prefix of that ranking, with a fixed size that is measured in words, as targets are.

To avoid sorting a whole source, word counts are aggregated into rank buckets of bounded size. Only
the bucket that contains the sample cutoff is sorted.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arpent.errors import InputError
from arpent.functions.numbers import finite_or_null
from arpent.llm.frames import with_arrow_columns, with_lookup_columns
from arpent.llm.text import count_words
from arpent.operators.scratch import materialize
from arpent.operators.skew import lookup_join, max_group_rows

# Log-rank for documents with inclusion probability 1. It sorts below any random log-rank.
_CERTAIN_LOG_RANK = -1000.0
_MAX_BUCKET_ROWS = 10_000


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling `weights`, in code point order with nulls last."""
    order = F.asc_nulls_last("source")
    sources = materialize(
        docs.select("source")
        .distinct()
        .repartitionByRange(order)
        .withColumn("part", F.spark_partition_id())
    )
    sizes = dict(sources.groupBy("part").count().collect())
    offsets = accumulate(
        (sizes.get(part, 0) for part in range(max(sizes, default=0))), initial=0
    )
    position = F.lit(list(offsets))[F.col("part")] - 1
    position += F.row_number().over(Window.partitionBy("part").orderBy(order))
    weight = F.lit([float(weight) for weight in weights])[position % len(weights)]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 2,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add the number of `copies` of each document in the mix, along with supporting columns.

    These are `size` (word count, split on ASCII whitespace), `source_size`, and the source's
    `target`. A budget of `volume` times the total word count is allocated in proportion to each
    `source`'s `weight` in `weights`. Targets are capped at `max_copies` times the source size, and
    the excess is redistributed to the other sources. The sampled word count of a source is within
    half a document of its target.

    `priority`, which may reference `size`, weights a document's probability of being sampled for an
    extra copy. Randomness depends only on `seed`, `doc_id` and `text`, so runs are reproducible.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and
    multiple weights for a source are summed. Documents without words get no copies, and those whose
    priority is not a positive number get only the guaranteed copies. Duplicate rows tie in rank and
    are sampled together, like one long document. Existing columns with any of the four output names
    are overwritten.
    """
    if volume < 0 or max_copies < 1:
        raise InputError(
            "the volume must not be negative, and max_copies must be at least 1"
        )

    def compute_sizes(texts: pa.Array) -> list:
        return [count_words(texts)]

    sized_docs = with_arrow_columns(docs, ["text"], compute_sizes, {"size": "bigint"})
    join_key = {"source_key": _source_key()}
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    sampling_cols = {
        "words": F.col("size"),
        "priority": _clamp_non_negative(F.lit(1.0) if priority is None else priority),
        "luck": _log_odds(uniform),
    }
    sampling_units = materialize(
        sized_docs.select(*join_key.values(), *sampling_cols.values()).toDF(
            *join_key, *sampling_cols
        )
    )

    sources = _with_targets(
        _compute_source_sizes(sampling_units, weights), volume, max_copies
    )
    sources = materialize(
        sources.join(
            _compute_inclusion_scales(sampling_units, sources), "source_key", "left"
        )
    )
    sources = materialize(
        sources.join(
            _compute_sample_cutoffs(sampling_units, sources), "source_key", "left"
        )
    )
    is_sampled = (_bucket() < F.col("last_bucket")) | (
        _log_rank() <= F.col("last_rank")
    )
    copies = F.col("whole_copies") + F.coalesce(is_sampled, F.lit(False)).cast("int")
    output_cols = {
        "source_size": F.col("source_size"),
        "target": F.col("target"),
        "copies": F.when(F.col("words") > 0, copies).otherwise(0),
    }
    return with_lookup_columns(
        sized_docs, sources, join_key, output_cols, sampling_cols
    )


def explode_copies(plan: DataFrame) -> DataFrame:
    """Build the mix by repeating each row `copies` times, with a 1-based `copy` index."""
    selected = plan.filter(F.col("copies") > 0)
    return selected.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))


def _source_key() -> Column:
    """Return a null-safe join key for `source`."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _clamp_non_negative(value: Column) -> Column:
    return F.greatest(finite_or_null(value.cast("double")), F.lit(0.0))


def _log_odds(prob: Column) -> Column:
    return F.log(prob) - F.log1p(-prob)


def _log_rank() -> Column:
    """Return log(random odds / inclusion odds), or null if the document cannot be sampled."""
    prob = F.col("scale") * F.col("priority")
    return F.when(prob >= 1, _CERTAIN_LOG_RANK).when(
        prob > 0, F.col("luck") - _log_odds(prob)
    )


def _bucket() -> Column:
    return F.floor(_log_rank() * F.col("resolution"))


def _compute_source_sizes(sampling_units: DataFrame, weights: DataFrame) -> DataFrame:
    # Log-rank density is at most 1/4 regardless of priorities, which bounds the bucket size.
    # Ranks span about 16, so the square root gives about as many buckets as rows in the largest.
    max_bucket_rows = min(max_group_rows(sampling_units.sparkSession), _MAX_BUCKET_ROWS)
    resolution = F.greatest(
        F.count("*") / (4 * max_bucket_rows), F.sqrt(F.count("*")) / 8
    )
    sizes = sampling_units.groupBy("source_key").agg(
        F.sum("words").alias("source_size"), resolution.alias("resolution")
    )
    source_weights = weights.groupBy(_source_key().alias("source_key")).agg(
        F.sum(_clamp_non_negative(F.col("weight"))).alias("weight")
    )
    return materialize(
        sizes.join(source_weights, "source_key", "left").fillna({"weight": 0.0})
    )


def _with_targets(sources: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Add each source's `target`, split into `whole_copies` and a `remainder` in words.

    Uses water-filling: words per unit of weight increase until the uncapped sources absorb the
    remaining budget.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_copies)
    prev_level, level = -1.0, 0.0
    while prev_level < level < math.inf:
        prev_level = level
        is_capped = (weight > 0) & (cap <= level * weight)
        remaining_words, remaining_weight = sources.agg(
            F.sum(size) * volume
            - F.sum(F.when(is_capped, size).otherwise(0)) * max_copies,
            F.sum(F.when(~is_capped, weight)),
        ).first()
        level = remaining_words / remaining_weight if remaining_weight else math.inf
    target = F.when(weight > 0, F.least(cap, level * weight)).otherwise(0.0)
    whole_copies = F.zeroifnull(F.floor(F.try_divide(target, size))).cast("int")
    return sources.withColumns(
        {
            "target": target,
            "whole_copies": whole_copies,
            "remainder": target - whole_copies * size,
        }
    )


def _compute_inclusion_scales(
    sampling_units: DataFrame, sources: DataFrame
) -> DataFrame:
    """Find the `scale` at which sampling at min(1, scale * priority) averages the remainder.

    Assuming probability 1 for a set of documents overestimates the expected word count, unless it
    is the correct set. The scale is therefore the maximum over all splits between priority bands.
    It is rounded to single precision so that it does not depend on Spark's summation order.
    """
    bands = (
        sampling_units.filter((F.col("priority") > 0) & (F.col("words") > 0))
        .groupBy("source_key", F.floor(16 * F.log2("priority")).alias("band"))
        .agg(
            F.sum("words").alias("words"),
            F.sum(F.col("words") * F.col("priority")).alias("mass"),
        )
    )
    asc_window = Window.partitionBy("source_key").orderBy("band")
    desc_window = Window.partitionBy("source_key").orderBy(F.desc("band"))
    guaranteed_words = F.sum("words").over(desc_window) - F.col("words")
    scale = (F.col("remainder") - guaranteed_words) / F.sum("mass").over(asc_window)
    return (
        bands.join(sources, "source_key")
        .select("source_key", scale.cast("float").alias("scale"))
        .groupBy("source_key")
        .agg(F.max("scale").alias("scale"))
    )


def _compute_sample_cutoffs(sampling_units: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each source's sample cutoff: its `last_bucket` and the `last_rank` sampled from it."""
    ranked = (
        lookup_join(sampling_units, sources, ["source_key"])
        .select("source_key", "remainder", "words", _log_rank(), _bucket())
        .toDF("source_key", "remainder", "words", "rank", "bucket")
        .dropna()
    )

    def sum_preceding_words(order_col: str) -> Column:
        return F.sum("words").over(
            Window.partitionBy("source_key").orderBy(order_col)
        ) - F.col("words")

    cutoff_buckets = materialize(
        ranked.groupBy("source_key", "remainder", "bucket")
        .agg(F.sum("words").alias("words"))
        .withColumn("missing", F.col("remainder") - sum_preceding_words("bucket"))
        .filter(F.col("missing") > 0)
        .groupBy("source_key")
        .agg(F.max("bucket").alias("bucket"), F.min("missing").alias("missing"))
    )
    reduces_error = sum_preceding_words("rank") + F.col("words") / 2 < F.col("missing")
    return (
        lookup_join(ranked, cutoff_buckets, ["source_key", "bucket"])
        .groupBy("source_key", "bucket", "missing", "rank")
        .agg(F.sum("words").alias("words"))
        .withColumn("drawn_rank", F.when(reduces_error, F.col("rank")))
        .groupBy("source_key")
        .agg(
            F.max("bucket").alias("last_bucket"), F.max("drawn_rank").alias("last_rank")
        )
    )
