"""Exact medians and quantiles for groups of any size.

Spark's built-in exact percentile collects each group in a single task, which does not scale to
national aggregates. `summarise` therefore checks group sizes first:

* Groups that fit in one task are sorted there, in the same shuffle as the other aggregates.
* Larger groups are never collected. Their values are counted in a histogram, and only the bins
  that contain a target position are refined at higher resolution, down to individual values.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from arpent.functions.numbers import clamp
from arpent.operators.scratch import materialize
from arpent.operators.skew import find_hot_keys, key_hash, lookup_join, max_group_rows

# Bins per unit of ln|value| in each histogram pass. The range of doubles spans about a million
# first-pass bins. Each splits into a million final bins, which cover a few million doubles each.
_RESOLUTIONS = (2**10, 2**30)

# Shifts the logarithm of the smallest double above zero, so bin IDs can encode the value's sign.
_LOG_OFFSET = 746


@dataclass(frozen=True)
class OrderStatistic:
    """The value of `column` at a position among the sorted non-null values of a group.

    `position` maps the value count to a zero-based position, which is clamped to the valid range.
    Fractional positions are linearly interpolated between the two adjacent values.
    """

    column: str
    position: Callable[[Column], Column]

    def evaluate(self, size: Column, value_at: Callable[[Column], Column]) -> Column:
        """Compute the statistic over `size` values, using `value_at` to look them up by index."""
        position = self.bounded_position(size)
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        weight = position - F.floor(position)
        return F.when(low == high, low).otherwise((1 - weight) * low + weight * high)

    def bounded_position(self, size: Column) -> Column:
        """Return the position clamped to [0, size - 1]."""
        return clamp(self.position(size).cast("double"), 0, size - 1)


def quantile(column: str, p: float) -> OrderStatistic:
    """Define the quantile `p` of `column`, interpolated at position p * (n - 1)."""
    return OrderStatistic(column, lambda size: p * (size - 1))


def median(column: str) -> OrderStatistic:
    """Define the median of `column`: the middle value, or the average of the middle two."""
    return quantile(column, 0.5)


def pack_values(
    df: DataFrame, keys: Sequence[str], column: str, **aggregates: Column
) -> DataFrame:
    """Group by `keys`, collect `column` into arrays and materialize the result.

    When each value contributes to many groups, replicating arrays is much cheaper than replicating
    individual rows. A hot key produces one array per input partition that contains it.
    """
    hot_keys = find_hot_keys(df, keys)
    df = df.withColumn("_key_hash", key_hash(keys))
    salt_columns = []
    if hot_keys is not None:
        partition_id = F.when(F.col("_n_shards").isNotNull(), F.spark_partition_id())
        df = df.join(hot_keys, "_key_hash", "left").withColumn("_task", partition_id)
        salt_columns = ["_task"]
    packed_df = df.groupBy("_key_hash", *keys, *salt_columns).agg(
        F.collect_list(column).alias(column),
        *[a.alias(name) for name, a in aggregates.items()],
    )
    return materialize(packed_df.drop("_key_hash", *salt_columns))


def summarise(
    df: DataFrame, keys: Sequence[str], **measures: Column | OrderStatistic
) -> DataFrame:
    """Aggregate like `df.groupBy(keys).agg(...)`, with support for exact order statistics.

    `df` is scanned more than once: pass a materialized DataFrame or a narrow transformation of
    one. If all statistics use the same column, it may contain arrays from `pack_values`.
    """
    statistics = {
        name: m for name, m in measures.items() if isinstance(m, OrderStatistic)
    }
    aggregates = [
        m.alias(name) for name, m in measures.items() if name not in statistics
    ]
    packed_column = next(
        (c for c in _value_columns(statistics) if _is_packed(df, c)), None
    )
    hot_keys = find_hot_keys(
        df, keys, weight=F.size(packed_column) if packed_column else 1
    )
    df = df.withColumn("_key_hash", key_hash(keys))
    if hot_keys is None:
        return _summarise_by_sorting(df, keys, aggregates, statistics).select(
            *keys, *measures
        )

    small_groups = _summarise_by_sorting(
        df.join(hot_keys, "_key_hash", "left_anti"), keys, aggregates, statistics
    )
    hot_rows = df.join(hot_keys, "_key_hash", "left_semi").withColumn(
        "_group", F.struct(*keys)
    )
    hot_values = (
        hot_rows.withColumn(packed_column, F.explode(packed_column))
        if packed_column
        else hot_rows
    )
    large_groups = (
        hot_rows.groupBy(*keys)
        .agg(F.struct(*keys).alias("_group"), *aggregates)
        .join(_select_by_counting(hot_values, statistics), "_group", "left")
    )
    return small_groups.select(*keys, *measures).unionByName(
        large_groups.select(*keys, *measures)
    )


def _value_columns(statistics: Mapping[str, OrderStatistic]) -> list[str]:
    return sorted({statistic.column for statistic in statistics.values()})


def _is_packed(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, ArrayType)


def _summarise_by_sorting(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    statistics: Mapping[str, OrderStatistic],
) -> DataFrame:
    """Compute aggregates and order statistics for groups known to fit in a single task."""

    def collect_sorted(column: str) -> Column:
        values = F.collect_list(column)
        return F.sort_array(F.flatten(values) if _is_packed(df, column) else values)

    def compute_statistic(statistic: OrderStatistic) -> Column:
        values = F.col(f"_sorted_{statistic.column}")
        return statistic.evaluate(
            F.size(values), lambda index: F.get(values, index.cast("int"))
        )

    sorted_values = [
        collect_sorted(c).alias(f"_sorted_{c}") for c in _value_columns(statistics)
    ]
    # Spark sorts rows by grouping key to collect them, which is fastest with a leading hash key.
    groups = df.groupBy("_key_hash", *keys).agg(*sorted_values, *aggregates)
    return groups.withColumns(
        {name: compute_statistic(s) for name, s in statistics.items()}
    )


def _select_by_counting(
    df: DataFrame, statistics: Mapping[str, OrderStatistic]
) -> DataFrame:
    """Compute the order statistics of each `_group` by iterative histogram refinement."""
    value = F.col("_value")
    values = (
        df.unpivot("_group", _value_columns(statistics), "_column", "_value")
        .filter(value.isNotNull())
        .withColumns({"_before": F.lit(0), "_size": F.lit(None).cast("bigint")})
    )
    signed_log = F.zeroifnull(F.signum(value) * (F.log(F.abs(value)) + _LOG_OFFSET))
    for resolution in _RESOLUTIONS:
        values = values.withColumn("_bin", F.rint(signed_log * resolution))
        bins = materialize(_find_target_bins(values, statistics))
        values = lookup_join(
            values.drop("_before", "_size"),
            bins.drop("_count"),
            ["_group", "_column", "_bin"],
        )
        if bins.filter(F.col("_count") > max_group_rows(df.sparkSession)).isEmpty():
            break

    # Each group reduces to at most two values per statistic, each with its range of positions.
    target_bins = _find_target_bins(values.withColumn("_bin", value), statistics)
    entry = F.struct("_column", "_bin", "_before", "_count", "_size")
    groups = target_bins.groupBy("_group").agg(F.collect_list(entry).alias("_found"))

    def compute_statistic(statistic: OrderStatistic) -> Column:
        entries = F.filter("_found", lambda e: e["_column"] == statistic.column)

        def value_at(position: Column) -> Column:
            matches = F.filter(
                entries,
                lambda e: _contains_position(e["_before"], e["_count"], position),
            )
            return F.get(matches, 0)["_bin"]

        return statistic.evaluate(F.get(entries, 0)["_size"], value_at)

    return groups.select(
        "_group", *[compute_statistic(s).alias(name) for name, s in statistics.items()]
    )


def _find_target_bins(
    values: DataFrame, statistics: Mapping[str, OrderStatistic]
) -> DataFrame:
    """Count the values per `_bin` and keep the bins containing any statistic's target position.

    `_before` is the number of smaller values in the group and `_size` is the group's total count.
    On input, they refer to the value's parent bin from the previous pass, if there is one.
    """
    parent_window = Window.partitionBy("_group", "_column", "_before")
    cumulative_window = parent_window.orderBy("_bin").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bins = (
        values.groupBy("_group", "_column", "_size", "_before", "_bin")
        .agg(F.count("*").alias("_count"))
        .withColumns(
            {
                "_size": F.coalesce("_size", F.sum("_count").over(parent_window)),
                "_before": F.col("_before")
                + F.sum("_count").over(cumulative_window)
                - F.col("_count"),
            }
        )
    )
    conditions = [
        (F.col("_column") == s.column)
        & _contains_position(
            F.col("_before"),
            F.col("_count"),
            round_fn(s.bounded_position(F.col("_size"))),
        )
        for s in statistics.values()
        for round_fn in (F.floor, F.ceil)
    ]
    return bins.filter(reduce(or_, conditions))


def _contains_position(start: Column, count: Column, position: Column) -> Column:
    return (start <= position) & (position < start + count)
