"""Price distributions and statistics that are robust to nominal and mistyped prices.

`sales` is always the output of `reportable_sales`.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arpent.functions.conditions import first_match
from arpent.functions.dates import period_label
from arpent.functions.numbers import clamp
from arpent.operators.order_statistics import (
    OrderStatistic,
    median,
    quantile,
    summarise,
)
from arpent.operators.scratch import materialize
from arpent.operators.skew import lookup_join
from arpent.plans.areas import COARSE_LEVELS, explode_by_level
from arpent.schema import AREA_KEY, REPORT_KEY, TRANSACTION_KEY

_PEERS = ["source_year", "code_departement", "code_type_local"]

# Prevents floating-point error from dropping a value that lies exactly on a clipping bound.
_CLIP_TOLERANCE = 1e-12


def price_histogram(
    sales: DataFrame, bin_width: int = 500, last_bin: int = 30
) -> DataFrame:
    """Compute counts and shares by price bin; -1 holds negative prices, `last_bin` any overflow."""
    group_keys = [*AREA_KEY, "code_type_local"]
    bin_no = F.floor(clamp(F.col("prix_m2") / bin_width, -1, last_bin)).cast("int")
    window = Window.partitionBy(*group_keys)
    total = F.sum("n_priced").over(window)
    return (
        explode_by_level(sales.withColumn("bin_no", bin_no), COARSE_LEVELS)
        .groupBy(*group_keys, "bin_no")
        .agg(F.count("*").alias("n_priced"))
        .withColumn("bin_share", F.col("n_priced") / total)
        .withColumn(
            "cumulative_share", F.sum("n_priced").over(window.orderBy("bin_no")) / total
        )
    )


def price_outliers(
    sales: DataFrame, min_peers: int = 10, iqr_factor: float = 1.5
) -> DataFrame:
    """Return the sales outside Tukey's fences for their year, department and type."""
    located_sales = sales.dropna(subset="code_departement")
    quartiles = summarise(
        located_sales,
        _PEERS,
        q1=quantile("prix_m2", 0.25),
        q3=quantile("prix_m2", 0.75),
        n_peers=F.count("*"),
    ).filter(F.col("n_peers") >= min_peers)
    price = F.col("prix_m2")
    q1 = F.col("q1")
    q3 = F.col("q3")
    side = first_match(
        low=price < q1 - iqr_factor * (q3 - q1),
        high=price > q3 + iqr_factor * (q3 - q1),
    )
    return (
        lookup_join(located_sales, materialize(quartiles), _PEERS)
        .select(
            *TRANSACTION_KEY, *_PEERS[1:], price, q1, q3, "n_peers", side.alias("side")
        )
        .filter(F.col("side").isNotNull())
    )


def trimmed_price_stats(sales: DataFrame) -> DataFrame:
    """Compute monthly mean prices, both untrimmed and with 10% trimmed from each tail."""

    def trim_count(n: Column) -> Column:
        return F.floor(n / 10)

    group_keys = [*REPORT_KEY, "code_type_local"]
    prices = explode_by_level(sales.select("*", period_label()), COARSE_LEVELS).select(
        *group_keys, "prix_m2"
    )
    stats = materialize(
        summarise(
            prices,
            group_keys,
            n_priced=F.count("*"),
            n_kept=F.count("*") - 2 * trim_count(F.count("*")),
            mean_prix_m2=F.avg("prix_m2"),
            lowest_kept=OrderStatistic("prix_m2", trim_count),
            highest_kept=OrderStatistic("prix_m2", lambda n: n - 1 - trim_count(n)),
        )
    )
    # Sum the winsorized prices, then subtract the clamped tails, to avoid ranking the rows.
    low = F.col("lowest_kept")
    high = F.col("highest_kept")
    bounds = stats.filter(F.col("n_kept") < F.col("n_priced")).select(
        *group_keys, low, high
    )
    tail_total = trim_count(F.count("*")) * (F.max(low) + F.max(high))
    totals = (
        lookup_join(prices, bounds, group_keys)
        .groupBy(*group_keys)
        .agg(
            (F.sum(clamp(F.col("prix_m2"), low, high)) - tail_total).alias("kept_total")
        )
    )
    trimmed_mean = F.coalesce(F.col("kept_total") / F.col("n_kept"), "mean_prix_m2")
    return stats.join(totals, group_keys, "left").select(
        *group_keys,
        "n_priced",
        "n_kept",
        "mean_prix_m2",
        trimmed_mean.alias("trimmed_mean"),
        low,
        high
    )


def clipped_price_stats(sales: DataFrame, n_sigma: float = 3.0) -> DataFrame:
    """Compute price statistics by year, department and type after sigma clipping log prices.

    A group's retained prices always form a contiguous range, so each iteration is one aggregation
    over the groups that have not converged, and passes only their bounds to the next.
    """
    valid_sales = sales.filter(F.col("prix_m2") > 0).dropna(subset="code_departement")
    prices = valid_sales.select(*_PEERS, "prix_m2", F.log("prix_m2").alias("log_price"))
    min_log = F.min("log_price")
    mean_log = F.avg("log_price")
    max_log = F.max("log_price")
    threshold = n_sigma * F.stddev_pop("log_price") + _CLIP_TOLERANCE

    retained = prices.withColumn("n_priced", F.lit(None).cast("bigint"))
    converged_stats = []
    for iteration in count():
        stats = materialize(
            retained.groupBy(*_PEERS).agg(
                F.coalesce(F.max("n_priced"), F.count("*")).alias("n_priced"),
                F.count("*").alias("n_kept"),
                F.lit(iteration).alias("n_rounds"),
                F.exp(mean_log).alias("geometric_mean"),
                F.min("prix_m2").alias("lowest_kept"),
                F.max("prix_m2").alias("highest_kept"),
                F.greatest(min_log, mean_log - threshold).alias("low"),
                F.least(max_log, mean_log + threshold).alias("high"),
                (
                    (min_log < mean_log - threshold) | (max_log > mean_log + threshold)
                ).alias("loses"),
            )
        )
        converged_stats.append(
            stats.filter(~F.col("loses")).drop("low", "high", "loses")
        )
        bounds = stats.filter("loses").select(*_PEERS, "n_priced", "low", "high")
        if bounds.isEmpty():
            return reduce(DataFrame.union, converged_stats)
        in_bounds = F.col("log_price").between(F.col("low"), F.col("high"))
        retained = lookup_join(prices, bounds, _PEERS).filter(in_bounds)


def median_confidence_interval(
    sales: DataFrame, min_sales: int = 10, z: float = 1.96
) -> DataFrame:
    """Compute yearly commune medians with distribution-free confidence intervals.

    The number of prices below the true median is binomial, which determines the ranks of the
    interval bounds. A `z` of 1.96 gives 95% confidence.
    """

    def lower_bound_index(n: Column) -> Column:
        return F.rint((n - z * F.sqrt(n)) / 2) - 1

    return summarise(
        sales.dropna(subset="code_commune"),
        ["source_year", "code_commune", "code_type_local"],
        n_priced=F.count("*"),
        median_prix_m2=median("prix_m2"),
        ci_low=OrderStatistic("prix_m2", lower_bound_index),
        ci_high=OrderStatistic("prix_m2", lambda n: n - 1 - lower_bound_index(n)),
    ).filter(F.col("n_priced") >= min_sales)
