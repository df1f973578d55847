"""Comparisons of each sale with earlier sales. `sales` is always the output of `reportable_sales`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arpent.functions.dates import month_label, period_index, period_label
from arpent.functions.geo import is_valid_position
from arpent.operators.nearest import find_nearest_earlier
from arpent.operators.order_statistics import median, quantile, summarise
from arpent.operators.scratch import materialize
from arpent.operators.skew import lookup_join
from arpent.plans.transactions import is_single_home
from arpent.rules import DEFAULT_RULES, HOME_TYPES, HOUSE, Rules
from arpent.schema import TRANSACTION_KEY

# Composite key for a home, as the source data has no home identifier.
_HOME_KEY = ["id_parcelle", "code_type_local", "lot1_numero", "surface_reelle_bati"]

# The columns of `reportable_sales` that `repeat_sales` reads.
REPEAT_SALE_COLUMNS = [
    *_HOME_KEY,
    "line_id",
    "sale_date",
    "valeur_fonciere",
    "n_premises",
]


def repeat_sales(sales: DataFrame) -> DataFrame:
    """Pair each sale of a home with its previous sale, adding the holding period and price ratio."""
    is_identified = (
        F.col("id_parcelle").isNotNull()
        & (F.col("surface_reelle_bati") > 0)
        & ((F.col("code_type_local") == HOUSE) | F.col("lot1_numero").isNotNull())
    )
    has_date_and_price = F.col("sale_date").isNotNull() & (F.col("valeur_fonciere") > 0)
    # Deduplicate to one sale per home and day first, which bounds the size of each window partition.
    daily_sales = (
        sales.filter(is_single_home() & is_identified & has_date_and_price)
        .groupBy(*_HOME_KEY, "sale_date")
        .agg(
            F.min("line_id").alias("line_id"),
            F.min_by("valeur_fonciere", "line_id").alias("price"),
        )
    )
    home_window = Window.partitionBy(*_HOME_KEY).orderBy("sale_date")
    previous_date = F.lag("sale_date").over(home_window)
    return daily_sales.select(
        "line_id",
        F.lag("line_id").over(home_window).alias("previous_line_id"),
        "id_parcelle",
        "code_type_local",
        "sale_date",
        previous_date.alias("previous_date"),
        F.datediff("sale_date", previous_date).alias("days_held"),
        (F.col("price") / F.lag("price").over(home_window)).alias("price_ratio"),
    ).filter(F.col("previous_line_id").isNotNull())


def resale_gains(pairs: DataFrame) -> DataFrame:
    """Summarise gains on the `pairs` from `repeat_sales` by resale year, type and full years held.

    A gain is the price change as a share of the purchase price. Large gains over a short holding
    period suggest renovation or speculation rather than market movement.
    """
    group_key = ["sale_year", "code_type_local", "years_held"]
    gains = pairs.select(
        F.year("sale_date").alias("sale_year"),
        "code_type_local",
        F.floor(F.col("days_held") / 365).cast("int").alias("years_held"),
        (F.col("price_ratio") - 1).alias("gain"),
    )
    return summarise(
        materialize(gains),
        group_key,
        n_resales=F.count("*"),
        loss_share=F.count_if(F.col("gain") < 0) / F.count("*"),
        q1_gain=quantile("gain", 0.25),
        median_gain=median("gain"),
        q3_gain=quantile("gain", 0.75),
    )


def comparable_sales(
    sales: DataFrame, k: int = 5, max_distance_m: int = 1000, max_age_days: int = 365
) -> DataFrame:
    """Find the `k` nearest earlier sales of the same type for each house or flat sale."""
    points = sales.filter(
        F.col("code_type_local").isin(*HOME_TYPES)
        & F.col("sale_date").isNotNull()
        & (F.col("prix_m2") > 0)
        & is_valid_position(F.col("longitude"), F.col("latitude"))
    ).select(
        F.col("line_id").alias("id"),
        F.col("code_type_local").alias("kind"),
        F.unix_date("sale_date").alias("day"),
        "longitude",
        "latitude",
        F.col("prix_m2").alias("value"),
    )
    return find_nearest_earlier(
        points, k, max_distance_m, max_age_days
    ).withColumnsRenamed(
        {
            "id": "line_id",
            "neighbour_id": "comparable_line_id",
            "value": "comparable_prix_m2",
        }
    )


def price_against_last_median(
    sales: DataFrame, rules: Rules = DEFAULT_RULES, min_sales: int = 3
) -> DataFrame:
    """Compare each sale with its commune's median in the latest earlier month with enough sales."""
    series_key = ["code_commune", "code_type_local"]
    sales_with_period = sales.withColumn("period", period_index())
    medians = summarise(
        sales_with_period.dropna(subset="code_commune"),
        [*series_key, "period"],
        n_priced=F.count("*"),
        benchmark_prix_m2=median("prix_m2"),
    ).filter(F.col("n_priced") >= min_sales)

    # Explode each median over the months it applies to, turning the as-of join into an equi-join.
    series_window = Window.partitionBy(*series_key).orderBy("period")
    last_valid_period = F.lead("period", 1, 12 * (max(rules.years) + 1)).over(
        series_window
    )
    benchmarks = medians.withColumn("last_served", last_valid_period).select(
        *series_key,
        month_label(F.col("period")).alias("benchmark_month"),
        "benchmark_prix_m2",
        F.explode(F.sequence(F.col("period") + 1, "last_served")).alias("served"),
    )
    benchmarks = materialize(benchmarks.withColumnRenamed("served", "period"))
    return lookup_join(
        sales_with_period, benchmarks, [*series_key, "period"], "left"
    ).select(
        *TRANSACTION_KEY,
        period_label(),
        "prix_m2",
        "benchmark_month",
        "benchmark_prix_m2",
        F.try_divide("prix_m2", "benchmark_prix_m2").alias("price_ratio"),
    )
