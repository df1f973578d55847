"""Time series of prices and sales volume. `sales` is always the output of `reportable_sales`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arpent.functions.dates import month_label, period_index, quarter_label
from arpent.operators.order_statistics import median, pack_values, quantile, summarise
from arpent.plans.areas import COARSE_LEVELS, explode_by_level, code_columns
from arpent.plans.calendar import fill_missing_months
from arpent.rules import ALL, DEFAULT_RULES, Rules
from arpent.schema import AREA_KEY, PERIOD_KEY


def longer_period_stats(sales: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute quarterly, yearly and all-time means and exact quartiles per geographic level."""
    labels = F.array("quarter", F.col("source_year").cast("string"), F.lit(ALL))
    packed = pack_values(
        sales.withColumn("quarter", quarter_label(period_index())),
        ["quarter", "source_year", *code_columns(rules.levels), "code_type_local"],
        "prix_m2",
        total=F.sum("prix_m2"),
        value=F.sum("valeur_fonciere"),
        surface=F.sum("surface_totale_mutation"),
    )
    return summarise(
        explode_by_level(
            packed.withColumn("period_label", F.explode(labels)), rules.levels
        ),
        ["period_label", *AREA_KEY, "code_type_local"],
        **_packed_count_and_mean(),
        pooled_prix_m2=F.try_divide(F.sum("value"), F.sum("surface")),
        q1_prix_m2=quantile("prix_m2", 0.25),
        median_prix_m2=median("prix_m2"),
        q3_prix_m2=quantile("prix_m2", 0.75),
    )


def rolling_year_median(sales: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the mean and exact median price over the 12-month window ending in each month."""
    last_period = F.lit(12 * max(rules.years) + 11)
    window_ends = F.sequence(period_index(), F.least(period_index() + 11, last_period))
    group_keys = [*PERIOD_KEY, *code_columns(COARSE_LEVELS), "code_type_local"]
    packed = pack_values(sales, group_keys, "prix_m2", total=F.sum("prix_m2"))
    stats = summarise(
        explode_by_level(packed, COARSE_LEVELS).withColumn(
            "period", F.explode(window_ends)
        ),
        ["period", *AREA_KEY, "code_type_local"],
        **_packed_count_and_mean(),
        median_prix_m2=median("prix_m2"),
    )
    return stats.select(month_label(F.col("period")).alias("annee_mois"), "*").drop(
        "period"
    )


def _packed_count_and_mean() -> dict[str, Column]:
    n_priced = F.sum(F.size("prix_m2"))
    return {"n_priced": n_priced, "mean_prix_m2": F.sum("total") / n_priced}


def year_on_year_change(sales: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare monthly sale counts and median prices year on year, by department and type."""
    series_keys = ["code_departement", "code_type_local"]
    monthly_stats = summarise(
        sales.dropna(subset="code_departement").withColumn("period", period_index()),
        [*series_keys, "period"],
        n_priced=F.count("*"),
        median_prix_m2=median("prix_m2"),
    )
    prior_year_window = (
        Window.partitionBy(*series_keys).orderBy("period").rangeBetween(-12, -12)
    )
    return (
        fill_missing_months(monthly_stats, series_keys, rules.years)
        .select(
            month_label(F.col("period")).alias("annee_mois"),
            *series_keys,
            "n_priced",
            F.max("n_priced").over(prior_year_window).alias("n_year_before"),
            "median_prix_m2",
            F.max("median_prix_m2").over(prior_year_window).alias("median_year_before"),
        )
        .filter(F.col("n_year_before").isNotNull())
        .withColumn("count_ratio", F.try_divide("n_priced", "n_year_before"))
        .withColumn("price_ratio", F.try_divide("median_prix_m2", "median_year_before"))
    )


def monthly_counts(
    sales: DataFrame, keys: list[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count sales (n_priced) by non-null `keys` and `period` index, filling missing months."""
    counts = (
        sales.dropna(subset=keys)
        .groupBy(*keys, period_index().alias("period"))
        .agg(F.count("*").alias("n_priced"))
    )
    return fill_missing_months(counts, keys, rules.years)


def seasonally_adjusted_counts(
    sales: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Seasonally adjust monthly department counts using the ratio-to-moving-average method."""
    window = Window.partitionBy("code_departement").orderBy("period")
    window_13m = window.rangeBetween(-6, 6)
    window_11m = window.rangeBetween(-5, 5)
    # Centred 2x12 moving average: the two end months are in only one sum, so they get half weight.
    moving_average = (
        F.sum("n_priced").over(window_13m) + F.sum("n_priced").over(window_11m)
    ) / 24
    month_window = Window.partitionBy("code_departement", F.pmod("period", 12))
    return (
        monthly_counts(sales, ["code_departement"], rules)
        .withColumn(
            "trend", F.when(F.count("*").over(window_13m) == 13, moving_average)
        )
        .select(
            month_label(F.col("period")).alias("annee_mois"),
            "code_departement",
            "n_priced",
            "trend",
            F.avg(F.try_divide("n_priced", "trend"))
            .over(month_window)
            .alias("seasonal_factor"),
        )
        .withColumn("adjusted_count", F.try_divide("n_priced", "seasonal_factor"))
    )


def mix_adjusted_index(sales: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute a quarterly price index per department, stratified by commune and property type.

    Each stratum's median is divided by its first-year median and weighted by its first-year sale
    count, so changes in the sales mix across strata do not affect the index.
    """
    stratum_keys = ["code_departement", "code_commune", "code_type_local"]
    is_base = F.col("quarter_label") == "base"
    base_label = F.when(F.col("source_year") == min(rules.years), "base")
    labels = F.array_compact(F.array(quarter_label(period_index()), base_label))
    valid_sales = sales.filter(F.col("prix_m2") > 0).dropna(subset=stratum_keys)
    medians = summarise(
        valid_sales.withColumn("quarter_label", F.explode(labels)),
        [*stratum_keys, "quarter_label"],
        n_priced=F.count("*"),
        price=median("prix_m2"),
    )

    def get_baseline(column: str, *keys: str) -> Column:
        return F.max(F.when(is_base, F.col(column))).over(Window.partitionBy(*keys))

    mean_price_ratio = F.sum(F.col("weight") * F.col("relative")) / F.sum("weight")
    return (
        medians.withColumn("weight", get_baseline("n_priced", *stratum_keys))
        .withColumn("relative", F.col("price") / get_baseline("price", *stratum_keys))
        .filter(F.col("weight").isNotNull())
        .groupBy("code_departement", "quarter_label")
        .agg(
            F.count("*").alias("n_strata"),
            (100 * mean_price_ratio).alias("price_index"),
            F.sum("weight").alias("weight"),
        )
        .withColumn(
            "weight_covered",
            F.col("weight") / get_baseline("weight", "code_departement"),
        )
        .filter(~is_base)
        .drop("weight")
    )
