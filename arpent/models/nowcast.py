"""Nowcast final monthly figures while late-arriving transactions are still outstanding."""

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arpent.functions.dates import period_label, utc_date
from arpent.models.forecast import seasonal_profile
from arpent.operators.order_statistics import median, summarise
from arpent.operators.scratch import materialize
from arpent.plans.areas import explode_by_level
from arpent.plans.calendar import explode_combinations
from arpent.plans.lines import sale_lines
from arpent.plans.transactions import reportable_sales
from arpent.rules import DEFAULT_RULES, DEPARTEMENT, NATION, Rules
from arpent.schema import AREA_KEY

_LEVELS = (DEPARTEMENT, NATION)
_SERIES_KEYS = [*AREA_KEY, "code_type_local"]

# Quantile used for the cutoff dates, and the threshold at which a month counts as complete.
_CUTOFF_QUANTILE = 0.99
# Prior weight of last year's level, in complete months of the current year.
_PRIOR_MONTHS = 2
# Prior weight of the year-to-date median, as an equivalent number of the month's own sales.
_PRIOR_SALES = 20


def nowcast_recent_months(
    feed: DataFrame,
    lines: DataFrame,
    rules: Rules = DEFAULT_RULES,
    as_of: date | None = None,
    n_months: int = 3,
) -> DataFrame:
    """Estimate final sale counts and medians for the last `n_months` and earlier incomplete months.

    All received lines are used. The last month is set by a high quantile of the sale dates, and
    delays are measured up to the same quantile of the sent dates, so outliers affect neither. For a
    backtest, `as_of` sets both cutoffs and excludes lines sent later, which still count towards
    `n_latest` and `median_latest`.

    Each month's `completeness` is estimated from observed reporting delays. The unreported part is
    estimated from the series' level and the seasonality of the loaded `lines` (Bornhuetter-Ferguson
    method), which is more stable than dividing a small count by its completeness.
    """
    dated_feed = feed.withColumn("sent_on", utc_date(F.col("sent_at")))
    deduplicated = materialize(dated_feed.dropDuplicates(["line_id"]))
    snapshot = deduplicated.where(F.col("sent_on") <= as_of) if as_of else deduplicated
    sale_cutoff, as_of = (
        (as_of, as_of) if as_of else _compute_cutoff_dates(deduplicated, rules)
    )
    current_rules = replace(rules, years=(sale_cutoff.year,))
    received = reportable_sales(
        snapshot, ["code_departement", "sale_date", "sent_on"], current_rules
    )
    latest = received
    if snapshot is not deduplicated:
        latest = reportable_sales(deduplicated, ["code_departement"], current_rules)
    historical_lines = lines.where(F.col("source_year") < sale_cutoff.year)
    history = reportable_sales(historical_lines, ["code_departement"], rules)
    last_year = history.where(
        F.col("source_year") == min(max(rules.years), sale_cutoff.year - 1)
    )

    series = _aggregate_sales(received, "so_far").join(
        _aggregate_sales(last_year, "last_year"), _SERIES_KEYS, "full"
    )
    join_keys = [*_SERIES_KEYS, "sale_month"]
    grid = (
        explode_combinations(
            series,
            source_year=[sale_cutoff.year],
            sale_month=range(1, sale_cutoff.month + 1),
        )
        .join(_aggregate_sales(received, "received", "sale_month"), join_keys, "left")
        .join(_aggregate_sales(latest, "latest", "sale_month"), join_keys, "left")
        .fillna(0, ["n_received", "n_latest", "n_last_year"])
        .withColumn(
            "completeness",
            _lookup_by_month(
                estimate_month_completeness(received, sale_cutoff.year, as_of)
            ),
        )
        .withColumn("season", _lookup_by_month(seasonal_profile(history)))
    )
    is_recent = F.col("sale_month") > sale_cutoff.month - n_months
    return (
        _with_estimates(grid)
        .where(is_recent | (F.col("completeness") < _CUTOFF_QUANTILE))
        .select(
            F.lit(as_of).alias("as_of"),
            period_label(),
            *_SERIES_KEYS,
            "completeness",
            *[
                f"{m}_{s}"
                for m in ("n", "median")
                for s in ("received", "estimated", "latest")
            ],
        )
    )


def estimate_month_completeness(
    received: DataFrame, year: int, as_of: date
) -> list[float]:
    """Estimate, for each month of `year`, the fraction of its sales reported by `as_of`.

    Delays are right-truncated: long ones are only observed for old sales. The reverse-time hazard
    estimator (Lawless, 1994) corrects for this by using only sales old enough to show each delay.
    """
    days = pd.date_range(date(year, 1, 1), date(year, 12, 31))
    sent_on = F.least("sent_on", F.lit(as_of))
    valid_sales = received.where(F.col("sale_date").between(days[0].date(), sent_on))
    durations = F.array(
        F.datediff(sent_on, "sale_date"), F.datediff(F.lit(as_of), "sale_date")
    )
    counts = np.zeros((2, len(days) + (as_of - days[0].date()).days))
    for pos, n_days, n in (
        valid_sales.select(F.posexplode(durations))
        .groupBy("pos", "col")
        .count()
        .collect()
    ):
        counts[pos, n_days] = n

    delay_counts, age_counts = counts
    n_at_risk = delay_counts.cumsum() - (age_counts.cumsum() - age_counts)
    # Add 1 to the denominator so a single early report cannot zero out all shorter delays.
    survival_factors = 1 - delay_counts / (n_at_risk + 1)
    delay_cdf = np.append(survival_factors[:0:-1].cumprod()[::-1], 1.0)

    ages = (pd.Timestamp(as_of) - days).days.to_numpy()
    daily_completeness = pd.Series(np.where(ages >= 0, delay_cdf[ages], 0.0))
    return daily_completeness.groupby(days.month).mean().tolist()


def _compute_cutoff_dates(lines: DataFrame, rules: Rules) -> tuple[date, date]:
    """Return the `_CUTOFF_QUANTILE` quantiles of the sale dates and the sent dates."""

    def compute_cutoff(date_col: str) -> Column:
        # The aggregation buffer holds one count per distinct date rather than every row.
        epoch_day = F.expr(
            f"percentile_disc({_CUTOFF_QUANTILE}) WITHIN GROUP (ORDER BY unix_date({date_col}))"
        )
        fallback_date = F.lit(date(max(rules.years) + 1, 1, 1))
        return F.coalesce(F.date_from_unix_date(epoch_day.cast("int")), fallback_date)

    sales = sale_lines(lines, rules).where(F.col("sale_date") <= F.col("sent_on"))
    return tuple(
        sales.agg(compute_cutoff("sale_date"), compute_cutoff("sent_on")).first()
    )


def _aggregate_sales(sales: DataFrame, suffix: str, *keys: str) -> DataFrame:
    measures = {f"n_{suffix}": F.count("*"), f"median_{suffix}": median("prix_m2")}
    return summarise(
        explode_by_level(sales, _LEVELS), [*_SERIES_KEYS, *keys], **measures
    )


def _lookup_by_month(values: list[float]) -> Column:
    return F.element_at(F.lit(values), F.col("sale_month"))


def _with_estimates(grid: DataFrame) -> DataFrame:
    n = F.col("n_received")
    completeness = F.col("completeness")
    window = Window.partitionBy(*_SERIES_KEYS)
    effective_months = (
        F.sum(completeness * F.col("season")).over(window) + _PRIOR_MONTHS
    )
    level = (
        F.sum(n).over(window) + F.col("n_last_year") * _PRIOR_MONTHS / 12
    ) / effective_months

    # Shrink only the unreported share towards the prior median, and less so as more sales arrive.
    prior = F.coalesce("median_so_far", "median_last_year")
    shrinkage = (1 - F.try_divide(n, "n_estimated")) * _PRIOR_SALES / (n + _PRIOR_SALES)
    observed = F.col("median_received")
    return grid.withColumn(
        "n_estimated", n + (1 - completeness) * level * F.col("season")
    ).withColumn(
        "median_estimated", F.coalesce(observed + shrinkage * (prior - observed), prior)
    )
