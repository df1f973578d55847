"""Forecast monthly sale counts a year ahead."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arpent.functions.dates import month_label
from arpent.models.additive import Evaluation
from arpent.operators.scratch import materialize
from arpent.plans.trends import monthly_counts
from arpent.rules import DEFAULT_RULES, Rules
from arpent.schema import PERIOD_KEY

log = logging.getLogger(__name__)


def seasonal_profile(sales: DataFrame) -> list[float]:
    """Return the national seasonal index of each month from January, where 1 is an average month.

    Using the median across years makes the profile robust to a single anomalous year.
    """
    ratio = F.col("count") / F.avg("count").over(Window.partitionBy("source_year"))
    monthly = (
        sales.groupBy(*PERIOD_KEY).count().select("sale_month", ratio.alias("relative"))
    )
    profile = dict(monthly.groupBy("sale_month").agg(F.median("relative")).collect())
    return [profile.get(month, 1.0) for month in range(1, 13)]


def sale_count_forecast(
    sales: DataFrame, rules: Rules = DEFAULT_RULES, yearly_decay: float = 0.5
) -> Evaluation:
    """Forecast the last of `rules.years` from earlier years, by department and property type.

    A single series is too noisy to estimate seasonality, so each uses the national profile scaled
    by its own level. The level weights each year `yearly_decay` times the next and has no trend, as
    sales are cyclical. Errors are sums of absolute differences; the baseline is seasonal naive
    (the same month of the previous year).
    """
    holdout_year = max(rules.years)
    series_keys = ["code_departement", "code_type_local"]
    window = Window.partitionBy(*series_keys)
    n_priced = F.col("n_priced")
    years_back = holdout_year - F.floor(F.col("period") / 12)
    profile = seasonal_profile(sales.filter(F.col("source_year") < holdout_year))
    seasonality = F.get(F.lit(profile), F.pmod("period", 12).cast("int"))

    # A month with no sales anywhere is missing data, so exclude it from the level estimate.
    has_data = F.sum(n_priced).over(Window.partitionBy("period")) > 0
    weight = F.when((years_back > 0) & has_data, F.pow(F.lit(yearly_decay), years_back))
    level = F.try_divide(
        F.sum(F.col("weight") * n_priced).over(window),
        F.sum(F.col("weight") * seasonality).over(window),
    )
    prev_year_window = window.orderBy("period").rangeBetween(-12, -12)
    forecasts = materialize(
        monthly_counts(sales, series_keys, rules)
        .withColumn("weight", weight)
        .withColumns(
            {"level": level, "naive_count": F.max(n_priced).over(prev_year_window)}
        )
        .filter((years_back == 0) & (F.col("level") > 0))
        .select(
            month_label(F.col("period")).alias("annee_mois"),
            *series_keys,
            n_priced,
            "naive_count",
            _approx_poisson_median(F.col("level") * seasonality).alias(
                "forecast_count"
            ),
        )
    )
    errors = [
        F.sum(F.abs(F.col(name) - n_priced))
        for name in ("forecast_count", "naive_count")
    ]
    model_error, naive_error = forecasts.agg(*errors).first()
    log.info(
        "total error in %d: forecast %s, naive counts %s",
        holdout_year,
        model_error,
        naive_error,
    )
    return Evaluation(forecasts, model_error, naive_error)


def _approx_poisson_median(mean: Column) -> Column:
    """Approximate the Poisson median (Choi, 1994), which minimises expected absolute error."""
    return F.greatest(F.floor(mean + 1 / 3 - 0.02 / mean), F.lit(0)).cast("double")
