"""Date spines and gap filling, so that periods without sales still get a row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.functions.dates import period_indexes
from arpent.rules import DEFAULT_RULES, Rules


def explode_combinations(df: DataFrame, **values_by_column: Sequence[int]) -> DataFrame:
    """Explode each row over the Cartesian product of small value lists, added as columns."""
    for name, values in values_by_column.items():
        df = df.withColumn(name, F.explode(F.lit(list(values))))
    return df


def reported_years(spark: SparkSession, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one source_year row for each year in `rules.years`."""
    return explode_combinations(
        spark.range(1, numPartitions=1), source_year=rules.years
    ).drop("id")


def reported_months(spark: SparkSession, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one (source_year, sale_month) row for each month in `rules.years`."""
    return explode_combinations(reported_years(spark, rules), sale_month=range(1, 13))


def fill_missing_months(
    monthly: DataFrame, series_key: Sequence[str], years: Sequence[int]
) -> DataFrame:
    """Gap-fill each series to one row per `period` index in `years`; n_priced is 0 on added rows.

    `monthly` has one row per series and period, so each collected map is bounded by the month count.
    """
    measures = [
        column for column in monthly.columns if column not in (*series_key, "period")
    ]
    by_period = F.map_from_entries(
        F.collect_list(F.struct("period", F.struct(*measures)))
    )
    return (
        monthly.groupBy(*series_key)
        .agg(by_period.alias("by_period"))
        .withColumn("period", F.explode(period_indexes(years)))
        .withColumn("measures", F.try_element_at("by_period", "period"))
        .select(*series_key, "period", "measures.*")
        .fillna(0, ["n_priced"])
    )
