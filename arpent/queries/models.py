"""Fitted indices, predictions and scores."""

from pyspark.sql import DataFrame, SparkSession

from arpent.models import (
    forecast,
    imputation,
    indices,
    nowcast,
    segments,
    suspect_prices,
    valuation,
)
from arpent.operators.scratch import create_scratch_folder
from arpent.queries.analyses import repeat_sales
from arpent.queries.inputs import read_sales
from arpent.sources.tables import read_lines, read_table


def hedonic_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit quarterly national indices for houses and flats, controlling for size and commune."""
    sales = read_sales(
        spark, data_dir, "code_commune", "surface_totale_mutation", store=False
    )
    return indices.hedonic_price_index(sales)


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quarterly national price index on homes sold more than once."""
    return indices.repeat_sales_index(repeat_sales(spark, data_dir))


def valuation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on earlier years, then predict the latest year's home values."""
    sales = read_sales(spark, data_dir, *valuation.VALUATION_COLUMNS)
    communes = read_table(spark, data_dir, "communes")
    return valuation.evaluate_latest_year(
        sales, communes, create_scratch_folder(spark)
    ).predictions


def impute_built_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimated built area for every house and flat, for use where the real one is missing."""
    return imputation.impute_built_area(read_lines(spark, data_dir)).predictions


def commune_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster communes into five housing market segments."""
    return segments.commune_segments(read_sales(spark, data_dir, "code_commune"))


def sale_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly sale count forecasts against the latest year's actuals."""
    return forecast.sale_count_forecast(
        read_sales(spark, data_dir, "code_departement")
    ).predictions


def non_market_sale_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each sale has a nominal, mistyped or related-party price."""
    communes = read_table(spark, data_dir, "communes")
    return suspect_prices.non_market_sale_scores(read_lines(spark, data_dir), communes)


def nowcast_recent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate final counts and medians for months still subject to late-arriving deeds."""
    feed = read_table(spark, data_dir, "line_feed")
    return nowcast.nowcast_recent_months(feed, read_lines(spark, data_dir))
