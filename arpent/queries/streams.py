"""Streaming queries. Each replays a stored feed through a job and returns the final result."""

from pyspark.sql import DataFrame, SparkSession

from arpent.operators.scratch import create_scratch_folder
from arpent.plans.transactions import reportable_sales
from arpent.rules import DEFAULT_RULES, Rules
from arpent.sources.tables import read_lines
from arpent.streaming.counts import CorrectedCounts, FilingDelay, SaleCounts
from arpent.streaming.feed import replay
from arpent.streaming.landing import LineLanding
from arpent.streaming.pricing import PriceAlerts, PricedTransactions, RunningReport

_LAST_LOADED_YEAR = max(DEFAULT_RULES.years)


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed exactly once, routing lines to sales, other deeds or quarantine."""
    return replay(LineLanding(spark, create_scratch_folder(spark)), data_dir)


def stream_sale_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running monthly sale counts per commune and property type."""
    return replay(SaleCounts(spark, create_scratch_folder(spark)), data_dir)


def stream_filing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute filing volume and delay per department over sliding seven-day windows."""
    return replay(FilingDelay(spark, create_scratch_folder(spark)), data_dir)


def stream_priced_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate and reprice transactions as their lines arrive."""
    return replay(PricedTransactions(spark, create_scratch_folder(spark)), data_dir)


def stream_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the current year's monthly report from the feed."""
    current_year_rules = Rules(years=(_LAST_LOADED_YEAR + 1,))
    return replay(
        RunningReport(spark, create_scratch_folder(spark), current_year_rules), data_dir
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming sales priced far from last year's median for their department and type."""
    baseline_rules = Rules(years=(_LAST_LOADED_YEAR,))
    past_sales = reportable_sales(
        read_lines(spark, data_dir), ["code_departement"], baseline_rules
    )
    return replay(
        PriceAlerts(spark, create_scratch_folder(spark), past_sales), data_dir
    )


def stream_corrected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of corrections to the monthly sale counts per department."""
    job = CorrectedCounts(
        spark, create_scratch_folder(spark), read_lines(spark, data_dir)
    )
    return replay(job, data_dir, "line_corrections")
