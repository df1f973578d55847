"""Intermediate steps of the pricing pipeline, for tracing a metric back to its source rows."""

from pyspark.sql import DataFrame, SparkSession

from arpent.plans.labels import with_type_labels
from arpent.plans.lines import sale_lines
from arpent.plans.transactions import (
    count_lines_per_type,
    build_transactions,
    without_mixed,
)
from arpent.schema import LINE_COLUMNS, TRANSACTION_KEY
from arpent.sources.tables import read_lines

_SALE_LINE_COLUMNS = [*LINE_COLUMNS, "code_section", "sale_month"]


def filter_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that qualify as sales, with their cadastral section and sale month."""
    return sale_lines(read_lines(spark, data_dir)).select(*_SALE_LINE_COLUMNS)


def rows_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per transaction and property type, as used to detect mixed transactions."""
    return count_lines_per_type(filter_sales(spark, data_dir))


def exclude_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sale lines, excluding those of mixed transactions."""
    return without_mixed(filter_sales(spark, data_dir)).select(*_SALE_LINE_COLUMNS)


def total_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total built area (the unit price denominator) per non-mixed transaction."""
    unmixed = build_transactions(filter_sales(spark, data_dir)).filter("NOT is_mixed")
    return unmixed.select(*TRANSACTION_KEY, "surface_totale_mutation")


def first_row_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's first line, which sets its price, type, month and location."""
    return build_transactions(filter_sales(spark, data_dir), _SALE_LINE_COLUMNS).select(
        *_SALE_LINE_COLUMNS
    )


def attach_type_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's original type label and the labels looked up by year and type code."""
    source_columns = ["line_id", "source_year", "code_type_local", "type_local"]
    labelled = with_type_labels(read_lines(spark, data_dir).select(*source_columns))
    return labelled.select(*source_columns, "usual_label", "dictionary_label")
