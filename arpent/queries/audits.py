"""Data quality checks on the input lines and audits of what the report excludes."""

from pyspark.sql import DataFrame, SparkSession

from arpent.plans import accounting, deeds, labels, quality
from arpent.sources.tables import read_lines, read_table


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per year at each stage: sale lines, non-mixed sale lines and first lines."""
    return accounting.stage_counts(read_lines(spark, data_dir))


def pricing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each year's lines included in the price statistics, and those excluded by reason."""
    return accounting.pricing_funnel(read_lines(spark, data_dir))


def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the national sale count with the sum of the department counts."""
    return accounting.count_reconciliation(read_lines(spark, data_dir))


def unreported_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas and months that have sales but are missing from the report."""
    return accounting.unreported_areas(read_lines(spark, data_dir))


def first_line_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales left unpriced only because their first line is an outbuilding or land."""
    return accounting.first_line_bias(read_lines(spark, data_dir))


def type_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and column-name slug for each year and property type code."""
    return labels.type_dictionary(read_lines(spark, data_dir))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines with a mismatched type code and label."""
    return labels.label_conflicts(read_lines(spark, data_dir))


def sale_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale lines whose date fails strict mode, is filtered out or falls in another year."""
    return quality.sale_date_audit(read_lines(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the core columns by year to detect data drift and corruption."""
    return quality.column_profile(read_lines(spark, data_dir))


def geo_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate department, commune and parcel codes against each other and the reference tables."""
    ref_tables = [
        read_table(spark, data_dir, n) for n in ("departements", "communes", "parcels")
    ]
    return quality.geo_code_audit(read_lines(spark, data_dir), *ref_tables)


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find month ranges in which a department has no sales, suggesting missing source data."""
    departements = read_table(spark, data_dir, "departements")
    return quality.coverage_gaps(read_lines(spark, data_dir), departements)


def mixed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down sales with multiple property types and show which are unpriced."""
    return deeds.mixed_transactions(read_lines(spark, data_dir))


def conflicting_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose lines have conflicting prices, locations, months or deed types."""
    return deeds.conflicting_transactions(read_lines(spark, data_dir))


def repeated_line_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose unit price is understated because of duplicate property lines."""
    return deeds.repeated_line_impact(read_lines(spark, data_dir))


def republished_deeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that are duplicated in a later yearly file and therefore double-counted."""
    return deeds.republished_deeds(read_lines(spark, data_dir))
