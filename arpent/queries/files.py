"""Jobs that ingest the yearly CSV files or export files. Each returns the data it wrote."""

from pyspark.sql import DataFrame, SparkSession

from arpent.jobs import exports, ingest, repair, reporting
from arpent.operators.scratch import create_scratch_folder
from arpent.plans.report import market_report
from arpent.rules import DEFAULT_RULES
from arpent.sources.report_csv import (
    read_report_cells,
    read_report_csv,
    write_report_csv,
)
from arpent.sources.tables import read_lines, read_table
from arpent.sources.text_files import read_csv_records
from arpent.sources.yearly_files import unpack_delivery


def yearly_files_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from the six yearly CSV files to the CSV report."""
    path = f"{create_scratch_folder(spark)}/market_report.csv"
    reporting.yearly_files_to_report(spark, _unpack_yearly_files(spark, data_dir), path)
    return read_report_csv(spark, path)


def ingest_yearly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the yearly CSV files into a typed table, recording each line's file position."""
    output_dir = create_scratch_folder(spark)
    ingest.ingest_yearly_files(spark, _unpack_yearly_files(spark, data_dir), output_dir)
    return ingest.get_lines_table(spark, output_dir).read()


def validate_yearly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid records from the yearly CSV files, with position and rejection reason."""
    output_dir = create_scratch_folder(spark)
    ingest.validate_yearly_files(
        spark, _unpack_yearly_files(spark, data_dir), output_dir
    )
    return ingest.get_quarantine_table(spark, output_dir).read()


def export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report to a single sorted CSV file and return its numbered records."""
    path = f"{create_scratch_folder(spark)}/published/market_report.csv"
    write_report_csv(market_report(read_lines(spark, data_dir)), path)
    return read_csv_records(spark, path)


def label_named_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report with columns named after the data's type labels and return its values."""
    path = reporting.publish_label_named_report(
        read_lines(spark, data_dir), create_scratch_folder(spark)
    )
    return read_report_cells(spark, path)


def repair_and_store_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair dates, deed types and area codes, and return all stored and quarantined lines."""
    lines = read_lines(spark, data_dir)
    communes = read_table(spark, data_dir, "communes")
    return repair.repair_and_store_lines(
        lines, communes, create_scratch_folder(spark)
    ).select(
        "line_id",
        "source_year",
        "id_mutation",
        "date_mutation",
        "nature_mutation",
        "code_departement",
        "code_commune",
        "n_repairs",
        "quarantined",
    )


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one row per sale, priced or not, to a table partitioned by year."""
    return exports.export_transactions(
        read_lines(spark, data_dir), create_scratch_folder(spark)
    )


def parcel_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one JSON document per parcel with its ordered sales history."""
    return exports.export_parcel_histories(
        read_lines(spark, data_dir), create_scratch_folder(spark)
    )


def _unpack_yearly_files(spark: SparkSession, data_dir: str) -> str:
    """Unpack the raw yearly files into a scratch directory and return its path."""
    output_dir = create_scratch_folder(spark)
    files, records = (
        read_table(spark, data_dir, name) for name in ("csv_files", "csv_records")
    )
    unpack_delivery(files, records, output_dir, DEFAULT_RULES.years)
    return output_dir
