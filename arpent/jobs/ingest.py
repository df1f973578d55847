"""Validate the yearly CSV files and load them into a table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from arpent.operators.scratch import scratch_scope
from arpent.rules import DEFAULT_RULES
from arpent.sources.partitioned_table import PartitionedTable
from arpent.sources.yearly_files import (
    ACCEPTED_COLUMNS,
    REJECTED_COLUMNS,
    accepted_lines,
    file_name,
    read_yearly_files,
    rejected_records,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FileCounts:
    """Record counts by status for one file. The three counts sum to the file's total."""

    accepted: int = 0
    blank: int = 0
    rejected: int = 0


def get_lines_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the table of accepted lines, partitioned by source year."""
    return PartitionedTable(
        spark, f"{output_dir}/loaded_lines", ACCEPTED_COLUMNS, "source_year"
    )


def get_quarantine_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the table of rejected records, partitioned by file name."""
    path = f"{output_dir}/quarantine/records"
    return PartitionedTable(spark, path, REJECTED_COLUMNS, "file_name")


def quarantine_records(
    records: DataFrame, output_dir: str, years: Sequence[int]
) -> dict[str, FileCounts]:
    """Overwrite the quarantine partitions for `years`, then log and return per-file counts."""
    status_counts = {file_name(year): {} for year in years}
    get_quarantine_table(records.sparkSession, output_dir).write(
        rejected_records(records), [*status_counts]
    )
    for name, status, count in records.groupBy("file_name", "status").count().collect():
        status_counts[name][status] = count
    file_counts = {name: FileCounts(**counts) for name, counts in status_counts.items()}
    for name, count in file_counts.items():
        log.info("%s: %s", name, count)
    return file_counts


@scratch_scope()
def validate_yearly_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    years: Sequence[int] = DEFAULT_RULES.years,
) -> dict[str, FileCounts]:
    """Validate headers and quarantine rejected records without loading the accepted lines."""
    return quarantine_records(
        read_yearly_files(spark, input_dir, years), output_dir, years
    )


@scratch_scope()
def ingest_yearly_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    years: Sequence[int] = DEFAULT_RULES.years,
) -> dict[str, FileCounts]:
    """Load `years` into the line and quarantine tables, leaving other partitions unchanged.

    Raises:
        MissingInputError: If a file or required column is missing. No output is written.
    """
    records = read_yearly_files(spark, input_dir, years)
    get_lines_table(spark, output_dir).write(accepted_lines(records), years)
    return quarantine_records(records, output_dir, years)
