"""Build the market report from loaded lines or directly from the yearly files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.jobs.ingest import FileCounts, quarantine_records
from arpent.jobs.screening import validate_report_sale_dates, validate_sale_dates
from arpent.operators.scratch import materialize, scratch_scope
from arpent.plans.accounting import count_stages, tallies_with_unidentified_lines
from arpent.plans.labelled_report import label_named_report
from arpent.plans.lines import is_reportable
from arpent.plans.report import (
    assemble_report,
    market_report,
    place_columns,
    place_counts,
)
from arpent.plans.transactions import (
    filter_identified_lines,
    priced_transactions,
    with_unit_price,
)
from arpent.rules import DEFAULT_RULES, Rules
from arpent.sources.report_csv import write_report_csv, write_report_parts
from arpent.sources.storage import Location
from arpent.sources.yearly_files import accepted_lines, read_yearly_files

log = logging.getLogger(__name__)

_DEED_METRIC_COLUMNS = ["id_mutation", "n_lines", "is_mixed", "prix_m2"]


@dataclass(frozen=True)
class RunSummary:
    """Audit metrics for a run: record counts by file name and row counts by year and stage."""

    files: dict[str, FileCounts]
    stages: dict[int, dict[str, int]]


def build_report_from_lines(
    lines: DataFrame,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Build the market report, quarantining sales with unparseable months under `output_dir`."""
    irregular = validate_report_sale_dates(lines, output_dir, rules, strict)
    return market_report(lines, rules, irregular=irregular)


def build_prices_from_lines(
    lines: DataFrame,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Return priced transactions for all years, quarantining sales with unparseable months."""
    irregular = validate_sale_dates(lines, output_dir, rules, strict)
    return priced_transactions(lines, rules, irregular=irregular)


@scratch_scope()
def publish_label_named_report(
    lines: DataFrame,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
) -> str:
    """Write `label_named_report` as CSV part files in overwrite mode and return the path."""
    irregular = validate_report_sale_dates(lines, output_dir, rules, strict)
    path = f"{output_dir}/label_named_report"
    write_report_parts(
        label_named_report(lines, rules, irregular), path, mode="overwrite"
    )
    return path


@scratch_scope()
def yearly_files_to_report(
    spark: SparkSession,
    input_dir: str,
    output_path: str,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
    in_parts: bool = False,
) -> RunSummary:
    """Read the files for `rules.years` and write the report to the CSV file `output_path`.

    If `in_parts` is set, `output_path` is a new folder of CSV part files instead. Rejected records
    and sales with unparseable months go to a `quarantine` folder next to the report.

    Raises:
        InputError: If a file or required column is missing, or if `strict` is set and a sale has
            an unparseable month. No output is written.
    """
    output_dir = str(Location(spark, output_path).parent)
    records = read_yearly_files(spark, input_dir, rules.years)
    lines = accepted_lines(records).withColumnRenamed("line_no", "line_id")

    irregular = validate_sale_dates(lines, output_dir, rules, strict)
    report, stage_counts = _build_report_and_stage_counts(lines, irregular, rules)
    file_counts = quarantine_records(records, output_dir, rules.years)
    stage_counts_by_year = {year: {} for year in rules.years}
    for year, stage, n_rows in stage_counts.collect():
        stage_counts_by_year[year][stage] = n_rows
    for year, counts in stage_counts_by_year.items():
        log.info("%d: %s", year, counts)

    write_report = write_report_parts if in_parts else write_report_csv
    write_report(report, output_path)
    return RunSummary(file_counts, stage_counts_by_year)


def _build_report_and_stage_counts(
    lines: DataFrame, irregular: DataFrame, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    """Build the report and per-stage row counts, shuffling the lines by deed only once."""
    place_cols = place_columns(rules)
    aggregated = tallies_with_unidentified_lines(
        lines, [*place_cols, "valeur_fonciere"], rules, irregular
    )
    deeds = materialize(
        with_unit_price(aggregated).select(*place_cols, *_DEED_METRIC_COLUMNS)
    )
    sales = filter_identified_lines(deeds).filter(
        is_reportable(rules) & F.col("prix_m2").isNotNull()
    )
    return assemble_report(place_counts(lines, rules), sales, rules), count_stages(
        deeds, rules
    )
