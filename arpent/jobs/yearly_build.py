"""Build the report table one year at a time so that an interrupted run can resume."""

import json
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.jobs.screening import validate_report_sale_dates
from arpent.operators.scratch import scratch_scope
from arpent.plans.report import market_report
from arpent.rules import DEFAULT_RULES, Rules
from arpent.schema import report_columns
from arpent.sources.partitioned_table import PartitionedTable
from arpent.sources.saved_rules import SavedRules
from arpent.sources.storage import Location

log = logging.getLogger(__name__)


class YearlyReportBuild:
    """Resumable build of a report table partitioned by source year.

    A year is checkpointed only after all its rows are written. Partial output from an interrupted
    run is excluded by `read` and overwritten by the next run. Later runs may add years, but fail
    if any other rule differs.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, rules: Rules = DEFAULT_RULES
    ):
        self.rules = rules
        columns = {**report_columns(rules), "run_no": "int", "source_year": "int"}
        self.table = PartitionedTable(
            spark, f"{output_dir}/yearly_report", columns, "source_year"
        )
        self._record = Location(spark, output_dir) / "completed_years.json"
        self._saved_rules = SavedRules(spark, self.table.path, rules, free=["years"])

    def completed_years(self) -> dict[int, int]:
        """Return a mapping from each completed year to the number of the run that wrote it."""
        checkpoint = (
            json.loads(self._record.first_line()) if self._record.exists() else {}
        )
        return {int(year): run_no for year, run_no in checkpoint.items()}

    @scratch_scope()
    def run(self, lines: DataFrame, strict: bool = False) -> list[int]:
        """Build the pending years and return them.

        Sales with unparseable months are quarantined next to the table, or fail a `strict` run.
        """
        completed = self.completed_years()
        run_no = max(completed.values(), default=0) + 1
        pending = sorted(set(self.rules.years) - set(completed))
        if not pending:
            return []
        irregular = validate_report_sale_dates(
            lines, str(self._record.parent), self.rules, strict
        )
        self._saved_rules.save()
        for year in pending:
            with scratch_scope():
                year_rules = replace(self.rules, years=(year,))
                report = market_report(lines, year_rules, irregular=irregular)
                lineage_cols = {"run_no": F.lit(run_no), "source_year": F.lit(year)}
                self.write_year(year, report.withColumns(lineage_cols))
            completed[year] = run_no
            self._record.write_text(json.dumps(completed))
            log.info("run %d completed %d", run_no, year)
        return pending

    def write_year(self, year: int, df: DataFrame) -> None:
        """Overwrite the partition for `year` with `df`."""
        self.table.write(df, [year])

    def read(self) -> DataFrame:
        """Read the report rows for completed years, each with the run_no that wrote it."""
        is_completed = F.col("source_year").isin(*self.completed_years())
        return self.table.read().filter(is_completed).drop("source_year")
