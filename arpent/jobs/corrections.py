"""Incrementally apply corrections to the stored line and report tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.operators.scratch import materialize, scratch_scope
from arpent.plans.corrections import (
    CORRECTED_LINE_COLUMNS,
    apply_corrections,
    touched_periods,
    upserted_lines,
    winning_corrections,
)
from arpent.plans.report import market_report, period_report
from arpent.rules import DEFAULT_RULES, Rules
from arpent.schema import to_ddl, report_columns
from arpent.sources.partitioned_table import PartitionedTable
from arpent.sources.saved_rules import SavedRules
from arpent.sources.tables import TABLE_SCHEMAS

log = logging.getLogger(__name__)


class LineStore:
    """Table of current lines, partitioned by source year, with an append-only correction log.

    Each batch is resolved against the log, so a correction that arrives after a newer one for the
    same line has no effect, even if the newer one deleted the line.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        path = f"{base_dir}/current_lines"
        self.table = PartitionedTable(
            spark, path, CORRECTED_LINE_COLUMNS, "source_year"
        )
        self._log_path = f"{base_dir}/correction_log"

    def load(self, lines: DataFrame) -> None:
        """Write uncorrected lines, overwriting their year partitions."""
        self.table.write(lines.withColumn("correction_id", F.lit(None).cast("bigint")))

    @scratch_scope()
    def merge(
        self, corrections: DataFrame, report_store: "ReportStore | None" = None
    ) -> list[int]:
        """Merge a batch of corrections and return the affected years.

        Only files containing a corrected line are rewritten. If given, `report_store` is also
        refreshed. If the merge is interrupted, retry with the same batch.
        """
        self.table.recover()
        latest_corrections = materialize(self._log_and_resolve(corrections))
        current_lines = self.table.read()
        if report_store is not None:
            report_store.refresh(current_lines, latest_corrections)
        affected_files = self.table.files_with(latest_corrections.select("line_id"))
        upsert_years = (
            upserted_lines(latest_corrections)
            .select("source_year")
            .distinct()
            .collect()
        )
        affected_years = sorted({year for year, *_ in (*affected_files, *upsert_years)})
        if affected_years:
            corrected = apply_corrections(
                self.table.read_files(affected_files), latest_corrections
            )
            self.table.replace_files(affected_files, corrected)
        log.info(
            "corrections rewrote %d files of %s", len(affected_files), affected_years
        )
        return affected_years

    def read(self) -> DataFrame:
        """Read the current lines, each with the correction_id last applied to it, if any."""
        return self.table.read()

    def _log_and_resolve(self, corrections: DataFrame) -> DataFrame:
        columns = TABLE_SCHEMAS["line_corrections"]
        batch = materialize(winning_corrections(corrections.select(*columns)))
        batch.write.parquet(self._log_path, mode="append")
        correction_log = self.spark.read.schema(to_ddl(columns)).parquet(self._log_path)
        return winning_corrections(correction_log.join(batch, "line_id", "left_semi"))


class ReportStore:
    """Market report table, partitioned by month so that periods can be rebuilt individually.

    The rules are saved with the table. Opening it with different rules raises an error.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES
    ):
        self.rules = rules
        path = f"{base_dir}/monthly_report"
        self.table = PartitionedTable(spark, path, report_columns(rules), "annee_mois")
        self._saved_rules = SavedRules(spark, path, rules)

    @scratch_scope()
    def build(self, lines: DataFrame) -> None:
        """Build and write the full report from `lines`."""
        self.replace_periods(market_report(lines, self.rules), self.rules.periods)

    @scratch_scope()
    def refresh(self, lines: DataFrame, corrections: DataFrame) -> list[str]:
        """Rebuild and return the periods affected by the corrections.

        `lines` must be the lines behind the stored report, before these corrections are applied.
        """
        latest_corrections = materialize(winning_corrections(corrections))
        periods = touched_periods(lines, latest_corrections, self.rules)
        log.info("corrections touch the periods %s", periods)
        corrected = apply_corrections(lines, latest_corrections)
        self.replace_periods(period_report(corrected, periods, self.rules), periods)
        return periods

    def replace_periods(self, report: DataFrame, periods: Sequence[str]) -> None:
        """Overwrite the partitions for `periods` with `report`, leaving the others unchanged."""
        self._saved_rules.save()
        self.table.write(report.hint("rebalance", "annee_mois"), periods)

    def read(self) -> DataFrame:
        """Read the stored report."""
        return self.table.read()
