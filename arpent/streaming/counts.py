"""Streaming aggregations: sale counts, filing delays, and sale counts with corrections applied."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.functions.dates import period_label, sale_date, utc_date
from arpent.functions.numbers import clamp
from arpent.operators.scratch import materialize
from arpent.operators.skew import max_group_rows
from arpent.plans.corrections import DELETE, winning_corrections
from arpent.plans.lines import (
    has_reported_type,
    has_sale_nature,
    is_reportable,
    prepare_lines,
    sale_lines,
)
from arpent.rules import DEFAULT_RULES, Rules
from arpent.sources.keyed_table import KeyedTable
from arpent.sources.storage import Location
from arpent.streaming.job import RunningAggregate, UpdatingJob, deduplicate_lines

_LINE_COUNTS = {"n_lines": "bigint", "n_with_price": "bigint"}
# Each range adds a directory to list, so ranges are widened once this limit is reached.
_MAX_ID_RANGES = 4096


class SaleCounts(RunningAggregate):
    """Monthly counts of sale lines per commune and property type, for any source year."""

    COLUMNS = {
        "annee_mois": "string",
        "code_commune": "string",
        "code_type_local": "int",
        **_LINE_COUNTS,
        "last_sent_at": "timestamp",
    }
    KEY = ["annee_mois", "code_commune", "code_type_local"]

    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Count lines and priced lines per month, commune and type, with the latest `sent_at`."""
        is_counted = has_reported_type(self.rules) & F.col("sale_month").between(1, 12)
        eligible = (
            sale_lines(stream, self.rules)
            .filter(is_counted)
            .dropna(subset="code_commune")
        )
        return (
            deduplicate_lines(eligible.select("*", period_label()))
            .groupBy(*self.KEY)
            .agg(
                F.count("*").alias("n_lines"),
                F.count("valeur_fonciere").alias("n_with_price"),
                F.max("sent_at").alias("last_sent_at"),
            )
        )


class FilingDelay(RunningAggregate):
    """Line counts and filing delays per department, over seven-day windows that slide daily."""

    COLUMNS = {
        "window_start": "date",
        "code_departement": "string",
        "n_lines": "bigint",
        "n_overdue": "bigint",
        "mean_delay_days": "double",
        "max_delay_days": "int",
    }
    KEY = ["window_start", "code_departement"]
    OVERDUE_AFTER_DAYS = 30

    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Aggregate counts and delays by window and department. Windows start at midnight UTC."""
        delay_days = F.datediff(
            utc_date(F.col("sent_at")), sale_date(F.col("date_mutation"))
        )
        return (
            deduplicate_lines(stream.dropna(subset="code_departement"))
            .withColumn("delay", delay_days)
            .groupBy(F.window("sent_at", "7 days", "1 day"), "code_departement")
            .agg(
                F.count("*").alias("n_lines"),
                F.count_if(F.col("delay") > self.OVERDUE_AFTER_DAYS).alias("n_overdue"),
                F.avg("delay").alias("mean_delay_days"),
                F.max("delay").alias("max_delay_days"),
            )
            .withColumn("window_start", utc_date(F.col("window.start")))
        )


class CorrectedCounts(UpdatingJob):
    """Monthly department counts of the ingested `lines`, updated incrementally from corrections.

    The streaming state holds the latest correction for each line. A table stores each line's
    contribution to the counts, so that it can be retracted when a newer correction arrives. The
    table is range-partitioned by `line_id`, and a micro-batch reads only the affected partitions.
    """

    KEY = {
        "annee_mois": "string",
        "code_departement": "string",
        "code_type_local": "int",
    }
    _BEFORE_FIRST_BATCH = -1

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        lines: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, job_dir, rules)
        columns = {**self.KEY, **_LINE_COUNTS}
        self.counts = KeyedTable(spark, f"{job_dir}/counts", columns, list(self.KEY))
        self.shares = KeyedTable(
            spark,
            f"{job_dir}/line_shares",
            {"line_id": "bigint", **columns},
            ["line_id"],
            partition=_id_range_index(
                lines, Location(spark, job_dir) / "id_ranges.json"
            ),
        )
        if not self.counts.exists():
            self.shares.upsert(
                self._shares(lines), self._BEFORE_FIRST_BATCH, F.col("is_counted")
            )
            self.counts.upsert(
                self._total(self.shares.read()), self._BEFORE_FIRST_BATCH
            )

    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Return the latest correction for each line."""
        return winning_corrections(stream)

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Retract the previous contributions of the corrected lines and add their new ones."""
        is_delete = F.col("change_kind") == DELETE
        new_rows = self._shares(updates).withColumn(
            "is_counted", F.col("is_counted") & ~is_delete
        )
        existing = self.shares.read(
            before=batch_id, partitions=self.shares.partitions_of(updates)
        )
        old_rows = existing.join(updates, "line_id", "left_semi")
        additions = new_rows.filter("is_counted").select(*self.KEY, *_LINE_COUNTS)
        retractions = old_rows.select(
            *self.KEY, *[-F.col(name) for name in _LINE_COUNTS]
        )
        deltas = materialize(self._total(additions.union(retractions)))
        previous = self.counts.read(before=batch_id).join(
            deltas, list(self.KEY), "left_semi"
        )
        self.shares.upsert(new_rows, batch_id, keep=F.col("is_counted"))
        self.counts.upsert(
            self._total(previous.union(deltas)), batch_id, keep=F.col("n_lines") > 0
        )

    def read(self) -> DataFrame:
        """Return the counts with all corrections processed so far applied."""
        return self.counts.read()

    def _shares(self, lines: DataFrame) -> DataFrame:
        """Add each line's `is_counted` flag, grouping key and contribution to the counts."""
        has_valid_key = (
            is_reportable(self.rules) & F.col("code_departement").isNotNull()
        )
        return prepare_lines(lines).withColumns(
            {
                "is_counted": has_sale_nature(self.rules) & has_valid_key,
                "annee_mois": period_label(),
                "n_lines": F.lit(1),
                "n_with_price": F.col("valeur_fonciere").isNotNull().cast("int"),
            }
        )

    def _total(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.KEY).agg(
            *[F.sum(name).alias(name) for name in _LINE_COUNTS]
        )


def _id_range_index(lines: DataFrame, ranges_file: Location) -> Column:
    """Return the range index of `line_id`. The first run saves the bounds to `ranges_file`."""
    if not ranges_file.exists():
        bounds = [F.zeroifnull(agg_func("line_id")) for agg_func in (F.min, F.max)]
        min_id, max_id, n_lines = lines.agg(*bounds, F.count("*")).first()
        n_ranges = min(
            n_lines // max_group_rows(lines.sparkSession) + 1, _MAX_ID_RANGES
        )
        ranges_file.write_text(
            json.dumps([min_id, (max_id - min_id + 1) / n_ranges, n_ranges])
        )
    min_id, range_width, n_ranges = json.loads(ranges_file.first_line())
    return F.floor(clamp((F.col("line_id") - float(min_id)) / range_width, 0, n_ranges))
