"""Exactly-once ingestion of the line feed into landing tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from arpent.functions.conditions import first_match
from arpent.functions.dates import sale_month
from arpent.functions.geo import section_code
from arpent.plans.lines import has_sale_nature
from arpent.schema import to_ddl
from arpent.sources.tables import TABLE_SCHEMAS
from arpent.streaming.job import StreamingJob, deduplicate_lines

LANDED_COLUMNS = {
    **TABLE_SCHEMAS["line_feed"],
    "code_section": "string",
    "sale_month": "int",
    "route": "string",
}


class LineLanding(StreamingJob):
    """Appends the feed to `lines` by year, routing sales with no valid month to `quarantine`."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return one writer per table. Duplicates share a route, so each deduplicates its own."""
        route = first_match(
            sale=has_sale_nature(self.rules) & F.col("sale_month").isNotNull(),
            quarantine=has_sale_nature(self.rules),
            other=F.lit(True),
        )
        routed = (
            stream.withColumn("code_section", section_code(F.col("id_parcelle")))
            .withColumn("sale_month", sale_month(F.col("date_mutation")))
            .withColumn("route", route)
        )
        is_quarantined = F.col("route") == "quarantine"
        return {
            "lines": self._sink(routed.filter(~is_quarantined), "lines").partitionBy(
                "source_year"
            ),
            "quarantine": self._sink(routed.filter(is_quarantined), "quarantine"),
        }

    def read(self) -> DataFrame:
        """Return all ingested lines from both tables, including their route."""
        reader = self.spark.read.schema(to_ddl(LANDED_COLUMNS))
        lines, quarantine = (
            reader.parquet(f"{self.folder}/{t}") for t in ("lines", "quarantine")
        )
        return quarantine.unionByName(lines)

    def _sink(self, lines: DataFrame, table_name: str) -> DataStreamWriter:
        writer = deduplicate_lines(lines).writeStream.format("parquet")
        return writer.option("path", f"{self.folder}/{table_name}")
