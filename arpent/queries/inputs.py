"""Input readers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from arpent.plans.transactions import reportable_sales
from arpent.sources.tables import read_lines


def read_sales(
    spark: SparkSession, data_dir: str, *columns: str, store: bool = True
) -> DataFrame:
    """Build `reportable_sales` from `data_dir`, selecting only the columns the caller needs."""
    return reportable_sales(read_lines(spark, data_dir), columns, store=store)
