"""Read and write the published report: sorted UTF-8 CSV with a header and nulls as empty fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.functions.csv import quote
from arpent.rules import DEFAULT_RULES, Rules
from arpent.schema import REPORT_KEY, to_ddl, report_columns, report_order
from arpent.sources.storage import Location
from arpent.sources.text_files import write_text_files


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write the report to a single file at `path`, creating the parent directory if needed."""
    fields = [
        quote(F.col(name)) if dtype == "string" else F.col(name).cast("string")
        for name, dtype in report.dtypes
    ]
    target = Location(report.sparkSession, path)
    lines = report.withColumns(
        {
            "file_name": F.lit(target.name),
            "text": F.array_join(F.array(*fields), ",", ""),
        }
    )
    write_text_files(
        lines, report_order(), target.parent, {target.name: ",".join(report.columns)}
    )


def write_report_parts(report: DataFrame, path: str, mode: str = "error") -> None:
    """Write the report as sorted CSV part files. By default, fail if `path` already exists."""
    report.orderBy(*report_order()).write.csv(
        path,
        mode=mode,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_report_csv(
    spark: SparkSession,
    path: str,
    rules: Rules = DEFAULT_RULES,
    multiline: bool = False,
) -> DataFrame:
    """Read a published report from a single file or a directory of part files.

    Set `multiline` if area codes may contain line breaks; each file is then read by one task.
    """
    return spark.read.csv(
        path,
        schema=to_ddl(report_columns(rules)),
        header=True,
        enforceSchema=False,
        escape='"',
        # Any non-default null marker distinguishes a quoted empty code from a null.
        nullValue="\0",
        multiLine=multiline,
        mode="FAILFAST",
    )


def read_report_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read a report with any metric columns, unpivoted to `column_name` and non-null `cell_value`."""
    report = spark.read.csv(
        path, header=True, escape='"', nullValue="\0", multiLine=True
    )
    metric_columns = [name for name in report.columns if name not in REPORT_KEY]
    values = F.array(
        *(F.col("`" + name.replace("`", "``") + "`") for name in metric_columns)
    )
    cells = F.arrays_zip(
        F.lit(metric_columns).cast("array<string>"), values.cast("array<bigint>")
    )
    unpivoted = report.select(
        *REPORT_KEY, F.inline(cells).alias("column_name", "cell_value")
    )
    return unpivoted.dropna(subset="cell_value")
