"""Locate the yearly CSV files of deed lines, validate each record and cast its fields.

Each physical line is one record, so an unclosed quote corrupts only that record and files are
splittable. Columns are resolved by header name because their order may change between years.
A yearly file may also be a directory of ordered part files, with the header in the first one.
"""

import csv
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.errors import MissingInputError
from arpent.functions.conditions import count_true, first_match
from arpent.functions.csv import (
    is_well_quoted,
    missing_to_null,
    parse_number,
    split_fields,
    unquote,
)
from arpent.functions.geo import section_code
from arpent.schema import CORE_COLUMNS
from arpent.sources.storage import Location
from arpent.sources.text_files import (
    LINE_POSITION_COLUMNS,
    first_line,
    number_lines,
    scan_lines,
    write_text_folders,
)

ACCEPTED = "accepted"
BLANK = "blank"
REJECTED = "rejected"

ACCEPTED_COLUMNS = {
    "source_year": "int",
    "line_no": "bigint",
    **CORE_COLUMNS,
    "code_section": "string",
}
REJECTED_COLUMNS = {
    "file_name": "string",
    "line_no": "bigint",
    "reason": "string",
    "raw_text": "string",
}

_NUMERIC_COLUMNS = [name for name, dtype in CORE_COLUMNS.items() if dtype != "string"]


@dataclass(frozen=True)
class YearlyFile:
    """A yearly source file and its header line."""

    year: int
    path: str
    header: str

    @property
    def name(self) -> str:
        """The base name of the file."""
        return file_name(self.year)

    @property
    def columns(self) -> list[str]:
        """The column names, in header order."""
        return next(csv.reader([self.header]))


def file_name(year: int) -> str:
    """Return the published file name for `year`."""
    return f"full_{year}.csv"


def find_yearly_files(
    spark: SparkSession, input_dir: str, years: Sequence[int]
) -> list[YearlyFile]:
    """Locate each year's file and check it has all core columns, reporting all errors at once."""
    files, errors = [], []
    root = Location(spark, input_dir)
    for year in years:
        location = root / file_name(year)
        if not location.exists():
            errors.append(f"{location} does not exist")
            continue
        file = YearlyFile(year, str(location), first_line(location))
        if missing := [name for name in CORE_COLUMNS if name not in file.columns]:
            errors.append(f"{location} lacks the columns {', '.join(missing)}")
        files.append(file)
    if errors:
        raise MissingInputError("; ".join(errors))
    return files


def read_yearly_files(
    spark: SparkSession, input_dir: str, years: Sequence[int]
) -> DataFrame:
    """Read and materialize all records after the headers in one pass, with `line_no` and `status`.

    Accepted records have typed core columns; rejected records have a `reason` and their `raw_text`.
    """
    files = find_yearly_files(spark, input_dir, years)
    fields = _extract_core_fields(
        scan_lines(spark, [file.path for file in files]), files
    )
    return number_lines(_cast_and_validate(fields)).filter(F.col("line_no") > 1)


def accepted_lines(records: DataFrame) -> DataFrame:
    """Return the accepted, typed lines from the output of `read_yearly_files`."""
    return (
        records.filter(F.col("status") == ACCEPTED)
        .withColumn("code_section", section_code(F.col("id_parcelle")))
        .select(*ACCEPTED_COLUMNS)
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the records rejected by `read_yearly_files`, with file, line number and reason."""
    return records.filter(F.col("status") == REJECTED).select(*REJECTED_COLUMNS)


def unpack_delivery(
    files: DataFrame, records: DataFrame, output_dir: str, years: Sequence[int]
) -> None:
    """Rebuild the yearly files as part-file directories from the header and raw record tables."""

    def replace_line_breaks(column: str) -> Column:
        return F.translate(column, "\r\n", "  ").alias("text")

    selected_files = files.filter(
        F.col("file_name").isin([file_name(year) for year in years])
    )
    headers = dict(
        selected_files.select("file_name", replace_line_breaks("header_text")).collect()
    )
    if headers:
        lines = records.select(
            "file_name", "record_id", replace_line_breaks("raw_text")
        )
        target = Location(files.sparkSession, output_dir)
        write_text_folders(lines, [F.col("record_id")], target, headers)


def _extract_core_fields(lines: DataFrame, files: Sequence[YearlyFile]) -> DataFrame:
    """Extract the core columns from each line as strings, using its source file's column order."""
    file_no = F.array_position(F.lit([file.name for file in files]), F.col("file_name"))

    def lookup(per_file_values: list) -> Column:
        return F.element_at(F.lit(per_file_values), F.col("file_no"))

    positions = lookup(
        [[file.columns.index(name) for name in CORE_COLUMNS] for file in files]
    )
    core_fields = F.transform(positions, lambda position: F.get("fields", position))
    return (
        lines.withColumns(
            {"file_no": file_no.cast("int"), "fields": split_fields(F.col("text"))}
        )
        .withColumns(
            {
                "source_year": lookup([file.year for file in files]),
                "is_header": F.col("text") == lookup([file.header for file in files]),
                "is_too_wide": F.size("fields")
                > lookup([len(file.columns) for file in files]),
                "core": F.transform(F.transform(core_fields, unquote), missing_to_null),
            }
        )
        .withColumns(
            {name: F.col("core")[index] for index, name in enumerate(CORE_COLUMNS)}
        )
    )


def _cast_and_validate(df: DataFrame) -> DataFrame:
    """Cast the numeric fields and assign each record a validation status."""
    text = F.col("text")
    parsed = {name: F.col(f"{name}_number") for name in _NUMERIC_COLUMNS}
    parse_failures = [
        F.col(name).isNotNull() & value.isNull() for name, value in parsed.items()
    ]
    type_code = parsed["code_type_local"]
    reason = first_match(
        repeated_header=F.col("is_header"),
        bad_quotes=~is_well_quoted(text),
        too_many_fields=F.col("is_too_wide"),
        bad_number=count_true(*parse_failures) > 0,
        bad_type_code=~type_code.eqNullSafe(type_code.try_cast("int")),
    )
    is_invalid = F.col("reason").isNotNull()
    status = (
        F.when(F.trim(text) == "", BLANK).when(is_invalid, REJECTED).otherwise(ACCEPTED)
    )
    return (
        df.withColumns({f"{name}_number": parse_number(F.col(name)) for name in parsed})
        .withColumn("reason", reason)
        .withColumns(
            {name: value.try_cast(CORE_COLUMNS[name]) for name, value in parsed.items()}
        )
        .withColumns({"status": status, "raw_text": F.when(is_invalid, text)})
        .select(
            *LINE_POSITION_COLUMNS,
            "source_year",
            "status",
            "reason",
            "raw_text",
            *CORE_COLUMNS,
        )
    )
