"""Read and write text files in parallel while preserving line order.

A file is either a single file or a directory of part files split on line boundaries. Part files are
sorted by name length, then by name, so that `part-9` comes before `part-10`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arpent.operators.scratch import materialize
from arpent.operators.skew import lookup_join
from arpent.sources.storage import Location, ManagedFolder

# An input split is the byte range of a file or part file that one task reads.
_SPLIT_KEY = ["file_name", "part", "split_start"]
LINE_POSITION_COLUMNS = [*_SPLIT_KEY, "read_order"]


def first_line(location: Location) -> str:
    """Return the first line of a text file in either layout, or an empty string if it has none."""
    parts = _sorted_part_files(location) if location.is_folder() else [location]
    return parts[0].first_line() if parts else ""


def scan_lines(
    spark: SparkSession, paths: Sequence[str], line_end: str | None = None
) -> DataFrame:
    """Read each line as `text`, with the `LINE_POSITION_COLUMNS` required by `number_lines`.

    The line separator is CR, LF or CRLF unless `line_end` overrides it.
    """
    part_name = F.col("_metadata.file_name")
    uri = F.col("_metadata.file_path")
    dir_name = F.substring_index(F.substring_index(uri, "/", -2), "/", 1)
    dir_name = F.url_decode(F.replace(dir_name, F.lit("+"), F.lit("%2B")))
    is_single_file = part_name.isin([Location(spark, path).name for path in paths])
    return spark.read.text(list(paths), lineSep=line_end).select(
        F.when(is_single_file, part_name).otherwise(dir_name).alias("file_name"),
        part_name.alias("part"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("text"),
    )


def number_lines(df: DataFrame) -> DataFrame:
    """Add a 1-based, per-file `line_no` to the unfiltered output of `scan_lines`.

    A line number is the position within the split plus the line count of all preceding splits, so
    only one count per split is shuffled. Parse the text first, because `df` is materialized.
    """
    lines = materialize(df)
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        F.count("*").alias("n"), F.min("read_order").alias("first")
    )
    offsets = splits.select(
        *_SPLIT_KEY,
        (_sum_over_preceding_splits("n") + 1 - F.col("first")).alias("shift"),
    )
    return (
        lookup_join(lines, materialize(offsets), _SPLIT_KEY)
        .withColumn("line_no", F.col("read_order") + F.col("shift"))
        .drop("shift")
    )


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each record of an LF-terminated CSV file as `line_no` and `line_text`.

    A line break inside quotes is part of its record.
    """
    lines = number_lines(scan_lines(spark, [path], line_end="\n"))
    quote_count = F.regexp_count("text", F.lit('"'))
    if lines.filter(quote_count % 2 == 1).isEmpty():
        return lines.select("line_no", F.col("text").alias("line_text"))

    lines = materialize(_with_running_total(lines, "n_quotes", quote_count))
    is_record_start = (F.col("n_quotes") - quote_count) % 2 == 0
    record_lines = F.sort_array(F.collect_list(F.struct("line_no", "text")))
    return (
        _with_running_total(lines, "record_no", is_record_start.cast("int"))
        .groupBy("record_no")
        .agg(F.array_join(record_lines["text"], "\n").alias("line_text"))
        .withColumnRenamed("record_no", "line_no")
    )


def write_text_folders(
    lines: DataFrame,
    order_by: Sequence[Column],
    output_dir: Location,
    headers: Mapping[str, str],
) -> None:
    """Write a new directory of part files per entry in `headers`: the header, then sorted lines.

    `lines` must have `file_name` and `text` columns. Rows are sorted and written in parallel.
    """
    file_no = F.array_position(F.lit(list(headers)), F.col("file_name"))
    ordered = (
        lines.withColumn("file_no", file_no)
        .filter("file_no > 0")
        .orderBy("file_no", *order_by)
    )
    with ManagedFolder(output_dir, "_parts") as staging_dir:
        writer = (
            ordered.select("file_no", "text")
            .write.mode("append")
            .partitionBy("file_no")
        )
        writer.text(str(staging_dir), compression="none")
        for index, (name, header) in enumerate(headers.items(), start=1):
            partition_dir = staging_dir / f"file_no={index}"
            (partition_dir / "header").write_text(f"{header}\n")
            partition_dir.move_to(output_dir / name)


def write_text_files(
    lines: DataFrame,
    order_by: Sequence[Column],
    output_dir: Location,
    headers: Mapping[str, str],
) -> None:
    """Like `write_text_folders`, but concatenate the part files into a single file per output.

    Each completed file atomically replaces any existing one.
    """
    with ManagedFolder(output_dir, "_whole") as staging_dir:
        write_text_folders(lines, order_by, staging_dir / "parts", headers)
        for name in headers:
            merged_file = staging_dir / "joined"
            merged_file.write_parts(_sorted_part_files(staging_dir / "parts" / name))
            merged_file.move_to(output_dir / name)


def _sorted_part_files(directory: Location) -> list[Location]:
    return sorted(
        directory.glob("[!_.]*"), key=lambda part: (len(part.name), part.name)
    )


def _sum_over_preceding_splits(column: str) -> Column:
    file_window = Window.partitionBy("file_name").orderBy(
        F.length("part"), "part", "split_start"
    )
    return F.sum(column).over(file_window) - F.col(column)


def _with_running_total(
    lines: DataFrame, output_column: str, value: Column
) -> DataFrame:
    splits = lines.groupBy(*_SPLIT_KEY).agg(F.sum(value).alias("total"))
    offsets = splits.select(
        *_SPLIT_KEY, _sum_over_preceding_splits("total").alias("carried")
    )
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("line_no")
    return (
        lookup_join(lines, materialize(offsets), _SPLIT_KEY)
        .withColumn(output_column, F.col("carried") + F.sum(value).over(split_window))
        .drop("carried")
    )
