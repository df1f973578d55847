"""Tests for yearly CSV ingestion and report publishing. The malformed records are synthetic."""

import csv
import io

import pytest
from pyspark.sql import functions as F

from arpent import Rules
from arpent.errors import MissingInputError
from arpent.jobs.ingest import (
    FileCounts,
    ingest_yearly_files,
    get_lines_table,
    get_quarantine_table,
)
from arpent.jobs.reporting import yearly_files_to_report
from arpent.sources.storage import Location
from arpent.sources.tables import TABLE_SCHEMAS, create_local_table
from arpent.sources.text_files import write_text_files
from arpent.sources.yearly_files import (
    accepted_lines,
    read_yearly_files,
    unpack_delivery,
)
from tests.examples import REPORT_FILE, YEARLY_FILE
from tests.support import as_if_huge, assert_same_rows, list_data_files, settings

HEADER, SALE = YEARLY_FILE.splitlines()[:2]
YEAR_2020 = Rules(years=(2020,))


def write_year(directory, year, *records, header=HEADER):
    text = "".join(f"{record}\n" for record in (header, *records))
    (directory / f"full_{year}.csv").write_text(text, encoding="utf-8")


def override_split_size(spark, n_bytes):
    return settings(spark, {"spark.sql.files.maxPartitionBytes": str(n_bytes)})


def test_csv_to_report_end_to_end(spark, tmp_path):
    write_year(tmp_path, 2020, *YEARLY_FILE.splitlines()[1:], "", 'X,"left open')
    output = tmp_path / "new folder" / "report.csv"
    summary = yearly_files_to_report(spark, str(tmp_path), str(output), YEAR_2020)
    assert output.read_bytes() == REPORT_FILE.encode()
    assert summary.files == {
        "full_2020.csv": FileCounts(accepted=21, blank=1, rejected=1)
    }
    assert summary.stages == {
        2020: {"all_sales": 20, "without_mixed": 16, "first_lines": 13}
    }


def test_report_is_independent_of_csv_layout_and_splits_and_overwrites_output(
    spark, tmp_path
):
    records = [
        [*reversed(r), 'say "no", twice'] for r in csv.reader(io.StringIO(YEARLY_FILE))
    ]
    with open(
        tmp_path / "full_2020.csv", "w", encoding="utf-8-sig", newline=""
    ) as file:
        csv.writer(file, quoting=csv.QUOTE_ALL).writerows(records)
    output = tmp_path / "report.csv"
    output.write_text("last month's report")
    with override_split_size(spark, 200):
        yearly_files_to_report(spark, str(tmp_path), str(output), YEAR_2020)
    assert output.read_bytes() == REPORT_FILE.encode()
    visible_names = {
        path.name for path in tmp_path.iterdir() if not path.name.startswith(".")
    }
    assert visible_names == {"full_2020.csv", "report.csv", "quarantine"}


def test_line_numbers_follow_file_order_across_many_splits(spark, tmp_path):
    for year in (2019, 2020):
        write_year(tmp_path, year, *[f"{n},{'x' * (n % 37)}" for n in range(2, 3000)])
    with override_split_size(spark, 4096):
        lines = accepted_lines(read_yearly_files(spark, str(tmp_path), [2019, 2020]))
    expected = [(year, n, str(n)) for year in (2019, 2020) for n in range(2, 3000)]
    assert_same_rows(lines.select("source_year", "line_no", "id_mutation"), expected)


def test_line_numbers_are_continuous_across_part_files(spark, tmp_path):
    records = [f"{n},{'x' * (n % 37)}" if n % 50 else "" for n in range(2, 600)]
    write_year(tmp_path, 2019, *records)
    (parts_dir := tmp_path / "full_2020.csv").mkdir()
    (parts_dir / "_SUCCESS").touch()
    for part_no in range(12):
        part = [HEADER, *records][50 * part_no : 50 * (part_no + 1)]
        (parts_dir / f"part-{part_no}").write_text(
            "".join(f"{line}\n" for line in part)
        )
    with override_split_size(spark, 512):
        lines = accepted_lines(read_yearly_files(spark, str(tmp_path), [2019, 2020]))
    expected = [
        (year, n, str(n)) for year in (2019, 2020) for n in range(2, 600) if n % 50
    ]
    assert_same_rows(lines.select("source_year", "line_no", "id_mutation"), expected)


def test_unpack_delivery_does_not_concatenate_part_files(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(Location, "write_parts")
    headers = [(f"full_{year}.csv", HEADER) for year in (2019, 2020)]
    records = [(10 * n, "full_2020.csv", f"{n},x") for n in range(499, 1, -1)]
    tables = [("csv_files", headers), ("csv_records", records)]
    with as_if_huge(spark):
        delivery = [
            create_local_table(spark, TABLE_SCHEMAS[name], rows)
            for name, rows in tables
        ]
        unpack_delivery(*delivery, str(tmp_path), [2019, 2020])
    assert len(list(tmp_path.glob("full_2020.csv/part-*"))) > 1
    lines = accepted_lines(read_yearly_files(spark, str(tmp_path), [2019, 2020]))
    assert_same_rows(
        lines.select("line_no", "id_mutation"), [(n, str(n)) for n in range(2, 500)]
    )


def test_quarantines_only_malformed_records_with_first_failure_reason(spark, tmp_path):
    reason_by_record = {
        HEADER: "repeated_header",
        f'"{SALE},,': "bad_quotes",
        f"{SALE}x,": "too_many_fields",
        SALE.replace("200000", '"200000,5"').replace(",1,", ",1.5,"): "bad_number",
        SALE.replace(",1,", ",1.5,"): "bad_type_code",
        SALE.replace(",1,", ",2147483648,"): "bad_type_code",
    }
    write_year(
        tmp_path,
        2020,
        *[record for text in reason_by_record for record in (text, SALE)],
        "   ",
    )
    counts = ingest_yearly_files(spark, str(tmp_path), str(tmp_path), [2020])
    assert counts == {"full_2020.csv": FileCounts(accepted=6, blank=1, rejected=6)}
    assert_same_rows(
        get_quarantine_table(spark, str(tmp_path)).read(),
        [
            ("full_2020.csv", 2 * n, reason_by_record[text], text)
            for n, text in enumerate(reason_by_record, start=1)
        ],
    )


def test_fields_are_preserved_unless_missing_or_numeric(spark, tmp_path):
    write_year(tmp_path, 2020, '007,"NA",01, NA,na,#N/A N/A,1.0,"", 2.5e5 ')
    lines = accepted_lines(read_yearly_files(spark, str(tmp_path), [2020]))
    expected = (
        2020,
        2,
        "007",
        None,
        "01",
        " NA",
        "na",
        None,
        1,
        None,
        250000.0,
        None,
        "na",
    )
    assert_same_rows(lines, [expected])


def test_reingesting_a_year_overwrites_only_its_partitions(spark, tmp_path):
    base_dir = str(tmp_path)
    for year in (2019, 2020):
        write_year(tmp_path, year, SALE, '"')
    ingest_yearly_files(spark, base_dir, base_dir, [2019, 2020])
    files_2019 = {
        name for name in list_data_files(tmp_path) if "2019" in name.split("/")[-2]
    }
    write_year(tmp_path, 2020)
    ingest_yearly_files(spark, base_dir, base_dir, [2020])
    assert files_2019 < list_data_files(tmp_path)
    assert_same_rows(
        get_lines_table(spark, base_dir).read().select("source_year"), [(2019,)]
    )
    quarantined = get_quarantine_table(spark, base_dir).read()
    assert_same_rows(quarantined.select("file_name"), [("full_2019.csv",)])


def test_reports_all_missing_files_and_columns_before_writing(spark, tmp_path):
    write_year(tmp_path, 2019, SALE)
    write_year(tmp_path, 2020, SALE, header=HEADER.replace("id_parcelle", "parcel"))
    output = tmp_path / "output"
    with pytest.raises(
        MissingInputError, match="2020.csv lacks .* id_parcelle.*2021.csv does not"
    ):
        ingest_yearly_files(spark, str(tmp_path), str(output), [2019, 2020, 2021])
    assert not output.exists()


@pytest.mark.parametrize("file_system", ["LocalFileSystem", "RawLocalFileSystem"])
def test_concatenates_parts_in_order_with_or_without_native_support(
    spark, tmp_path, file_system
):
    n = F.col("id")
    lines = spark.range(5000, numPartitions=7).withColumns(
        {
            "file_name": F.when(n % 2 == 0, "even").otherwise("odd"),
            "text": n.cast("string"),
        }
    )
    fs_conf = {
        "fs.file.impl": f"org.apache.hadoop.fs.{file_system}",
        "fs.file.impl.disable.cache": "true",
    }
    with as_if_huge(spark), settings(spark, fs_conf):
        headers = dict.fromkeys(["even", "odd", "none"], "n")
        write_text_files(lines, [n.desc()], Location(spark, str(tmp_path)), headers)
    assert (tmp_path / "odd").read_text().split() == [
        "n",
        *map(str, range(4999, 0, -2)),
    ]
    assert (tmp_path / "none").read_text() == "n\n"
