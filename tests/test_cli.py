import pytest

from arpent.cli import main
from arpent.jobs.screening import line_quarantine_path
from arpent.queries import catalog
from arpent.sources.tables import TABLE_SCHEMAS
from arpent.streaming.counts import SaleCounts
from tests.examples import (
    REPORT_FILE,
    YEARLY_FILE,
    make_correction,
    make_line_records,
    table,
)
from tests.hostile_data import write_tables


def test_report_filters_by_years_and_levels(spark, tmp_path):
    (tmp_path / "full_2020.csv").write_text(YEARLY_FILE, encoding="utf-8")
    output = tmp_path / "report.csv"
    path_args = ["--input", str(tmp_path), "--output", str(output)]
    assert (
        main(
            ["report", *path_args, "--years", "2020", "--levels", "nation", "--strict"]
        )
        == 0
    )
    header, *rows = REPORT_FILE.splitlines()
    assert output.read_text().splitlines() == [
        header,
        *[r for r in rows if ",nation," in r],
    ]


def test_missing_input_logs_error_and_returns_nonzero_exit_code(
    spark, tmp_path, caplog
):
    assert main(["validate", "--input", str(tmp_path), "--output", str(tmp_path)]) == 1
    assert "full_2017.csv does not exist" in caplog.text


def test_query_result_is_written_as_parquet(spark, sample_dir, tmp_path):
    output = str(tmp_path / "counts")
    assert (
        main(["query", "stage_counts", "--input", sample_dir, "--output", output]) == 0
    )
    assert spark.read.parquet(output).count() == 18


def test_corrections_update_stored_lines_and_report(spark, tmp_path):
    price_correction = make_correction(1, day=1, line_id=1, valeur_fonciere=300_000.0)
    data_dir = write_tables(
        tmp_path,
        mutation_lines=make_line_records([{}]),
        line_corrections=[price_correction],
    )
    args = ["--input", data_dir, "--output", data_dir, "--levels", "commune"]
    assert main(["store", *args]) == main(["correct", *args]) == 0
    assert (
        spark.read.parquet(f"{data_dir}/monthly_report").first().med_prix_m2_maison
        == 3000
    )


def test_stream_processes_available_input_files(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output = str(tmp_path / "live")
    table(spark, TABLE_SCHEMAS["line_feed"], make_line_records([{}, {}])).write.parquet(
        input_dir
    )
    assert main(["stream", "counts", "--input", input_dir, "--output", output]) == 0
    assert SaleCounts(spark, output).read().first().n_lines == 2


def test_stream_respects_batch_size_and_state_partition_options(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output = tmp_path / "live"
    for sale in make_line_records([{}, {}]):
        table(spark, TABLE_SCHEMAS["line_feed"], [sale]).coalesce(1).write.parquet(
            input_dir, mode="append"
        )
    args = ["stream", "counts", "--input", input_dir, "--output", str(output)]
    assert main([*args, "--batch-bytes", "1", "--state-partitions", "2"]) == 0
    assert len(list(output.glob("progress/updates/commits/[0-9]"))) == 2
    assert len(list(output.glob("progress/updates/state/0/[0-9]"))) == 2
    assert main([*args, "--types", "1"]) == 1


def test_streaming_report_requires_years_option(tmp_path, caplog):
    assert (
        main(["stream", "report", "--input", str(tmp_path), "--output", str(tmp_path)])
        == 1
    )
    assert "needs --years" in caplog.text


@pytest.mark.parametrize("command", ["build", "store"])
def test_stores_validate_dates_and_reject_rule_changes(
    spark, tmp_path, caplog, command
):
    data_dir = write_tables(
        tmp_path, mutation_lines=make_line_records([{}, {"date_mutation": None}])
    )
    output = tmp_path / "output"
    args = [command, "--input", data_dir, "--output", str(output), "--years", "2020"]
    assert main([*args, "--strict"]) == 1
    assert "transaction D2 of 2020" in caplog.text and not output.exists()
    assert main([*args, "--slugs", "1=villa"]) == 0
    assert spark.read.parquet(line_quarantine_path(str(output))).first().line_id == 2
    assert (
        "nb_ventes_villa"
        in spark.read.parquet(f"{next(output.glob('*_report'))}").columns
    )
    assert main(args) == 1
    assert "made with other rules: {'slugs': [[1, 'villa']]}" in caplog.text


def test_list_prints_one_line_per_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog()
    )
