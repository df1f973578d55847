"""Tests for the streaming jobs. Each input batch is processed by a new job instance."""

import re
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from arpent import Rules
from arpent.sources.keyed_table import KeyedTable
from arpent.sources.tables import TABLE_SCHEMAS
from arpent.streaming.counts import CorrectedCounts, FilingDelay, SaleCounts
from arpent.streaming.feed import read_feed
from arpent.streaming.landing import LineLanding
from arpent.streaming.pricing import PriceAlerts, PricedTransactions, RunningReport
from tests.examples import (
    HOUSE_SALE,
    make_correction,
    make_lines_df,
    make_sales_df,
    table,
)
from tests.support import as_if_huge, assert_same_rows, list_data_files, record_calls


def make_line(line_id: int, deed: str = "A", **values) -> dict:
    sent_at = datetime(2020, 2, 14, 23, 59, tzinfo=UTC)
    return {
        **HOUSE_SALE,
        "line_id": line_id,
        "id_mutation": deed,
        "sent_at": sent_at,
        **values,
    }


@pytest.fixture
def deliver(spark, tmp_path):
    def run_job(job_class, rows, *job_args, feed="line_feed"):
        input_path = str(tmp_path / "inbox")
        table(spark, TABLE_SCHEMAS[feed], rows).write.parquet(input_path, mode="append")
        job = job_class(spark, str(tmp_path), *job_args)
        job.catch_up(read_feed(spark, input_path, feed))
        return job.read()

    return run_job


def crash_before_checkpoint(job_class):
    """Return a job subclass that fails after updating its tables but before checkpointing."""

    class CrashingJob(job_class):
        def apply(self, changes_df, batch_id):
            super().apply(changes_df, batch_id)
            raise RuntimeError("killed")

    return CrashingJob


def test_landing_deduplicates_and_routes_lines(spark, deliver, tmp_path):
    first_batch = [make_line(1), make_line(1), make_line(2, date_mutation=None)]
    deliver(LineLanding, first_batch)
    landed_df = deliver(
        LineLanding, [*first_batch, make_line(3, nature_mutation=None), make_line(4)]
    )
    expected_routes = [(1, "sale"), (2, "quarantine"), (3, "other"), (4, "sale")]
    assert_same_rows(landed_df.select("line_id", "route"), expected_routes)
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 1
    assert (tmp_path / "lines" / "source_year=2020").is_dir()


def test_sale_counts_are_idempotent_on_redelivery_and_batch_replay(deliver):
    deliver(SaleCounts, [make_line(1)])
    with pytest.raises(StreamingQueryException, match="killed"):
        deliver(
            crash_before_checkpoint(SaleCounts),
            [make_line(1), make_line(2, valeur_fonciere=None)],
        )
    counts_df = deliver(SaleCounts, [make_line(2, valeur_fonciere=None), make_line(3)])
    assert_same_rows(counts_df.drop("last_sent_at"), [("2020-01", "01001", 1, 3, 2)])


def test_late_lines_are_counted_in_all_seven_sliding_windows(deliver):
    deliver(FilingDelay, [make_line(1, sent_at=datetime(2021, 6, 1, tzinfo=UTC))])
    windows_df = deliver(
        FilingDelay, [make_line(2), make_line(3, date_mutation="2020-01-14")]
    )
    expected = [(date(2020, 2, day), "01", 2, 1, 30.5, 31) for day in range(8, 15)]
    assert_same_rows(windows_df.filter("window_start < '2021-01-01'"), expected)


def test_late_lines_reprice_then_exclude_transaction(deliver):
    def deliver_lines(*rows):
        return deliver(PricedTransactions, list(rows)).select(
            "id_mutation", "line_id", "prix_m2"
        )

    unknown_type = {"code_type_local": 9, "surface_reelle_bati": None}
    assert_same_rows(
        deliver_lines(make_line(5), make_line(6, **unknown_type)), [("A", 5, 2000.0)]
    )
    assert_same_rows(
        deliver_lines(make_line(5), make_line(1, valeur_fonciere=1e5)),
        [("A", 1, 500.0)],
    )
    assert_same_rows(
        deliver_lines(make_line(7, **unknown_type), make_line(8, "B")),
        [("B", 8, 2000.0)],
    )


def test_price_alert_is_retracted_when_late_line_adds_area(spark, deliver):
    past_sales_df = make_sales_df(spark, [{"prix_m2": 900.0}] * 5)
    low_price_line = make_line(2, "B", valeur_fonciere=1.0)
    alerts_df = deliver(
        PriceAlerts,
        [make_line(1), low_price_line, make_line(3, "C", code_departement="02")],
        past_sales_df,
    )
    assert_same_rows(
        alerts_df.select("id_mutation", "side"), [("A", "high"), ("B", "low")]
    )
    alerts_df = deliver(PriceAlerts, [make_line(4)], past_sales_df)
    assert_same_rows(alerts_df.select("id_mutation", "side"), [("B", "low")])


def test_corrections_apply_exactly_once_and_stale_ones_are_ignored(spark, deliver):
    lines_df = make_lines_df(spark, [{}, {}, {"code_departement": "02"}])

    def deliver_corrections(job_class, *corrections):
        counts_df = deliver(
            job_class, list(corrections), lines_df, feed="line_corrections"
        )
        return counts_df.select("code_departement", "n_lines")

    deletion = make_correction(1, day=9, line_id=3, kind="delete")
    assert_same_rows(deliver_corrections(CorrectedCounts, deletion), [("01", 2)])
    with pytest.raises(StreamingQueryException, match="killed"):
        deliver_corrections(
            crash_before_checkpoint(CorrectedCounts),
            make_correction(2, day=1, line_id=1, code_departement="03"),
        )
    stale_correction = make_correction(3, day=1, line_id=3)
    assert_same_rows(
        deliver_corrections(CorrectedCounts, stale_correction), [("01", 1), ("03", 1)]
    )


@pytest.fixture
def partitions_used(tmp_path, monkeypatch):
    """Return a helper that runs a batch and reports the (table, partition) pairs read or written."""

    def track_partitions(run_batch) -> set[tuple[str, int]]:
        scan_calls = record_calls(monkeypatch, KeyedTable, "_scan")
        files_before = list_data_files(tmp_path)
        run_batch()
        paths = [
            *(path for _, scanned_paths in scan_calls for path in scanned_paths),
            *(list_data_files(tmp_path) - files_before),
        ]
        matches = re.findall(
            r"(\w+)/(?:snapshot|changes)/-?\d+/part=(\d+)", " ".join(paths)
        )
        return {(table_name, int(partition)) for table_name, partition in matches}

    return track_partitions


def test_single_line_batch_accesses_only_its_month_partition(deliver, partitions_used):
    rules = Rules(years=(2020,))
    sales = [
        make_line(n, f"D{n}", date_mutation=f"2020-0{n % 4 + 1}-01") for n in range(7)
    ]
    deliver(RunningReport, sales[:-1], rules)
    march_partition = 2020 * 12 + 2
    accessed_partitions = partitions_used(
        lambda: deliver(RunningReport, sales[-1:], rules)
    )
    assert accessed_partitions == {
        ("sales", march_partition),
        ("line_counts", march_partition),
    }


def test_single_line_correction_accesses_only_its_id_range(
    spark, deliver, partitions_used
):
    def delete_line(correction_id: int, line_id: int):
        deletion = make_correction(correction_id, day=1, line_id=line_id, kind="delete")
        lines_df = make_lines_df(spark, [{}] * 39)
        return deliver(CorrectedCounts, [deletion], lines_df, feed="line_corrections")

    with as_if_huge(spark, max_group_rows=10):
        delete_line(1, line_id=3)
    assert partitions_used(lambda: delete_line(2, line_id=25)) == {
        ("line_shares", 2),
        ("counts", 0),
    }
    assert delete_line(3, line_id=10**15).first().n_lines == 37
