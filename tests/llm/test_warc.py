import gzip
import random
from datetime import UTC, datetime

import pytest

from arpent.errors import InputError
from arpent.llm import blobs
from arpent.llm.capture_index import (
    _ShardReader,
    lookup_hosts,
    lookup_urls,
    write_index,
)
from arpent.llm.tables import TABLE_SCHEMAS
from arpent.llm.warc import read_captures, read_records, scan_archives, write_archives
from arpent.sources.tables import create_local_table
from tests.llm.support import with_clashing_columns
from tests.support import as_if_huge, assert_same_rows, record_calls

LARGE, JUST_SMALL = "é" * 500, "x" * 999
NOISE = random.Random(1).randbytes(400_000).hex()
# Pages 9 and 10 are synthetic cases that mimic WARC syntax.
PAGES = [
    (1, "https://example.org/a", LARGE),
    (5, "http://Example.ORG/a#top", LARGE),
    (3, "https://www.example.org/b?q=1", LARGE),
    (None, "https://example.org/no-id", LARGE),
    (2, "https://example.organic/", JUST_SMALL),
    (4, "https://example.com/été", JUST_SMALL),
    (6, None, None),
    (7, "not a url", ""),
    (8, "", NOISE),
    (9, "https://example.com/\r\nWARC-Type: revisit", "<p>"),
    (10, "https://example.com/nested", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (11, "https://example.com/twice", "y" * 1000),
    (11, "https://example.com/twice", "y" * 1000),
    *[(100 + n, "https://busy.example.net/", f"visit {n}") for n in range(40)],
]


def make_pages_df(spark, rows):
    return create_local_table(spark, TABLE_SCHEMAS["pages"], rows).coalesce(3)


def make_single_column_df(spark, name, *values):
    return create_local_table(spark, {name: "string"}, [(value,) for value in values])


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("warc")
    archive_dir = base_dir / "the archives"
    index_dir = base_dir / "index"
    with as_if_huge(spark):
        captures = write_archives(
            with_clashing_columns(make_pages_df(spark, PAGES)),
            str(archive_dir),
            captured_at=datetime(2024, 2, 29, 12, tzinfo=UTC),
            file_bytes=3000,
        )
        write_index(captures, str(index_dir), block_lines=4)
    return archive_dir, index_dir


def test_all_pages_round_trip_through_index(spark, stored):
    archive_dir, index_dir = map(str, stored)
    records = read_records(
        lookup_urls(make_pages_df(spark, PAGES), index_dir), archive_dir
    )
    expected = [
        (
            page_id,
            (html or "").encode(),
            *(("revisit", 5) if is_revisit else ("response", None)),
        )
        for page_id, _, html in PAGES
        for is_revisit in [page_id in (1, 3, None)]
    ]
    assert_same_rows(
        records.select("page_id", "payload", "record_type", "refers_to"), expected
    )
    assert_same_rows(
        records.filter("page_id IN (4, 6, 8, 9)").select("url"),
        [("https://example.com/été",), (None,), ("",)]
        + [("https://example.com/%0D%0AWARC-Type:%20revisit",)],
    )


def test_lookups_return_only_matching_urls_or_hosts(spark, stored):
    def get_page_ids(captures):
        return sorted(row.page_id or 0 for row in captures.collect())

    index_dir = str(stored[1])
    urls = make_single_column_df(
        spark, "url", "ftp://EXAMPLE.org/a", "https://example.org/", "x://zz"
    )
    assert get_page_ids(lookup_urls(urls, index_dir)) == [1, 5]
    hot_url_df = make_single_column_df(spark, "url", "https://busy.example.net/")
    assert get_page_ids(lookup_urls(hot_url_df, index_dir)) == list(range(100, 140))
    assert get_page_ids(
        lookup_hosts(
            make_single_column_df(spark, "host", "Example.org", None), index_dir
        )
    ) == [0, 1, 3, 5]


def test_lookup_reads_only_blocks_in_key_range(spark, stored, monkeypatch):
    shard_rows = (
        spark.read.parquet(f"{stored[1]}/shards")
        .orderBy("first_key", "last_key")
        .collect()
    )
    assert len(shard_rows) > 1
    reader = _ShardReader(stored[1].as_uri(), *shard_rows[0][2:])
    lines = list(reader.lines_between("", "~"))
    assert len(lines) > 8
    read_calls = record_calls(monkeypatch, blobs, "read_range")
    assert (
        len(list(reader.lines_between("com,example)/nested", "com,example)/nested ")))
        == 1
    )
    assert len(read_calls) == 1


def test_archives_are_standard_warc_files(spark, stored):
    files = sorted(stored[0].glob("*.warc.gz"))
    assert len(files) > 3
    text = b"".join(gzip.decompress(file.read_bytes()) for file in files).decode()
    assert text.count("WARC-Date: 2024-02-29T12:00:00Z\r\n") == len(PAGES)
    assert text.count(LARGE) == 1
    (original_record_id,) = {
        line.split()[1] for line in text.split("\r\n") if "WARC-Refers-To:" in line
    }
    assert text.count(f"WARC-Record-ID: {original_record_id}") == 1
    scanned = scan_archives(
        make_single_column_df(spark, "file", *(f.name for f in files)), str(stored[0])
    )
    assert_same_rows(scanned, read_captures(spark, str(stored[0])))


def test_ignores_orphan_file_from_failed_task(spark, tmp_path):
    write_archives(make_pages_df(spark, PAGES[:1]), str(tmp_path))
    (complete_file,) = tmp_path.glob("*.warc.gz")
    # Truncate the copy to simulate a partial write.
    (tmp_path / "lost.warc.gz").write_bytes(complete_file.read_bytes()[:-20])
    assert [row.file for row in read_captures(spark, str(tmp_path)).collect()] == [
        complete_file.name
    ]
    with pytest.raises(EOFError):
        list(blobs.read_members(tmp_path.as_uri(), "lost.warc.gz"))
    with pytest.raises(InputError, match="not empty"):
        write_archives(make_pages_df(spark, PAGES[:1]), str(tmp_path))


def test_handles_empty_input(spark, tmp_path):
    archive_dir = f"{tmp_path}/archives"
    index_dir = f"{tmp_path}/index"
    write_index(write_archives(make_pages_df(spark, []), archive_dir), index_dir)
    assert (
        read_records(
            lookup_urls(make_pages_df(spark, PAGES[:2]), index_dir), archive_dir
        ).count()
        == 0
    )
