"""Write web pages to WARC 1.1 archives and read their records back.

Each record is a separate gzip member, so one range read fetches it. A *capture* is a row with a
record's metadata and location. `capture_index` finds captures by URL; `read_records` fetches them.
"""

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.errors import InputError
from arpent.llm import blobs
from arpent.llm.frames import repartition_and_sort, map_rows
from arpent.operators.scratch import materialize
from arpent.operators.skew import lookup_join
from arpent.schema import to_ddl
from arpent.sources.storage import Location

LOCATION_COLUMNS = {"file": "string", "offset": "bigint", "length": "bigint"}
CAPTURE_COLUMNS = {
    "page_id": "bigint",
    "url": "string",
    "date": "string",
    "record_type": "string",
    "refers_to": "bigint",
    "digest": "string",
    **LOCATION_COLUMNS,
}

# Values defined by the WARC 1.1 standard.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_CONTENT_TYPE = "application/http;msgtype=response"
_BLANK_LINE = b"\r\n\r\n"

_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_PLACEHOLDER_URL = "about:invalid"
_SUFFIX = ".warc.gz"
# Records that start within the same window of a file are fetched by a single range read.
_READ_WINDOW_BYTES = 1 << 18


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write a WARC record for each (`page_id`, `url`, `html`) row and return the captures.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    `page_id` is written as a response and the rest as revisits of it. Other pages are responses.

    `folder` must be new. Spark commits the captures to its `captures` subfolder. They reference
    only files from successful task attempts, never a file orphaned by a lost executor.

    A null `html` becomes an empty payload. A null `url` or `page_id` is read back as null, and a
    null id ranks lowest. Rows that tie for the largest id are all responses. Spaces and control
    characters in URLs are percent-encoded. Other columns are ignored; empty input writes no
    archives.
    """
    spark = pages.sparkSession
    folder = resolve_empty_folder(spark, folder)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        F.col("page_id").cast("bigint"), "url", payload.alias("payload")
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicates = materialize(
        pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n_pages"))
        .filter(F.col("n_pages") > 1)
        .drop("n_pages")
    )
    records = lookup_join(pages, duplicates, ["content"], "left").select(
        "page_id", "url", "payload", F.nullif("original", "page_id").alias("refers_to")
    )
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for first_row in rows:
            with blobs.create(
                folder, filename := blobs.generate_unique_filename(_SUFFIX)
            ) as output:
                for row in chain([first_row], rows):
                    fields, block = _build_page_record(*row, warc_date)
                    offset, length = blobs.append_member(
                        output, _format_record(fields, block)
                    )
                    yield *_extract_capture_fields(fields), filename, offset, length
                    if offset + length >= file_bytes:
                        break

    map_rows(records, write_partition, CAPTURE_COLUMNS).write.parquet(
        f"{folder}/captures"
    )
    return read_captures(spark, folder)


def resolve_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the full URI of an output folder, raising `InputError` if it is not empty."""
    location = Location(spark, folder)
    if location.glob("*"):
        raise InputError(f"{folder} is not empty")
    return location.uri


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Read the captures committed by `write_archives`."""
    return spark.read.schema(to_ddl(CAPTURE_COLUMNS)).parquet(f"{folder}/captures")


def scan_archives(files: DataFrame, folder: str) -> DataFrame:
    """List the captures of external archives with a full scan of each `file` in `folder`.

    Records other than responses and revisits are skipped. A truncated file raises an error.
    """
    folder = Location(files.sparkSession, folder).uri

    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (filename,) in rows:
            for offset, length, record in blobs.read_members(folder, filename):
                fields, _ = _parse_record(record)
                if fields.get("warc-type") in ("response", "revisit"):
                    yield *_extract_capture_fields(fields), filename, offset, length

    filenames = files.select("file").dropna().distinct()
    return map_rows(
        repartition_and_sort(filenames, ["file"]), scan_partition, CAPTURE_COLUMNS
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add `payload_file`, `payload_offset` and `payload_length` to locate the payload's record.

    For a revisit, these point to a response with the same digest, or are null if there is none.
    """
    location = F.when(F.col("record_type") == "response", F.struct(*LOCATION_COLUMNS))
    # SHA-1 collisions can be crafted, so the join key also includes the response's page id.
    captures = captures.withColumn(
        "source",
        F.concat("digest", F.concat_ws("", F.coalesce("refers_to", "page_id"))),
    )
    originals = materialize(
        captures.groupBy("source")
        .agg(
            F.min(location).alias("original"),
            F.bool_or(location.isNull()).alias("revisited"),
        )
        .filter("revisited")
    )
    payload_loc = F.coalesce(location, "original")
    return lookup_join(captures, originals, ["source"], "left").select(
        *CAPTURE_COLUMNS,
        *(payload_loc[name].alias(f"payload_{name}") for name in LOCATION_COLUMNS),
    )


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Fetch each resolved capture's own headers and full `payload` using range reads.

    Returns one row per row of `captures`. The payload is null for a revisit without a response.
    """
    folder = Location(captures.sparkSession, folder).uri

    def get_window_key(row: tuple) -> tuple:
        return row[0], row[1] // _READ_WINDOW_BYTES

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        cached_loc = [None] * len(LOCATION_COLUMNS)
        cached_payload = None
        for (filename, _), window_rows in groupby(rows, get_window_key):
            start, buffer = 0, b""
            for _, offset, length, *payload_loc in window_rows:
                if offset + length > start + len(buffer):
                    remaining = _READ_WINDOW_BYTES - offset % _READ_WINDOW_BYTES
                    start = offset
                    buffer = blobs.read_range(
                        folder, filename, offset, remaining + length
                    )
                member = buffer[offset - start : offset - start + length]
                fields, payload = _parse_record(gzip.decompress(member))
                if payload_loc != [filename, offset, length]:
                    if payload_loc != cached_loc:
                        cached_loc = payload_loc
                        cached_payload = _read_payload(folder, *payload_loc)
                    payload = cached_payload
                yield *_extract_capture_fields(
                    fields
                ), filename, offset, length, payload

    locations = captures.select(
        *LOCATION_COLUMNS, *(f"payload_{name}" for name in LOCATION_COLUMNS)
    )
    partitioned = repartition_and_sort(
        locations, ["file", F.floor(F.col("offset") / _READ_WINDOW_BYTES)], ["offset"]
    )
    return map_rows(
        partitioned, read_partition, {**CAPTURE_COLUMNS, "payload": "binary"}
    )


def _read_payload(
    folder: str, filename: str | None, offset: int, length: int
) -> bytes | None:
    if filename is None:
        return None
    return _parse_record(
        gzip.decompress(blobs.read_range(folder, filename, offset, length))
    )[1]


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    warc_date: str,
) -> tuple[dict, bytes]:
    """Build the header fields and content block of a page's WARC record."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    escaped_url = url and re.sub(
        r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _PLACEHOLDER_URL if url is None else escaped_url,
        "WARC-Payload-Digest": digest,
        "Content-Type": _HTTP_CONTENT_TYPE,
        "Page-ID": page_id,
    }
    http_headers = _HTTP_HEAD % len(payload) + _BLANK_LINE
    if refers_to is None:
        return fields, http_headers + payload
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(refers_to, digest),
        "Refers-To-Page-ID": refers_to,
    }
    return fields | revisit_fields, http_headers


def _record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic id, so a revisit can reference its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _format_record(fields: dict, block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _parse_record(record: bytes) -> tuple[dict, bytes]:
    """Parse a record into its header fields, keyed by lowercase name, and its HTTP body."""
    header, _, rest = record.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    return fields, rest[: int(fields["content-length"])].partition(_BLANK_LINE)[2]


def _extract_capture_fields(fields: dict) -> tuple:
    """Extract the capture columns stored in a record's header."""
    fields = {name.lower(): value for name, value in fields.items()}
    page_id = fields.get("page-id")
    refers_to = fields.get("refers-to-page-id")
    url = fields.get("warc-target-uri")
    return (
        None if page_id is None else int(page_id),
        None if url == _PLACEHOLDER_URL else url,
        fields.get("warc-date"),
        fields["warc-type"],
        None if refers_to is None else int(refers_to),
        fields.get("warc-payload-digest"),
    )
