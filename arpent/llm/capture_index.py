"""A two-level index for looking up captures by URL or host without a full scan.

Captures are sorted by URL key (`org,example,www)/path?query`) and written as CDXJ lines in
gzip-compressed blocks. A sparse block index stores the first key and byte range of each block. A
lookup binary-searches the block index, then reads and searches only the candidate blocks.

The sorted lines are range-partitioned into shards. Each shard is one file with its block index in
the footer, so a task holds at most one block index and one block in memory. A URL or host with
many captures can span multiple shards.
"""

import gzip
import json
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.llm import blobs
from arpent.llm.frames import map_rows
from arpent.llm.urls import ascii_lower, reversed_labels, url_host, url_path, url_query
from arpent.llm.warc import (
    CAPTURE_COLUMNS,
    LOCATION_COLUMNS,
    resolve_empty_folder,
    resolve_revisits,
)
from arpent.schema import to_ddl
from arpent.sources.storage import Location

_ENTRY_COLUMNS = CAPTURE_COLUMNS | {
    f"payload_{name}": dtype for name, dtype in LOCATION_COLUMNS.items()
}
# One row per task that wrote a shard. The location columns point to the shard's block index.
_SHARD_COLUMNS = {"first_key": "string", "last_key": "string", **LOCATION_COLUMNS}

# Range sentinels: every character in a key sorts between these two.
_BELOW_ALL, _ABOVE_ALL = " ", "\x7f"


def url_key(url: Column) -> Column:
    """Build a URL's sort key from its reversed host, path and query, percent-encoded as ASCII.

    URLs that differ only in scheme, fragment or the case of the host share a key.
    """
    host = F.array_join(reversed_labels(url_host(url)), ",")
    return _percent_encode(F.concat(host, F.lit(")"), url_path(url), url_query(url)))


def write_index(captures: DataFrame, folder: str, block_lines: int = 1000) -> None:
    """Write an index of `captures` to a new `folder`. Rows without a usable URL get the key `)`."""
    folder = resolve_empty_folder(captures.sparkSession, folder)
    timestamp = F.regexp_replace(F.coalesce("date", F.lit("0")), r"\D", "")
    sort_columns = ["key", "file", "offset"]
    entries = (
        resolve_revisits(captures)
        .withColumn("key", url_key(F.col("url")))
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select(
            "key",
            F.concat_ws(" ", "key", timestamp, F.to_json(F.struct(*_ENTRY_COLUMNS))),
        )
    )

    def write_shard(lines: Iterator[tuple]) -> Iterator[tuple]:
        if not (block := list(islice(lines, block_lines))):
            return
        block_index = []
        with blobs.create(
            folder, name := blobs.generate_unique_filename(".cdxj.gz")
        ) as output:
            while block:
                span = blobs.append_member(
                    output, "".join(f"{x}\n" for _, x in block).encode()
                )
                block_index.append([block[0][0], *span])
                last_key, block = block[-1][0], list(islice(lines, block_lines))
            span = blobs.append_member(output, json.dumps(block_index).encode())
        yield block_index[0][0], last_key, name, *span

    shards = map_rows(entries.toDF("key", "line"), write_shard, _SHARD_COLUMNS)
    shards.write.parquet(f"{folder}/shards")


def lookup_urls(urls: DataFrame, folder: str) -> DataFrame:
    """Return each resolved capture matching a `url` key once. A null URL maps to the key `)`."""
    key = url_key(F.col("url"))
    return _scan_key_ranges(urls.select(key, F.concat(key, F.lit(_BELOW_ALL))), folder)


def lookup_hosts(hosts: DataFrame, folder: str) -> DataFrame:
    """Return the resolved captures for each distinct non-null `host` and its subdomains."""
    reversed_host = F.array_join(reversed_labels(ascii_lower(F.col("host"))), ",")
    prefixes = hosts.filter(F.col("host").isNotNull()).select(
        F.explode(
            F.array(
                *(_percent_encode(F.concat(reversed_host, F.lit(sep))) for sep in "),")
            )
        )
    )
    return _scan_key_ranges(
        prefixes.select("col", F.concat("col", F.lit(_ABOVE_ALL))), folder
    )


def _percent_encode(key: Column) -> Column:
    """Percent-encode a key, preserving `%` so raw and archive-encoded URLs get the same key."""
    escaped = F.replace(F.url_encode(F.make_valid_utf8(key)), F.lit("+"), F.lit("%20"))
    for character in ",)/?=&:%":
        escaped = F.replace(escaped, F.lit(f"%{ord(character):02X}"), F.lit(character))
    return escaped


def _scan_key_ranges(ranges: DataFrame, folder: str) -> DataFrame:
    """Return the index entries in the `[low, high)` key ranges given by the two input columns."""
    folder = Location(ranges.sparkSession, folder).uri
    manifest = ranges.sparkSession.read.schema(to_ddl(_SHARD_COLUMNS)).parquet(
        f"{folder}/shards"
    )
    shards = sorted(map(tuple, manifest.collect()))

    def route_to_shards(requests: Iterator[tuple]) -> Iterator[tuple]:
        for low, high in requests:
            first_shard = bisect_left(shards, low, key=itemgetter(1))
            for shard_id in range(
                first_shard, bisect_left(shards, high, key=itemgetter(0))
            ):
                yield shard_id, low, high

    def search_shards(requests: Iterator[tuple]) -> Iterator[tuple]:
        for shard_id, shard_requests in groupby(requests, itemgetter(0)):
            reader = _ShardReader(folder, *shards[shard_id][2:])
            for _, low, high in shard_requests:
                yield from (
                    (line.split(" ", 2)[2],) for line in reader.lines_between(low, high)
                )

    routed_ranges = map_rows(
        ranges.toDF("low", "high").distinct(),
        route_to_shards,
        {"shard": "int", "low": "string", "high": "string"},
    )
    sorted_ranges = routed_ranges.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "low"
    )
    entries = map_rows(sorted_ranges, search_shards, {"entry": "string"})
    return entries.select(
        F.inline(F.array(F.from_json("entry", to_ddl(_ENTRY_COLUMNS))))
    )


class _ShardReader:
    """Reader for one shard. Caches the last block read, since sorted lookups usually reuse it."""

    def __init__(self, folder: str, name: str, offset: int, length: int):
        self._folder, self._name = folder, name
        self._directory = json.loads(self._read(offset, length))
        self._block, self._lines = None, []

    def lines_between(self, low: str, high: str) -> Iterator[str]:
        """Yield the lines whose key is in `[low, high)`."""
        # Start one block early, since lines with this key may begin in the preceding block.
        first_block = max(bisect_left(self._directory, low, key=itemgetter(0)) - 1, 0)
        for block_idx in range(
            first_block, bisect_left(self._directory, high, key=itemgetter(0))
        ):
            if block_idx != self._block:
                self._block = block_idx
                self._lines = self._read(*self._directory[block_idx][1:]).split("\n")[
                    :-1
                ]
            start, stop = (
                bisect_left(self._lines, bound, key=_parse_key) for bound in (low, high)
            )
            yield from self._lines[start:stop]

    def _read(self, offset: int, length: int) -> str:
        return gzip.decompress(
            blobs.read_range(self._folder, self._name, offset, length)
        ).decode()


def _parse_key(line: str) -> str:
    return line[: line.index(" ")]
