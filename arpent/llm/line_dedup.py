"""Deduplicate lines such as menus and footers across documents, keeping them only in the first.

Lines are hashed to 128 bits and counted. The distinct repeated hashes are partitioned into shards.
Each shard builds a minimal perfect hash that indexes three arrays: a 64-bit fingerprint, a count,
and the first document's id. This takes 20.5 bytes per line, regardless of line length. Lines unique
to one document need no entry, since their fingerprints will not match.

Documents probe this index, so individual lines are never joined or shuffled. A small enough index
is broadcast to every task. Otherwise the line hashes are shuffled to their shards, which return
only the line numbers to drop.
"""

import math
from collections.abc import Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.llm.frames import (
    with_arrow_columns,
    arrow_schema,
    with_lookup_columns,
    map_slices,
    row_key,
)
from arpent.llm.perfect_hash import PerfectHash, build_levels
from arpent.llm.text import as_bytes
from arpent.operators.scratch import materialize
from arpent.operators.skew import (
    lookup_join,
    get_max_broadcast_bytes,
    max_group_rows,
    get_shuffle_partitions,
)
from arpent.schema import to_ddl

_ARRAY_DTYPES = {"fingerprints": "<i8", "counts": "<u4", "owners": "<i8"}
_SHARD_COLUMNS = {
    "shard": "bigint",
    "levels": "array<binary>",
    **dict.fromkeys(_ARRAY_DTYPES, "binary"),
}
_ENTRY_BYTES = 21
_RESULT_COLUMNS = {"text": "string", "n_lines": "bigint", "n_dropped": "bigint"}
_MAX_CHARACTER_BYTES = 4


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 10, min_count: int = 2
) -> DataFrame:
    """Remove repeated lines from `text`, and add `n_lines` (the original count) and `n_dropped`.

    Texts are split on line feeds. A line's deduplication key is the line with surrounding ASCII
    whitespace stripped and A-Z lowercased. A key of at least `min_chars` code points is repeated
    if it appears in at least `min_count` rows spanning more than one `doc_id`. Lines with that key
    are kept only in the document with the smallest id.

    A null or empty text counts as one empty line and is unchanged. Rows sharing an id are treated
    as one document, but each gets its own result. Rows with a null id do not contribute to the
    counts but still have repeated lines removed. Existing `n_lines` and `n_dropped` columns are
    replaced.
    """
    line_counts = _count_lines(
        docs.select("text", F.col("doc_id").cast("bigint")).dropna(), min_chars
    )
    repeated_hashes = materialize(
        line_counts.filter(F.col("owner") < F.col("last")).drop("last")
    )
    spark = docs.sparkSession
    n_keys = repeated_hashes.count()
    n_shards = max(
        get_shuffle_partitions(spark), math.ceil(n_keys / max_group_rows(spark))
    )
    shards = _build_shards(repeated_hashes, n_shards)
    if n_keys * _ENTRY_BYTES <= get_max_broadcast_bytes(spark):
        return _probe_with_broadcast(docs, shards, n_shards, min_chars, min_count)
    return _probe_with_shuffle(
        docs, materialize(shards), n_shards, min_chars, min_count
    )


class _LineBatch:
    """Texts split into lines, with the `row`, `number` and hash halves of lines >= `min_chars`."""

    def __init__(self, texts: pa.Array, min_chars: int):
        self.of_row = [text.split(b"\n") for text in as_bytes(texts)]
        skip_decode_bytes = _MAX_CHARACTER_BYTES * min_chars
        positions = []
        digests = []
        for row, lines in enumerate(self.of_row):
            for line_number, key in enumerate(map(bytes.strip, lines)):
                if (
                    len(key) >= skip_decode_bytes
                    or len(key.decode(errors="replace")) >= min_chars
                ):
                    positions.append((row, line_number))
                    digests.append(xxhash.xxh3_128_digest(key.lower()))
        self.row, self.number = np.array(positions, np.int64).reshape(-1, 2).T
        self.high, self.low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T


class _LineIndex:
    """An in-memory index of repeated lines, built from shards. Empty shards are passed as None."""

    def __init__(self, shards: Sequence[dict | None], min_count: int):
        self._n_shards = len(shards)
        self._min_count = min_count
        self._hash = PerfectHash([shard["levels"] if shard else [] for shard in shards])
        self._fingerprints, self._counts, self._owners = (
            np.frombuffer(b"".join(shard[name] for shard in shards if shard), dtype)
            for name, dtype in _ARRAY_DTYPES.items()
        )

    def drops(self, high: np.ndarray, low: np.ndarray, doc_ids: pa.Array) -> np.ndarray:
        """Return the indices of repeated lines that are owned by another document."""
        slots = self._hash.slots(
            high % self._n_shards, high.view("<u8"), low.view("<u8")
        )
        candidates = np.flatnonzero(slots >= 0)
        slots = slots[candidates]
        doc_ids = doc_ids.take(candidates)
        is_repeated = self._fingerprints[slots] == low[candidates]
        is_repeated &= self._counts[slots] >= self._min_count
        has_other_owner = self._owners[slots] != doc_ids.fill_null(0).to_numpy()
        return candidates[
            is_repeated & (has_other_owner | np.asarray(doc_ids.is_null(), bool))
        ]


def _count_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Compute the row `count` and the min (`owner`) and max (`last`) `doc_id` per line hash."""

    def hash_distinct_lines(texts: pa.Array, doc_ids: pa.Array) -> tuple:
        lines = _LineBatch(texts, min_chars)
        row, high, low = np.unique([lines.row, lines.high, lines.low], axis=1)
        return high, low, doc_ids.take(row)

    columns = {"high": "bigint", "low": "bigint", "doc_id": "bigint"}
    return (
        map_slices(docs, hash_distinct_lines, columns)
        .groupBy("high", "low")
        .agg(
            F.count("*").alias("count"),
            F.min("doc_id").alias("owner"),
            F.max("doc_id").alias("last"),
        )
    )


def _line_shard_id(n_shards: int) -> Column:
    return F.pmod("high", F.lit(n_shards))


def _build_shards(repeated_hashes: DataFrame, n_shards: int) -> DataFrame:
    """Build one row per non-empty shard, holding its perfect hash and its arrays in slot order."""
    schema = arrow_schema(_SHARD_COLUMNS)

    def build_shard(keys: pa.Table) -> pa.Table:
        high, low = (keys[half].to_numpy().view("<u8") for half in ("high", "low"))
        levels = build_levels(high, low)
        slot_order = np.argsort(
            PerfectHash([levels]).slots(np.zeros(len(high), int), high, low)
        )
        counts = np.minimum(
            keys["count"].to_numpy(), np.iinfo(_ARRAY_DTYPES["counts"]).max
        )
        values = (keys["low"].to_numpy(), counts, keys["owner"].to_numpy())
        row = {"shard": keys["shard"][0].as_py(), "levels": levels}
        for (name, dtype), array in zip(_ARRAY_DTYPES.items(), values):
            row[name] = array[slot_order].astype(dtype).tobytes()
        return pa.Table.from_pylist([row], schema)

    sharded_hashes = repeated_hashes.withColumn("shard", _line_shard_id(n_shards))
    return sharded_hashes.groupBy("shard").applyInArrow(
        build_shard, to_ddl(_SHARD_COLUMNS)
    )


def _probe_with_broadcast(
    docs: DataFrame, shards: DataFrame, n_shards: int, min_chars: int, min_count: int
) -> DataFrame:
    shards_by_id = {shard["shard"]: shard for shard in shards.toArrow().to_pylist()}
    index = _LineIndex(
        [shards_by_id.get(shard_id) for shard_id in range(n_shards)], min_count
    )

    def deduplicate_texts(texts: pa.Array, doc_ids: pa.Array) -> tuple:
        lines = _LineBatch(texts, min_chars)
        drop_indices = index.drops(lines.high, lines.low, doc_ids.take(lines.row))
        row_bounds = np.searchsorted(lines.row[drop_indices], np.arange(1, len(texts)))
        return _drop_lines(
            texts, lines.of_row, np.split(lines.number[drop_indices], row_bounds)
        )

    return with_arrow_columns(
        docs,
        ["text", F.col("doc_id").cast("bigint")],
        deduplicate_texts,
        _RESULT_COLUMNS,
    )


def _probe_with_shuffle(
    docs: DataFrame, shards: DataFrame, n_shards: int, min_chars: int, min_count: int
) -> DataFrame:
    keys = row_key()
    match_columns = dict.fromkeys([*keys, "number"], "bigint")

    def build_probes(texts: pa.Array, *ids: pa.Array) -> tuple:
        lines = _LineBatch(texts, min_chars)
        return (
            lines.high,
            lines.low,
            *(column.take(lines.row) for column in ids),
            lines.number,
        )

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        index = _LineIndex(shard.to_pylist() or [None], min_count)
        drop_indices = index.drops(
            probes["high"].to_numpy(), probes["low"].to_numpy(), probes["doc_id"]
        )
        return probes.select(list(match_columns)).take(drop_indices)

    def deduplicate_texts(texts: pa.Array, lines_to_drop: pa.Array) -> tuple:
        lines = [text.split(b"\n") for text in as_bytes(texts)]
        return _drop_lines(
            texts, lines, [numbers or [] for numbers in lines_to_drop.to_pylist()]
        )

    keyed_docs = docs.select("text", F.col("doc_id").cast("bigint"), *keys.values())
    probe_columns = {
        "high": "bigint",
        "low": "bigint",
        "doc_id": "bigint",
        **match_columns,
    }
    probes = materialize(
        map_slices(
            keyed_docs.toDF("text", "doc_id", *keys), build_probes, probe_columns
        )
    )
    probes = probes.withColumn("shard", _line_shard_id(n_shards))
    # Very common lines cause skew, so salt the probes and replicate each shard to match its load.
    n_copies = F.ceil(F.count("*") / max_group_rows(docs.sparkSession))
    replica_counts = materialize(
        probes.groupBy("shard").agg(n_copies.alias("n_copies"))
    )
    salted_probes = lookup_join(probes, replica_counts, ["shard"]).withColumn(
        "copy", F.pmod(F.xxhash64(*match_columns), "n_copies")
    )
    replicated_shards = lookup_join(shards, replica_counts, ["shard"]).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("n_copies") - 1))
    )
    duplicate_lines = materialize(
        salted_probes.drop("n_copies")
        .groupBy("shard", "copy")
        .cogroup(replicated_shards.drop("n_copies").groupBy("shard", "copy"))
        .applyInArrow(probe_shard, to_ddl(match_columns))
        .groupBy(*keys)
        .agg(F.collect_set("number").alias("numbers"))
    )
    # Store the line numbers in `n_dropped` temporarily; the next step overwrites it with the count.
    annotated_docs = with_lookup_columns(
        docs, duplicate_lines, keys, {"n_dropped": F.col("numbers")}
    )
    return with_arrow_columns(
        annotated_docs, ["text", "n_dropped"], deduplicate_texts, _RESULT_COLUMNS
    )


def _drop_lines(
    texts: pa.Array, lines: list[list[bytes]], lines_to_drop: Sequence[Sequence[int]]
) -> tuple:
    """Drop the given line numbers from each text and return `text`, `n_lines` and `n_dropped`."""
    cleaned_texts = []
    for is_null, row_lines, line_numbers in zip(
        texts.is_null().to_pylist(), lines, lines_to_drop
    ):
        keep_mask = np.ones(len(row_lines), bool)
        keep_mask[line_numbers] = False
        joined = b"\n".join(compress(row_lines, keep_mask.tolist()))
        cleaned_texts.append(None if is_null else joined.decode(errors="replace"))
    return cleaned_texts, list(map(len, lines)), list(map(len, lines_to_drop))
