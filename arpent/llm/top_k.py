"""Exact top-k search by inner product, with distributed histogram selection.

Every candidate is scored against every query, but tasks only emit histogram counts, so the full set
of scores is never stored, shuffled or sorted. The merged histogram identifies the bin containing a
query's k-th score, and each further pass subdivides that bin until a threshold is found. A final
pass keeps the scores at or above the threshold, breaking ties by the smaller id.

Queries are processed in blocks of bounded size. Each block scans the candidates a few times.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arpent.errors import InputError
from arpent.llm.frames import arrow_schema, collect_in_blocks, materialize_blocks
from arpent.operators.scratch import materialize
from arpent.schema import to_ddl

RESULT_COLUMNS = {
    "query_id": "bigint",
    "rank": "int",
    "vec_id": "bigint",
    "score": "bigint",
}

_MAX_SCORE = 2**63 - 1
_SELF_MATCH_SCORE = -_MAX_SCORE - 1
# Integers below this limit are exact in float64, which multiplies much faster than int64.
_FLOAT64_EXACT_LIMIT = 2.0**52
_SCORE_BATCH_SIZE = 1 << 20


def quantize(vector: Column, scale: float = 256) -> Column:
    """Map each component x to floor(scale * x), or null if it is non-finite or overflows int64."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    bin_bits: int = 9,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Return each query's top `k` candidates, or all if there are fewer, as `RESULT_COLUMNS`.

    Both inputs have `vec_id` and an integer `vector`. Candidates with the query's own id are
    excluded. Each histogram has 2 ** `bin_bits` bins, and `block_bytes` limits the per-task memory
    for queries and histograms; neither affects the result.

    Rows with a null id, vector or vector component are dropped. Shorter vectors are zero-padded,
    and scores that overflow int64 are clamped to +/-(2 ** 63 - 1). Duplicate queries are answered
    once, while duplicate candidates are ranked separately. Other columns are ignored.
    """
    if k < 1 or bin_bits < 1:
        raise InputError("k and bin_bits must be at least 1")
    valid_candidates = materialize(_filter_valid_vectors(candidates))
    max_norm = valid_candidates.agg(F.max("norm")).first()[0] or 0.0
    candidates, row_bytes = valid_candidates.drop("norm"), 8 * (
        F.size("vector") + (1 << bin_bits)
    )

    def search_block(table: pa.Table) -> DataFrame:
        raw_bounds = np.ceil(table["norm"].to_numpy() * max_norm * 1.001)
        score_bounds = np.array([min(int(bound), _MAX_SCORE) for bound in raw_bounds])
        vectors = table["vector"].combine_chunks()
        matrix = _as_matrix(vectors, pc.max(pc.list_value_length(vectors)).as_py())
        block = _QueryBlock(table["vec_id"].to_numpy(), matrix)
        return _rank_candidates(
            block,
            _find_score_thresholds(block, score_bounds, candidates, k, bin_bits),
            candidates,
            k,
        )

    blocks = collect_in_blocks(_filter_valid_vectors(queries), row_bytes, block_bytes)
    return materialize_blocks(
        queries.sparkSession, map(search_block, blocks), RESULT_COLUMNS
    )


@dataclass(frozen=True)
class _QueryBlock:
    ids: np.ndarray
    matrix: np.ndarray

    def score(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of ascending candidate ids with their query-by-candidate score matrices."""
        batch = batch.sort_by("vec_id")
        tile_size = max(_SCORE_BATCH_SIZE // len(self.ids), 1)
        float_matrix = self.matrix.astype(float)
        query_norms = np.linalg.norm(float_matrix, axis=1)
        for start in range(0, batch.num_rows, tile_size):
            ids, vectors = batch.slice(start, tile_size).columns
            tile = _as_matrix(vectors, self.matrix.shape[1])
            tile_norms = np.linalg.norm(tile, axis=1)
            if query_norms.max() * tile_norms.max() < _FLOAT64_EXACT_LIMIT:
                scores = (float_matrix @ tile.astype(float).T).astype(np.int64)
            else:
                scores = self._score_in_integers(
                    tile, np.outer(query_norms, tile_norms)
                )
            scores[self.ids[:, None] == ids.to_numpy()] = _SELF_MATCH_SCORE
            yield ids.to_numpy(), scores

    def _score_in_integers(
        self, tile: np.ndarray, score_bounds: np.ndarray
    ) -> np.ndarray:
        """Score in int64, recomputing with Python integers where `score_bounds` allow overflow."""
        scores = self.matrix @ tile.T
        for query_idx, candidate_idx in np.argwhere(score_bounds > _MAX_SCORE / 2):
            exact_score = sum(
                map(mul, self.matrix[query_idx].tolist(), tile[candidate_idx].tolist())
            )
            scores[query_idx, candidate_idx] = max(
                -_MAX_SCORE, min(exact_score, _MAX_SCORE)
            )
        return scores


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id`, `vector` and `norm`, dropping rows with a null id, vector or component."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.select(
        F.col("vec_id").cast("bigint"),
        F.col("vector").cast("array<bigint>"),
        F.sqrt(squared_norm).alias("norm"),
    ).dropna(subset=["vec_id", "norm"])


def _as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Zero-pad or truncate vectors to `width`; extra components would be multiplied by zero."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy()
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    has_value = np.arange(width) < lengths[:, None]
    matrix = np.zeros(has_value.shape, np.int64)
    matrix[has_value] = values[
        ((np.cumsum(lengths) - lengths)[:, None] + np.arange(width))[has_value]
    ]
    return matrix


def _find_score_thresholds(
    queries: _QueryBlock,
    score_bounds: np.ndarray,
    candidates: DataFrame,
    k: int,
    bin_bits: int,
) -> np.ndarray:
    """Find a threshold for each query that only its top `k` scores and their ties meet.

    Absolute scores are at most `score_bounds`. Loop invariant: the k-th score lies in the range of
    2 ** `span_bits` values starting at `thresholds`, where its descending rank is `target_ranks`.
    """
    thresholds = -score_bounds
    target_ranks = np.full(len(score_bounds), k)
    span_bits = np.array([(2 * bound).bit_length() for bound in score_bounds.tolist()])
    pending_idx = np.flatnonzero(span_bits > 0)
    while pending_idx.size:
        block = _QueryBlock(queries.ids[pending_idx], queries.matrix[pending_idx])
        shift = np.maximum(span_bits - bin_bits, 0)
        search_ranges = (
            values[pending_idx]
            for values in (thresholds, span_bits, shift, target_ranks)
        )
        kth_bins = _find_kth_score_bins(
            block, *search_ranges, candidates, 1 << bin_bits
        ).toArrow()
        slot, bin_idx, n_inside, n_above = (
            column.to_numpy() for column in kth_bins.columns
        )
        # A query with fewer than k candidates matches no bin and keeps its initial threshold.
        query_idx = pending_idx[slot]
        thresholds[query_idx] += bin_idx << shift[query_idx]
        span_bits[query_idx] = shift[query_idx]
        target_ranks[query_idx] -= n_above
        pending_idx = query_idx[
            (span_bits[query_idx] > 0) & (n_inside > target_ranks[query_idx])
        ]
    return thresholds


def _find_kth_score_bins(
    queries: _QueryBlock,
    thresholds: np.ndarray,
    span_bits: np.ndarray,
    shift: np.ndarray,
    target_ranks: np.ndarray,
    candidates: DataFrame,
    n_bins: int,
) -> DataFrame:
    """For each query `slot`, return the `bin` of its target rank and the counts in and above it."""
    columns = dict.fromkeys(["slot", "wanted", "bin", "n_inside"], "bigint")
    schema = arrow_schema(columns)

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(thresholds), n_bins), np.int64)
        for batch in batches:
            for _, scores in queries.score(batch):
                meets_threshold = scores >= thresholds[:, None]
                slot = np.repeat(
                    np.arange(len(thresholds)),
                    np.count_nonzero(meets_threshold, axis=1),
                )
                # The difference between two scores may need all 64 bits, so view it as unsigned.
                score_offsets = (scores[meets_threshold] - thresholds[slot]).view(
                    np.uint64
                )
                bin_idx = score_offsets >> shift.astype(np.uint64)[slot]
                in_range = bin_idx < (1 << (span_bits - shift)).astype(np.uint64)[slot]
                np.add.at(
                    counts.reshape(-1),
                    (slot * n_bins + bin_idx.view(np.int64))[in_range],
                    1,
                )
        # Prune bins below this partition's k-th score; they cannot contain the global k-th score.
        n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        slot, bin_idx = np.nonzero((counts > 0) & (n_above < target_ranks[:, None]))
        yield pa.record_batch(
            [slot, target_ranks[slot], bin_idx, counts[slot, bin_idx]], schema=schema
        )

    cumulative_count = F.sum("n_inside").over(
        Window.partitionBy("slot").orderBy(F.desc("bin"))
    )
    return (
        candidates.mapInArrow(build_histograms, to_ddl(columns))
        .repartition("slot")
        .groupBy("slot", "wanted", "bin")
        .agg(F.sum("n_inside").alias("n_inside"))
        .withColumn("n_above", cumulative_count - F.col("n_inside"))
        .filter((F.col("wanted") - F.col("n_above")).between(1, F.col("n_inside")))
        .select("slot", "bin", "n_inside", "n_above")
    )


def _rank_candidates(
    queries: _QueryBlock, thresholds: np.ndarray, candidates: DataFrame, k: int
) -> DataFrame:
    """Rank the candidates that meet each query's score threshold and keep the top `k`."""
    columns = dict.fromkeys(["slot", "query_id", "vec_id", "score"], "bigint")
    schema = arrow_schema(columns)

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Any number of candidates may tie at the threshold; only the k smallest ids qualify.
            n_tied = np.zeros((len(thresholds), 1), np.int64)
            for ids, scores in queries.score(batch):
                is_tied = scores == thresholds[:, None]
                n_tied = n_tied[:, -1:] + is_tied.cumsum(axis=1)
                slot, candidate_idx = np.nonzero(
                    (scores > thresholds[:, None]) | (is_tied & (n_tied <= k))
                )
                output_arrays = [
                    slot,
                    queries.ids[slot],
                    ids[candidate_idx],
                    scores[slot, candidate_idx],
                ]
                yield pa.record_batch(output_arrays, schema=schema)

    rank_window = Window.partitionBy("slot").orderBy(F.desc("score"), "vec_id")
    return (
        candidates.mapInArrow(filter_candidates, to_ddl(columns))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .select(*RESULT_COLUMNS)
    )
