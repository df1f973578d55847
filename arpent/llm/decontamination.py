"""Find documents that contain an exact or approximate match of a benchmark item.

By the pigeonhole principle, if an item matches with at most k edits and is split into k + 1 seeds,
at least one seed matches exactly. Tasks search for all seeds at once with an Aho-Corasick automaton
and compute the edit distance only around the hits. No match within the edit budget is missed.

Most hits are false positives, and the same principle gives a cheap prefilter: when seeds are
grouped, some group of g seeds must match with fewer than g edits. Groups fit in a machine word, so
the prefilter is vectorized over the hits. Only those that pass are verified against the full item.

The search does not shuffle documents. Items are sent to tasks in size-bounded blocks, and the
corpus is scanned once per block.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.errors import InputError
from arpent.llm.edit_distance import (
    iter_distance_deltas,
    position_masks,
    substring_distance,
)
from arpent.llm.frames import (
    with_lookup_columns,
    collect_in_blocks,
    map_slices,
    materialize_blocks,
    row_key,
)
from arpent.llm.text import normalize_texts
from arpent.operators.scratch import materialize

_MATCH_COLUMNS = {
    "row_id": "bigint",
    "row_hash": "bigint",
    "item_id": "bigint",
    "distance": "int",
}

_PIECES_PER_GROUP = 3
_WORD_BITS = 64
# The group prefilter compares code points modulo this value. Collisions can only add false
# positives, which the full verification rejects.
_ALPHABET = 128
_HIT_BATCH_SIZE = 1 << 13


def flag_contamination(
    docs: DataFrame, items: DataFrame, **match_options: float
) -> DataFrame:
    """Add a `contaminated` flag and `matches`, the `distance` and `item_id` of items in `text`.

    `items` has `item_id` and `text` columns. `match_options` are passed to `find_matches`. Matches
    are sorted by ascending distance, then item id.

    Null or empty texts are never flagged, and nothing is flagged if `items` is empty. Each row's
    full text is checked independently, regardless of `doc_id`. Duplicate items count once, and
    items with a null id still match. Existing `contaminated` and `matches` columns are replaced.
    """
    matches = find_matches(docs, items, **match_options)
    empty_matches = F.array().cast(matches.schema["matches"].dataType)
    outputs = {
        "contaminated": F.col("matches").isNotNull(),
        "matches": F.coalesce("matches", empty_matches),
    }
    return with_lookup_columns(docs, matches, row_key(), outputs)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, **match_options: float
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, leaving the columns unchanged."""
    contaminated_keys = find_matches(docs, items, **match_options).drop("matches")
    return with_lookup_columns(docs, contaminated_keys, row_key(), {}, how="left_anti")


def expand_with_long_lines(items: DataFrame, min_chars: int = 50) -> DataFrame:
    """Append each item line of at least `min_chars` characters as an item with the same id.

    This lets an item be detected even after some of its lines have been removed.
    """
    lines = items.select("item_id", F.explode(F.split("text", "\n")).alias("text"))
    return items.select("item_id", "text").union(
        lines.filter(F.length("text") >= min_chars)
    )


def find_matches(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = 20,
    block_chars: int = 1_000_000,
) -> DataFrame:
    """Return the `row_key` columns and `matches` for each contaminated row.

    Texts are compared after `normalize_texts`, so case, punctuation and spacing are ignored. An
    item's edit budget is `error_rate` times its length, rounded down. Items shorter than
    `min_chars` characters are skipped because they would match by chance. `block_chars` limits
    the amount of item text held per task and does not affect the result.
    """
    if not 0 <= error_rate <= 0.25 or min_chars < 1:
        raise InputError(
            "the error rate must be from 0 to 0.25, and min_chars at least 1"
        )
    texts = docs.select("text", *(key.alias(name) for name, key in row_key().items()))
    items = items.select(F.col("item_id").cast("bigint"), "text").dropna(subset="text")

    def match_blocks() -> Iterator[DataFrame]:
        for block in collect_in_blocks(items, F.length("text") + 1, block_chars):
            normalized = zip(
                block["item_id"].to_pylist(), normalize_texts(block["text"])
            )
            if patterns := [
                (item_id, text)
                for item_id, text in normalized
                if len(text) >= min_chars
            ]:
                yield map_slices(
                    texts, _Matcher(patterns, error_rate).match_rows, _MATCH_COLUMNS
                )

    return materialize(
        materialize_blocks(docs.sparkSession, match_blocks(), _MATCH_COLUMNS)
        .groupBy(*row_key())
        .agg(
            F.sort_array(F.collect_set(F.struct("distance", "item_id"))).alias(
                "matches"
            )
        )
    )


class _Matcher:
    """Approximate matcher for one block of items, split into seeds (pieces) and seed groups."""

    def __init__(self, items: list[tuple[int | None, str]], error_rate: float):
        self._ids, self._patterns = zip(*items)
        self._budgets = [int(len(pattern) * error_rate) for pattern in self._patterns]
        postings = defaultdict(list)
        groups = []
        masks = []
        for item, (pattern, max_edits) in enumerate(zip(self._patterns, self._budgets)):
            seeds = list(pairwise(_split_boundaries(len(pattern), max_edits + 1)))
            n_groups = max(len(seeds) // _PIECES_PER_GROUP, 1)
            for first, last in pairwise(_split_boundaries(len(seeds), n_groups)):
                group_start = seeds[first][0]
                for start, stop in seeds[first:last]:
                    postings[pattern[start:stop]].append(
                        (len(groups), start - group_start)
                    )
                # Truncation is safe: if a group matches within its budget, so does its prefix.
                prefix = pattern[group_start : seeds[last - 1][1]][:_WORD_BITS]
                groups.append((item, group_start, len(prefix), last - first - 1))
                masks.append(_build_word_masks(prefix))
        self._item, self._origin, self._length, self._allowed = np.array(groups).T
        self._masks = np.concatenate(masks)
        self._piece_length = np.array(list(map(len, postings)))
        self._use_bounds = np.cumsum([0, *map(len, postings.values())])
        self._use_group, self._use_offset = np.array(list(chain(*postings.values()))).T
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for seed_id, seed in enumerate(postings):
            self._automaton.add_word(seed, seed_id)
        self._automaton.make_automaton()

    def match_rows(self, texts: pa.Array, *keys: pa.Array) -> tuple:
        """Return the row keys, item id and edit distance for each matching (text, item) pair."""
        normalized = normalize_texts(texts)
        row_starts = np.cumsum([0, *(len(text) + 1 for text in normalized)])
        candidates = defaultdict(set)
        for hit, item, start in self._candidates("\n".join(normalized)):
            row = np.searchsorted(row_starts, hit, side="right") - 1
            for *pair, offset in zip(
                row.tolist(), item.tolist(), (start - row_starts[row]).tolist()
            ):
                candidates[tuple(pair)].add(offset)
        rows, item_ids, distances = [], [], []
        for (row, item), starts in candidates.items():
            if (
                distance := self._distance(item, normalized[row], starts)
            ) <= self._budgets[item]:
                rows.append(row)
                item_ids.append(self._ids[item])
                distances.append(distance)
        return (
            *(key.take(pa.array(rows, pa.int64())) for key in keys),
            item_ids,
            distances,
        )

    def _candidates(self, text: str) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (hit offsets, item indices, item start offsets) for hits passing the prefilter."""
        codes = (np.frombuffer(text.encode("utf-32-le"), "<u4") % _ALPHABET).astype(
            np.uint8
        )
        seed_matches = chain.from_iterable(self._automaton.iter(text))
        while (
            pairs := np.fromiter(islice(seed_matches, 2 * _HIT_BATCH_SIZE), np.int64)
        ).size:
            ends, seed_ids = pairs.reshape(-1, 2).T
            hits = ends + 1 - self._piece_length[seed_ids]
            # Many items may share a seed, so the hits' posting lists are also read in batches.
            bounds = np.cumsum(
                self._use_bounds[seed_ids + 1] - self._use_bounds[seed_ids]
            )
            for batch_start in range(0, bounds[-1], 2 * _HIT_BATCH_SIZE):
                indices = np.arange(
                    batch_start, min(batch_start + 2 * _HIT_BATCH_SIZE, bounds[-1])
                )
                hit_idx = np.searchsorted(bounds, indices, side="right")
                posting = self._use_bounds[seed_ids[hit_idx] + 1] - (
                    bounds[hit_idx] - indices
                )
                group = self._use_group[posting]
                start = hits[hit_idx] - self._use_offset[posting]
                passed = self._group_occurs(codes, group, start)
                group = group[passed]
                yield hits[hit_idx][passed], self._item[group], start[
                    passed
                ] - self._origin[group]

    def _group_occurs(
        self, codes: np.ndarray, group: np.ndarray, start: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the groups that match near `start` within their edit budget."""
        length = self._length[group]
        max_edits = self._allowed[group]
        mask_offset = group * _ALPHABET
        window_start = start - max_edits
        masks = (
            self._masks[mask_offset + codes.take(window_start + step, mode="clip")]
            for step in range((length + 2 * max_edits).max())
        )
        min_distance = distance = length
        for delta in iter_distance_deltas(masks, 1 << (length - 1).astype(np.uint64)):
            distance = distance + delta
            min_distance = np.minimum(min_distance, distance)
        return min_distance <= max_edits

    def _distance(self, item: int, text: str, starts: set[int]) -> int:
        """Return an item's minimum edit distance over windows around its candidate starts."""
        pattern = self._patterns[item]
        max_edits = self._budgets[item]
        windows = []
        for start in sorted(starts):
            low, high = max(start - max_edits, 0), start + len(pattern) + max_edits
            if windows and low <= windows[-1][1]:
                low = windows.pop()[0]
            windows.append((low, high))
        return min(substring_distance(pattern, text[low:high]) for low, high in windows)


def _split_boundaries(length: int, n_parts: int) -> list[int]:
    return [length * part // n_parts for part in range(n_parts + 1)]


def _build_word_masks(pattern: str) -> np.ndarray:
    masks = np.zeros(_ALPHABET, np.uint64)
    for character, mask in position_masks(pattern).items():
        masks[ord(character) % _ALPHABET] |= np.uint64(mask)
    return masks
