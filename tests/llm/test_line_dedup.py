import random
from collections import defaultdict

import numpy as np
import pytest

from arpent.llm.line_dedup import drop_repeated_lines
from arpent.llm.perfect_hash import PerfectHash, build_levels
from tests.llm.support import (
    assert_columns_preserved,
    parametrize_sizes,
    make_documents_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


@pytest.mark.parametrize("sizes", [[1], [0, 5, 0, 64], [20_000, 3]])
def test_hash_is_minimal_and_perfect(sizes):
    high, low = np.random.default_rng(0).integers(0, 2**64, (2, sum(sizes)), np.uint64)
    high[::2] = high[0]
    shard_ids = np.repeat(np.arange(len(sizes)), sizes)
    shards = [
        build_levels(high[shard_ids == n], low[shard_ids == n])
        for n in range(len(sizes))
    ]
    slots = PerfectHash(shards).slots(shard_ids, high, low)
    assert sorted(slots) == list(range(sum(sizes)))
    assert list(shard_ids[np.argsort(slots)]) == list(shard_ids)
    assert 8 * sum(map(len, shards[0])) <= 3.5 * sizes[0] + 64


@parametrize_sizes
def test_drop_repeated_lines_matches_expected_rows(spark, size):
    footer = "All rights reserved"
    long_line = "x" * 3_000_000
    rows = [
        (2, f"first\n{footer}\n{footer}", f"first\n{footer}\n{footer}", 3, 0),
        (3, f" ALL RIGHTS reserved\t\x0b\r\nfirst\n{footer}\n", "first\n", 4, 2),
        (4, footer, "", 1, 1),
        (4, footer, "", 1, 1),
        (None, f"{footer}\nonly without an id", "only without an id", 2, 1),
        (
            5,
            "only without an id\nÉté à la mer",
            "only without an id\nÉté à la mer",
            2,
            0,
        ),
        (6, f"été à la mer\n\xa0{footer}", f"été à la mer\n\xa0{footer}", 2, 0),
        (7, f"{'😀' * 9}\n{'😀' * 10}", f"{'😀' * 9}\n{'😀' * 10}", 2, 0),
        (8, f"{'😀' * 9}\n{'😀' * 10}", "😀" * 9, 2, 1),
        (9, "twice in one document", "twice in one document", 1, 0),
        (9, "twice in one document", "twice in one document", 1, 0),
        (10, None, None, 1, 0),
        (11, "", "", 1, 0),
        (12, f"a\n{long_line}", "a", 2, 1),
        (-1, long_line, long_line, 1, 0),
    ]
    docs = with_clashing_columns(make_documents_df(spark, [row[:2] for row in rows]))
    with size(spark):
        result = drop_repeated_lines(docs)
        assert_columns_preserved(result, "n_lines", "n_dropped")
        assert_same_rows(
            result.select(RESULT_COLUMNS), [(row[0], *row[2:]) for row in rows]
        )
        assert drop_repeated_lines(make_documents_df(spark, [])).collect() == []


@parametrize_sizes
def test_higher_min_count_matches_brute_force_on_random_lines(spark, size):
    rng = random.Random(3)
    lines_by_doc = {
        doc_id: [
            "the same everywhere",
            *(f"line no. {rng.randrange(200):03}" for _ in range(6)),
        ]
        for doc_id in range(60)
    }
    docs_by_line = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            docs_by_line[line].add(doc_id)
    expected = []
    for doc_id, lines in lines_by_doc.items():
        kept_lines = [
            line
            for line in lines
            if len(docs_by_line[line]) < 3 or min(docs_by_line[line]) == doc_id
        ]
        expected.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    docs = make_documents_df(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in lines_by_doc.items()]
    )
    with size(spark):
        assert_same_rows(
            drop_repeated_lines(docs, min_count=3).select(RESULT_COLUMNS), expected
        )


@parametrize_sizes
def test_handles_empty_index_when_no_lines_repeat(spark, size):
    with size(spark):
        result = drop_repeated_lines(
            make_documents_df(spark, [(1, "a line of its own")])
        )
        assert_same_rows(
            result.select(RESULT_COLUMNS), [(1, "a line of its own", 1, 0)]
        )
