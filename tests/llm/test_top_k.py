import math
import random

import pytest
from pyspark.sql import functions as F

from arpent.llm.top_k import RESULT_COLUMNS, quantize, top_k
from arpent.sources.tables import create_local_table
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, physical_plan

MAX_SCORE = 2**63 - 1


def make_vectors_df(spark, rows):
    return create_local_table(
        spark, {"vec_id": "bigint", "vector": "array<bigint>"}, rows
    ).coalesce(3)


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = [
            (
                -max(
                    -MAX_SCORE,
                    min(sum(x * y for x, y in zip(query, vector)), MAX_SCORE),
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(
    "spread, options",
    [
        (2, {"bin_bits": 2}),
        (200, {"block_bytes": 40_000}),
        (2**28, {"bin_bits": 16}),
        (2**31, {}),
    ],
    ids=["many_ties", "several_blocks", "beyond_doubles", "around_64_bits"],
)
def test_top_k_matches_brute_force(spark, spread, options):
    rng = random.Random(spread)
    ids = rng.sample(range(-50, 500), 240)
    rows = [(n, [rng.randint(-spread, spread) for _ in range(4)]) for n in ids[:160]]
    rows += [(n, [spread, spread, spread, spread - n % 2]) for n in ids[160:]]
    rng.shuffle(rows)
    result = top_k(
        make_vectors_df(spark, rows[:16]), make_vectors_df(spark, rows), 5, **options
    )
    assert dict(result.dtypes) == RESULT_COLUMNS
    assert physical_plan(result).count("FileScan") == 1
    assert_same_rows(result, brute_force_top_k(rows[:16], rows, 5))


@pytest.mark.parametrize("k", [2, 50])
def test_handles_edge_case_rows(spark, k):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [0, 0]),
        (5, [-1, -1, 7]),
        (6, [2, 2]),
    ]
    valid_rows += [
        (9, [2**40, 0]),
        (10, [2**62, 1 - 2**62]),
        (11, [-(2**63), 5]),
        (12, [2**63 - 1]),
    ]
    invalid_rows = [(None, [1, 1]), (7, None), (8, [1, None])]
    df = with_clashing_columns(
        make_vectors_df(spark, [*valid_rows, valid_rows[-1], *invalid_rows])
    )
    assert_same_rows(
        top_k(df, df, k),
        brute_force_top_k(valid_rows, [*valid_rows, valid_rows[-1]], k),
    )


def test_handles_empty_input(spark):
    single_row_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    for queries, candidates in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert top_k(queries, candidates, 3).collect() == []


def test_quantize_scales_values_and_maps_invalid_to_null(spark):
    values = [0.5, -0.001, 1 / 256, math.nan, -math.inf, 1e30, None]
    df = create_local_table(spark, {"vector": "array<double>"}, [(values,)])
    assert df.select(quantize(F.col("vector"))).first()[0] == [128, -1, 1, *[None] * 4]
