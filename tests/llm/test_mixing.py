import random

import numpy as np
from pyspark.sql import functions as F

from arpent.llm.mixing import assign_round_robin_weights, plan_mix, explode_copies
from arpent.sources.tables import create_local_table
from tests.llm.support import (
    assert_columns_preserved,
    parametrize_sizes,
    with_clashing_columns,
)
from tests.support import as_if_huge, assert_same_rows


def make_corpus_df(spark, rows):
    columns = {"doc_id": "bigint", "source": "string", "text": "string"}
    return create_local_table(spark, columns, rows).coalesce(3)


def make_weights_df(spark, *rows):
    return create_local_table(spark, {"source": "string", "weight": "double"}, rows)


@parametrize_sizes
def test_weights_cycle_in_code_point_order(spark, size):
    sorted_sources = ["", "B", "a", "src1", "src10", "src2", "\uff21", "😀", None]
    docs = make_corpus_df(
        spark, [(0, source, "") for source in reversed(sorted_sources * 2)]
    )
    with size(spark):
        assert_same_rows(
            assign_round_robin_weights(docs, (5, 2, 1)),
            zip(sorted_sources, [5.0, 2.0, 1.0] * 3),
        )


def test_computes_expected_targets_with_edge_case_rows(spark):
    rows = [
        (1, "tiny", "one two\tthree\x0bfour\xa0four\nfive "),
        (1, "tiny", "one two\tthree\x0bfour\xa0four\nfive "),
        (2, "tiny", None),
        (3, "blank", " "),
        (None, None, "w " * 40),
        (4, "unweighted", "w " * 50),
        *[(n, "large", "w " * 10) for n in range(10, 20)],
    ]
    # Of the 230-word budget, "tiny" is allocated 115 but capped at 20; the null source is
    # then allocated 105 but capped at 80.
    weights = make_weights_df(
        spark, ("tiny", 5.0), ("blank", 3.0), (None, 1.0), *[("large", 0.5)] * 2
    )
    plan = plan_mix(
        with_clashing_columns(make_corpus_df(spark, rows)), weights, volume=1.15
    )
    assert_columns_preserved(plan, "size", "copies", "target")
    by_source = plan.groupBy("source", "source_size", "target")
    assert_same_rows(
        by_source.agg(
            F.sum(F.col("size") * F.col("copies")), F.min("copies"), F.max("copies")
        ),
        [
            ("tiny", 10, 20.0, 20, 0, 2),
            ("blank", 0, 0.0, 0, 0, 0),
            (None, 40, 80.0, 80, 2, 2),
            ("unweighted", 50, 0.0, 0, 0, 0),
            ("large", 100, 130.0, 130, 1, 2),
        ],
    )
    assert_same_rows(explode_copies(plan).groupBy("copy").count(), [(1, 13), (2, 6)])


def test_sample_is_prefix_of_pareto_ranking(spark):
    rng = random.Random(6)
    rows = [
        (n, "hot" if n % 3 else "cold", "w " * rng.randint(1, 40)) for n in range(900)
    ]
    docs = make_corpus_df(spark, rows)
    priority = F.when(F.col("doc_id") % 2 == 0, 3.0).otherwise(1.0)
    weights = make_weights_df(spark, ("hot", 2.0), ("cold", 3.0))
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(9), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    with as_if_huge(spark, max_group_rows=20):
        plan = plan_mix(docs, weights, volume=0.7, priority=priority, seed=9)
        plan = plan.withColumns({"priority": priority, "u": uniform}).toPandas()
    for _, group in plan.groupby("source"):
        full_copies, remainder = divmod(group.target.iloc[0], group["size"].sum())
        inclusion_prob = (
            group.priority * remainder / (group.priority * group["size"]).sum()
        )
        odds_ratio = (group.u / (1 - group.u)) / (inclusion_prob / (1 - inclusion_prob))
        ranked = group.loc[odds_ratio.sort_values().index]
        n_sampled = np.abs(np.cumsum([0, *ranked["size"]]) - remainder).argmin()
        assert list(ranked.copies - full_copies) == [1] * n_sampled + [0] * (
            len(group) - n_sampled
        )
        sample_rate = (group.copies - full_copies).groupby(group.priority).mean()
        np.testing.assert_allclose(
            sample_rate, inclusion_prob.groupby(group.priority).mean(), atol=0.07
        )


def test_extreme_priorities_are_always_or_never_sampled(spark):
    docs = make_corpus_df(spark, [(n, "only", "w") for n in range(40)])
    extreme_priorities = F.lit([1e9, 1e6, 0.0, -1.0, float("nan"), None])
    priority = F.when(
        F.col("doc_id") < 6, F.get(extreme_priorities, F.col("doc_id").cast("int"))
    ).otherwise(1)
    plan = plan_mix(
        docs, make_weights_df(spark, ("only", 1.0)), volume=0.5, priority=priority
    )
    copies = [row.copies for row in plan.orderBy("doc_id").collect()]
    assert copies[:6] == [1, 1, 0, 0, 0, 0] and sum(copies) == 20


def test_caps_infeasible_volume_and_handles_empty_input(spark):
    weights = make_weights_df(spark, ("only", 1.0))
    long_doc_df = make_corpus_df(spark, [(1, "only", "w " * 2_000_000)])
    assert plan_mix(long_doc_df, weights, volume=5).first()[-4:] == (
        2_000_000,
        2_000_000,
        4_000_000,
        2,
    )
    empty_df = make_corpus_df(spark, [])
    assert plan_mix(empty_df, assign_round_robin_weights(empty_df, [1])).collect() == []
