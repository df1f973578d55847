import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from arpent.operators.order_statistics import (
    OrderStatistic,
    median,
    pack_values,
    quantile,
    summarise,
)
from arpent.sources.tables import create_local_table
from tests.support import as_if_huge, assert_same_rows


def edge_case_groups() -> dict[str | None, list[float | None]]:
    rng = random.Random(0)
    return {
        "spread": [rng.lognormvariate(8, 1) for _ in range(1001)],
        "mostly tied": [2500.0] * 400 + [rng.uniform(0, 5000) for _ in range(100)],
        "nearly equal": [1000 + n * 1e-9 for n in range(300)],
        "both signs": [
            rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(200)
        ],
        "two far apart halves": [1.0] * 50 + [1e9] * 50,
        "with nulls": [None] * 60 + [3.0, 1.0],
        "only nulls": [None] * 60,
        "single": [7.0],
        None: [float(n) for n in range(100)],
    }


def expected_row(key, values):
    non_null = sorted(value for value in values if value is not None)
    if not non_null:
        return key, len(values), None, None, None, None
    q1, median_value = np.quantile(non_null, [0.25, 0.5]).tolist()
    return (
        key,
        len(values),
        q1,
        median_value,
        non_null[min(2, len(non_null) - 1)],
        -median_value,
    )


@pytest.mark.parametrize("max_group_rows", [10, 250, 10_000])
def test_statistics_are_exact_for_any_hot_key_threshold(spark, max_group_rows):
    groups = edge_case_groups()
    rows = [(key, value) for key, values in groups.items() for value in values]
    values = create_local_table(
        spark, {"key": "string", "x": "double"}, rows
    ).withColumn("y", -F.col("x"))
    with as_if_huge(spark, max_group_rows):
        result = summarise(
            values,
            ["key"],
            n=F.count("*"),
            q1=quantile("x", 0.25),
            middle=median("x"),
            third=OrderStatistic("x", lambda n: F.lit(2)),
            mirrored=median("y"),
        ).collect()
    expected = [expected_row(*group) for group in groups.items()]
    assert_same_rows(result, expected)
    assert {row.key: row.third for row in result} == {
        row[0]: row[4] for row in expected
    }


@pytest.mark.parametrize("max_group_rows", [100, 10_000])
def test_pack_values_preserves_statistics(spark, max_group_rows):
    n = F.col("id")
    cell = F.when(n % 2 == 0, 0).otherwise(n % 50)
    df = spark.range(1000, numPartitions=8).withColumns({"cell": cell, "x": n * 1.0})
    with as_if_huge(spark, max_group_rows):
        packed = pack_values(df, ["cell"], "x")
        assert packed.agg(F.max(F.size("x"))).first()[0] <= max_group_rows
        regrouped = packed.withColumn("is_first", F.col("cell") == 1)
        result = summarise(regrouped, ["is_first"], middle=median("x"))
        assert_same_rows(result, [(True, 476.0), (False, 499.5)])


def test_median_of_group_exceeding_default_row_limit(spark):
    n = 600_001
    values = spark.range(n).select(
        F.lit("all").alias("key"), (F.col("id") * 0.5).alias("x")
    )
    assert_same_rows(
        summarise(values, ["key"], middle=median("x")), [("all", (n - 1) / 4)]
    )
