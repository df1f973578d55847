import pytest
from pyspark.sql import functions as F

from arpent.errors import CapacityError
from arpent.operators.skew import (
    MAX_BROADCAST_BYTES,
    MAX_HOT_KEYS,
    fits_broadcast,
    grid_join,
    find_hot_keys,
    lookup_join,
    salted_join,
)
from arpent.sources.tables import create_local_table
from tests.support import as_if_huge, assert_same_rows, settings


@pytest.fixture
def skewed(spark):
    """Return 900 rows: a third with key 0, a third with a null key, the rest evenly distributed."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id % 100).cast("int")
    return spark.range(900).select(key.alias("key"), row_id)


@pytest.fixture
def names(spark):
    rows = [
        (0, "hot"),
        (0, "hot again"),
        (7, "cold"),
        (None, "null"),
        (2**40, "unused"),
    ]
    return create_local_table(spark, {"key": "bigint", "name": "string"}, rows)


def test_find_hot_keys_returns_only_keys_above_row_limit(spark, skewed):
    assert find_hot_keys(skewed, ["key"]) is None
    with as_if_huge(spark, max_group_rows=50):
        assert_same_rows(
            find_hot_keys(skewed, ["key"]).select("_n_shards"), [(6,), (7,)]
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, names, how):
    expected_df = skewed.join(names, "key", how)
    assert_same_rows(lookup_join(skewed, names, ["key"], how), expected_df)
    with as_if_huge(spark, max_group_rows=50):
        assert_same_rows(lookup_join(skewed, names, ["key"], how), expected_df)


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, names):
    with as_if_huge(spark, max_group_rows=10):
        joined_df = salted_join(skewed, names, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        assert joined_df.filter("name = 'hot'").select("task").distinct().count() > 2


def test_salted_join_rejects_full_outer_join(skewed, names):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, names, ["key"], "full")


def test_fits_broadcast_accounts_for_string_length(spark):
    short_df, long_df = (
        create_local_table(spark, {"text": "string"}, [("x" * n,)]) for n in (10, 2000)
    )
    with settings(spark, {MAX_BROADCAST_BYTES: "1000"}):
        assert fits_broadcast(short_df)
        assert not fits_broadcast(long_df)


def test_find_hot_keys_raises_when_max_hot_keys_exceeded(spark, skewed):
    with as_if_huge(spark, max_group_rows=50), settings(spark, {MAX_HOT_KEYS: "1"}):
        with pytest.raises(CapacityError, match="2 keys .* spark.arpent.maxGroupRows"):
            find_hot_keys(skewed, ["key"])


@pytest.mark.parametrize("hot_side", ["left", "right", "both"])
def test_grid_join_splits_hot_key_on_either_side(spark, skewed, names, hot_side):
    left_df = names if hot_side == "right" else skewed
    right_df = names if hot_side == "left" else skewed.withColumnRenamed("id", "other")
    with as_if_huge(spark, max_group_rows=100):
        joined_df = grid_join(left_df, right_df, ["key"])
        assert_same_rows(joined_df, left_df.join(right_df, "key"))
        tasks_df = (
            joined_df.withColumn("task", F.spark_partition_id())
            .filter("key = 0")
            .select("task")
        )
        assert tasks_df.distinct().count() > 2
