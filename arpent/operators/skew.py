"""Hot key detection and skew-aware joins.

These operators measure their inputs to choose a join strategy, so inputs are scanned more than
once: pass materialized DataFrames or narrow transformations of them. The strategy never affects
the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from arpent.errors import CapacityError
from arpent.operators.scratch import materialize_with_count

MAX_GROUP_ROWS = "spark.arpent.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.arpent.maxBroadcastBytes"
MAX_HOT_KEYS = "spark.arpent.maxHotKeys"

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)
_WORD_BYTES = 8


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key to process in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "250000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast size threshold in bytes."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 << 20)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def key_hash(keys: Sequence[str | Column]) -> Column:
    """Hash the key columns. The hash is only used to route rows, never to replace the key."""
    return F.xxhash64(*keys)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], weight: Column | int = 1
) -> DataFrame | None:
    """Return `_key_hash` and `_n_shards` for keys too large for one task, or None if none are.

    `weight` is the number of rows that each input row represents.
    """
    max_rows = max_group_rows(df.sparkSession)
    return _broadcast_hot_keys(
        df.groupBy(key_hash(keys).alias("_key_hash"))
        .agg(F.ceil(F.sum(F.lit(weight)) / max_rows).alias("_n_shards"))
        .filter(F.col("_n_shards") > 1)
    )


def _broadcast_hot_keys(hot_keys: DataFrame) -> DataFrame | None:
    """Materialize and broadcast any hot keys, raising `CapacityError` if there are too many."""
    max_keys = int(hot_keys.sparkSession.conf.get(MAX_HOT_KEYS, "4000000"))
    materialized_df, n_keys = materialize_with_count(hot_keys)
    if n_keys > max_keys:
        raise CapacityError(
            f"{n_keys} keys are too large for one task, but only {max_keys} may be listed:"
            f" raise {MAX_GROUP_ROWS} or {MAX_HOT_KEYS}"
        )
    return F.broadcast(materialized_df) if n_keys else None


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the broadcast threshold."""
    row_bytes = F.lit(_WORD_BYTES * (len(df.columns) + 1))
    for field in df.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES):
            row_bytes += F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= get_max_broadcast_bytes(
        df.sparkSession
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key of `left` across as many tasks as it needs.

    Matching rows of `right` are replicated for each salt value, so `how` must be a join type that
    drops unmatched rows of `right`. Use `grid_join` if `right` may also have hot keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    hot_keys = find_hot_keys(left, keys)
    if hot_keys is None:
        return left.join(right, list(keys), how)

    join_key_hash = _type_aligned_key_hash(left, keys)
    salted_left = _flag_hot_keys(left, join_key_hash, hot_keys).select(
        *left.columns, _assign_shard(left, "_n_shards").alias("_shard")
    )
    replicated_right = _flag_hot_keys(right, join_key_hash, hot_keys).select(
        *right.columns, _explode_shards("_n_shards").alias("_shard")
    )
    return salted_left.join(replicated_right, [*keys, "_shard"], how).drop("_shard")


def grid_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join that handles skew in either input or in the join output.

    Each hot key's row pairs are partitioned into a grid with about `max_group_rows` pairs per
    cell. Each left row is replicated across one grid row, and each right row across one grid column.
    """
    max_rows = max_group_rows(left.sparkSession)
    join_key_hash = _type_aligned_key_hash(left, keys)
    tagged_hashes = left.select(
        join_key_hash.alias("_key_hash"), F.lit(True).alias("is_left")
    ).union(right.select(join_key_hash, F.lit(False)))
    # Count an empty side as one row so that the other side is still salted.
    n_left = F.greatest(F.count_if("is_left"), F.lit(1))
    n_right = F.greatest(F.count_if(~F.col("is_left")), F.lit(1))

    def get_shard_count(n_rows: Column, n_other_rows: Column) -> Column:
        return F.ceil(n_rows * F.least(n_other_rows, F.lit(max_rows**0.5)) / max_rows)

    hot_keys = _broadcast_hot_keys(
        tagged_hashes.groupBy("_key_hash")
        .agg(
            get_shard_count(n_left, n_right).alias("_n_rows"),
            get_shard_count(n_right, n_left).alias("_n_cols"),
        )
        .filter(F.greatest("_n_rows", "_n_cols") > 1)
    )
    if hot_keys is None:
        return left.join(right, list(keys))
    salted_left = _flag_hot_keys(left, join_key_hash, hot_keys).select(
        *left.columns,
        _assign_shard(left, "_n_rows").alias("_row"),
        _explode_shards("_n_cols").alias("_col"),
    )
    salted_right = _flag_hot_keys(right, join_key_hash, hot_keys).select(
        *right.columns,
        _explode_shards("_n_rows").alias("_row"),
        _assign_shard(right, "_n_cols").alias("_col"),
    )
    return salted_left.join(salted_right, [*keys, "_row", "_col"]).drop("_row", "_col")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if `lookup_df` is small enough, otherwise fall back to `salted_join`."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def _type_aligned_key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys after casting them to their types in `df`.

    Equal numbers of different types hash differently, so both sides must use the same types.
    """
    return key_hash([F.col(key).try_cast(dict(df.dtypes)[key]) for key in keys])


def _flag_hot_keys(
    df: DataFrame, join_key_hash: Column, hot_keys: DataFrame
) -> DataFrame:
    return df.withColumn("_key_hash", join_key_hash).join(hot_keys, "_key_hash", "left")


def _assign_shard(df: DataFrame, n_shards_column: str) -> Column:
    """Assign a shard by hashing the row, so the salt is deterministic across task retries."""
    # Spark cannot hash map types, so cast them to strings.
    hash_columns = [
        F.col(name).cast("string") if "map<" in dtype else name
        for name, dtype in df.dtypes
    ]
    return F.when(F.col(n_shards_column).isNull(), 0).otherwise(
        F.pmod(F.xxhash64(*hash_columns), n_shards_column)
    )


def _explode_shards(n_shards_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce(n_shards_column, F.lit(1)) - 1))
