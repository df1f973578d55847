"""Helpers for passing rows between DataFrames and worker-side NumPy code in bounded batches.

Unless the session sets `spark.sql.execution.arrow.maxBytesPerBatch`, these functions set it to
2 MB. At Spark's default of 64 MB, text batches cause the JVM and the Python workers to hold
several hundred megabytes of off-heap memory.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from arpent.operators.scratch import materialize, create_scratch_folder
from arpent.operators.skew import lookup_join, get_shuffle_partitions
from arpent.schema import to_ddl

# Target amount of text a task processes at a time. Longer documents are not split.
_SLICE_BYTES = 1 << 20
# Size limits for the Arrow batches exchanged with a Python worker.
_BATCH_ROWS, _BATCH_BYTES = 8192, 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column | str],
    compute: Callable[..., Sequence],
    outputs: Mapping[str, str],
) -> DataFrame:
    """Add the `outputs` columns using an Arrow UDF, replacing any with the same name.

    `compute` takes one Arrow array per input and returns one sequence per output. The first input
    must be a text column, which is passed in slices of about 1 MB. Columns not listed in `inputs`
    stay in the JVM.
    """
    fields = list(arrow_schema(outputs))

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for row_slice in text_slices(columns[0]):
            results = compute(*(column[row_slice] for column in columns))
            arrays = [
                pa.array(values, field.type) for values, field in zip(results, fields)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so that a filter on its outputs does not evaluate it again.
    udf_col = F.arrow_udf(
        process_batch, DataType.fromDDL(to_ddl(outputs))
    ).asNondeterministic()(*inputs)
    temp_name = "_" * (max(map(len, df.columns)) + 1)
    unpacked = {name: F.col(temp_name)[name] for name in outputs}
    return (
        _limit_arrow_batch_size(df)
        .withColumn(temp_name, udf_col)
        .withColumns(unpacked)
        .drop(temp_name)
    )


def with_lookup_columns(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Mapping[str, Column],
    outputs: Mapping[str, Column],
    inputs: Mapping[str, Column] | None = None,
    how: str = "left",
) -> DataFrame:
    """Join `df` to `lookup_df` and add the `outputs` columns, replacing any with the same name.

    `keys` and `inputs` are evaluated on `df`, and key names must match the lookup's join columns.
    `outputs` can reference keys, inputs and lookup columns, but not the original columns of `df`.
    """
    derived_columns = {**keys, **(inputs or {})}
    aliases = {f"_column_{position}": name for position, name in enumerate(df.columns)}
    keyed_df = df.select("*", *derived_columns.values()).toDF(
        *aliases, *derived_columns
    )
    return lookup_join(keyed_df, lookup_df, list(keys), how).select(
        *(
            F.col(alias).alias(name)
            for alias, name in aliases.items()
            if name.lower() not in outputs
        ),
        *(value.alias(name) for name, value in outputs.items()),
    )


def row_key() -> dict[str, Column]:
    """Return join keys that identify document rows even when ids are null or duplicated."""
    return {
        "row_id": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)),
        "row_hash": F.xxhash64("doc_id", "text"),
    }


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    outputs: Mapping[str, str],
) -> DataFrame:
    """Apply `transform` to each partition's row iterator, transferring rows in Arrow batches."""
    schema = arrow_schema(outputs)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        buffer, n_bytes = [], 0
        for row in transform(input_rows):
            buffer.append(row)
            n_bytes += sum(
                len(value) for value in row if isinstance(value, bytes | str)
            )
            if len(buffer) >= _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)

    return _limit_arrow_batch_size(df).mapInArrow(process_partition, to_ddl(outputs))


def map_slices(
    df: DataFrame, compute: Callable[..., Sequence], outputs: Mapping[str, str]
) -> DataFrame:
    """Map each slice of `df` to any number of output rows. The first column must be text.

    `compute` takes one Arrow array per column and returns one sequence per output.
    """
    schema = arrow_schema(outputs)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch.column(0)):
                results = compute(*batch[row_slice].columns)
                arrays = [
                    pa.array(values, dtype)
                    for values, dtype in zip(results, schema.types)
                ]
                yield pa.record_batch(arrays, schema=schema)

    return _limit_arrow_batch_size(df).mapInArrow(process_partition, to_ddl(outputs))


def repartition_and_sort(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Repartition by `keys` and sort each partition by `keys`, then `order_by`.

    The partition count is explicit because Spark would otherwise coalesce partitions that are
    small but expensive to process.
    """
    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return partitioned_df.sortWithinPartitions(*keys, *order_by)


def collect_in_blocks(
    df: DataFrame, row_bytes: Column, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct rows as Arrow tables of about `block_bytes`, measured by `row_bytes`."""
    distinct_df = df.distinct()
    n_blocks = math.ceil(
        (distinct_df.agg(F.sum(row_bytes)).first()[0] or 0) / block_bytes
    )
    blocks = [distinct_df] * n_blocks
    if n_blocks > 1:
        bucketed_df = distinct_df.withColumn(
            "_block", F.pmod(F.xxhash64(*df.columns), F.lit(n_blocks))
        )
        staged_df = materialize(repartition_and_sort(bucketed_df, ["_block"]))
        blocks = (
            staged_df.where(F.col("_block") == n).drop("_block")
            for n in range(n_blocks)
        )
    return (table for block in blocks if (table := block.toArrow()).num_rows)


def materialize_blocks(
    spark: SparkSession, blocks: Iterable[DataFrame], columns: Mapping[str, str]
) -> DataFrame:
    """Append each block to one scratch table, so the query plan does not grow with block count."""
    folder = create_scratch_folder(spark)
    for block in blocks:
        block.write.mode("append").parquet(folder)
    return spark.read.schema(to_ddl(columns)).parquet(folder)


def text_slices(texts: pa.Array) -> list[slice]:
    """Split a text array into contiguous slices of about 1 MB."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // _SLICE_BYTES, prepend=-1)).tolist()
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(texts)])
    ]


def arrow_schema(columns: Mapping[str, str]) -> pa.Schema:
    """Build an Arrow schema from a mapping of column names to Spark types."""
    return to_arrow_schema(DataType.fromDDL(to_ddl(columns)))


def _limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set the batch size limit if unset. It is not restored, as Spark reads it at execution."""
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    return df
