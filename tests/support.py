"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from arpent.operators.skew import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from arpent.queries import sql
from arpent.sources.tables import TABLE_SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def expected_rows(relation: str, data_dir: str) -> pd.DataFrame:
    """Query a CTE of the pricing SQL, such as `sales` or `sale_lines`, in DuckDB."""
    statement = f"WITH {sql.load_statement('shared/loaded')} SELECT * FROM {relation}"
    return run_sql(statement, data_dir).to_pandas()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def as_if_huge(spark: SparkSession, max_group_rows: int = 3):
    """Force large-scale code paths on small inputs: skew handling, no broadcasts, many tasks."""
    return settings(
        spark,
        {
            MAX_GROUP_ROWS: str(max_group_rows),
            MAX_BROADCAST_BYTES: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as plain tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist()
    return sorted(map(_normalise_value, result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal within floating-point tolerance, ignoring row order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _matches(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _normalise_value(value):
    if isinstance(value, dict):
        return _normalise_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalise_value, value))
    return round(value.timestamp() * 1e6) if isinstance(value, datetime) else value


def _sort_key(row: tuple):
    exact_fields = [
        repr(value) for value in row if not isinstance(value, float | tuple)
    ]
    return exact_fields, [value for value in row if isinstance(value, float)]


def _matches(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_matches, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted


def list_data_files(directory: Path) -> set[str]:
    """List Parquet files recursively as relative paths. Each write generates new file names."""
    return {str(path.relative_to(directory)) for path in directory.rglob("*.parquet")}


def record_calls(monkeypatch, target, name: str) -> list[tuple]:
    """Spy on a function and return a list that records each call's positional arguments."""
    calls, original_func = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original_func(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
