"""Intermediate tables in the cluster's shared checkpoint directory.

Results that are read more than once, or that feed the next iteration of a loop, are written there
as Parquet. This truncates lineage, protects against executor loss and gives the optimizer accurate
size statistics. The tables are deleted when Spark exits, or earlier by `scratch_scope`.
"""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from arpent.session import is_local
from arpent.sources.storage import Location, ManagedFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to the temp directory."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors can reach")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared checkpoint directory and return its path."""
    folder = ManagedFolder(Location(spark, get_checkpoint_root(spark)), "arpent")
    if (scope := _scope.get()) is not None:
        scope.enter_context(folder)
    return str(folder.location)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to a scratch table and read it back, using the `spark` session if given."""
    spark = spark or df.sparkSession
    path = create_scratch_folder(spark)
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.count(F.lit(1)).alias("n_rows"))
    )
    return materialized_df, observation.get["n_rows"]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created within this context on exit.

    Long-running applications should wrap each unit of work in a scope and write its output before
    the scope exits.
    """
    with ExitStack() as stack:
        token = _scope.set(stack)
        try:
            yield
        finally:
            _scope.reset(token)
