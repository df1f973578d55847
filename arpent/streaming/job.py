"""Base classes for streaming jobs: starting queries, checkpoint recovery and reading results."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from arpent.operators.scratch import materialize, scratch_scope
from arpent.rules import DEFAULT_RULES, Rules
from arpent.session import is_local
from arpent.sources.keyed_table import KeyedTable
from arpent.sources.saved_rules import SavedRules

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


class StreamingJob(ABC):
    """A restartable streaming job that stores its tables and checkpoints in `folder`."""

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        self.spark = spark
        self.folder = folder
        self.rules = rules

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the stream writers, keyed by query names that must be stable across runs."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(
        self, stream: DataFrame, state_partitions: int | None = None, **trigger
    ) -> list[StreamingQuery]:
        """Start the queries, optionally with a trigger such as `processingTime="5 minutes"`.

        The rules and `state_partitions` cannot change after the first start, so size the partition
        count for a full year of data. It defaults to the session's number of shuffle partitions.
        """
        SavedRules(self.spark, f"{self.folder}/progress", self.rules).save()
        with _state_settings(stream.sparkSession, state_partitions):
            return [
                (writer.trigger(**trigger) if trigger else writer)
                .option("checkpointLocation", f"{self.folder}/progress/{name}")
                .start()
                for name, writer in self.writers(stream).items()
            ]

    def catch_up(self, stream: DataFrame, state_partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(stream, state_partitions, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


class UpdatingJob(StreamingJob):
    """A job that writes one streaming aggregation's updates to tables after each micro-batch."""

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    @abstractmethod
    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's updated rows. A batch may be replayed after a restart."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return a single `foreachBatch` writer in update mode."""
        writer = self.aggregate(stream).writeStream.outputMode("update")
        return {"updates": writer.foreachBatch(self.run_batch)}

    @scratch_scope()
    def run_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Materialize the updates before calling `apply`, so state is updated only once."""
        self.apply(materialize(updates, self.spark), batch_id)


class RunningAggregate(UpdatingJob):
    """A job that upserts its aggregation into a table with schema `COLUMNS` and key `KEY`."""

    COLUMNS: dict[str, str]
    KEY: list[str]

    @cached_property
    def table(self) -> KeyedTable:
        """The table that stores the aggregation result."""
        return KeyedTable(self.spark, f"{self.folder}/result", self.COLUMNS, self.KEY)

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert the updated rows."""
        self.table.upsert(updates, batch_id)

    def run_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Apply the updates without materializing them, since an upsert reads its input once."""
        self.apply(updates, batch_id)

    def read(self) -> DataFrame:
        """Return the current aggregation result."""
        return self.table.read()


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate on `line_id` with no watermark, so even very late redeliveries are dropped."""
    return lines.dropDuplicates(["line_id"])


@contextmanager
def _state_settings(spark: SparkSession, n_partitions: int | None) -> Iterator[None]:
    """Apply defaults for unset state store configs to queries started in this context.

    State is kept off-heap in RocksDB. The partition count defaults to the core count only in local
    mode, where it is fixed; a cluster may have started with a fraction of its executors.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local(spark):
        defaults[_SHUFFLE_PARTITIONS_CONF] = str(spark.sparkContext.defaultParallelism)
    settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    if n_partitions is not None:
        settings[_SHUFFLE_PARTITIONS_CONF] = str(n_partitions)
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
