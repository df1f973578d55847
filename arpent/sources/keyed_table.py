"""A Parquet table that supports upserts and deletes by key, used as a streaming sink."""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.schema import to_ddl
from arpent.sources.storage import Location
from arpent.sources.tables import create_empty_table

_SNAPSHOT, _CHANGES = "snapshot", "changes"
_METADATA_COLUMNS = {"_partition": "bigint", "_live": "boolean", "_at": "bigint"}

# Maps each partition to the paths of its data directories.
_Folders = dict[int, list[str]]


class KeyedTable:
    """A versioned merge-on-read table at `path`, where each version stores only changed rows.

    The cost of an upsert scales with its input, not with the table size. Rewriting a version
    overwrites it, so replaying a micro-batch after a restart is idempotent.

    `partition` assigns each upserted row an integer partition ID. Partitions are independent: reads
    can select a subset, and a key that moves must be deleted from its old partition. A partition is
    compacted into a snapshot after every `snapshot_every` changes to it; directories older than its
    last two snapshots are never read again and can be cleaned up by a retention policy.

    Keys and partitions must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
        snapshot_every: int = 25,
        partition: Column | int = 0,
    ):
        self.spark = spark
        self.path = path
        self.columns = dict(columns)
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self.partition = F.lit(partition).cast("bigint")
        self._is_partitioned = isinstance(partition, Column)
        self._folder = Location(spark, path)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._versions(_SNAPSHOT, before=None))

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition IDs of the rows in `df`."""
        return [
            partition for (partition,) in df.select(self.partition).distinct().collect()
        ]

    def read(
        self, before: int | None = None, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to `partitions` and to versions below `before`."""
        snapshots, deltas = self._history(before)
        selected_partitions = (
            {*snapshots, *deltas} if partitions is None else partitions
        )
        return self._rows(snapshots, deltas, selected_partitions).select(*self.columns)

    def upsert(self, df: DataFrame, version: int, keep: Column | None = None) -> None:
        """Upsert `df`, which has one row per key. Keys where `keep` is not true are deleted."""
        is_live = F.lit(True) if keep is None else F.coalesce(keep, F.lit(False))
        changes = df.select(
            *[F.col(name).cast(dtype) for name, dtype in self.columns.items()],
            self.partition.alias("_partition"),
            is_live.alias("_live"),
            F.lit(version).cast("bigint").alias("_at"),
        )
        if not self._versions(_SNAPSHOT, before=version):
            self._write(_SNAPSHOT, version, changes.filter("_live"))
            return
        self._write(_CHANGES, version, changes)
        snapshots, deltas = self._history(before=version + 1)
        if to_compact := [
            p for p, paths in deltas.items() if len(paths) >= self.snapshot_every
        ]:
            self._write(_SNAPSHOT, version, self._rows(snapshots, deltas, to_compact))

    def _rows(
        self, snapshots: _Folders, deltas: _Folders, partitions: Collection[int]
    ) -> DataFrame:
        snapshot = self._scan(
            [path for p in partitions for path in snapshots.get(p, [])]
        )
        if not (
            delta_paths := [path for p in partitions for path in deltas.get(p, [])]
        ):
            return snapshot
        changes = self._scan(delta_paths)
        merge_keys = ["_partition", *self.keys]
        latest_row = F.max_by(F.struct(*changes.columns), "_at").alias("row")
        upserts = (
            changes.groupBy(*merge_keys).agg(latest_row).select("row.*").filter("_live")
        )
        return upserts.unionByName(snapshot.join(changes, merge_keys, "left_anti"))

    def _history(self, before: int | None) -> tuple[_Folders, _Folders]:
        """Return the paths of each partition's latest snapshot and of its subsequent deltas."""
        snapshots = {}
        snapshot_versions = {}
        deltas = defaultdict(list)
        for version, partition, path in self._written(_SNAPSHOT, before):
            snapshots[partition], snapshot_versions[partition] = [path], version
        for version, partition, path in self._written(_CHANGES, before):
            if (
                partition not in snapshot_versions
                or version > snapshot_versions[partition]
            ):
                deltas[partition].append(path)
        return snapshots, deltas

    def _written(self, kind: str, before: int | None) -> list[tuple[int, int, str]]:
        """List the version, partition and path of each committed directory, oldest first."""
        committed_versions = set(self._versions(kind, before))
        entries = []
        for path in map(str, self._folder.glob(f"{kind}/*/part=*")):
            version, partition = path.rsplit("/", 2)[1:]
            if int(version) in committed_versions:
                entries.append(
                    (int(version), int(partition.removeprefix("part=")), path)
                )
        return sorted(entries)

    def _versions(self, kind: str, before: int | None) -> list[int]:
        markers = self._folder.glob(f"{kind}/*/_SUCCESS")
        versions = [int(marker.parent.name) for marker in markers]
        return [version for version in versions if before is None or version < before]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        columns = {**self.columns, **_METADATA_COLUMNS}
        if not paths:
            return create_empty_table(self.spark, columns)
        return self.spark.read.schema(to_ddl(columns)).parquet(*paths)

    def _write(self, kind: str, version: int, df: DataFrame) -> None:
        df = df.withColumn("part", F.col("_partition"))
        if self._is_partitioned:
            df = df.hint("rebalance", "part")
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            f"{self.path}/{kind}/{version}", mode="overwrite", partitionBy="part"
        )
