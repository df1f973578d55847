"""A plain partitioned Parquet table that supports overwriting individual partitions or files."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from arpent.errors import IncompleteWriteError
from arpent.schema import to_ddl
from arpent.sources.storage import Location, ManagedFolder
from arpent.sources.tables import create_empty_table

# Identifies a data file as (partition value, file name).
DataFile = tuple[int | str, str]


class PartitionedTable:
    """A table at `path` with Hive-style partitioning on the column `partition`.

    Any Parquet reader can read it. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: Mapping[str, str], partition: str
    ):
        self.spark = spark
        self.path = path
        self.columns = dict(columns)
        self.partition = partition
        self._folder = Location(spark, path)
        self._journal = self._folder / "_pending.json"

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has never been written.

        Raises:
            IncompleteWriteError: if `replace_files` was interrupted and `recover` has not run yet.
        """
        if self._pending():
            raise IncompleteWriteError(
                f"a change to {self.path} was stopped; run it again"
            )
        if not self._folder.exists():
            return create_empty_table(self.spark, self.columns)
        return self._scan(self.path)

    def write(self, df: DataFrame, values: Sequence[int | str] = ()) -> None:
        """Overwrite the partitions present in `df` and truncate any others listed in `values`."""
        self.recover()
        observation = Observation()
        observed_df = df.observe(
            observation, F.collect_set(self.partition).alias("values")
        )
        (
            observed_df.select(*self.columns)
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, mode="overwrite", partitionBy=self.partition)
        )
        empty_df = create_empty_table(self.spark, self.columns).drop(self.partition)
        for value in set(values) - set(observation.get["values"]):
            if (stale_dir := self._folder / f"{self.partition}={value}").exists():
                empty_df.write.parquet(str(stale_dir), mode="overwrite")

    def files_with(self, keys_df: DataFrame) -> list[DataFile]:
        """List the files containing a row that matches `keys_df` on all of its columns."""
        if not self._folder.exists():
            return []
        df = self.read().withColumn("_file", F.col("_metadata.file_name"))
        matches = df.join(keys_df, keys_df.columns, "left_semi").select(
            self.partition, "_file"
        )
        return sorted(map(tuple, matches.distinct().collect()))

    def read_files(self, files: Sequence[DataFile]) -> DataFrame:
        """Read the given data files."""
        if not files:
            return create_empty_table(self.spark, self.columns)
        return self._scan(*(f"{self.path}/{self._relative(file)}" for file in files))

    def replace_files(self, files: Sequence[DataFile], df: DataFrame) -> None:
        """Replace `files` with the rows of `df`, which may be derived from those same files.

        The rows are written once, to a staging directory. A journal then records the files to move,
        so that `recover` can complete an interrupted commit. The old files are kept in
        `_superseded`, which readers ignore, until a retention policy cleans them up.
        """
        staging = ManagedFolder(self._folder / "_staged", "rows", durable=True)
        writer = df.select(*self.columns).write.partitionBy(self.partition)
        writer.parquet(str(staging.location), mode="append")
        pending = {
            "new": staging.location.name,
            "old": [self._relative(file) for file in files],
        }
        self._journal.write_text(json.dumps(pending))
        self.recover()
        staging.remove()

    def recover(self) -> None:
        """Complete the pending `replace_files` commit, if any."""
        if not (pending := self._pending()):
            return
        for relative_path in pending["old"]:
            if (old_file := self._folder / relative_path).exists():
                old_file.move_to(self._folder / "_superseded" / relative_path)
        for new_file in (self._folder / "_staged" / pending["new"]).glob(
            "*=*/*.parquet"
        ):
            new_file.move_to(self._folder / new_file.parent.name / new_file.name)
        self._journal.write_text("{}")

    def _pending(self) -> dict:
        return json.loads(self._journal.first_line()) if self._journal.exists() else {}

    def _relative(self, file: DataFile) -> str:
        return f"{self.partition}={file[0]}/{file[1]}"

    def _scan(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.columns)).option(
            "basePath", self.path
        )
        return reader.parquet(*paths).select(*self.columns)
