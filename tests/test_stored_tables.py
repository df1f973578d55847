import pytest
from pyspark.sql import functions as F

from arpent.errors import IncompleteWriteError
from arpent.sources.keyed_table import KeyedTable
from arpent.sources.partitioned_table import PartitionedTable
from arpent.sources.storage import Location
from arpent.sources.tables import create_local_table
from tests.support import assert_same_rows

COLUMNS = {"year": "int", "name": "string"}


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_table(spark, COLUMNS, values)


@pytest.fixture
def partitioned(spark, tmp_path, rows):
    table = PartitionedTable(spark, str(tmp_path / "table"), COLUMNS, "year")
    assert table.read().isEmpty()
    table.write(rows((1, "a"), (2, "b"), (3, "c")))
    return table


def test_write_overwrites_or_clears_only_target_partitions(partitioned, rows):
    partitioned.write(rows((1, "new")), values=[1, 2, 4])
    assert_same_rows(partitioned.read(), [(1, "new"), (3, "c")])
    partitioned.write(rows(), values=[3])
    assert_same_rows(partitioned.read(), [(1, "new")])


@pytest.mark.parametrize("n_moves", [0, 1, 3])
def test_recover_completes_interrupted_rewrite(partitioned, rows, monkeypatch, n_moves):
    original_move_to = Location.move_to
    remaining_moves = iter(range(n_moves))

    def move_or_crash(source, target):
        if source.name.endswith(".parquet") and next(remaining_moves, None) is None:
            raise SystemExit
        original_move_to(source, target)

    files = partitioned.files_with(rows((1, "a"), (2, "b"), (3, "other")))
    uppercase_df = partitioned.read_files(files).withColumn("name", F.upper("name"))
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Location, "move_to", move_or_crash)
        partitioned.replace_files(files, uppercase_df)
    with pytest.raises(IncompleteWriteError):
        partitioned.read()
    partitioned.recover()
    partitioned.recover()
    assert_same_rows(partitioned.read(), [(1, "A"), (2, "B"), (3, "c")])


@pytest.mark.parametrize("snapshot_every", [2, 25])
def test_upserts_and_deletes_are_idempotent(spark, tmp_path, rows, snapshot_every):
    table = KeyedTable(spark, str(tmp_path), COLUMNS, ["year"], snapshot_every)
    batches = [
        [(1, "a"), (2, "b"), (9, None)],
        [(2, "changed"), (3, "c")],
        [(1, None), (3, None)],
        [(3, "back")],
    ]
    for version, batch in enumerate(batches):
        for _ in range(2):
            table.upsert(rows(*batch), version, keep=F.col("name").isNotNull())
    assert_same_rows(table.read(), [(2, "changed"), (3, "back")])
    assert_same_rows(table.read(before=2), [(1, "a"), (2, "changed"), (3, "c")])
    assert table.read(before=0).isEmpty()


def test_read_skips_uncommitted_version(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), COLUMNS, ["year"])
    table.upsert(rows((1, "a")), 0)
    table.upsert(rows((1, "b")), 1)
    (tmp_path / "changes" / "1" / "_SUCCESS").unlink()
    assert_same_rows(table.read(), [(1, "a")])


def test_partitions_are_read_and_compacted_independently(spark, tmp_path, rows):
    decade = F.floor(F.col("year") / 10)
    table = KeyedTable(
        spark, str(tmp_path), COLUMNS, ["year"], snapshot_every=2, partition=decade
    )
    for version, batch in enumerate(
        [[(1, "a"), (11, "b")], [(2, "c"), (21, "d")], [(1, "e")]]
    ):
        table.upsert(rows(*batch), version)
    assert_same_rows(table.read(), [(1, "e"), (2, "c"), (11, "b"), (21, "d")])
    assert [folder.name for folder in tmp_path.glob("snapshot/2/part=*")] == ["part=0"]
    assert all(
        "/snapshot/2/part=0/" in file
        for file in table.read(partitions=[0]).inputFiles()
    )
