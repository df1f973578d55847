import pytest

from arpent import Rules
from arpent.jobs.corrections import LineStore
from tests.examples import make_correction, make_corrections_df, make_lines_df
from tests.support import assert_same_rows, list_data_files, settings

YEAR_2020 = Rules(years=(2020,))


@pytest.fixture
def store(spark, tmp_path):
    store = LineStore(spark, str(tmp_path))
    store.load(
        make_lines_df(
            spark, [{"source_year": year} for year in (2018, 2019, 2020, 2020)]
        )
    )
    return store


def read_line_locations(store):
    return store.read().select("line_id", "source_year", "correction_id")


def test_merge_upserts_deletes_and_moves_lines_across_partitions(
    spark, store, tmp_path
):
    original_2018_files = list_data_files(
        tmp_path / "current_lines" / "source_year=2018"
    )
    corrections_df = make_corrections_df(
        spark,
        make_correction(10, day=1, line_id=2, source_year=2021),
        make_correction(11, day=2, line_id=3),
        make_correction(12, day=2, line_id=3, kind="delete"),
        make_correction(13, day=2, line_id=4),
        make_correction(14, day=1, line_id=4, kind="delete"),
        make_correction(15, day=3, line_id=4, kind="erase"),
        make_correction(16, day=1, line_id=5),
        make_correction(17, day=1, line_id=6, kind="delete"),
    )
    expected = [(1, 2018, None), (2, 2021, 10), (4, 2020, 13), (5, 2020, 16)]
    assert store.merge(corrections_df.union(corrections_df)) == [2019, 2020, 2021]
    assert_same_rows(read_line_locations(store), expected)
    store.merge(corrections_df)
    assert_same_rows(read_line_locations(store), expected)
    assert (
        list_data_files(tmp_path / "current_lines" / "source_year=2018")
        == original_2018_files
    )


def test_merge_rewrites_only_file_containing_corrected_line(spark, tmp_path):
    store = LineStore(spark, str(tmp_path))
    partition_dir = tmp_path / "current_lines" / "source_year=2020"
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "5"}):
        store.load(make_lines_df(spark, [{}] * 20).coalesce(1))
    original_files = list_data_files(partition_dir)
    store.merge(make_corrections_df(spark, make_correction(1, day=1, line_id=7)))
    assert (
        len(original_files) == 4
        and len(original_files & list_data_files(partition_dir)) == 3
    )
    new_files = [
        path
        for path in partition_dir.parent.rglob("*.parquet")
        if path.name not in original_files
    ]
    rewritten_df = spark.read.parquet(*map(str, new_files)).select("line_id")
    assert_same_rows(rewritten_df, [(line_id,) for line_id in range(6, 11)])
