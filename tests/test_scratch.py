from pathlib import Path
from unittest.mock import Mock

import pytest

from arpent.operators.scratch import (
    CHECKPOINT_DIR,
    get_checkpoint_root,
    materialize,
    scratch_scope,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR) in file for file in files)


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    root = Path(get_checkpoint_root(spark))
    outer_df = materialize(spark.range(3))
    paths_before = set(root.iterdir())
    with pytest.raises(ZeroDivisionError), scratch_scope():
        materialize(spark.range(5))
        assert set(root.iterdir()) > paths_before
        raise ZeroDivisionError
    assert set(root.iterdir()) == paths_before
    assert outer_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_checkpoint_root(mock_spark)
