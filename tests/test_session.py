"""Test how the scratch directory for intermediate results is resolved."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from costlens.session import (
    CHECKPOINT_SETTING,
    SCRATCH_ENV_VAR,
    scratch_table,
    get_shared_dir,
)


def make_session_without_shared_storage(master):
    session = Mock()
    session.conf = {"spark.sql.warehouse.dir": "file:/warehouse"}
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_scratch_tables_are_written_to_configured_checkpoint_dir(spark):
    stored_df, metrics = scratch_table(spark.range(5), total=F.sum("id"))
    assert metrics == {"total": 10}
    assert stored_df.count() == 5
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path for path in stored_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master, monkeypatch):
    monkeypatch.setenv(SCRATCH_ENV_VAR, "/local")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(make_session_without_shared_storage(master))


@pytest.mark.parametrize(
    ("named", "expected"),
    [("/local", "/local"), ("", "file:/warehouse/costlens-scratch")],
)
def test_local_mode_uses_scratch_env_var_or_warehouse_dir(monkeypatch, named, expected):
    monkeypatch.setenv(SCRATCH_ENV_VAR, named)
    session = make_session_without_shared_storage("local[8]")
    assert get_shared_dir(session) == expected
    session.sparkContext.setCheckpointDir.assert_called_once_with(expected)
