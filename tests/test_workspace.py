"""Tests for the shared checkpoint directory and the broadcast size check."""

from types import SimpleNamespace

import pytest

from tests.support import snapshot_files, get_physical_plan
from trunkline import workspace


def test_checkpoints_and_default_outputs_use_shared_directory(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    files_before = snapshot_files(shared_dir, "part-00000").keys()
    checkpointed_df = workspace.checkpoint(spark.range(3))
    assert snapshot_files(shared_dir, "part-00000").keys() - files_before
    assert checkpointed_df.count() == 3
    assert workspace.resolve_output_dir(spark, None).startswith(shared_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_directory_raises(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(stub_session)


@pytest.mark.parametrize(("rows", "broadcast"), [(10, True), (11, False)])
def test_broadcasts_only_tables_within_row_limit(spark, monkeypatch, rows, broadcast):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = session.range(100).join(
        workspace.broadcast_if_small(session.range(rows)), "id"
    )
    assert ("Broadcast" in get_physical_plan(joined_df)) == broadcast
