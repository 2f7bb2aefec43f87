"""Tests for the shared directory, temporary Spark settings and journal entries."""

from unittest.mock import Mock

import pytest

from keyslice import files, workspace


def session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared/")
    assert workspace.scratch_folder(spark, "job").startswith("hdfs:///shared/job-")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(session(master))


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert workspace.get_shared_dir(session("local[2]")).startswith(str(tmp_path))


def test_default_settings_preserve_user_config_and_reset_on_exit(spark):
    user_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with workspace.default_settings(spark, {user_key: "3", unset_key: "3"}):
        assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == ("8", "3")
    assert spark.conf.get(unset_key, None) is None


def test_journal_entry_cannot_be_overwritten(spark, tmp_path):
    journal = files.Journal(spark, f"{tmp_path}/journal")
    assert journal.last_number() == -1
    journal.publish(0, {"key": "\U0001f600"})
    with pytest.raises(FileExistsError):
        journal.publish(0, {})
    assert (journal.last_number(), journal.read(0)) == (0, {"key": "\U0001f600"})


def test_temporary_workspace_cleans_up_and_preserves_existing_data(spark):
    existing_df = workspace.materialize(spark.range(3))
    with workspace.temporary_workspace(spark):
        temp_dir = workspace.get_shared_dir(spark)
        workspace.materialize(spark.range(2)).write.parquet(
            workspace.scratch_folder(spark, "job")
        )
        assert len(files.list_names(spark, temp_dir)) == 2
    assert not files.exists(spark, temp_dir)
    assert workspace.materialize(existing_df).count() == 3 and not files.exists(
        spark, temp_dir
    )


def test_scratch_directory_refuses_to_delete_external_paths(spark, tmp_path):
    with workspace.ScratchDirectory(spark, "job") as scratch_dir, pytest.raises(
        ValueError
    ):
        scratch_dir.release(str(tmp_path))
    assert tmp_path.exists()
