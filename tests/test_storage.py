"""Tests for versioned outputs and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import Broadcast
from pyspark.errors import PySparkException

from shelfspark.sources import folders, tables
from shelfspark.sources.outputs import OutputFolder, VersionedFolder
from tests.helpers import collect_sorted_rows


def all_files_exist(files):
    return all(Path(uri.removeprefix("file://")).exists() for uri in files)


def test_publish_updates_latest_and_retains_previous_version(spark, tmp_path):
    table = VersionedFolder(spark, tmp_path)
    table.publish(spark.range(2))
    table.publish(spark.range(5, 6))
    assert collect_sorted_rows(table.read()) == [(5,)]
    assert collect_sorted_rows(spark.read.parquet(table.versions()[0].path)) == [
        (0,),
        (1,),
    ]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedFolder(spark, tmp_path)
    table.publish(spark.range(2))
    with pytest.raises(PySparkException, match="stopped"):
        table.publish(
            spark.range(9).selectExpr("IF(id = 8, raise_error('stopped'), id) AS id")
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    table.publish(spark.range(1))
    assert [version.number for version in table.versions()] == [1, 2]


def test_multi_table_version_commits_atomically(spark, tmp_path):
    store = VersionedFolder(spark, tmp_path)
    with pytest.raises(InterruptedError), store.new_version() as version_dir:
        spark.range(1).write.parquet(f"{version_dir}/first")
        raise InterruptedError
    with pytest.raises(FileNotFoundError):
        store.latest_path()


def test_published_table_is_not_rebuilt(spark, tmp_path):
    table = VersionedFolder(spark, tmp_path)
    table.read_or_publish(lambda: spark.range(1))
    assert collect_sorted_rows(
        table.read_or_publish(lambda: pytest.fail("built twice"))
    ) == [(0,)]


def test_outputs_and_scratch_default_to_checkpoint_dir(spark):
    root = folders.get_shared_root(spark).removeprefix("file:")
    assert root in OutputFolder(spark).path
    assert all(root in uri for uri in folders.materialise(spark.range(3)).inputFiles())


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_scope_deletes_only_its_own_scratch_files(spark):
    unscoped_files = folders.materialise(spark.range(3)).inputFiles()
    with folders.scratch_scope(spark):
        scoped_files = folders.materialise(spark.range(3)).inputFiles()
        published_files = (
            OutputFolder(spark)["kept"].publish(spark.range(3)).inputFiles()
        )
        assert all_files_exist(scoped_files)
    assert all_files_exist(unscoped_files + published_files)
    assert not all_files_exist(scoped_files)


def test_scope_unpersists_only_its_own_broadcasts(spark, monkeypatch):
    unpersisted = []
    monkeypatch.setattr(
        Broadcast, "unpersist", lambda broadcast: unpersisted.append(broadcast.value)
    )
    folders.scoped_broadcast(spark, "unscoped")
    with folders.scratch_scope(spark):
        folders.scoped_broadcast(spark, "outer")
        with pytest.raises(InterruptedError), folders.scratch_scope(spark):
            folders.scoped_broadcast(spark, "inner")
            raise InterruptedError
        assert unpersisted == ["inner"]
    assert unpersisted == ["inner", "outer"]


def test_rolling_scratch_retains_only_latest_checkpoint(spark):
    with folders.rolling_scratch(spark) as checkpoint:
        first_df = checkpoint(spark.range(2))
        first_files = first_df.inputFiles()
        second_df = checkpoint(first_df.selectExpr("id + 1 AS id"))
        assert not all_files_exist(first_files)
        assert collect_sorted_rows(second_df) == [(1,), (2,)]


def test_fingerprint_changes_with_inputs_and_settings(spark, tmp_path):
    (tmp_path / "part-1").write_text("a")
    original = folders.fingerprint(spark, [tmp_path], 1)
    assert folders.fingerprint(spark, [tmp_path], 1) == original
    assert folders.fingerprint(spark, [tmp_path], 2) != original
    (tmp_path / "part-2").write_text("b")
    assert folders.fingerprint(spark, [tmp_path], 1) != original


def test_oversized_parameter_table_is_rejected(spark):
    with pytest.raises(ValueError, match="at most"):
        tables.collect_parameter_rows(spark.range(tables.MAX_PARAMETER_ROWS + 1))
