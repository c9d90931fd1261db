"""Tests for publishing to fixed paths, persisted job state and the scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from lastword import Output, files
from lastword.session import materialize, new_scratch_path, tidy_scratch
from lastword.sinks.publish import (
    Release,
    publish_file,
    publish_partitions,
    publish_table,
)
from lastword.sinks.state import JobState
from tests.compare import assert_rows_equal
from tests.tables import table


def staged_files(target):
    return [path for path in Path(target).with_suffix("").rglob("*") if path.is_file()]


def test_republish_replaces_table_and_cleans_up_staging(spark, output):
    target = output.table("numbers")
    publish_table(spark.range(100), target)
    assert_rows_equal(publish_table(spark.range(2), target), [(0,), (1,)])
    assert staged_files(target) == []
    [backup_path] = Path(target).parent.glob("_replaced/*/numbers.parquet")
    assert pq.read_table(backup_path).num_rows == 100


def test_failed_write_aborts_entire_release(spark, output):
    first_path = output.table("first")
    second_path = output.table("second")
    publish_table(spark.range(1), first_path)
    with pytest.raises(Exception, match="broken"), Release(spark) as release:
        release.stage(spark.range(5), first_path)
        release.stage(
            spark.range(1).select(raise_error("broken").cast("int")), second_path
        )
        release.publish()
    assert_rows_equal(spark.read.parquet(first_path), [(0,)])
    assert not Path(second_path).exists()
    assert staged_files(first_path) == staged_files(second_path) == []


def test_failed_rename_restores_previous_table(spark, output, monkeypatch):
    target = output.table("numbers")
    publish_table(spark.range(1), target)
    original_rename = files.rename

    def fail_staged_rename(spark, path, new_path):
        if path.endswith("/data"):
            raise OSError("storage is down")
        original_rename(spark, path, new_path)

    monkeypatch.setattr(files, "rename", fail_staged_rename)
    with pytest.raises(OSError, match="storage is down"):
        publish_table(spark.range(5), target)
    assert_rows_equal(spark.read.parquet(target), [(0,)])


@pytest.mark.parametrize("count", [0, 50])
def test_publish_file_overwrites_existing_file(spark, configure, output, count):
    configure({"spark.sql.files.maxRecordsPerFile": 7})
    target = output.table("numbers")
    publish_file(spark.range(1000, 1003), target)
    assert publish_file(spark.range(count, numPartitions=4), target).count() == count
    assert Path(target).is_file()
    assert sorted(pq.read_table(target)["id"].to_pylist()) == list(range(count))
    assert staged_files(target) == []


def test_publish_file_writes_large_table_as_single_file_and_warns(
    spark, output, monkeypatch, caplog
):
    monkeypatch.setattr("lastword.sinks.publish.SLOW_SINGLE_FILE", 100)
    assert (
        publish_file(spark.range(50, numPartitions=4), output.table("big")).count()
        == 50
    )
    assert Path(output.table("big")).is_file() and "a folder is faster" in caplog.text


def test_publish_file_does_not_overwrite_directory(spark, output):
    publish_table(spark.range(1), output.table("numbers"))
    with pytest.raises(IsADirectoryError):
        publish_file(spark.range(2), output.table("numbers"))
    assert_rows_equal(spark.read.parquet(output.table("numbers")), [(0,)])


def test_overwrites_only_specified_partitions(spark, output):
    target = output.table("parts")
    schema = "v string, n int"
    publish_partitions(
        table(spark, schema, [("a", 1), ("b", 2), ("c", 3)]), target, "n", [1, 2, 3]
    )
    publish_partitions(table(spark, schema, [("x", 2)]), target, "n", [2, 3])
    with pytest.raises(ValueError, match="other partitions"):
        publish_partitions(table(spark, schema, [("y", 1)]), target, "n", [2])
    assert_rows_equal(spark.read.parquet(target), [("a", 1), ("x", 2)])


@pytest.mark.parametrize("tenant", ["", "..", "a/b", "_hidden"])
def test_rejects_invalid_tenant_name(tenant):
    with pytest.raises(ValueError, match="tenant"):
        Output("somewhere", tenant)


def test_state_rows_are_visible_only_after_commit(spark, output):
    schema = "v string, n int"

    def load_committed_table():
        return JobState(spark, output.state("job")).table("things", schema, "n")

    state = JobState(spark, output.state("job"))
    rows = [("a", 1), ("b", -2), ("c", None)]
    first_version = load_committed_table().rewrite(
        table(spark, schema, rows), [1, -2, None]
    )
    state.commit([first_version], mark=1)
    second_version = first_version.rewrite(
        table(spark, schema, [("z", None)]), [1, None]
    )
    assert_rows_equal(load_committed_table().read().drop("version"), rows)

    state.commit([second_version])
    stored = load_committed_table()
    assert_rows_equal(
        stored.read().select("v", stored.just_written()), [("b", False), ("z", True)]
    )
    assert JobState(spark, output.state("job")).notes == {"mark": 1}
    superseded = {Path(folder).name for folder in state.superseded_folders()}
    assert superseded == {"n=1", "n=__HIVE_DEFAULT_PARTITION__"}


def test_second_concurrent_commit_fails(spark, output):
    writer_a = JobState(spark, output.state("job"))
    writer_b = JobState(spark, output.state("job"))
    writer_a.commit(winner="one")
    with pytest.raises(FileExistsError):
        writer_b.commit(winner="other")
    assert JobState(spark, output.state("job")).notes == {"winner": "one"}


def test_scratch_cleanup_removes_only_data_materialized_in_context(spark):
    outside_df = materialize(spark.range(3), "outside")
    with tidy_scratch(spark):
        inside_df = materialize(spark.range(3), "inside")
        assert inside_df.count() == 3
    assert not any(files.exists(spark, path) for path in inside_df.inputFiles())
    assert outside_df.count() == 3


def test_cluster_requires_shared_scratch_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(session, "rows").startswith("hdfs:///shared/lastword/rows-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")
