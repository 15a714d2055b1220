"""Tests that stored tables tolerate crashes and replays, and clean up only their own files."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from portpulse.sources.filesystem import FileSystem
from portpulse.sources.scratch import materialize, new_scratch_path, workspace
from portpulse.sources.stored import (
    MAX_APPENDS,
    AppendOnlyTable,
    VersionedTable,
    VersionedValue,
    publish_table,
    read_table,
)
from tests.running import stopped_before


def ids(df):
    return sorted(row.id for row in df.collect())


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), "id BIGINT")
    assert ids(table.read()) == []
    table.append(spark.range(2), 0)
    table.append(spark.range(5), 0)
    with pytest.raises(Exception, match="broken row"):
        table.append(
            spark.range(9).select(
                F.expr("if(id = 8, raise_error('broken row'), id) AS id")
            )
        )
    table.append(spark.range(7, 8))
    assert table.latest_batch() == 1
    assert ids(table.read()) == ids(read_table(spark, str(tmp_path))) == [0, 1, 7]
    with pytest.raises(ValueError, match="another checkpoint"):
        table.append(spark.range(1), 0)


def test_writer_compacts_only_blocks_it_wrote_entirely(spark, tmp_path):
    AppendOnlyTable(spark, str(tmp_path), "id BIGINT", block_batches=3).append(
        spark.range(1)
    )
    table = AppendOnlyTable(spark, str(tmp_path), "id BIGINT", block_batches=3)
    for batch_id in range(1, 7):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert sorted(
        int(folder.name.partition("=")[2]) for folder in tmp_path.glob("*/batch_id=*")
    ) == [0, 1, 2, 5, 6]
    assert ids(table.read()) == ids(spark.read.parquet(str(tmp_path))) == list(range(7))


def test_crash_during_compaction_loses_no_batches(spark, tmp_path, monkeypatch):
    table = AppendOnlyTable(spark, str(tmp_path), "id BIGINT", block_batches=2)
    original_rename = FileSystem.rename

    def failing_rename(fs, source, target):
        if "/_merged/" in source:
            raise OSError("stopped on purpose")
        original_rename(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(FileSystem, "rename", failing_rename)
        for batch_id in range(3):
            table.append(spark.range(batch_id, batch_id + 1), batch_id)
    AppendOnlyTable(spark, str(tmp_path), "id BIGINT", block_batches=2).append(
        spark.range(2, 3), 2
    )
    assert ids(table.read()) == [0, 1, 2]


def test_partition_is_compacted_only_after_max_appends(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id BIGINT", F.expr("id div 100"))
    file_snapshots = []
    for version in [*range(MAX_APPENDS + 1), MAX_APPENDS]:
        table.append(spark.range(version, version + 1, numPartitions=1), {0}, version)
        file_snapshots.append(set(table.read().inputFiles()))
    assert file_snapshots[0] < file_snapshots[MAX_APPENDS - 1] and file_snapshots[
        MAX_APPENDS - 1
    ].isdisjoint(file_snapshots[-1])
    assert ids(table.read()) == list(range(MAX_APPENDS + 1))


def test_workspace_deletes_its_tables_on_exit(spark):
    with workspace(spark) as write_temp_table:
        (file,) = write_temp_table(spark.range(3, numPartitions=1)).inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in file and FileSystem(
            spark, file
        ).exists(file)
    assert not FileSystem(spark, file).exists(file)


def test_partition_overwrite_preserves_files_of_other_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id BIGINT", F.expr("id div 2"))
    table.publish(spark.range(6))
    original_files = table.read({0}).inputFiles()
    table.publish(spark.range(3, 4), replacing={1, 2})
    assert (ids(table.read()), table.partitions()) == ([0, 1, 3], {0, 1})
    assert table.read({0}).inputFiles() == original_files
    assert ids(table.read(before=1)) == list(range(6))


def test_crash_during_overwrite_preserves_previous_version(spark, tmp_path):
    publish_table(spark.range(2), str(tmp_path))
    with stopped_before("versions"):
        publish_table(spark.range(5), str(tmp_path))
    assert ids(read_table(spark, str(tmp_path))) == [0, 1]
    assert len(VersionedTable(spark, str(tmp_path)).unused_folders()) == 1


def test_publish_ignores_replay_and_rejects_mismatched_checkpoint(spark, tmp_path):
    value = VersionedValue(spark, str(tmp_path))
    for version, total in ((0, 10), (1, 11), (1, 99)):
        value.publish(total, version)
    assert (value.read(), value.read(before=1), value.read(before=0, default=0)) == (
        11,
        10,
        0,
    )
    with pytest.raises(ValueError, match="another checkpoint"):
        value.publish(0, 0)


def test_writer_deletes_only_its_own_expired_versions(spark, tmp_path):
    publish_table(spark.range(1), str(tmp_path))
    table = VersionedTable(spark, str(tmp_path), keep_versions=1)
    for num_rows in range(2, 6):
        table.publish(spark.range(num_rows))
    assert sorted(folder.name.split("-")[1] for folder in tmp_path.glob("data-*")) == [
        "0",
        "3",
        "4",
    ]
    assert sorted(file.stem for file in tmp_path.glob("versions/*.json")) == [
        "0",
        "3",
        "4",
    ]


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in new_scratch_path(spark, "test")
    assert (
        "ReliableCheckpointRDD"
        in materialize(spark.range(3)).rdd.toDebugString().decode()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        new_scratch_path(cluster_session, "test")
