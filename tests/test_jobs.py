"""Tests for the batch jobs' on-disk output, idempotency and failure recovery."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from portpulse.jobs import features, ingest, polling, upkeep
from portpulse.operators.cleaning import filter_usable_samples
from portpulse.operators.upkeep import (
    select_affected_samples,
    apply_rate_changes,
    compact_samples,
    compute_rate_changes,
)
from portpulse.plans import logs as log_queries
from portpulse.plans import samples as sample_queries
from portpulse.plans.shared_sql import (
    DATED_FEATURES_CTES,
    LOG_LINES_CTE,
    TYPED_FIELD_EXPRS,
    VALIDATED_LOG_CTES,
)
from portpulse.sources import tables
from portpulse.sources.csv_log import (
    NUMBERED,
    PLAIN,
    append_counter_log,
    read_counter_log,
)
from portpulse.sources.log_files import explode_file_lines
from portpulse.sources.stored import VersionedTable, read_table
from tests.compare import assert_same_table, sorted_rows, run_sql
from tests.running import settings, stopped_before


@pytest.fixture
def samples(spark, odd_dir):
    return tables.port_stats(spark, odd_dir)


@pytest.fixture
def replies(spark, odd_dir):
    return tables.port_replies(spark, odd_dir)


@pytest.fixture
def log(spark, odd_dir):
    return tables.counter_log(spark, odd_dir)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


@pytest.mark.parametrize("numbering", [NUMBERED, PLAIN])
def test_log_append_preserves_existing_lines_and_read_skips_headers(
    spark, log, path, numbering
):
    append_counter_log(log.where("seq < 500"), path, numbering)
    append_counter_log(log.where("seq >= 500"), path, numbering)
    rx_bytes_col = F.nullif("rx_bytes", F.lit(""))
    assert sorted_rows(
        read_counter_log(spark, path, numbering).select(rx_bytes_col)
    ) == sorted_rows(log.select(rx_bytes_col))


def test_invalid_log_rows_are_quarantined_unmodified(spark, odd_dir, log, path):
    ingest.publish_and_quarantine_log(log, f"{path}/good", f"{path}/bad")
    valid_sql = f"WITH {VALIDATED_LOG_CTES} SELECT * EXCLUDE verdict FROM validated WHERE verdict = 'ok'"
    invalid_sql = f"""WITH {VALIDATED_LOG_CTES}
    SELECT l.*, verdict FROM counter_log l JOIN validated USING (seq) WHERE verdict LIKE 'bad%'"""
    assert_same_table(read_table(spark, f"{path}/good"), run_sql(odd_dir, valid_sql))
    assert_same_table(read_table(spark, f"{path}/bad"), run_sql(odd_dir, invalid_sql))


def test_publishing_features_overwrites_existing_table(spark, odd_dir, log, path):
    features.publish_log_features(log.where("seq < 500"), path)
    features.publish_log_features(log, path)
    assert_same_table(
        read_table(spark, path), run_sql(odd_dir, log_queries.LOG_TO_FEATURES_SQL)
    )


def test_reloading_replies_appends_only_new_readings(odd_dir, replies, path):
    ingest.append_new_readings(replies.where("reply_id < 5000"), path)
    ingest.append_new_readings(replies, path)
    assert_same_table(
        ingest.append_new_readings(replies, path),
        run_sql(odd_dir, log_queries.FLATTEN_PORT_REPLIES_SQL),
    )


def test_skips_already_logged_replies(odd_dir, replies, path):
    features.log_replies_and_summarize_status(replies.where("reply_id < 5000"), path)
    assert_same_table(
        features.log_replies_and_summarize_status(replies, path),
        run_sql(odd_dir, log_queries.REPLIES_TO_STATUS_SQL),
    )


def test_imports_each_file_exactly_once_across_failures_and_reruns(
    spark, odd_dir, path
):
    lines_df = explode_file_lines(tables.log_files(spark, odd_dir))
    with stopped_before("samples/versions"):
        ingest.import_log_files(lines_df.where("file_name < 'c'"), path)
    ingest.import_log_files(lines_df, path)
    assert_same_table(
        ingest.import_log_files(lines_df, path),
        run_sql(odd_dir, log_queries.IMPORT_DATED_LOG_FILES_SQL),
    )
    rejected_sql = f"""WITH {LOG_LINES_CTE}, typed AS (SELECT file_name, n_fields, {TYPED_FIELD_EXPRS} FROM lines)
    SELECT file_name FROM typed EXCEPT ALL SELECT file_name FROM typed WHERE COLUMNS(*) IS NOT NULL AND n_fields = 5"""
    assert_same_table(
        read_table(spark, f"{path}/quarantine").select("file_name"),
        run_sql(odd_dir, rejected_sql),
    )


def test_rate_table_is_stored_in_index_order(spark, samples, path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        files = sorted(features.publish_indexed_rates(samples, path).inputFiles())
    indexes = [
        index
        for file in files
        for index in pq.read_table(urlparse(file).path)["time_index"].to_pylist()
    ]
    assert len(files) > 1
    assert indexes == list(range(len(indexes)))


@pytest.mark.usefixtures("eager_slicing")
def test_task_retries_do_not_change_output(spark, odd_dir, samples, path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    samples.repartition(3).write.parquet(f"{path}/samples")
    flaky_df = spark.read.parquet(f"{path}/samples").mapInArrow(
        fail_first_attempt, samples.schema
    )
    indexed_df = features.publish_indexed_rates(flaky_df, f"{path}/rates")
    assert_same_table(indexed_df, run_sql(odd_dir, sample_queries.INDEXED_RATES_SQL))


def test_offset_advances_when_all_new_rows_are_filtered_out(spark, samples, path):
    initial_df = samples.where("seq < 1000")
    first_poll_rows = sorted_rows(polling.poll_features(initial_df, path))
    assert first_poll_rows
    assert polling.poll_features(initial_df, path).isEmpty()
    assert polling.poll_features(
        samples.withColumn("ts", F.when(F.col("seq") < 1000, F.col("ts"))), path
    ).isEmpty()
    assert polling.poll_features(samples, path).isEmpty()
    assert sorted_rows(read_table(spark, path)) == first_poll_rows


def test_in_place_compaction_is_idempotent(samples, path):
    compacted_df = upkeep.write_partitioned_by_date(compact_samples(samples), path)
    recompacted_df = upkeep.write_partitioned_by_date(
        compact_samples(compacted_df), path
    )
    assert sorted_rows(recompacted_df, *samples.columns) == sorted_rows(
        compacted_df, *samples.columns
    )


def test_merge_is_atomic_and_idempotent(spark, odd_dir, samples, replies, path):
    initial_rows = sorted_rows(upkeep.write_latest_poll_samples(samples, path))
    with stopped_before("versions"):
        upkeep.merge_replies(replies, path)
    assert sorted_rows(read_table(spark, path)) == initial_rows
    upkeep.merge_replies(replies, path)
    assert set(sorted_rows(upkeep.merge_replies(replies, path), "action")) == {
        ("confirmed",),
        ("kept",),
    }
    expected = run_sql(
        odd_dir, sample_queries.MERGE_REPLIES_INTO_SAMPLES_SQL
    ).drop_columns("action")
    assert_same_table(read_table(spark, path), expected)


def test_merge_rejects_target_table_with_extra_columns(samples, replies, path):
    upkeep.write_partitioned_by_date(compact_samples(samples), path)
    with pytest.raises(ValueError, match="exactly the columns"):
        upkeep.merge_replies(replies, path)


def test_incremental_refresh_matches_full_recompute(spark, odd_dir, samples, path):
    upkeep.store_rates(samples.where("seq < 1000"), path)
    upkeep.refresh_rates(samples.where("seq < 2500"), path)
    assert not upkeep.refresh_rates(samples, path).isEmpty()
    assert upkeep.refresh_rates(samples, path).isEmpty()
    expected = run_sql(
        odd_dir,
        f"WITH {DATED_FEATURES_CTES} SELECT seq, ts, datapath, port, rx_rate, tx_rate FROM rates",
    )
    assert_same_table(read_table(spark, path), expected)
    assert_same_table(
        apply_rate_changes(read_table(spark, path), compute_rate_changes(samples, 999)),
        expected,
    )


def test_late_row_triggers_recompute_of_only_its_own_series(samples):
    late_df = (
        filter_usable_samples(samples)
        .where("datapath = 2 AND port = 1")
        .orderBy(F.desc("ts"))
        .offset(4)
        .limit(1)
    )
    affected_rows = select_affected_samples(
        samples.union(late_df.withColumn("seq", F.lit(10**6))), 10**6 - 1
    ).collect()
    assert {(row.datapath, row.port) for row in affected_rows} == {(2, 1)} and 7 <= len(
        affected_rows
    ) < 10


def get_file_sizes(directory):
    return {
        file: file.stat().st_size
        for file in Path(directory).rglob("*")
        if file.is_file()
    }


def test_expiry_is_idempotent_and_lists_unused_folders_without_deleting(
    spark, odd_dir, samples, path
):
    upkeep.write_partitioned_by_date(filter_usable_samples(samples), path)
    expected = run_sql(odd_dir, sample_queries.EXPIRE_OLD_SAMPLES_SQL).drop_columns(
        "is_baseline"
    )
    file_snapshots = []
    for _ in range(2):
        file_snapshots.append(get_file_sizes(path))
        upkeep.expire_samples(spark, path)
        assert_same_table(read_table(spark, path), expected)
    assert (
        file_snapshots[0].keys()
        < file_snapshots[1].keys()
        == get_file_sizes(path).keys()
    )
    unused_folders = VersionedTable(spark, path).unused_folders(keep_previous=False)
    active_files = read_table(spark, path).inputFiles()
    assert unused_folders and not any(
        folder in file for folder in unused_folders for file in active_files
    )


def test_reclaim_deletes_only_expired_partitions_from_same_run(
    spark, odd_dir, samples, tmp_path
):
    bytes_added = {}
    for reclaim in (False, True):
        sizes_before = get_file_sizes(tmp_path)
        retained_df = upkeep.write_and_expire_samples(
            filter_usable_samples(samples), f"{tmp_path}/table", reclaim=reclaim
        )
        assert_same_table(
            retained_df, run_sql(odd_dir, sample_queries.EXPIRE_OLD_SAMPLES_SQL)
        )
        assert sizes_before.items() < get_file_sizes(tmp_path).items()
        bytes_added[reclaim] = sum(get_file_sizes(tmp_path).values()) - sum(
            sizes_before.values()
        )
    assert bytes_added[True] < bytes_added[False] / 2
