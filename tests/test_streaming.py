"""Tests that streaming job output is unaffected by batch boundaries, restarts and crashes."""

from __future__ import annotations

import os
from functools import partial

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from portpulse.functions.clock import HOUR
from portpulse.jobs import training
from portpulse.models.linear import fit_linear
from portpulse.operators.cleaning import parse_and_materialize_log
from portpulse.plans import inputs, streams
from portpulse.plans.switches import ACTIVE_SWITCHES_SQL
from portpulse.schemas import LOG_HEADER
from portpulse.sources import tables
from portpulse.sources.csv_log import append_counter_log
from portpulse.sources.log_files import stream_folder_lines
from portpulse.sources.stored import read_table
from portpulse.streaming import clock_state, collector, ports, replies
from portpulse.streaming.clock_state import ClockState
from portpulse.streaming.monitor import monitor
from portpulse.streaming.runner import Run, await_all, stream_parquet
from tests import brute_force
from tests.compare import assert_same_table, sorted_rows, run_sql
from tests.running import stopped_before

EVENT_SPLIT_POINTS = (500, 1_000)


@pytest.fixture
def run(tmp_path):
    return Run(str(tmp_path / "checkpoint"), poll_seconds=None)


@pytest.fixture
def with_a_crash(spark, tmp_path, run):
    """Run a job over three micro-batches, replaying the second after its output is committed to simulate a crash."""

    def run_batches(job, *batches_by_source):
        landing_dirs = [
            str(tmp_path / f"landing-{index}")
            for index in range(len(batches_by_source))
        ]
        sources = [
            stream_parquet(spark, path, batches[0].schema.toDDL())
            for path, batches in zip(landing_dirs, batches_by_source, strict=True)
        ]
        output_path = str(tmp_path / "output")
        for batch_id, batch_dfs in enumerate(zip(*batches_by_source, strict=True)):
            for landing_dir, df in zip(landing_dirs, batch_dfs, strict=True):
                df.write.mode("append").parquet(landing_dir)
            await_all(job(*sources, output_path, run))
            if batch_id == 1:
                delete_checkpoint_commit(tmp_path, batch_id)
        return output_path

    return run_batches


def delete_checkpoint_commit(tmp_path, batch_id):
    """Delete a batch's commit log entry to simulate a crash after the output write but before Spark's commit."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (tmp_path / "checkpoint" / "progress" / "commits" / name).unlink()


def split_into_three_batches(df, split_points=(900, 2_100)):
    seq = F.col("seq")
    return [
        df.where(seq < split_points[0]),
        df.where((seq >= split_points[0]) & (seq < split_points[1])),
        df.where(seq >= split_points[1]),
    ]


def make_out_of_order_batches(replies_df):
    """Split replies into three batches out of event-time order, with some replies duplicated in a later batch."""
    return [
        replies_df.where(F.pmod(F.hash("reply_id"), 5).isin(buckets))
        for buckets in ([0, 1], [2, 3, 0], [4, 1, 2])
    ]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (ports.stream_features, streams.STREAM_FEATURES_SQL),
        (ports.stream_alerts, streams.STREAM_CONGESTION_ALERTS_SQL),
        (ports.stream_port_board, streams.STREAM_PORT_BOARD_SQL),
    ],
    ids=["features", "alerts", "board"],
)
def test_port_stats_jobs_match_reference_sql(spark, odd_dir, with_a_crash, job, sql):
    output_path = with_a_crash(
        job, split_into_three_batches(tables.port_stats(spark, odd_dir))
    )
    assert_same_table(read_table(spark, output_path), run_sql(odd_dir, sql))


@pytest.mark.parametrize(
    ("job", "readers"),
    [
        (ports.stream_port_board, [tables.port_stats]),
        (replies.stream_stretches, [tables.port_replies]),
        (replies.stream_first_replies, [tables.switch_events, tables.port_replies]),
    ],
    ids=["board", "stretches", "first replies"],
)
def test_late_row_rewrites_only_small_fraction_of_table(
    spark, odd_dir, tmp_path, run, job, readers
):
    dfs_by_dir = {
        f"{tmp_path}/landing-{index}": read(spark, odd_dir)
        for index, read in enumerate(readers)
    }
    sources = [
        stream_parquet(spark, landing_dir, df.schema.toDDL())
        for landing_dir, df in dfs_by_dir.items()
    ]
    for landing_dir, df in dfs_by_dir.items():
        df.write.mode("append").parquet(landing_dir)
    await_all(job(*sources, f"{tmp_path}/output", run))
    (state_path,) = tmp_path.glob("checkpoint/tables/*")
    files_before = {
        path: set(read_table(spark, path).inputFiles())
        for path in (f"{tmp_path}/output", str(state_path))
    }

    late_df = (
        df.where("datapath = 3")
        .dropna()
        .orderBy("ts")
        .limit(1)
        .withColumn(df.columns[0], F.lit(10**12))
    )
    late_df.write.mode("append").parquet(landing_dir)
    await_all(job(*sources, f"{tmp_path}/output", run))
    for path, files in files_before.items():
        rewritten_files = set(read_table(spark, path).inputFiles()) - files
        assert (
            not rewritten_files
            or spark.read.parquet(*rewritten_files).count()
            < read_table(spark, path).count() / 3
        )
    assert rewritten_files


def test_window_traffic_does_not_double_count_rows(spark, odd_dir, with_a_crash):
    output_path = with_a_crash(
        ports.stream_window_traffic,
        split_into_three_batches(tables.port_stats(spark, odd_dir)),
    )
    totals_as_long = {
        name: F.col(name).try_cast("long") for name in ("rx_total", "tx_total")
    }
    expected = run_sql(odd_dir, streams.STREAM_WINDOW_TRAFFIC_SQL)
    assert_same_table(
        read_table(spark, output_path).withColumns(totals_as_long), expected
    )


def test_registry_and_changelog_match_reference_sql(spark, odd_dir, with_a_crash):
    output_path = with_a_crash(
        collector.track_registry,
        split_into_three_batches(
            tables.switch_events(spark, odd_dir), EVENT_SPLIT_POINTS
        ),
    )
    assert_same_table(
        read_table(spark, f"{output_path}/changes"),
        run_sql(odd_dir, streams.STREAM_SWITCH_REGISTRY_SQL),
    )
    assert_same_table(
        read_table(spark, f"{output_path}/registry"),
        run_sql(odd_dir, ACTIVE_SWITCHES_SQL).select([0]),
    )


def test_sessionization_handles_late_and_duplicate_replies(
    spark, odd_dir, with_a_crash
):
    output_path = with_a_crash(
        replies.stream_stretches,
        make_out_of_order_batches(tables.port_replies(spark, odd_dir)),
    )
    assert_same_table(
        read_table(spark, output_path),
        run_sql(odd_dir, streams.STREAM_REPLY_SESSIONS_SQL),
    )


def test_first_reply_join_is_independent_of_arrival_order(spark, odd_dir, with_a_crash):
    reversed_event_batches = split_into_three_batches(
        tables.switch_events(spark, odd_dir), EVENT_SPLIT_POINTS
    )[::-1]
    reply_batches = make_out_of_order_batches(tables.port_replies(spark, odd_dir))
    output_path = with_a_crash(
        partial(replies.stream_first_replies, partition_seconds=HOUR // 2),
        reversed_event_batches,
        reply_batches,
    )
    assert_same_table(
        read_table(spark, output_path), run_sql(odd_dir, streams.STREAM_FIRST_REPLY_SQL)
    )


def test_log_rows_are_counted_per_file_on_arrival(spark, tmp_path, run):
    landing_dir = tmp_path / "landing"
    output_path = str(tmp_path / "output")

    def write_and_poll(mtime, **files):
        for name, text in files.items():
            (landing_dir / name).write_text(text)
            os.utime(landing_dir / name, (mtime, mtime))
        await_all(
            collector.count_arrivals(
                stream_folder_lines(spark, str(landing_dir)), output_path, run
            )
        )

    write_and_poll(0)
    write_and_poll(1, z=f"{LOG_HEADER}\r\n1\r\n2\r\n", y="1")
    write_and_poll(2, header=LOG_HEADER)
    delete_checkpoint_commit(tmp_path, 1)
    write_and_poll(3, a="1\n\n1\n1")
    assert sorted_rows(read_table(spark, output_path)) == [
        ("a", 3, 6),
        ("y", 1, 1),
        ("z", 2, 3),
    ]


@pytest.mark.parametrize("sliced", [False, True])
def test_features_use_log_state_as_of_row_arrival(spark, odd_dir, run, request, sliced):
    if sliced:
        request.getfixturevalue("eager_slicing")
    samples_df = parse_and_materialize_log(tables.counter_log(spark, odd_dir)).where(
        "verdict = 'ok'"
    )
    actual = []
    for batch_id, batch_df in enumerate(split_into_three_batches(samples_df)):
        with ClockState(spark, run, HOUR).advance(batch_df, batch_id) as features_df:
            actual += sorted_rows(features_df)
    assert actual == [
        (seq, *values)
        for seq, values in brute_force.features_on_arrival(odd_dir).items()
    ]


def test_in_order_rows_are_processed_in_jvm_using_only_their_own_series(
    spark, odd_dir, run, monkeypatch
):
    samples_df = parse_and_materialize_log(tables.counter_log(spark, odd_dir)).where(
        "verdict = 'ok'"
    )
    expected = brute_force.features_on_arrival(odd_dir)
    state = ClockState(spark, run, HOUR)
    captured_dfs = []
    tail_seqs = [
        seq for (seq,) in sorted_rows(samples_df, "seq") if seq >= sorted(expected)[-3]
    ]
    with state.advance(samples_df.where(F.col("seq") < tail_seqs[0]), 0):
        pass
    original_in_clock_order = clock_state._in_clock_order
    monkeypatch.delattr(clock_state, "_replay")
    monkeypatch.setattr(
        clock_state,
        "_in_clock_order",
        lambda df: captured_dfs.append(df) or original_in_clock_order(df),
    )
    monkeypatch.setattr("portpulse.sources.stored.MAX_APPENDS", 2)
    for batch_id, seq in enumerate(tail_seqs, start=1):
        with state.advance(
            batch_df := samples_df.where(F.col("seq") == seq), batch_id
        ) as features_df:
            assert sorted_rows(features_df) == (
                [(seq, *expected[seq])] if seq in expected else []
            )
        assert set(sorted_rows(captured_dfs[-1], "datapath", "port")) == set(
            sorted_rows(batch_df, "datapath", "port")
        )


def test_monitor_reports_second_half_of_log(spark, data_dir):
    midpoint = run_sql(data_dir, "SELECT (min(seq) + max(seq)) // 2 FROM counter_log")[
        0
    ][0].as_py()
    features_by_seq = brute_force.features_on_arrival(data_dir)
    expected = [
        (seq, *values[:3]) for seq, values in features_by_seq.items() if seq > midpoint
    ]
    reports_df = streams.live_monitor(spark, data_dir)
    assert sorted_rows(reports_df, "seq", "datapath", "port", "actual") == expected
    reports_pdf = reports_df.toPandas()
    assert reports_pdf.status.tolist() == brute_force.status(reports_pdf.actual)
    actual = np.log1p(reports_pdf.actual)
    predicted = np.log1p(reports_pdf.predicted.clip(lower=0))
    assert np.abs(predicted - actual).mean() < np.abs(actual - actual.median()).mean()


def test_monitor_waits_for_log_trains_once_and_resumes_after_crash(
    spark, odd_dir, tmp_path, run, monkeypatch
):
    history_df, second_df, third_df = split_into_three_batches(
        tables.counter_log(spark, odd_dir)
    )
    log_path = str(tmp_path / "log")
    model_path = tmp_path / "model.json"
    output_path = str(tmp_path / "output")
    start_monitor = partial(
        monitor, spark, log_path, str(model_path), output_path, numbered=True
    )

    monkeypatch.setattr(
        training, "sleep", lambda _: append_counter_log(history_df, log_path)
    )
    query = start_monitor(Run(run.checkpoint, poll_seconds=0.1))
    query.processAllAvailable()
    query.stop()
    initial_model_json = model_path.read_text()

    append_counter_log(second_df, log_path)
    with stopped_before("tables/clock"):
        await_all(start_monitor(run))
    append_counter_log(third_df, log_path)
    await_all(start_monitor(run))

    expected = [
        (seq, values[2])
        for seq, values in brute_force.features_on_arrival(odd_dir).items()
        if seq >= 900
    ]
    assert (
        sorted_rows(read_table(spark, f"{output_path}/reports"), "seq", "actual")
        == expected
    )
    polls = sorted_rows(read_table(spark, f"{output_path}/polls"), "next_seq", "added")
    assert [added for _, added in polls] == [second_df.count(), third_df.count()]
    assert model_path.read_text() == initial_model_json
