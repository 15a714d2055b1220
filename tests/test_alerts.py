"""Tests that the alert job caches few rows per micro-batch while preserving per-port state across batches."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from portpulse.functions.load import CONGESTED_BYTES, HIGH_BYTES
from portpulse.schemas import MANAGEMENT_PORT, PORT_STATS_SCHEMA
from portpulse.sources.stored import read_table
from portpulse.streaming import ports, series_state
from portpulse.streaming.runner import Run, await_all, stream_parquet
from tests.compare import sorted_rows
from tests.running import EAGER_SLICING_CONF, settings


def ts_at(second):
    return datetime(2024, 5, 1) + timedelta(seconds=second)


def sample(seq, rx_bytes):
    return (seq, ts_at(seq), 1, 1, rx_bytes, seq)


@pytest.fixture
def alerts_after(spark, tmp_path):
    """Provide a function that appends one batch, restarts the job to process it and returns all alerts so far."""
    landing_path = f"{tmp_path}/landing"
    output_path = f"{tmp_path}/output"

    def process_batch(rows):
        spark.createDataFrame(rows, PORT_STATS_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(landing_path)
        run_config = Run(f"{tmp_path}/checkpoint", poll_seconds=None)
        await_all(
            ports.stream_alerts(
                stream_parquet(spark, landing_path, PORT_STATS_SCHEMA),
                output_path,
                run_config,
            )
        )
        return sorted_rows(read_table(spark, output_path), "seq", "action")

    return process_batch


def test_caches_only_alerts_and_last_row_per_port(alerts_after, monkeypatch):
    original_cached = series_state.cached
    cached_rows = []

    def spy_cached(df):
        cached_rows.extend(sorted_rows(df, "seq"))
        return original_cached(df)

    monkeypatch.setattr(series_state, "cached", spy_cached)
    rows = [sample(seq, min(seq, 50) * CONGESTED_BYTES) for seq in range(100)]
    assert alerts_after(rows) == [(3, "raised"), (51, "cleared")]
    assert cached_rows == [(3,), (51,), (99,)]


@pytest.mark.parametrize("values", [{}, EAGER_SLICING_CONF], ids=["whole", "sliced"])
def test_state_persists_across_batches_ending_in_resets_and_invalid_rows(
    spark, tmp_path, alerts_after, values
):
    idle_rows = [sample(seq, 0) for seq in range(30)]
    congested_rows = [sample(30, CONGESTED_BYTES), sample(31, 2 * CONGESTED_BYTES)]
    # Synthetic late and malformed samples.
    invalid_rows = [
        (33, ts_at(0), 1, 1, 5, 99),
        (34, None, 1, 1, 5, 99),
        (35, ts_at(35), None, 1, 5, 99),
        sample(36, None),
    ]
    with settings(spark, values):
        assert (
            alerts_after(
                [
                    *idle_rows,
                    idle_rows[-1],
                    *congested_rows,
                    sample(32, 0),
                    *invalid_rows,
                ]
            )
            == []
        )
    state_df = read_table(spark, f"{tmp_path}/checkpoint/tables/series")
    assert sorted_rows(state_df) == [
        (1, 1, ts_at(32), 0, 32, CONGESTED_BYTES, 1, True, False)
    ]

    raised_alerts = [(40, "raised")]
    assert (
        alerts_after(
            [sample(40, CONGESTED_BYTES), sample(41, CONGESTED_BYTES + HIGH_BYTES)]
        )
        == raised_alerts
    )
    assert alerts_after([(42, ts_at(42), 1, MANAGEMENT_PORT, 0, 0)]) == raised_alerts
    assert alerts_after(2 * [sample(43, CONGESTED_BYTES + HIGH_BYTES)]) == [
        *raised_alerts,
        (43, "cleared"),
    ]
