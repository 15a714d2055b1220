"""Tests for rate repair, unused ports and burstable rates against hand-computed results."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from portpulse.operators.distributions import burstable_rates
from portpulse.operators.quality import find_unused_ports
from portpulse.operators.rates import with_counter_deltas, build_sample_series
from portpulse.operators.repair import repaired_rates
from portpulse.schemas import PORT_STATS_SCHEMA
from portpulse.sources import tables
from portpulse.sources.local import create_local_df
from tests.compare import sorted_rows
from tests.running import EAGER_SLICING_CONF, settings

GB = 10**9


def minute(offset):
    return datetime(2025, 1, 1) + timedelta(minutes=offset)


def make_five_minute_samples(spark, *port_readings):
    """Build a sample series for one switch from one list of (rx_bytes, tx_bytes) readings per port."""
    samples = [
        (100 * poll + port, minute(5 * poll), 1, port, *counters)
        for port, readings in enumerate(port_readings, start=1)
        for poll, counters in enumerate(readings)
    ]
    return build_sample_series(create_local_df(spark, samples, PORT_STATS_SCHEMA))


def test_distinguishes_wraps_restarts_and_spurious_zeros(spark):
    readings = [
        (2**32 - 10, 100),
        (5, 200),
        (0, 300),
        (25, 400),
        (-1, 450),
        (30, 500),
        (7, 3),
    ]
    repaired_df = repaired_rates(make_five_minute_samples(spark, readings))
    assert [
        row[1:]
        for row in sorted_rows(
            repaired_df, "seq", "rx_rate", "rx_repair", "tx_rate", "tx_repair"
        )
    ] == [
        (15, "wrap", 100, None),
        (0, "zero", 100, None),
        (20, "rebound", 100, None),
        (5, None, 100, None),
        (7, "restart", 3, "restart"),
    ]


REPAIR_CASES = {
    "a dip of one byte beyond 2^53": (
        [2**55, 2**55 + 1, 2**55, 2**55, 2**55 + 9],
        [1, (0, "dip"), 0, (8, "rebound")],
    ),
    "a stale reading": (
        [70 * GB, 74 * GB, 70 * GB, 78 * GB],
        [4 * GB, (0, "dip"), (4 * GB, "rebound")],
    ),
    "two zeros in a row": (
        [GB, 0, 0, GB + 30, GB + 40],
        [(0, "zero"), (0, "zero"), (30, "rebound"), 10],
    ),
    "a true restart": ([GB, GB + 10, 7, 7, 20], [10, (7, "restart"), 0, 13]),
    "a restart seen at zero": (
        [900, 0, 600, 700],
        [(0, "zero"), (600, "restart"), 100],
    ),
    "a fast port's restart": (
        [5_000 * GB, 5_300 * GB, 200 * GB],
        [300 * GB, (200 * GB, "restart")],
    ),
    "a fall to a value out of reach": (
        [5_000 * GB, 5_000 * GB + 5, 200 * GB, 200 * GB + 5],
        [5, (0, "dip"), 5],
    ),
    "two wraps": (
        [2**32 - 1, 9, 2**32 - 5, 1],
        [(10, "wrap"), 2**32 - 14, (6, "wrap")],
    ),
    "a false zero at the start": ([0, 2**55, 2**55 + 3], [(0, "jump"), 3]),
    "a misread high bit": (
        [2**50, 2**62, 2**50 + 4, 2**50 + 9],
        [(0, "jump"), (0, "dip"), 5],
    ),
}


def test_misread_counters_do_not_inflate_rates(spark):
    port_readings = [
        [(rx_bytes, poll) for poll, rx_bytes in enumerate(readings)]
        for readings, _ in REPAIR_CASES.values()
    ]
    actual = {case: [] for case in REPAIR_CASES}
    for row in (
        repaired_rates(make_five_minute_samples(spark, *port_readings))
        .orderBy("seq")
        .collect()
    ):
        actual[list(REPAIR_CASES)[row.port - 1]].append(
            (row.rx_rate, row.rx_repair) if row.rx_repair else row.rx_rate
        )
    assert actual == {case: expected for case, (_, expected) in REPAIR_CASES.items()}


def test_repair_preserves_normal_intervals_and_never_exceeds_line_rate(
    spark, either_dir
):
    samples_df = tables.port_stats(spark, either_dir).where(
        "rx_bytes >= 0 AND tx_bytes >= 0"
    )
    deltas_df = with_counter_deltas(build_sample_series(samples_df)).rows
    raw_rates = dict(
        deltas_df.where("since IS NOT NULL").select("seq", "rx_rate").collect()
    )
    repaired_rows = repaired_rates(build_sample_series(samples_df)).collect()
    assert sorted(row.seq for row in repaired_rows) == sorted(raw_rates)
    assert all(
        row.rx_rate <= raw_rates[row.seq]
        for row in repaired_rows
        if raw_rates[row.seq] >= 0
    )
    assert sum(row.rx_rate == raw_rates[row.seq] for row in repaired_rows) > 0.9 * len(
        raw_rates
    )
    assert all(
        0 <= row.rx_rate < 100 * GB * max((row.ts - row.rx_since).total_seconds(), 5)
        for row in repaired_rows
    )
    with settings(spark, EAGER_SLICING_CONF):
        assert sorted(
            repaired_rates(build_sample_series(samples_df)).collect()
        ) == sorted(repaired_rows)


def test_spurious_zeros_do_not_change_burstable_rate_of_steady_port(spark):
    steady = [(GB + 30_000 * poll, 0) for poll in range(10)]
    misread = [
        (0, 0) if poll in (4, 5) else counters for poll, counters in enumerate(steady)
    ]
    for row in burstable_rates(
        make_five_minute_samples(spark, steady, misread)
    ).collect():
        assert row[2:] == pytest.approx((9, 800, 800, 800))


def test_distinguishes_idle_and_missing_ports_from_busy_ports(spark):
    busy = [(0, 0), (0, 0), (0, 1), (0, 1)]
    idle = [(0, 0), (9, 0), (9, 0), (9, 0)]
    missing = [(0, 0), (9, 9)]
    unused_df = find_unused_ports(make_five_minute_samples(spark, busy, idle, missing))
    assert sorted_rows(unused_df, "port", "state", "quiet_since") == [
        (2, "idle", minute(5)),
        (3, "missing", minute(5)),
    ]


def test_burstable_rate_excludes_top_five_percent_of_buckets(spark):
    readings = [(300 * poll, 0) for poll in range(20)] + [(6_000, 3_000_000)]
    (row,) = burstable_rates(make_five_minute_samples(spark, readings)).collect()
    assert (row.n_buckets, row.burstable_bits_per_s, row.peak_bits_per_s) == (
        20,
        8,
        80_000,
    )
