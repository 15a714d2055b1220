"""Test the reports on a small network against hand-computed results, independently of their reference SQL."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.odd_tables import write_tables
from tests.running import run_selected_queries

M = 10**6
EVE, DAY = date(2025, 1, 1), date(2025, 1, 2)


def ts_at(seconds: float) -> datetime:
    """Return the timestamp offset by ``seconds`` from the midnight between ``EVE`` and ``DAY``."""
    return datetime(2025, 1, 2) + timedelta(seconds=seconds)


# Switch 1 is polled at -15, -10, -5, 5 and 10 seconds, so it misses one poll. It restarts before the last poll.
# Port 1 receives 60, 50 and 60 million bytes. Port 2 receives 100 bytes, 70 million and 1 million; its sample at -10
# arrives out of order, and its last sample is duplicated. Both ports send 10 bytes per interval.
SAMPLES = [
    (1, ts_at(-15), 1, 1, 0, 0),
    (2, ts_at(-15), 1, 2, 0, 0),
    (3, ts_at(-10), 1, 1, 60 * M, 10),
    (4, ts_at(-5), 1, 1, 110 * M, 20),
    (5, ts_at(-5), 1, 2, 70 * M + 100, 20),
    (6, ts_at(-10), 1, 2, 100, 10),
    (7, ts_at(5), 1, 1, 170 * M, 30),
    (8, ts_at(5), 1, 2, 71 * M + 100, 30),
    (9, ts_at(10), 1, 1, 5, 5),
    (10, ts_at(10), 1, 2, 5, 5),
    (11, ts_at(10), 1, 2, 5, 5),
    (12, ts_at(10), 1, 2, None, 5),
]
EVENTS = [
    (seq, ts_at(seconds), 1, state)
    for seq, (seconds, state) in enumerate(
        [
            (-12, "MAIN"),
            (2, "DEAD"),
            (3, "DEAD"),
            (6, "MAIN"),
            (7, "DEAD"),
            (10, "MAIN"),
            (20, "DEAD"),
        ]
    )
]
SPEEDS = [
    (1, ts_at(-10), 1, 1, 10**9),
    (2, ts_at(-10), 1, 1, 80 * M),
    (3, ts_at(0), 1, 1, 0),
]
# Expected rx_rate by seq. Port 1: 3 is 60M, 4 is 50M, 7 is 60M. Port 2: 6 is 100, 5 is 70M, 8 is 1M, 11 is 0.
EXPECTED = {
    "traffic_rollup": [
        ("all", None, None, None, 7, 241 * M + 100, 60, 70 * M, 4),
        ("day", EVE, None, None, 4, 180 * M + 100, 40, 70 * M, 3),
        ("day", DAY, None, None, 3, 61 * M, 20, 60 * M, 1),
        ("switch", EVE, 1, None, 4, 180 * M + 100, 40, 70 * M, 3),
        ("switch", DAY, 1, None, 3, 61 * M, 20, 60 * M, 1),
        ("port", EVE, 1, 1, 2, 110 * M, 20, 60 * M, 2),
        ("port", EVE, 1, 2, 2, 70 * M + 100, 20, 70 * M, 1),
        ("port", DAY, 1, 1, 1, 60 * M, 10, 60 * M, 1),
        ("port", DAY, 1, 2, 2, M, 10, M, 0),
    ],
    "elapsed_time_status": [
        (3, 1, 1, 96 * M, 16, "Congested", "Congested"),
        (4, 1, 1, 80 * M, 16, "Congested", "Congested"),
        (5, 1, 2, 112 * M, 16, "Congested", "Congested"),
        (6, 1, 2, 160, 16, "Normal", "Normal"),
        (7, 1, 1, 48 * M, 8, "Congested", "High"),
        (8, 1, 2, 800_000, 8, "High", "High"),
    ],
    "resample_traffic": [
        (1, 1, ts_at(-300), 140 * M, 25),
        (1, 1, ts_at(0), 30 * M, 5),
        (1, 2, ts_at(-300), 70.5 * M + 100, 25),
        (1, 2, ts_at(0), M / 2, 5),
    ],
    "rolling_load": [
        (3, 1, 1, 1, 60 * M, 60 * M, "Congested"),
        (4, 1, 1, 2, 55 * M, 60 * M, "Congested"),
        (5, 1, 2, 2, 35 * M + 50, 70 * M, "High"),
        (6, 1, 2, 1, 100, 100, "Normal"),
        (7, 1, 1, 3, 170 * M / 3, 60 * M, "Congested"),
        (8, 1, 2, 3, (71 * M + 100) / 3, 70 * M, "High"),
        (11, 1, 2, 4, (71 * M + 100) / 4, 70 * M, "High"),
    ],
    "hour_of_day_profile": [
        (1, 0, 1, 1, 1, 1, 61 * M / 3, False),
        (1, 23, 1, 1, 0, 3, 45 * M + 25, True),
    ],
    "switch_flow_balance": [
        (1, ts_at(-3_600), 2, 180 * M + 100, 40, 1 - 40 / (180 * M + 100)),
        (1, ts_at(0), 2, 61 * M, 20, 1 - 20 / (61 * M)),
    ],
    "port_rate_percentiles": [(1, 1, 3, *[60 * M] * 4), (1, 2, 4, 100, *[70 * M] * 3)],
    "rate_drift": [
        (DAY, "rx_rate", 4, 3, 2 / 3 - 1 / 4),
        (DAY, "tx_rate", 4, 3, 1 / 3),
    ],
    "rate_autocorrelation": [
        (
            1,
            5,
            np.corrcoef(
                np.log1p(
                    [[60 * M, 50 * M, 100, 70 * M, M], [50 * M, 60 * M, 70 * M, M, 0]]
                )
            )[0, 1],
        ),
        (2, 3, np.corrcoef(np.log1p([[60 * M, 100, 70 * M], [60 * M, M, 0]]))[0, 1]),
        *((lag, int(lag == 3), None) for lag in range(3, 13)),
    ],
    "congestion_episodes": [
        (3, 1, 1, ts_at(-10), ts_at(5), 3, 170 * M, 60 * M, True),
        (5, 1, 2, ts_at(-5), ts_at(-5), 1, 70 * M, 70 * M, False),
    ],
    "status_transitions": [
        (from_status, to_status, count, count / sum(counts))
        for from_status, counts in {
            "Normal": (0, 0, 1),
            "High": (1, 0, 0),
            "Congested": (0, 1, 2),
        }.items()
        for to_status, count in zip(
            ("Normal", "High", "Congested"), counts, strict=True
        )
    ],
    "top_congested_ports": [
        (EVE, 1, 1, 1, 2, 2, 110 * M),
        (EVE, 2, 1, 2, 2, 1, 70 * M + 100),
        (DAY, 1, 1, 1, 1, 1, 60 * M),
    ],
    "peak_concurrent_congestion": [(EVE, 2, ts_at(-10)), (DAY, 1, ts_at(0))],
    "series_quality": [(1, 1, 5, 0, 0, 0, 0), (1, 2, 7, 1, 1, 1, 5 * M)],
    "counter_resets": [(1, ts_at(10), 2, 2, True)],
    "poll_gaps": [(1, ts_at(-5), ts_at(5), 1, True)],
    "samples_by_switch_state": [(1, 7, 2, 2, ts_at(5))],
    "switch_session_traffic": [
        (0, 1, ts_at(-12), ts_at(2), 4, 180 * M + 100, 40),
        (3, 1, ts_at(6), ts_at(7), 0, 0, 0),
        (5, 1, ts_at(10), ts_at(20), 1, 0, 0),
    ],
    "switch_availability": [
        (1, EVE, 12 * M, 1, 12 / 86_400),
        (1, DAY, 13 * M, 3, 13 / 86_400),
    ],
    "flapping_switches": [(1, 3, 3, ts_at(20))],
    "port_utilization": [
        (3, ts_at(-10), 1, 1, 80 * M, 1.2, 2e-7, True),
        (4, ts_at(-5), 1, 1, 80 * M, 1, 2e-7, False),
        *((*SAMPLES[seq - 1][:4], None, None, None, None) for seq in (5, 6, 7, 8)),
    ],
}

# Loads on days 0, 1 and 3 for 1,000 bit/s ports: one grows from 100 by 100 a day, one stays at 300, one is saturated.
DAILY_LOADS = {1: (100, 200, 400), 2: (300, 300, 300), 3: (1_000, 1_000, 1_000)}
# Switch 3 sends to switch 1, which forwards to switch 2, for four minutes. The first link loses 10% in the last minute.
FLOWS = {
    (3, 1): [(0, 60 * M)] * 4,
    (1, 1): [(60 * M, 0)] * 3 + [(54 * M, 0)],
    (1, 2): [(0, 90 * M)] + [(0, M)] * 3,
    (2, 1): [(90 * M, 0)] + [(M, 0)] * 3,
}
EXPECTED_LINK_REPORTS = {
    "capacity_outlook": [
        (1, port, 3, date(2025, 1, 5), 1_000, *trend)
        for port, trend in enumerate(
            [(400, 100, 6), (300, 0, None), (1_000, 0, 0)], start=1
        )
    ],
    "infer_links": [
        (1, 1, 3, 1, 3, 4),
        (1, 2, 2, 1, 4, 4),
        (2, 1, 1, 2, 4, 4),
        (3, 1, 1, 1, 3, 4),
    ],
    "link_loss": [
        (1, 1, 3, 1, 0, 0, None),
        (1, 2, 2, 1, 4, 0, 0),
        (2, 1, 1, 2, 0, 0, None),
        (3, 1, 1, 1, 4, 1, 0),
    ],
    "congestion_paths": [
        (ts_at(60), 1, 1, 3, 1, 1, 3, 1),
        (ts_at(60), 2, 1, 1, 1, 1, 3, 2),
        *((ts_at(seconds), 1, 1, 3, 1, 1, 2, 1) for seconds in (120, 180, 240)),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    input_dir = write_tables(
        tmp_path_factory.mktemp("tiny"),
        port_stats=SAMPLES,
        switch_events=EVENTS,
        port_speeds=SPEEDS,
    )
    return run_selected_queries(request, spark, input_dir)


@pytest.fixture(scope="module")
def link_results(request, spark, tmp_path_factory):
    samples = [
        (ts_at(86_400 * day + seconds), 1, port, 0, load * seconds // 8)
        for port, loads in DAILY_LOADS.items()
        for day, load in zip((0, 1, 3), loads, strict=True)
        for seconds in (0, 8)
    ]
    fabric_samples = [
        (ts_at(60 * minute), *series_key, *counters)
        for series_key, flow in FLOWS.items()
        for minute, counters in enumerate(np.cumsum([(0, 0), *flow], axis=0).tolist())
    ]
    speeds = [(ts_at(0), 1, port, 1_000) for port in DAILY_LOADS]
    rows_by_table = {
        "port_stats": samples,
        "port_speeds": speeds,
        "fabric_stats": fabric_samples,
    }
    tables_with_seq = {
        name: [(seq, *row) for seq, row in enumerate(rows)]
        for name, rows in rows_by_table.items()
    }
    return run_selected_queries(
        request,
        spark,
        write_tables(tmp_path_factory.mktemp("links"), **tables_with_seq),
    )


def assert_rows(table, expected):
    def sort_nulls_first(rows):
        return sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )

    actual_rows = sort_nulls_first(tuple(row.values()) for row in table.to_pylist())
    approx_rows = [
        tuple(pytest.approx(v, rel=1e-12) if isinstance(v, float) else v for v in row)
        for row in actual_rows
    ]
    assert approx_rows == sort_nulls_first(expected)


@pytest.mark.parametrize("name", EXPECTED)
def test_port_and_switch_reports_match_hand_computed_results(results, name):
    assert_rows(results[name].result(), EXPECTED[name])


@pytest.mark.parametrize("name", EXPECTED_LINK_REPORTS)
def test_link_reports_match_hand_computed_results(link_results, name):
    assert_rows(link_results[name].result(), EXPECTED_LINK_REPORTS[name])
