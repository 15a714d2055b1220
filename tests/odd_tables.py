"""Generate small input tables covering the edge cases that real data may contain.

All data, including the corrupted text, is synthetic.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from portpulse.schemas import LOG_HEADER, MANAGEMENT_PORT

HOT_SWITCH = 7

_START = datetime(2025, 3, 29, 23, 50)
_SERIES_SIZES = {
    (HOT_SWITCH, 1): 330,
    (HOT_SWITCH, 2): 120,
    (HOT_SWITCH, 3): 120,
    (HOT_SWITCH, MANAGEMENT_PORT): 20,
    (1, 7): 100,
    (2, 1): 100,
    (2, MANAGEMENT_PORT + 1): 100,
    (3, 1): 100,
    (-4, 0): 60,
    (5, 1): 1,
    (5, 2): 2,
    (5, 3): 3,
    (6, 1): 60,
}
_IDLE_SERIES = (6, 1)
# The events with the oldest timestamps arrive last and leave these switches connected.
_LAST_EVENTS = [
    (_START, HOT_SWITCH, "MAIN"),
    (_START, 2, "MAIN"),
    (_START, 2, "CONFIG"),
]
_POLL_GAP_SECONDS = [0, 1e-6, 2.5, 5, 5, 5, 5, 5, 5, 5, 7.5, 10, 15, 55, 60, 300, 600]
_LOADS = [
    (0, 0, 1, 60, 4_000, 499_999),
    (500_000, 3_000_000, 49_999_999),
    (50_000_000, 70_000_000, 900_000_000),
]
_INVALID_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "inf",
    "12.5",
    "0x1F",
    "12d",
    "١٢",
    str(2**63),
    "1e999999999",
    'a"b',
    "a\\",
    "x" * 300,
]
_BAD_CLOCKS = [
    None,
    "",
    "24:00:00",
    "12:60:00",
    "12:00",
    " 1:2:3",
    "1:2:3.5",
    "001:2:3",
    "1:2:3\n",
    "timestamp",
]

_LONG = pa.int64()
_TIME = pa.timestamp("us")
_TEXT = pa.string()
_NUMERIC_COLUMNS = ("datapath", "port", "rx_bytes", "tx_bytes")
_ENTRY_TYPE = pa.struct(dict.fromkeys(("port_no", "rx_bytes", "tx_bytes"), _LONG))
_SCHEMAS = {
    "port_stats": {"seq": _LONG, "ts": _TIME, **dict.fromkeys(_NUMERIC_COLUMNS, _LONG)},
    "port_replies": {
        "reply_id": _LONG,
        "ts": _TIME,
        "datapath": _LONG,
        "body": pa.list_(_ENTRY_TYPE),
    },
    "switch_events": {"seq": _LONG, "ts": _TIME, "datapath": _LONG, "state": _TEXT},
    "counter_log": {"seq": _LONG, **dict.fromkeys(("clock", *_NUMERIC_COLUMNS), _TEXT)},
    "log_files": {"file_name": _TEXT, "modified_at": _TIME, "file_text": _TEXT},
    "port_speeds": {
        "seq": _LONG,
        "ts": _TIME,
        **dict.fromkeys(("datapath", "port", "speed_bps"), _LONG),
    },
    "fabric_stats": {
        "seq": _LONG,
        "ts": _TIME,
        **dict.fromkeys(_NUMERIC_COLUMNS, _LONG),
    },
}


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every input table as Parquet, leaving those not given in ``tables`` empty."""
    for name, fields in _SCHEMAS.items():
        records = [dict(zip(fields, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(fields)), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    rng = Random(seed)
    samples = sorted(
        sample
        for series_key in _SERIES_SIZES
        for sample in _generate_series(rng, *series_key)
    )
    replies = list(_generate_replies(rng, samples))
    tables = {
        "port_stats": _assign_seq(
            rng,
            [
                _inject_nulls(rng, sample)
                for sample in _add_duplicates_and_late_rows(rng, samples)
            ],
        ),
        "port_replies": replies + rng.choices(replies, k=20) + [replies[5]] * 60,
        "switch_events": _assign_seq(
            rng,
            _add_duplicates_and_late_rows(rng, _generate_events(rng, samples))
            + _LAST_EVENTS,
        ),
        "counter_log": _assign_seq(
            rng,
            [
                _to_log_fields(rng, sample)
                for sample in _add_duplicates_and_late_rows(rng, samples)
            ],
        ),
        "log_files": list(_files(rng, _add_duplicates_and_late_rows(rng, samples))),
        "port_speeds": _assign_seq(
            rng, [_inject_nulls(rng, speed) for speed in _generate_speeds(rng, samples)]
        ),
        "fabric_stats": _assign_seq(
            rng,
            [
                _inject_nulls(rng, row)
                for row in _add_duplicates_and_late_rows(rng, _generate_fabric(rng))
            ],
        ),
    }
    write_tables(
        folder, **{name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    )


def _generate_series(rng: Random, datapath: int, port: int) -> Iterator[tuple]:
    """Yield counter samples for one port. Ports on the same switch share poll times and restarts."""
    switch_rng = Random(datapath)
    ts = _START
    loads = _LOADS[0]
    rx_bytes = rng.choice([0, 2**53 + 1, 2**32 - 10**8])
    tx_bytes = 10
    for _ in range(_SERIES_SIZES[datapath, port]):
        ts += timedelta(
            seconds=(
                switch_rng.choice(_POLL_GAP_SECONDS)
                if switch_rng.random() < 0.98
                else 20 * 3600
            )
        )
        if (datapath, port) == _IDLE_SERIES:
            yield ts, datapath, port, 5, 5
            continue
        loads = loads if rng.random() < 0.8 else rng.choice(_LOADS)
        load = rng.choice(loads)
        rx_bytes = rx_bytes + load
        tx_bytes = tx_bytes + load // rng.randint(5, 9)
        if switch_rng.random() < 0.02:
            rx_bytes = rng.randrange(100)
            tx_bytes = rng.randrange(100)
        rx_bytes %= 2**32 if port == 2 else 2**62
        reported_rx_bytes = (
            rng.choice([0, 0, 0, -1, 2**63 - 1, -(2**63)])
            if rng.random() < 0.02
            else rx_bytes
        )
        yield ts, datapath, port, reported_rx_bytes, tx_bytes


def _add_duplicates_and_late_rows(rng: Random, rows: list[tuple]) -> list[tuple]:
    """Return the rows with duplicates (including one heavily duplicated row) and some late arrivals."""
    hot_row = next(row for row in rows[len(rows) // 2 :] if row[1] == HOT_SWITCH)
    copy_counts = [150 if row is hot_row else 1 + (rng.random() < 0.03) for row in rows]
    duplicated_rows = [
        row for row, count in zip(rows, copy_counts, strict=True) for _ in range(count)
    ]
    arrival_order = [
        index + (rng.randrange(400) if rng.random() < 0.06 else 0)
        for index in range(len(duplicated_rows))
    ]
    return [
        duplicated_rows[index]
        for index in sorted(range(len(duplicated_rows)), key=arrival_order.__getitem__)
    ]


def _assign_seq(rng: Random, rows: list[tuple]) -> list[tuple]:
    return [(3 * index - 50 + rng.randrange(3), *row) for index, row in enumerate(rows)]


def _inject_nulls(rng: Random, values: tuple) -> tuple:
    return tuple(None if rng.random() < 0.01 else value for value in values)


def _generate_replies(rng: Random, samples: list[tuple]) -> Iterator[tuple]:
    polls: dict[tuple, list] = {}
    for ts, datapath, *reading in samples:
        in_second_part = rng.random() < 0.1
        polls.setdefault((ts, datapath, in_second_part), []).append(
            _inject_nulls(rng, tuple(reading))
        )
    reply_ids = rng.sample(range(10_000), len(polls))
    for reply_id, ((ts, datapath, _), body) in zip(
        reply_ids, polls.items(), strict=True
    ):
        yield reply_id, ts, datapath, rng.choice(
            [body] * 12 + [None, [], [None], [None, *body], body + body[:1]]
        )


def _generate_events(rng: Random, samples: list[tuple]) -> list[tuple]:
    """Generate switch events at, just before and just after poll times."""
    states = (
        ["MAIN"] * 6 + ["DEAD"] * 6 + ["CONFIG", "HANDSHAKE", "main", "DEAD ", "", None]
    )
    events = []
    for ts, datapath, *_ in rng.choices(samples, k=350):
        offset = timedelta(seconds=rng.choice([0, 0, 1e-6, -1e-6, -3, -10, -10.000001]))
        events.append(
            (ts + offset, rng.choice([datapath] * 8 + [None, 99]), rng.choice(states))
        )
    return sorted(events, key=lambda event: event[0])


def _generate_speeds(rng: Random, samples: list[tuple]) -> Iterator[tuple]:
    """Yield port speed updates at and around poll times, some with tied timestamps."""
    for ts, datapath, port, *_ in rng.choices(samples, k=80):
        for offset in rng.choice([[0], [0, 0], [-1], [1e-6]]):
            speed = rng.choice([10**7, 10**9, 10**11] * 3 + [0, -1, None])
            yield ts + timedelta(seconds=offset), datapath, port, speed


def _generate_fabric(rng: Random) -> list[tuple]:
    """Generate samples for a chain, a ring, a hub and two parallel links with matching traffic. Some links lose bytes and some counters reset."""
    chain = [HOT_SWITCH, *rng.sample(range(20, 40), 20)]
    ring = [50, 51, 52, 53, 50]
    links = [
        *pairwise(chain),
        *pairwise(ring),
        *((HOT_SWITCH, leaf) for leaf in range(60, 75)),
        (1, 2),
        (1, 2),
    ]
    samples = []
    for port, (sender, receiver) in enumerate(links):
        traffic_rng, counters = Random(100 * sender + receiver), [2**53, 0, 5, 5]
        for poll in range(32):
            ts = _START + timedelta(minutes=6, seconds=15 * poll)
            if poll % 4 == 0:
                forward_bytes, reverse_bytes = (
                    int(10 ** traffic_rng.uniform(*exponent_range))
                    for exponent_range in ((7.6, 9.9), (0, 8))
                )
            delivered_bytes = (
                forward_bytes - forward_bytes * rng.choice([0] * 12 + [2, 8, 9]) // 100
            )
            counters = [
                total + delta
                for total, delta in zip(
                    counters,
                    (reverse_bytes, forward_bytes, delivered_bytes, reverse_bytes),
                    strict=True,
                )
            ]
            counters[2] *= rng.random() > 0.02
            delay = timedelta(seconds=rng.choice([0] * 12 + [0.25, 0.250001]))
            samples += [
                (ts, sender, port, *counters[:2]),
                (ts + delay, receiver, port, *counters[2:]),
            ]
    return sorted(samples)


def _to_log_fields(rng: Random, sample: tuple) -> tuple:
    ts, *numbers = sample

    def format_number(number: int) -> str | None:
        alternate_formats = [
            f"{number}.0",
            f"{number}0e-1",
            f" {number:+} ",
            f"{number:025}",
            f"{number}.",
        ]
        return rng.choices(
            [str(number), rng.choice(alternate_formats), rng.choice(_INVALID_NUMBERS)],
            [90, 8, 2],
        )[0]

    clocks = [
        f"{ts:%H:%M:%S}",
        f"{ts.hour}:{ts.minute}:{ts.second}",
        rng.choice(_BAD_CLOCKS),
    ]
    return rng.choices(clocks, [90, 7, 3])[0], *map(format_number, numbers)


def _files(rng: Random, samples: list[tuple]) -> Iterator[tuple]:
    names = ["b.csv", "B.csv", "é.csv", "a 1+2.csv", "z.csv", "10.csv", "9.csv"]
    end_offsets = [500, 501, 700, 900, 1_000, 1_100, len(samples)]
    for name, start, end in zip(names, [0, *end_offsets], end_offsets, strict=False):
        lines = [
            ",".join(field or "" for field in _to_log_fields(rng, sample))
            for sample in samples[start:end]
        ]
        corrupted_lines = (
            rng.choice(
                [line] * 40 + ["", " ", LOG_HEADER, line[:12], line * 2, line + ","]
            )
            for line in lines
        )
        text = rng.choice(["\r\n", "\n", "\r"]).join(
            [*rng.choice([[LOG_HEADER], []]), *corrupted_lines]
        )
        modified_at = samples[end - 1][0].replace(microsecond=0)
        yield name, modified_at, text + rng.choice(["", "\n"])
    yield from [
        ("again.csv", modified_at, text),
        ("null.csv", _START, None),
        ("empty.csv", _START, ""),
    ]
    yield "header.csv", _START, LOG_HEADER + "\r\n"
