"""Executor-side replay of series whose new rows arrive out of time order, used by the live monitor.

Each row's features are computed from the rows that arrived before it, sorted by time of day, which
no window frame can express. This module is pickled by value, so executors need only pyarrow.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Pair = tuple[int, int]

_COLUMNS = (
    "seq",
    "datapath",
    "port",
    "rx_rate",
    "tx_rate",
    "rx_rate_lag1",
    "tx_rate_lag1",
)
MEASURED_SCHEMA = pa.schema([(name, pa.int64()) for name in _COLUMNS])


def _compute_rates(previous: Pair, current: Pair) -> Pair | None:
    rx_delta = current[0] - previous[0]
    tx_delta = current[1] - previous[1]
    return (
        (rx_delta, tx_delta)
        if 0 <= rx_delta < 2**63 and 0 <= tx_delta < 2**63
        else None
    )


class _SeriesClockIndex:
    """Index of one series' cells by second of the day, bounded at 86,400 entries."""

    def __init__(self) -> None:
        self._cells: dict[int, tuple[Pair, Pair, Pair | None]] = {}
        self._seconds: list[int] = []
        self._last_rates: dict[int, Pair] = {}
        self._rated_seconds: list[int] = []

    def measure(self, second: int, counters: Pair) -> tuple[int, ...] | None:
        """Return the rates and lags of an incoming sample, or ``None`` if either is unavailable."""
        lag_pos = bisect_right(self._rated_seconds, second)
        if not lag_pos:
            return None
        _, baseline, _ = self._cells[
            self._seconds[bisect_right(self._seconds, second) - 1]
        ]
        rates = _compute_rates(baseline, counters)
        return rates and rates + self._last_rates[self._rated_seconds[lag_pos - 1]]

    def add(self, second: int, first: Pair, last: Pair, inner: Pair | None) -> None:
        """Insert a cell or a single sample, merging it after any existing cell for that second."""
        pos = bisect_left(self._seconds, second)
        if second in self._cells:
            old_first, old_last, old_inner = self._cells[second]
            first, inner = (
                old_first,
                inner or _compute_rates(old_last, first) or old_inner,
            )
        else:
            self._seconds.insert(pos, second)
        self._cells[second] = first, last, inner
        for affected_pos in range(pos, min(pos + 2, len(self._seconds))):
            self._update_last_rates(affected_pos)

    def _update_last_rates(self, pos: int) -> None:
        second = self._seconds[pos]
        first, _, rates = self._cells[second]
        if pos and not rates:
            rates = _compute_rates(self._cells[self._seconds[pos - 1]][1], first)
        if self._last_rates.pop(second, None):
            del self._rated_seconds[bisect_left(self._rated_seconds, second)]
        if rates:
            self._last_rates[second] = rates
            insort(self._rated_seconds, second)


def measure_arrivals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield feature rows for each series slice. A slice must list its state cells first, then samples in arrival order."""
    current_key, index = None, _SeriesClockIndex()
    for batch in batches:
        feature_rows = []
        for (
            datapath,
            port,
            slice_id,
            seq,
            second,
            first_rx,
            first_tx,
            last_rx,
            last_tx,
            inner_rx,
            inner_tx,
        ) in zip(*batch.to_pydict().values(), strict=True):
            if (datapath, port, slice_id) != current_key:
                current_key = (datapath, port, slice_id)
                index = _SeriesClockIndex()
            if seq is not None and (
                features := index.measure(second, (last_rx, last_tx))
            ):
                feature_rows.append((seq, datapath, port, *features))
            inner = None if inner_rx is None else (inner_rx, inner_tx)
            index.add(second, (first_rx, first_tx), (last_rx, last_tx), inner)
        if feature_rows:
            yield pa.record_batch(
                list(zip(*feature_rows, strict=True)), schema=MEASURED_SCHEMA
            )
