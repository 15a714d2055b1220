"""Correct the traffic that the plain rate table undercounts or overcounts when a counter decreases.

The rate table drops every interval in which a counter decreased, and it counts the recovery from a
spurious zero or a stale reading as real traffic. That is fine for training, but it distorts byte totals.

Here a reading is *trusted* if the counter increased or wrapped around to reach it. A reading that decreased
is not, so the last trusted reading remains the baseline until the counter increases again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portpulse.functions.clock import MICROS_PER_SECOND, micros_between
from portpulse.operators.ordered import (
    OrderedGroups,
    Scan,
    previous_non_null,
    running_max,
)
from portpulse.schemas import POLL_SECONDS, SERIES_KEY

_COUNTER32_MODULUS = 2**32
# In bytes per second: every port is assumed to support 1 Gbit/s, and none to exceed 800 Gbit/s.
_ORDINARY_SPEED, _IMPOSSIBLE_SPEED = 125e6, 100e9
# A port is also assumed to support this multiple of its peak observed throughput.
_HEADROOM_FACTOR = 4


def _elapsed_seconds(start_ts: Column) -> Column:
    """Return the seconds since ``start_ts``, with a minimum of one poll interval.

    The minimum is needed because receive timestamps can be closer together than the readings were.
    """
    return F.greatest(
        micros_between(start_ts, F.col("ts")) / MICROS_PER_SECOND, F.lit(POLL_SECONDS)
    )


class _CounterRepairRules:
    """Scans and repair rules for one of a port's two counters. Methods are listed in dependency order."""

    def __init__(self, name: str, other: str) -> None:
        self._name = name
        self._now = F.col(f"{name}_bytes")
        self._before, self._trusted = self._own("before")["bytes"], self._own("trusted")
        self._elapsed = _elapsed_seconds(F.coalesce(self._own("before")["ts"], "since"))
        self._wrapped = (
            (self._own("highest") < _COUNTER32_MODULUS)
            & (self._before >= _COUNTER32_MODULUS // 2)
            & self._now.between(1, _COUNTER32_MODULUS // 2 - 1)
            & (self._now < self._before / 2)
            & (F.col(f"{other}_bytes") >= F.col(f"{other}_last"))
        )
        self._rose = (self._now > F.zeroifnull(self._before)) | self._wrapped

    def _own(self, name: str) -> Column:
        return F.col(f"{self._name}_{name}")

    def _named(self, **values: Scan | Column) -> dict[str, Scan | Column]:
        return {f"{self._name}_{name}": value for name, value in values.items()}

    def readings(self) -> dict[str, Scan]:
        """Return scans for the previous (``last``), previous non-zero (``before``) and maximum (``highest``) readings."""
        nonzero_reading = F.when(
            self._now > 0, F.struct(self._now.alias("bytes"), "ts")
        )
        return self._named(
            last=previous_non_null(self._now),
            before=previous_non_null(nonzero_reading),
            highest=running_max(self._now),
        )

    def baseline(self) -> dict[str, Scan]:
        """Return the scan for the last ``trusted`` reading."""
        return self._named(trusted=previous_non_null(F.when(self._rose, self._now)))

    def experience(self) -> dict[str, Scan]:
        """Return scans for when the trusted value was last ``seen`` and the ``fastest`` plausible throughput so far.

        Throughput is only measured from a trusted reading.
        """
        is_trusted = self._rose | (self._now == self._trusted)
        throughput = F.when(
            self._before == self._trusted, (self._now - self._before) / self._elapsed
        )
        return self._named(
            seen=previous_non_null(F.when(is_trusted, F.col("ts"))),
            fastest=running_max(F.when(throughput < _IMPOSSIBLE_SPEED, throughput)),
        )

    def repair(self) -> dict[str, Column]:
        """Return the column that classifies each reading's ``repair`` type, which is null if none is needed."""
        current = self._now
        last_nonzero = self._before
        trusted = self._trusted
        previous = self._own("last")
        is_plausible = current <= self._elapsed * F.greatest(
            _HEADROOM_FACTOR * self._own("fastest"), F.lit(_ORDINARY_SPEED)
        )
        baseline = F.when(current >= trusted, trusted).otherwise(last_nonzero)
        return self._named(
            repair=F.when(current == 0, F.when(last_nonzero > 0, "zero"))
            .when(last_nonzero.isNull(), F.when(~is_plausible, "jump"))
            .when(self._wrapped, "wrap")
            .when(
                (current < last_nonzero)
                & is_plausible
                & ((current < last_nonzero / 2) | (previous == 0)),
                "restart",
            )
            .when(current < last_nonzero, "dip")
            .when(current - baseline >= self._elapsed * _IMPOSSIBLE_SPEED, "jump")
            .when((current >= trusted) & (previous < trusted), "rebound")
        )

    def rate(self) -> dict[str, Column]:
        """Return the columns for the repaired byte delta (``rate``) and the start of its interval (``since``)."""
        repair_type = self._own("repair")
        baseline = (
            F.when(repair_type.isNull(), F.zeroifnull(self._before))
            .when(repair_type == "wrap", self._before - _COUNTER32_MODULUS)
            .when(repair_type == "restart", 0)
            .when(repair_type == "rebound", self._trusted)
            .otherwise(self._now)
        )
        since = F.when(repair_type == "rebound", self._own("seen")).otherwise(
            F.col("since")
        )
        return self._named(rate=self._now - baseline, since=since)


def repaired_rates(series: OrderedGroups) -> DataFrame:
    """Return the ``rate``, its start time ``since`` and the ``repair`` applied, if any, per interval and direction.

    - ``zero``: the counter reads 0 after a non-zero reading. The rate is 0 for as long as that lasts.
    - ``wrap``: a counter that has never exceeded 32 bits dropped by more than half from the upper half of that
      range, while the other direction did not decrease. The rate is computed across the wraparound.
    - ``restart``: the counter dropped by more than half, or via 0, to a value that the port could plausibly
      have reached in the elapsed time. That value is the rate.
    - ``dip``: any other decrease, such as a stale reading. The rate is 0.
    - ``rebound``: the counter is back at or above its trusted value, which is used as the baseline for the rate.
    - ``jump``: an increase beyond any port's capacity, or an implausible first value after zeros. The rate is 0.

    Samples with a negative counter, the sentinel for "not supported", are skipped.
    """
    rx = _CounterRepairRules("rx", other="tx")
    tx = _CounterRepairRules("tx", other="rx")
    valid_series = series.where((F.col("rx_bytes") >= 0) & (F.col("tx_bytes") >= 0))
    scanned = (
        valid_series.scan(
            since=previous_non_null(F.col("ts")), **rx.readings(), **tx.readings()
        )
        .scan(**rx.baseline(), **tx.baseline())
        .scan(**rx.experience(), **tx.experience())
    )
    intervals = scanned.rows.where(F.col("since").isNotNull())
    repaired = intervals.withColumns(rx.repair() | tx.repair()).withColumns(
        rx.rate() | tx.rate()
    )
    output_cols = (
        f"{direction}_{name}"
        for name in ("rate", "repair", "since")
        for direction in ("rx", "tx")
    )
    return repaired.select("seq", "ts", *SERIES_KEY, *output_cols)


def to_rate_intervals(repaired: DataFrame) -> DataFrame:
    """Unpivot repaired rates to one row per direction, with a single ``since`` column as in the rate table.

    The opposite direction's rate is 0 in each row.
    """
    unpivot_expr = "stack(2, rx_since, rx_rate, 0L, tx_since, 0L, tx_rate) AS (since, rx_rate, tx_rate)"
    return repaired.selectExpr(*SERIES_KEY, "ts", unpivot_expr)
