"""Queries that report on switch connectivity to the controller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portpulse.operators import switches
from portpulse.plans.shared_sql import (
    CONNECTION_EVENTS_CTE,
    DATED_FEATURES_CTES,
    SAMPLES_CTE,
    SESSIONS_CTES,
)
from portpulse.sources import tables


def active_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the switches that are currently connected and should therefore be polled."""
    return switches.active_switches(tables.switch_events(spark, data_dir))


ACTIVE_SWITCHES_SQL = f"""WITH {CONNECTION_EVENTS_CTE}
SELECT datapath, seq AS last_seq, ts AS last_ts FROM known
QUALIFY seq = max(seq) OVER (PARTITION BY datapath) AND state = 'MAIN'"""


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each switch's polling gaps, with the number of missed polls and whether a disconnect occurred."""
    return switches.poll_gaps(
        tables.port_stats(spark, data_dir), tables.switch_events(spark, data_dir)
    )


POLL_GAPS_SQL = """
WITH polls AS (SELECT DISTINCT datapath, ts FROM port_stats WHERE datapath IS NOT NULL AND ts IS NOT NULL),
pauses AS (SELECT datapath, lag(ts) OVER (PARTITION BY datapath ORDER BY ts) AS gap_start, ts AS gap_end FROM polls),
gaps AS (SELECT *, (epoch_us(gap_end) - epoch_us(gap_start) + 2500000) // 5000000 - 1 AS missed_polls FROM pauses)
SELECT *, EXISTS (SELECT 1 FROM switch_events e WHERE e.datapath = gaps.datapath AND state = 'DEAD'
                  AND e.ts BETWEEN gap_start AND gap_end) AS disconnected
FROM gaps WHERE missed_polls >= 1"""


def samples_by_switch_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each switch's samples by its state as of the sample time, to detect readings while marked disconnected."""
    return switches.samples_by_state(
        tables.port_stats(spark, data_dir), tables.switch_events(spark, data_dir)
    )


SAMPLES_BY_SWITCH_STATE_SQL = f"""WITH {SAMPLES_CTE}, {CONNECTION_EVENTS_CTE},
states AS (SELECT datapath, ts, arg_max(state, seq) AS state FROM known GROUP BY ALL)
SELECT s.datapath, count(*) FILTER (state = 'MAIN') AS n_connected, count(*) FILTER (state = 'DEAD') AS n_disconnected,
       count(*) FILTER (state IS NULL) AS n_unknown, min(s.ts) FILTER (state = 'DEAD') AS first_disconnected
FROM samples s ASOF LEFT JOIN states e ON s.datapath = e.datapath AND s.ts >= e.ts GROUP BY s.datapath"""


def switch_session_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each switch's connection sessions with their traffic totals."""
    return switches.session_traffic(
        tables.switch_events(spark, data_dir), tables.port_stats(spark, data_dir)
    )


SWITCH_SESSION_TRAFFIC_SQL = f"""WITH {DATED_FEATURES_CTES}, {SESSIONS_CTES}
SELECT s.*, count(r.seq) AS n_samples, try_cast(coalesce(sum(rx_rate), 0) AS BIGINT) AS rx_total,
       try_cast(coalesce(sum(tx_rate), 0) AS BIGINT) AS tx_total
FROM sessions s
LEFT JOIN rates r ON r.datapath = s.datapath AND r.ts >= started_at AND r.ts < coalesce(ended_at, 'infinity')
GROUP BY ALL"""


def switch_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each switch's connected time and availability per day."""
    return switches.daily_availability(tables.switch_events(spark, data_dir))


SWITCH_AVAILABILITY_SQL = f"""WITH {SESSIONS_CTES},
closed AS (SELECT datapath, started_at, coalesce(ended_at, (SELECT max(ts) FROM switch_events)) AS ended_at
           FROM sessions),
days AS (SELECT *, unnest(generate_series(started_at::DATE::TIMESTAMP, ended_at, INTERVAL 1 DAY)) AS midnight
         FROM closed),
pieces AS (SELECT *, epoch_us(least(ended_at, midnight + INTERVAL 1 DAY))
                     - epoch_us(greatest(started_at, midnight)) AS micros
           FROM days)
SELECT datapath, midnight::DATE AS up_date, sum(micros)::BIGINT AS connected_us, count(*) AS n_sessions,
       sum(micros) / 86400e6 AS availability
FROM pieces WHERE micros > 0 GROUP BY ALL"""


def flapping_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the switches that disconnected at least three times within ten minutes."""
    return switches.flapping_switches(tables.switch_events(spark, data_dir))


FLAPPING_SWITCHES_SQL = f"""WITH {SESSIONS_CTES},
bursts AS (SELECT *, count(*) OVER (PARTITION BY datapath ORDER BY epoch_us(ts) RANGE 599999999 PRECEDING) AS burst
           FROM changes WHERE state = 'DEAD')
SELECT datapath, count(*) AS n_disconnects, max(burst) AS worst_burst, first(ts ORDER BY burst DESC, ts) AS worst_at
FROM bursts GROUP BY datapath HAVING worst_burst >= 3"""
