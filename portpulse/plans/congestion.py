"""Congestion reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portpulse.operators import congestion
from portpulse.plans import inputs
from portpulse.plans.shared_sql import DATED_FEATURES_CTES, STATUS_EXPR, status_sql


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each port's runs of consecutive congested intervals, with their start, end and volume."""
    return congestion.find_congestion_episodes(inputs.load_rates(spark, data_dir))


CONGESTION_EPISODES_SQL = f"""WITH {DATED_FEATURES_CTES},
placed AS (SELECT *, row_number() OVER series AS place, lead(seq) OVER series IS NULL AS is_last
           FROM rates WINDOW series AS (PARTITION BY datapath, port ORDER BY ts, seq)),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY datapath, port ORDER BY place) AS run
         FROM placed WHERE rx_rate >= 50000000)
SELECT arg_min(seq, place) AS first_seq, datapath, port, min(ts) AS started_at, max(ts) AS ended_at,
       count(*) AS n_samples, try_cast(sum(rx_rate) AS BIGINT) AS rx_total, max(rx_rate) AS rx_peak,
       bool_or(is_last) AS ongoing
FROM runs GROUP BY datapath, port, run"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transition probabilities between port load statuses from one interval to the next."""
    return congestion.status_transitions(inputs.load_rates(spark, data_dir))


STATUS_TRANSITIONS_SQL = f"""WITH {DATED_FEATURES_CTES},
pairs AS (SELECT *, unnest(['Normal', 'High', 'Congested']) AS to_status
          FROM (SELECT unnest(['Normal', 'High', 'Congested']) AS from_status)),
steps AS (SELECT seq, {status_sql("rx_rate_lag1")} AS from_status, {STATUS_EXPR} AS to_status FROM features)
SELECT from_status, to_status, count(seq) AS n_transitions,
       count(seq) / nullif(sum(count(seq)) OVER (PARTITION BY from_status), 0) AS probability
FROM pairs LEFT JOIN steps USING (from_status, to_status) GROUP BY from_status, to_status"""


def top_congested_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently congested ports per day."""
    return congestion.top_congested_ports(inputs.load_rates(spark, data_dir).rows)


TOP_CONGESTED_PORTS_SQL = f"""WITH {DATED_FEATURES_CTES},
days AS (SELECT ts::DATE AS sample_date, datapath, port, count(*) AS n_samples,
                count(*) FILTER (rx_rate >= 50000000) AS n_congested, sum(rx_rate) AS received FROM rates GROUP BY ALL)
SELECT sample_date,
       row_number() OVER (PARTITION BY sample_date ORDER BY n_congested DESC, received DESC, datapath, port)::INT
           AS place,
       datapath, port, n_samples, n_congested, try_cast(received AS BIGINT) AS rx_total
FROM days WHERE n_congested > 0 QUALIFY place <= 10"""


def peak_concurrent_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak number of concurrently congested ports across the network, and when it occurred."""
    return congestion.compute_peak_concurrency(inputs.load_rates(spark, data_dir).rows)


PEAK_CONCURRENT_CONGESTION_SQL = f"""WITH {DATED_FEATURES_CTES},
spans AS (SELECT since, ts FROM rates WHERE rx_rate >= 50000000 AND since < ts),
moments AS (SELECT since AS moment FROM spans
            UNION SELECT unnest(generate_series(since::DATE::TIMESTAMP, ts, INTERVAL 1 DAY)) FROM spans)
SELECT moment::DATE AS peak_date, count(*) AS peak_ports, moment AS peak_at
FROM moments JOIN spans ON since <= moment AND moment < ts GROUP BY moment
QUALIFY row_number() OVER (PARTITION BY moment::DATE ORDER BY count(*) DESC, moment) = 1"""


def approx_congested_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct congested ports per hour, per day and overall."""
    return congestion.approx_congested_ports(inputs.load_rates(spark, data_dir).rows)


def approx_heavy_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter switches that account for at least 1% of all congested intervals."""
    return congestion.find_heavy_hitter_switches(
        inputs.load_rates(spark, data_dir).rows
    )


APPROX_HEAVY_SWITCHES_SQL = f"""WITH {DATED_FEATURES_CTES}
SELECT datapath, count(*) AS estimate, sum(count(*)) OVER ()::BIGINT AS n_total
FROM rates WHERE rx_rate >= 50000000 GROUP BY datapath QUALIFY 100 * estimate >= n_total"""
