"""Reports on the volume and distribution of traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portpulse.operators import distributions, traffic
from portpulse.plans import inputs
from portpulse.plans.shared_sql import DATED_FEATURES_CTES, STATUS_EXPR, status_sql


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and congested intervals by day, switch and port, with subtotals."""
    return traffic.traffic_rollup(inputs.load_rates(spark, data_dir).rows)


TRAFFIC_ROLLUP_SQL = f"""WITH {DATED_FEATURES_CTES}
SELECT CASE WHEN port IS NOT NULL THEN 'port' WHEN datapath IS NOT NULL THEN 'switch'
            WHEN sample_date IS NOT NULL THEN 'day' ELSE 'all' END AS grain,
       sample_date, datapath, port, count(*) AS n_samples, sum(rx_rate)::DECIMAL(38,0) AS rx_total,
       sum(tx_rate)::DECIMAL(38,0) AS tx_total, max(rx_rate) AS rx_peak,
       count(*) FILTER (rx_rate >= 50000000) AS n_congested
FROM (SELECT *, ts::DATE AS sample_date FROM rates) GROUP BY ROLLUP (sample_date, datapath, port) HAVING count(*) > 0"""


def elapsed_time_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-second throughput from elapsed time, and the status before and after adjusting for missed polls."""
    return traffic.throughput(inputs.load_rates(spark, data_dir).rows)


ELAPSED_TIME_STATUS_SQL = f"""WITH {DATED_FEATURES_CTES}
SELECT seq, datapath, port, 8e6 * rx_rate / micros AS rx_bits_per_s, 8e6 * tx_rate / micros AS tx_bits_per_s,
       {STATUS_EXPR} AS status, {status_sql("rx_rate::HUGEINT * 5000000", "micros")} AS timed_status
FROM (SELECT *, epoch_us(ts) - epoch_us(since) AS micros FROM rates) WHERE micros > 0"""


def resample_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each port's byte counts into five-minute buckets."""
    return traffic.resample_rates(inputs.load_rates(spark, data_dir).rows)


RESAMPLE_TRAFFIC_SQL = f"""WITH {DATED_FEATURES_CTES},
spread AS (SELECT *, unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, since), ts, INTERVAL 5 MINUTE))
               AS bucket_start FROM rates),
shares AS (SELECT *, if(ts = since, 1, (epoch_us(least(ts, bucket_start + INTERVAL 5 MINUTE))
                        - epoch_us(greatest(since, bucket_start))) / (epoch_us(ts) - epoch_us(since))) AS part
           FROM spread)
SELECT datapath, port, bucket_start, sum(part * rx_rate) AS rx_total, sum(part * tx_rate) AS tx_total
FROM shares WHERE part > 0 GROUP BY ALL"""


def rolling_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each port's load over a trailing one-minute window, to distinguish sustained load from bursts."""
    return traffic.rolling_load(inputs.load_rates(spark, data_dir))


ROLLING_LOAD_SQL = f"""WITH {DATED_FEATURES_CTES}
SELECT seq, datapath, port, count(*) OVER last_minute AS n_samples, avg(rx_rate) OVER last_minute AS rx_mean,
       max(rx_rate) OVER last_minute AS rx_peak,
       {status_sql("sum(rx_rate) OVER last_minute", "count(*) OVER last_minute")} AS sustained_status
FROM rates WINDOW last_minute AS (PARTITION BY datapath, port ORDER BY epoch_us(ts) RANGE 59999999 PRECEDING)"""


def rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rate spikes relative to each port's rolling median."""
    return traffic.rate_spikes(inputs.load_rates(spark, data_dir))


RATE_SPIKES_SQL = f"""WITH {DATED_FEATURES_CTES},
history AS (SELECT *, list_sort(list(rx_rate) OVER (PARTITION BY datapath, port ORDER BY ts, seq
                                                    ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)) AS ranked FROM rates)
SELECT seq, ts, datapath, port, rx_rate, (ranked[6]::HUGEINT + ranked[7]) / 2 AS baseline
FROM history WHERE len(ranked) = 12 AND rx_rate >= 500000 AND rx_rate > 5 * (ranked[6]::HUGEINT + ranked[7])"""


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each switch's load and congestion by hour of day."""
    return traffic.hour_of_day_profile(inputs.load_rates(spark, data_dir).rows)


HOUR_OF_DAY_PROFILE_SQL = f"""WITH {DATED_FEATURES_CTES}
SELECT datapath, hour_of_day, count(DISTINCT ts::DATE) AS n_days, count(*) FILTER (status = 'Normal') AS n_normal,
       count(*) FILTER (status = 'High') AS n_high, count(*) FILTER (status = 'Congested') AS n_congested,
       avg(rx_rate) AS rx_mean,
       row_number() OVER (PARTITION BY datapath ORDER BY sum(rx_rate) DESC, hour_of_day) = 1 AS is_busiest
FROM (SELECT *, hour(ts)::INT AS hour_of_day, {STATUS_EXPR} AS status FROM rates) GROUP BY datapath, hour_of_day"""


def switch_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each switch's hourly ingress and egress bytes. An imbalance suggests dropped or flooded traffic."""
    return traffic.flow_balance(inputs.load_rates(spark, data_dir).rows)


SWITCH_FLOW_BALANCE_SQL = f"""WITH {DATED_FEATURES_CTES}
SELECT datapath, date_trunc('hour', ts) AS hour_start, count(DISTINCT port) AS n_ports,
       try_cast(sum(rx_rate) AS BIGINT) AS rx_total, try_cast(sum(tx_rate) AS BIGINT) AS tx_total,
       (sum(rx_rate) - sum(tx_rate)) / nullif(sum(rx_rate), 0) AS imbalance
FROM rates GROUP BY ALL"""


def port_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each port's exact median, 95th and 99th percentile load, for capacity planning."""
    return distributions.compute_port_percentiles(inputs.load_rates(spark, data_dir))


PORT_RATE_PERCENTILES_SQL = f"""WITH {DATED_FEATURES_CTES}
SELECT datapath, port, n AS n_samples, ranked[(50 * n + 99) // 100] AS p50, ranked[(95 * n + 99) // 100] AS p95,
       ranked[(99 * n + 99) // 100] AS p99, ranked[n] AS rx_peak
FROM (SELECT datapath, port, count(*) AS n, list(rx_rate ORDER BY rx_rate) AS ranked FROM rates GROUP BY ALL)"""


def burstable_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each port's 95th percentile of five-minute averages, used for link sizing and burstable billing."""
    return distributions.burstable_rates(inputs.load_series(spark, data_dir))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate load quantiles per switch and network-wide, for comparison with the status thresholds."""
    return distributions.approx_quantiles(inputs.load_rates(spark, data_dir).rows)


def rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each day's load distribution from the first day's, to detect when a model is stale."""
    return distributions.compute_drift_from_first_day(
        inputs.load_rates(spark, data_dir).rows
    )


RATE_DRIFT_SQL = f"""WITH {DATED_FEATURES_CTES},
measured AS (SELECT ts::DATE AS day, unnest(['rx_rate', 'tx_rate']) AS measure, unnest([rx_rate, tx_rate]) AS bytes
             FROM rates),
compared AS (SELECT later.day AS sample_date, measure, bytes, m.day < later.day AS is_base
             FROM (SELECT day, min(day) OVER () AS base FROM measured GROUP BY day QUALIFY day > base) later
             JOIN measured m ON m.day IN (later.day, later.base)),
counted AS (SELECT sample_date, measure, count(*) FILTER (is_base) OVER whole AS n_base,
                   count(*) FILTER (NOT is_base) OVER whole AS n_rows,
                   count(*) FILTER (is_base) OVER upto AS base_upto, count(*) FILTER (NOT is_base) OVER upto AS own_upto
            FROM compared WINDOW whole AS (PARTITION BY sample_date, measure),
                                 upto AS (PARTITION BY sample_date, measure ORDER BY bytes))
SELECT sample_date, measure, n_base, n_rows, max(abs(base_upto / n_base - own_upto / n_rows)) AS distance
FROM counted GROUP BY ALL"""


def rate_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of port load by lag, to assess whether one lag feature is enough."""
    return distributions.compute_autocorrelation(inputs.load_rates(spark, data_dir))


RATE_AUTOCORRELATION_SQL = f"""WITH {DATED_FEATURES_CTES},
placed AS (SELECT datapath, port, ln(1 + rx_rate::DOUBLE) AS level,
                  row_number() OVER (PARTITION BY datapath, port ORDER BY ts, seq) AS place FROM rates),
pairs AS (SELECT steps, a.level AS now, b.level AS earlier
          FROM (SELECT *, unnest(range(1, 13)) AS steps FROM placed) a
          JOIN placed b ON (a.datapath, a.port) = (b.datapath, b.port) AND b.place = a.place - steps)
SELECT steps::INT AS lag_steps, count(now) AS n_pairs,
       CASE WHEN min(now) < max(now) AND min(earlier) < max(earlier) THEN corr(now, earlier) END AS correlation
FROM range(1, 13) lags(steps) LEFT JOIN pairs USING (steps) GROUP BY steps"""
