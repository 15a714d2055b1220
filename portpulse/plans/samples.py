"""Queries that derive rates from timestamped samples, check data quality and maintain the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portpulse.functions.clock import micros_between
from portpulse.jobs import features as feature_jobs
from portpulse.jobs import polling
from portpulse.jobs import upkeep as upkeep_jobs
from portpulse.operators import quality, rates, repair, upkeep
from portpulse.operators.accounting import get_seq_midpoint
from portpulse.operators.cleaning import filter_usable_samples
from portpulse.plans import inputs
from portpulse.plans.shared_sql import (
    DATED_FEATURES_CTES,
    REPLY_ENTRIES_CTE,
    MIDPOINT_SEQ_EXPR,
    SAMPLES_CTE,
    STATUS_EXPR,
    series_sql,
)
from portpulse.schemas import LAG_COLUMNS, RATE_COLUMNS, SERIES_KEY
from portpulse.sources import tables
from portpulse.sources.scratch import new_scratch_path


def classify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each port's bytes per interval, their lag-1 values, and its status: Normal, High or Congested."""
    return rates.classify_load(
        inputs.features(spark, data_dir).select(
            "seq", "ts", *SERIES_KEY, *RATE_COLUMNS, *LAG_COLUMNS
        )
    )


CLASSIFY_LOAD_SQL = f"""WITH {DATED_FEATURES_CTES}
SELECT seq, ts, datapath, port, rx_rate, tx_rate, rx_rate_lag1, tx_rate_lag1, {STATUS_EXPR} AS status FROM features"""


def counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's counter deltas and their ``kind``: first in its series, reset, or valid."""
    kind = (
        F.when(F.col("since").isNull(), "first")
        .when(rates.has_valid_rates(), "valid")
        .otherwise("reset")
    )
    elapsed_us = micros_between(F.col("since"), F.col("ts"))
    deltas_df = rates.with_counter_deltas(inputs.load_series(spark, data_dir)).rows
    return deltas_df.select(
        "seq",
        "ts",
        *SERIES_KEY,
        *RATE_COLUMNS,
        elapsed_us.alias("elapsed_us"),
        kind.alias("kind"),
    )


COUNTER_DELTAS_SQL = f"""WITH {DATED_FEATURES_CTES}
SELECT seq, ts, datapath, port, rx_rate, tx_rate, epoch_us(ts) - epoch_us(since) AS elapsed_us,
       CASE WHEN since IS NULL THEN 'first' WHEN rx_rate >= 0 AND tx_rate >= 0 THEN 'valid' ELSE 'reset' END AS kind
FROM deltas"""


def indexed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rate table with a global sequential ``time_index``, ordered by switch, port and time."""
    return feature_jobs.publish_indexed_rates(
        tables.port_stats(spark, data_dir), new_scratch_path(spark, "rates")
    )


INDEXED_RATES_SQL = f"""WITH {DATED_FEATURES_CTES}
SELECT seq, row_number() OVER (ORDER BY datapath, port, ts, seq) - 1 AS time_index, ts, datapath, port, rx_rate, tx_rate
FROM rates"""


def features_since_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features incrementally for rows after the midpoint offset, using the full history for lookback."""
    samples_df = tables.port_stats(spark, data_dir)
    return polling.poll_features(
        samples_df, new_scratch_path(spark, "features"), get_seq_midpoint(samples_df)
    )


FEATURES_SINCE_OFFSET_SQL = f"""WITH {DATED_FEATURES_CTES}
SELECT seq, ts, datapath, port, rx_rate, tx_rate, rx_rate_lag1, tx_rate_lag1 FROM features WHERE seq > {MIDPOINT_SEQ_EXPR}"""


def series_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incomplete, duplicate and late-arriving samples for each port."""
    return quality.series_quality(tables.port_stats(spark, data_dir))


SERIES_QUALITY_SQL = """WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY datapath, port, ts, rx_bytes, tx_bytes ORDER BY seq) AS copy,
           epoch_us(max(ts) OVER (PARTITION BY datapath, port ORDER BY seq)) - epoch_us(ts) AS late_us
    FROM port_stats)
SELECT datapath, port, count(*) AS n_rows,
       count(*) FILTER (ts IS NULL OR datapath IS NULL OR port IS NULL OR rx_bytes IS NULL OR tx_bytes IS NULL)
           AS n_incomplete,
       count(*) FILTER (copy > 1) AS n_repeated, count(*) FILTER (late_us > 0) AS n_late,
       coalesce(max(late_us), 0) AS max_late_us
FROM marked GROUP BY datapath, port"""


def counter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polls at which counters decreased, distinguishing switch restarts from port resets."""
    return quality.counter_resets(inputs.load_series(spark, data_dir))


COUNTER_RESETS_SQL = f"""WITH {SAMPLES_CTE},
marked AS (SELECT *, rx_bytes < lag(rx_bytes) OVER series OR tx_bytes < lag(tx_bytes) OVER series AS fell
           FROM samples WINDOW series AS (PARTITION BY datapath, port ORDER BY ts, seq))
SELECT datapath, ts, count(DISTINCT port) AS n_ports, count(DISTINCT port) FILTER (fell) AS n_reset,
       n_reset >= 2 AND 2 * n_reset > n_ports AS switch_wide
FROM marked GROUP BY datapath, ts HAVING n_reset > 0"""


def repaired_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rates for traffic accounting, corrected for 32-bit wraparound and restarts; misreads add no traffic."""
    return repair.repaired_rates(inputs.load_series(spark, data_dir))


def unused_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ports that were idle or not reported during the last ten minutes their switch was polled."""
    return quality.find_unused_ports(inputs.load_series(spark, data_dir))


UNUSED_PORTS_SQL = f"""WITH {DATED_FEATURES_CTES},
ports AS (SELECT datapath, port, coalesce(max(ts) FILTER (rx_rate <> 0 OR tx_rate <> 0), min(ts)) AS quiet_since,
                 max(ts) AS last_seen, max(max(ts)) OVER (PARTITION BY datapath) AS last_poll
          FROM deltas GROUP BY datapath, port)
SELECT *, if(last_seen + INTERVAL 10 MINUTE <= last_poll, 'missing', 'idle') AS state
FROM ports WHERE quiet_since + INTERVAL 10 MINUTE <= last_poll"""


def compact_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the samples deduplicated to one row per port and poll, flagging conflicting duplicates."""
    compacted_df = upkeep.compact_samples(tables.port_stats(spark, data_dir))
    return upkeep_jobs.write_partitioned_by_date(
        compacted_df, new_scratch_path(spark, "samples")
    )


COMPACT_SAMPLES_SQL = f"""WITH {SAMPLES_CTE}
SELECT datapath, port, ts, max(s.seq) AS seq, arg_max(s.rx_bytes, s.seq) AS rx_bytes,
       arg_max(s.tx_bytes, s.seq) AS tx_bytes, count(*) AS copies,
       count(DISTINCT (s.rx_bytes, s.tx_bytes)) > 1 AS conflicting
FROM samples s GROUP BY datapath, port, ts"""


def merge_replies_into_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the compacted samples, upsert the recent replies into them, and return each row's merge action."""
    path = new_scratch_path(spark, "samples")
    upkeep_jobs.write_latest_poll_samples(tables.port_stats(spark, data_dir), path)
    return upkeep_jobs.merge_replies(tables.port_replies(spark, data_dir), path)


MERGE_REPLIES_INTO_SAMPLES_SQL = f"""WITH {SAMPLES_CTE}, {REPLY_ENTRIES_CTE},
kept AS (SELECT * FROM samples QUALIFY row_number() OVER (PARTITION BY datapath, port, ts ORDER BY seq DESC) = 1),
incoming AS (SELECT * FROM entries WHERE COLUMNS(*) IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY datapath, port, ts ORDER BY reply_id DESC, entry_index DESC) = 1)
SELECT datapath, port, ts, coalesce(i.rx_bytes, k.rx_bytes) AS rx_bytes, coalesce(i.tx_bytes, k.tx_bytes) AS tx_bytes,
       CASE WHEN k.seq IS NULL THEN 'inserted' WHEN i.reply_id IS NULL THEN 'kept'
            WHEN i.rx_bytes = k.rx_bytes AND i.tx_bytes = k.tx_bytes THEN 'confirmed' ELSE 'updated' END AS action
FROM kept k FULL JOIN incoming i USING (datapath, port, ts)"""


def refresh_rates_after_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rates for the first half of the samples, refresh them with the second half, and return the changes."""
    samples_df = tables.port_stats(spark, data_dir)
    path = new_scratch_path(spark, "rates")
    upkeep_jobs.store_rates(
        samples_df.where(F.col("seq") <= get_seq_midpoint(samples_df)), path
    )
    return upkeep_jobs.refresh_rates(samples_df, path)


REFRESH_RATES_AFTER_APPEND_SQL = f"""WITH {DATED_FEATURES_CTES},
earlier AS (WITH history AS (SELECT * FROM samples WHERE seq <= {MIDPOINT_SEQ_EXPR}),
            {series_sql("history")} SELECT * FROM rates)
SELECT seq, datapath, port,
       CASE WHEN o.ts IS NULL THEN 'insert' WHEN n.ts IS NULL THEN 'delete' ELSE 'update' END AS action,
       o.rx_rate AS old_rx_rate, o.tx_rate AS old_tx_rate, n.rx_rate AS new_rx_rate, n.tx_rate AS new_tx_rate
FROM earlier o FULL JOIN rates n USING (seq, datapath, port)
WHERE o.rx_rate IS DISTINCT FROM n.rx_rate OR o.tx_rate IS DISTINCT FROM n.tx_rate"""


def expire_old_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the samples, then retain only the last two dates and the baseline samples needed for their rates."""
    samples_df = filter_usable_samples(tables.port_stats(spark, data_dir))
    return upkeep_jobs.write_and_expire_samples(
        samples_df, new_scratch_path(spark, "samples"), reclaim=True
    )


EXPIRE_OLD_SAMPLES_SQL = f"""WITH {SAMPLES_CTE},
marked AS (SELECT *, ts < (SELECT max(ts)::DATE - 1 FROM samples) AS is_baseline FROM samples)
SELECT * FROM marked
QUALIFY NOT is_baseline
     OR row_number() OVER (PARTITION BY datapath, port, is_baseline ORDER BY ts DESC, seq DESC) = 1"""
