"""Reports on link utilization, topology and traffic loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portpulse.operators import capacity
from portpulse.operators.fabric import Fabric
from portpulse.operators.rates import build_sample_series
from portpulse.plans.shared_sql import DATED_FEATURES_CTES, series_sql
from portpulse.sources import tables

_WITH_SPEEDS = f"""{DATED_FEATURES_CTES},
announced AS (SELECT datapath, port, ts, last(speed_bps ORDER BY seq) AS speed FROM port_speeds GROUP BY ALL),
timed AS (SELECT r.*, epoch_us(r.ts) - epoch_us(since) AS micros, if(speed > 0, speed, NULL) AS speed_bps,
                 8000000::HUGEINT * greatest(rx_rate, tx_rate) > micros::HUGEINT * speed_bps AS over_line_rate
          FROM rates r ASOF LEFT JOIN announced USING (datapath, port, ts) WHERE since < r.ts)"""

_LINKS = f"""
samples AS (SELECT * FROM fabric_stats WHERE COLUMNS(*) IS NOT NULL AND port <> 4294967294), {series_sql("samples")},
minutes AS (SELECT datapath, port, date_trunc('minute', ts) AS minute_start, sum(rx_rate) AS rx, sum(tx_rate) AS tx,
                   min(since) AS opened, max(ts) AS closed, count(*) FILTER (rx_rate >= 50000000) AS n_congested
            FROM rates GROUP BY ALL),
busy AS (SELECT * FROM minutes WHERE rx + tx >= 500000),
pairs AS (SELECT a.datapath, a.port, b.datapath AS peer_datapath, b.port AS peer_port,
                 count(*) FILTER (50 * abs(a.rx - b.tx) <= greatest(a.rx, b.tx)
                                  AND 50 * abs(a.tx - b.rx) <= greatest(a.tx, b.rx)) AS n_matched, count(*) AS n_shared
          FROM busy a JOIN busy b USING (minute_start) WHERE a.datapath <> b.datapath GROUP BY ALL),
peers AS (SELECT * FROM pairs QUALIFY count(*) OVER (PARTITION BY datapath, port ORDER BY n_matched DESC) = 1),
links AS (SELECT * FROM peers a SEMI JOIN peers b ON (a.datapath, a.port, a.peer_datapath, a.peer_port)
                                                   = (b.peer_datapath, b.peer_port, b.datapath, b.port)
          WHERE n_matched >= 3 AND 2 * n_matched >= n_shared)"""


def _infer_fabric(spark: SparkSession, data_dir: str) -> Fabric:
    return Fabric.infer(build_sample_series(tables.fabric_stats(spark, data_dir)))


def port_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each interval's load as a fraction of the port's line rate at that time."""
    return capacity.port_utilization(
        tables.port_stats(spark, data_dir), tables.port_speeds(spark, data_dir)
    )


PORT_UTILIZATION_SQL = f"""WITH {_WITH_SPEEDS}
SELECT seq, ts, datapath, port, speed_bps, 8e6 * rx_rate / micros / speed_bps AS rx_utilization,
       8e6 * tx_rate / micros / speed_bps AS tx_utilization, over_line_rate
FROM timed"""


def capacity_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the days until the trend of each port's daily peak (p95) load reaches its line rate."""
    return capacity.capacity_outlook(
        tables.port_stats(spark, data_dir), tables.port_speeds(spark, data_dir)
    )


CAPACITY_OUTLOOK_SQL = f"""WITH {_WITH_SPEEDS},
loads AS (SELECT *, 8000000::HUGEINT * greatest(rx_rate, tx_rate) // micros AS bits
          FROM timed WHERE NOT over_line_rate),
days AS (SELECT datapath, port, ts::DATE AS day, list(bits ORDER BY bits)[(95 * count(*) + 99) // 100] AS y,
                arg_max(speed_bps, ts) AS speed, day - max(day) OVER (PARTITION BY datapath, port) AS x
         FROM loads GROUP BY datapath, port, day),
lines AS (SELECT datapath, port, count(*) AS n_days, max(day) AS last_date, arg_max(speed, day) AS speed_bps,
                 (sum(y) * sum(x * x) - sum(x) * sum(x * y)) / (n_days * sum(x * x) - sum(x) * sum(x)) AS level_bps,
                 (n_days * sum(x * y) - sum(x) * sum(y)) / (n_days * sum(x * x) - sum(x) * sum(x)) AS growth_bps
          FROM days GROUP BY datapath, port HAVING n_days >= 3)
SELECT *, CASE WHEN level_bps >= speed_bps THEN 0 WHEN growth_bps > 0 THEN (speed_bps - level_bps) / growth_bps END
          AS days_left
FROM lines"""


def infer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each port's link peer by matching transmitted and received bytes in both directions."""
    return _infer_fabric(spark, data_dir).links


INFER_LINKS_SQL = f"WITH {_LINKS} SELECT * FROM links"


def link_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each linked port's transmitted bytes that its peer does not receive."""
    return _infer_fabric(spark, data_dir).link_loss()


LINK_LOSS_SQL = f"""WITH {_LINKS},
falls AS (SELECT datapath, port, date_trunc('minute', ts) + to_minutes(unnest([0, 1])) AS minute_start
          FROM deltas ANTI JOIN rates USING (seq) WHERE since IS NOT NULL),
calm AS (SELECT * FROM minutes ANTI JOIN falls USING (datapath, port, minute_start)),
losses AS (SELECT a.datapath, a.port, 1 - b.rx / a.tx AS loss, 50 * (a.tx - b.rx) > a.tx AS lossy
           FROM links JOIN calm a USING (datapath, port)
           JOIN calm b ON (b.datapath, b.port, b.minute_start) = (peer_datapath, peer_port, a.minute_start)
           WHERE a.tx >= 500000 AND abs(epoch_us(a.opened) - epoch_us(b.opened)) <= 250000
             AND abs(epoch_us(a.closed) - epoch_us(b.closed)) <= 250000)
SELECT datapath, port, peer_datapath, peer_port, count(loss) AS n_minutes, count(*) FILTER (lossy) AS n_lossy,
       median(loss) AS median_loss
FROM links LEFT JOIN losses USING (datapath, port) GROUP BY ALL"""


def congestion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each minute's congested links into connected components, with hop counts from the congestion source."""
    return _infer_fabric(spark, data_dir).congestion_paths()


CONGESTION_PATHS_SQL = f"""WITH RECURSIVE {_LINKS},
hops AS (SELECT minute_start, datapath, port, peer_datapath AS from_datapath, n_congested
         FROM links JOIN minutes USING (datapath, port) WHERE n_congested > 0),
touching AS (SELECT minute_start, unnest([datapath, from_datapath]) AS a, unnest([from_datapath, datapath]) AS b
             FROM hops),
reached AS (SELECT minute_start, from_datapath, from_datapath AS a FROM hops
            UNION SELECT minute_start, from_datapath, b FROM reached JOIN touching USING (minute_start, a)),
regions AS (SELECT minute_start, from_datapath, min(a) AS region_id, count(*) AS region_switches
            FROM reached GROUP BY ALL),
walks AS (SELECT minute_start, from_datapath, 1 AS depth
          FROM hops a ANTI JOIN hops b ON a.minute_start = b.minute_start AND a.from_datapath = b.datapath
          UNION SELECT minute_start, datapath, depth + 1
          FROM walks JOIN hops USING (minute_start, from_datapath) JOIN regions USING (minute_start, from_datapath)
          WHERE depth < region_switches)
SELECT hops.*, region_id, region_switches, min(depth) AS depth
FROM hops JOIN regions USING (minute_start, from_datapath) LEFT JOIN walks USING (minute_start, from_datapath)
GROUP BY ALL"""
