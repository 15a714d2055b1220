"""Infer inter-switch links from port traffic, and analyze loss and congestion on those links."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portpulse.functions.clock import MINUTE, micros_between, period_start, add_seconds
from portpulse.functions.load import HIGH_BYTES, is_congested
from portpulse.functions.numeric import exact_sum
from portpulse.operators.graph import connected_components, compute_hop_distances
from portpulse.operators.ordered import OrderedGroups, group_sum, running_sum
from portpulse.operators.rates import with_counter_deltas, has_valid_rates
from portpulse.schemas import SERIES_KEY
from portpulse.sources.scratch import with_join_hint, store

PEER_COLUMNS = ("peer_datapath", "peer_port")
# Byte totals at the two ends of a link must match within this percentage; a link that loses more is lossy.
TOLERANCE_PERCENT = 2
MIN_MATCHED_MINUTES = 3
# Per-minute totals are comparable only if both ends were polled within this many microseconds of each other.
_MAX_POLL_OFFSET_MICROS = 250_000
# The tolerance in log space: slightly above the maximum difference between the logs of two matching totals.
_LOG_TOLERANCE = -1.001 * math.log1p(-TOLERANCE_PERCENT / 100)


def _aggregate_port_minutes(series: OrderedGroups) -> DataFrame:
    """Aggregate valid rates per port and minute (totals, time span, congested count) and flag counter resets."""
    is_valid = F.coalesce(has_valid_rates(), F.lit(False))
    intervals = with_counter_deltas(series).rows.where(F.col("since").isNotNull())
    return intervals.groupBy(
        *SERIES_KEY, period_start(F.col("ts"), MINUTE).alias("minute_start")
    ).agg(
        exact_sum(F.when(is_valid, F.col("rx_rate"))).alias("rx"),
        exact_sum(F.when(is_valid, F.col("tx_rate"))).alias("tx"),
        F.min(F.when(is_valid, F.col("since"))).alias("start"),
        F.max(F.when(is_valid, F.col("ts"))).alias("end"),
        F.count_if(is_valid & is_congested()).alias("n_congested"),
        F.bool_or(~is_valid).alias("fell"),
    )


def _add_peer_prefix(df: DataFrame) -> DataFrame:
    """Prefix every column except ``minute_start`` with ``peer_``, for use in a self-join."""
    return df.toDF(
        *(name if name == "minute_start" else f"peer_{name}" for name in df.columns)
    )


def _count_matched_minutes(busy_minutes: DataFrame) -> DataFrame:
    """Return ``n_matched`` for port pairs on different switches whose rx and tx totals cross-match often enough.

    Candidate pairs are joined on log-scale buckets of both totals. A bucket is twice as wide as the tolerance, so
    all of a port's matches fall within a 2x2 block of buckets.
    """

    def log_bucket(col_name: str, offset: float = 0.0) -> Column:
        return F.floor((F.log1p(col_name) + offset) / (2 * _LOG_TOLERANCE))

    def is_within_tolerance(left: str, right: str) -> Column:
        return 100 * F.abs(
            F.col(left) - F.col(right)
        ) <= TOLERANCE_PERCENT * F.greatest(left, right)

    ports = busy_minutes.select(*SERIES_KEY, "minute_start", "rx", "tx")
    peers = _add_peer_prefix(ports).withColumns(
        {"rx_cell": log_bucket("peer_tx"), "tx_cell": log_bucket("peer_rx")}
    )
    for direction in ("rx", "tx"):
        candidate_buckets = F.sequence(
            log_bucket(direction, -_LOG_TOLERANCE),
            log_bucket(direction, _LOG_TOLERANCE),
        )
        ports = ports.withColumn(f"{direction}_cell", F.explode(candidate_buckets))
    candidates = ports.join(peers, ["minute_start", "rx_cell", "tx_cell"]).where(
        "datapath != peer_datapath"
    )
    matches = candidates.where(
        is_within_tolerance("rx", "peer_tx") & is_within_tolerance("tx", "peer_rx")
    )
    match_counts = matches.groupBy(*SERIES_KEY, *PEER_COLUMNS).agg(
        F.count("*").alias("n_matched")
    )
    return match_counts.where(F.col("n_matched") >= MIN_MATCHED_MINUTES)


def _infer_links(port_minutes: DataFrame) -> DataFrame:
    busy_minutes = port_minutes.where(F.col("rx") + F.col("tx") >= HIGH_BYTES)
    # Pick each port's best match with opposite tie-breakers; the results differ only if there is a tie.
    first = F.min(F.struct(-F.col("n_matched"), *PEER_COLUMNS))
    last = F.max(F.struct("n_matched", *PEER_COLUMNS))
    is_unique = (first["peer_datapath"] == last["peer_datapath"]) & (
        first["peer_port"] == last["peer_port"]
    )
    best_matches = (
        _count_matched_minutes(busy_minutes)
        .groupBy(*SERIES_KEY)
        .agg(last.alias("best"), is_unique.alias("untied"))
    )
    peers = store(best_matches.where("untied").select(*SERIES_KEY, "best.*"))
    mutual_peers = peers.join(
        peers.select(*PEER_COLUMNS, *SERIES_KEY).toDF(*SERIES_KEY, *PEER_COLUMNS),
        [*SERIES_KEY, *PEER_COLUMNS],
        "left_semi",
    )

    busy_keys = busy_minutes.select(*SERIES_KEY, "minute_start")
    candidate_minutes = busy_keys.join(
        with_join_hint(mutual_peers, like=peers), list(SERIES_KEY)
    )
    shared_minutes = candidate_minutes.join(
        _add_peer_prefix(busy_keys), [*PEER_COLUMNS, "minute_start"]
    )
    shared_counts = shared_minutes.groupBy(*SERIES_KEY, *PEER_COLUMNS, "n_matched").agg(
        F.count("*").alias("n_shared")
    )
    return shared_counts.where("2 * n_matched >= n_shared")


@dataclass(frozen=True)
class Fabric:
    """A network's traffic per port and minute, and the ``links`` inferred from it.

    Two ports on different switches match in a minute if both are busy and each received what the other sent. They are
    linked if each is the other's unique best match, and they match in at least three minutes and in at least half
    of the ``n_shared`` minutes in which both are busy. ``links`` has one row per link endpoint.
    """

    minutes: DataFrame
    links: DataFrame

    @classmethod
    def infer(cls, series: OrderedGroups) -> Fabric:
        """Compute and materialize the ``minutes`` and ``links`` tables."""
        port_minutes = store(_aggregate_port_minutes(series))
        return cls(port_minutes, store(_infer_links(port_minutes)))

    def _on_links(self, port_minutes: DataFrame) -> DataFrame:
        return port_minutes.join(
            with_join_hint(self.links.select(*SERIES_KEY, *PEER_COLUMNS)),
            list(SERIES_KEY),
        )

    def _comparable_minutes(self) -> DataFrame:
        """Join each sender's busy minutes to its peer's, where the time spans align and no counter reset recently."""
        minute = F.col("minute_start")
        affected_minute = F.explode(F.array(minute, add_seconds(minute, MINUTE))).alias(
            "minute_start"
        )
        reset_minutes = self.minutes.where("fell").select(*SERIES_KEY, affected_minute)
        valid_minutes = self.minutes.join(
            reset_minutes, reset_minutes.columns, "left_anti"
        )
        paired = self._on_links(valid_minutes.where(F.col("tx") >= HIGH_BYTES)).join(
            _add_peer_prefix(valid_minutes), [*PEER_COLUMNS, "minute_start"]
        )
        offsets = (
            F.abs(micros_between(F.col(bound), F.col(f"peer_{bound}")))
            for bound in ("start", "end")
        )
        return paired.where(F.greatest(*offsets) <= _MAX_POLL_OFFSET_MICROS)

    def link_loss(self) -> DataFrame:
        """Return the comparable and lossy minute counts and the median byte loss ratio for each sending port."""
        lost_bytes = F.col("tx") - F.col("peer_rx")
        sent_bytes = F.col("tx")
        losses = self._comparable_minutes().select(
            *SERIES_KEY,
            "minute_start",
            (lost_bytes.cast("double") / sent_bytes.cast("double")).alias("loss"),
            (100 * lost_bytes > TOLERANCE_PERCENT * sent_bytes).alias("lossy"),
        )
        ranked = OrderedGroups.of(store(losses), SERIES_KEY, ("loss", "minute_start"))
        ranked = ranked.scan(rank=running_sum(F.lit(1)), size=group_sum(F.lit(1)))
        is_median_row = (2 * F.col("rank") - F.col("size")).between(0, 2)
        sender_stats = ranked.rows.groupBy(*SERIES_KEY).agg(
            F.count("*").alias("n_minutes"),
            F.count_if("lossy").alias("n_lossy"),
            F.avg(F.when(is_median_row, F.col("loss"))).alias("median_loss"),
        )
        return (
            self.links.select(*SERIES_KEY, *PEER_COLUMNS)
            .join(sender_stats, list(SERIES_KEY), "left")
            .fillna(0, ["n_minutes", "n_lossy"])
        )

    def congestion_paths(self) -> DataFrame:
        """Return each minute's congested links as directed hops into the receiving switch, with region and ``depth``.

        A region is a connected component of hops, identified by its smallest switch ID. Congestion originates at
        switches with an outgoing hop and no incoming one. ``depth`` is the hop count from the nearest origin, or
        null if the hop is unreachable from any origin.
        """
        congested = self._on_links(self.minutes.where("n_congested > 0"))
        endpoints = {"source": "peer_datapath", "target": "datapath"}
        nodes = (
            F.struct("minute_start", F.col(switch_col).alias("switch")).alias(name)
            for name, switch_col in endpoints.items()
        )
        hops = store(congested.select(*nodes, "port", "n_congested"))
        edges = hops.select(*endpoints)
        components = connected_components(edges)
        regions = components.join(
            components.groupBy("component").agg(F.count("*").alias("region_switches")),
            "component",
        )
        origins = edges.select("source").subtract(edges.select("target"))
        hops_with_region = hops.withColumnRenamed("source", "node").join(
            regions, "node"
        )
        return hops_with_region.join(
            compute_hop_distances(edges, origins), "node", "left"
        ).select(
            "node.minute_start",
            F.col("target.switch").alias("datapath"),
            "port",
            F.col("node.switch").alias("from_datapath"),
            "n_congested",
            F.col("component.switch").alias("region_id"),
            "region_switches",
            (F.col("distance") + 1).cast("int").alias("depth"),
        )
