"""Cluster ports into usage classes based on their traffic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portpulse.schemas import SERIES_KEY
from portpulse.sources.scratch import materialize

Center = tuple[float, float]

# Centers for idle, light, steady and heavy usage, in log bytes per interval.
INITIAL_CENTERS = ((0.0, 0.0), (6.0, 6.0), (12.0, 12.0), (18.0, 18.0))


def _nearest_center(centers: Sequence[Center]) -> Column:
    """Return the index of the nearest center, breaking ties by lowest index."""
    distances = F.array(
        *(
            F.expr(f"pow(rx_level - {rx!r}D, 2) + pow(tx_level - {tx!r}D, 2)")
            for rx, tx in centers
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def cluster_ports(
    rates: DataFrame,
    initial_centers: Sequence[Center] = INITIAL_CENTERS,
    iterations: int = 20,
) -> DataFrame:
    """Run k-means on each port's mean log rates, stopping early once the centers converge.

    Fixed initial centers keep cluster ids comparable across runs. MLlib's KMeans does not accept initial centers.
    """
    mean_log_rates = (
        F.avg(F.log1p("rx_rate")).alias("rx_level"),
        F.avg(F.log1p("tx_rate")).alias("tx_level"),
    )
    ports = materialize(rates.groupBy(*SERIES_KEY).agg(*mean_log_rates))
    centers = prev_centers = list(initial_centers)
    for _ in range(iterations):
        prev_centers, centers = centers, centers.copy()
        for cluster_id, rx, tx in (
            ports.groupBy(_nearest_center(prev_centers))
            .avg("rx_level", "tx_level")
            .collect()
        ):
            centers[cluster_id] = (rx, tx)
        if centers == prev_centers:
            break
    center = F.get(F.lit([list(coords) for coords in centers]), "cluster_id")
    assigned = ports.withColumn("cluster_id", _nearest_center(prev_centers))
    return assigned.withColumns({"center_rx": center[0], "center_tx": center[1]})
