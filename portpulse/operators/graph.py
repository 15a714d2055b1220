"""Connected components and shortest-path distances over an edge list DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portpulse.sources.scratch import BROADCAST_ROWS, Materializer, store

_EDGES_PER_TASK = 1_000_000


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the minimum of each node and its neighbours, and whether the node is the centre or a leaf of a star."""
    adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")
    node = F.col("node")
    min_neighbour = F.min("neighbour")
    max_neighbour = F.max("neighbour")
    return adjacency.groupBy("node").agg(
        F.least(node, min_neighbour).alias("component"),
        ((min_neighbour > node) | (min_neighbour == max_neighbour)).alias("in_star"),
    )


def _contract_edges(
    edges: DataFrame, nodes: DataFrame, join_hint: str, tasks: int
) -> DataFrame:
    """Run one large-star step followed by one small-star step.

    Large-star replaces each edge's lower endpoint with the minimum of that endpoint and its neighbours.
    Small-star then connects each node and its lower neighbours to the smallest of them.
    """
    labels = nodes.select(F.col("node").alias("low"), "component").hint(join_hint)
    large_star_edges = edges.join(labels, "low").select(
        "high", F.col("component").alias("low")
    )
    min_neighbours = (
        large_star_edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .coalesce(tasks)
        .hint(join_hint)
    )
    return (
        large_star_edges.join(min_neighbours, "high")
        .selectExpr("if(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def connected_components(
    edges: DataFrame, materializer: Materializer = store
) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, the smallest node it is connected to.

    ``edges`` has two columns of the same orderable type. Direction, duplicates, self-loops and edges with a null
    endpoint are ignored. Large-star and small-star steps alternate until only stars remain (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). The iteration count is polylogarithmic in component size,
    and the edge count never grows. Neighbours are aggregated rather than collected, so nodes may have any degree.
    """
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = materializer(oriented_edges.where("high != low"))
    # Avoid small files: each task writes one, and the session's shuffle partition count is often far too high here.
    tasks = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        edges.count() // _EDGES_PER_TASK,
    )
    while True:
        nodes = materializer(_summarize_neighbourhoods(edges).coalesce(tasks))
        n_nodes, n_in_stars = nodes.agg(F.count("*"), F.count_if("in_star")).first()
        if n_in_stars == n_nodes:
            return nodes.select("node", "component")
        join_hint = "broadcast" if n_nodes <= BROADCAST_ROWS else "merge"
        edges = materializer(
            _contract_edges(edges, nodes, join_hint, tasks).coalesce(tasks)
        )


def _shortcut_low_indegree_nodes(edges: DataFrame) -> DataFrame:
    """Bypass nodes with an in-degree of one or two by rewiring their outgoing edges to start at their predecessors."""
    low_indegree_nodes = edges.groupBy("target").count().where("count <= 2")
    incoming_edges = edges.join(low_indegree_nodes, "target").selectExpr(
        "target AS source", "source AS start", "hops AS more"
    )
    rewired_edges = edges.join(incoming_edges, "source", "left").selectExpr(
        "coalesce(start, source) AS source",
        "target",
        "try_add(hops, coalesce(more, 0)) AS hops",
    )
    return (
        rewired_edges.where("source != target")
        .groupBy("source", "target")
        .agg(F.min("hops").alias("hops"))
    )


def compute_hop_distances(
    edges: DataFrame, origins: DataFrame, materializer: Materializer = store
) -> DataFrame:
    """Return each reachable ``node`` with its ``distance``, the fewest directed ``edges`` from any of ``origins``.

    Each iteration relaxes the edges and then shortcuts the nodes on chains (pointer jumping), which doubles the hops
    their edges span. The iteration count is therefore logarithmic in the length of a chain, and bounded by the
    depth of the graph in general.
    """
    edges = (
        edges.toDF("source", "target")
        .distinct()
        .withColumn("hops", F.lit(1).cast("long"))
    )
    distances = origins.toDF("node").withColumn("distance", F.lit(0).cast("long"))
    while True:
        outgoing_edges = edges.join(distances, F.col("source") == F.col("node"))
        candidates = outgoing_edges.selectExpr(
            "target AS node", "distance + hops AS offer"
        )
        by_node = distances.unionByName(
            candidates.dropna(), allowMissingColumns=True
        ).groupBy("node")
        updated = materializer(
            by_node.agg(
                F.min("distance").alias("was"),
                F.min(F.least("distance", "offer")).alias("distance"),
            )
        )
        distances = updated.drop("was")
        if updated.where("was IS NULL OR distance < was").isEmpty():
            return distances
        edges = materializer(_shortcut_low_indegree_nodes(edges))
