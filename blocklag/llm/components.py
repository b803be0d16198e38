"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

The number of iterations is logarithmic in the component size. Every step is a partial aggregation or a salted lookup
join, so neither a component nor a node's neighbours have to fit in a single task.
"""

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from blocklag.operators.keyed import join_lookup_table
from blocklag.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with the smallest node in its connected component as `root`.

    Each input edge must connect a `node` to a smaller `peer`. Root nodes do not get a row of their own.
    """
    edges = materialize(edges.select("node", "peer").distinct(), "links")
    while True:
        edge_count = edges.count()
        parents = edges.groupBy(col("node").alias("peer")).agg(
            F.min("peer").alias("parent")
        )
        # Large-star: rewire each edge to the parent of its smaller endpoint.
        rewire_metrics = Observation()
        large_star_edges = materialize(
            join_lookup_table(edges, parents, ["peer"], edge_count, "node")
            .observe(rewire_metrics, count("parent").alias("links"))
            .select("node", coalesce("parent", "peer").alias("peer")),
            "links",
        )
        # Small-star: connect each node's other peers to its smallest peer.
        peer_bounds = large_star_edges.groupBy("node").agg(
            F.min("peer").alias("lowest"), F.max("peer").alias("highest")
        )
        multi_peer_nodes = materialize(
            peer_bounds.filter("lowest < highest").drop("highest"), "forks"
        )
        multi_peer_count = multi_peer_nodes.count()
        if not multi_peer_count and not rewire_metrics.get["links"]:
            return edges.withColumnRenamed("peer", "root")
        small_star_edges = join_lookup_table(
            large_star_edges, multi_peer_nodes, ["node"], multi_peer_count, "peer"
        ).select(
            when(col("peer") > col("lowest"), col("peer"))
            .otherwise(col("node"))
            .alias("node"),
            coalesce("lowest", "peer").alias("peer"),
        )
        edges = materialize(small_star_edges.distinct(), "links")


def reduce_to_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one per non-root node, pointing to the smallest node in its local component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while np.any(roots[roots] != roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes[roots] != nodes
    return nodes[is_non_root], nodes[roots][is_non_root]
