"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Adjacency lists are never collected. Each node's minimum neighbour is aggregated and joined back, so there is no limit
on node degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from oddsloom.runtime import checkpointed


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(
        F.min("low").alias("smallest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("posexplode(array(low, high)) AS (is_high, node)")
    return (
        endpoints.groupBy("node")
        .agg(expr("max(is_high) = 1 AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the smallest reachable id as its ``component``.

    The smallest node of each component is omitted. Each iteration is checkpointed, and convergence takes O(log^2 n)
    iterations for n nodes.
    """
    pairs = edge_list.toDF("one", "other").filter("one != other")
    edges = checkpointed(
        pairs.selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        ).distinct()
    )
    while not _is_star_forest(edges):
        # Checkpoint the minima so the joins use a plain shuffle, in which Spark can split skewed keys.
        large_star = edges.join(
            checkpointed(_min_neighbours(edges, "low")), "low", "left"
        )
        large_star = checkpointed(
            large_star.selectExpr("high", "coalesce(smallest, low) AS low")
        )
        joined = large_star.join(
            checkpointed(_min_neighbours(large_star, "high")), "high"
        )
        edges = checkpointed(
            joined.selectExpr(
                "if(low = smallest, high, low) AS high", "smallest AS low"
            ).distinct()
        )
    return edges.toDF("node", "component")
