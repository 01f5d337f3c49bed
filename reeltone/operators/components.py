"""Connected components of an undirected graph.

Implements the alternating large-star and small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Both steps preserve connectivity and never increase
the edge count, and a chain of n nodes converges in about log n iterations.

Every large component converges to a star, so skew from high-degree nodes is expected. Each node's
minimum neighbour is computed with map-side partial aggregation, then joined back with a
size-checked broadcast or a salted join. No single task has to hold all edges of a hot node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltone.operators.skew import SkewAwareLookup
from reeltone.sources.scratch import materialize
from reeltone.sources.store import OutputStore


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` with the minimum node ID in its ``component``, ignoring self-loops."""
    store = OutputStore(edges.sparkSession)
    # Invariant: edges point from the higher ID, ``node``, to the lower ID, ``other``.
    edges = materialize(
        edges.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("other"),
        )
        .distinct()
    )
    while True:
        symmetric_edges = edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        min_neighbors = _min_neighbors(symmetric_edges)
        # Converged to stars once every node with a lower neighbour has exactly one edge.
        if not min_neighbors.table.filter("lowest < node AND n_rows > 1").count():
            return min_neighbors.table.selectExpr(
                "node", "least(node, lowest) AS component"
            )
        # A checkpoint would inherit the joins' size estimate, which is squared at every step.
        edges = store.save(
            "edges", _small_star(_large_star(symmetric_edges, min_neighbors))
        )


def _min_neighbors(edges: DataFrame) -> SkewAwareLookup:
    agg_exprs = F.min("other").alias("lowest"), F.count("*").alias("n_rows")
    return SkewAwareLookup.counted(edges.groupBy("node").agg(*agg_exprs), "node")


def _large_star(
    symmetric_edges: DataFrame, min_neighbors: SkewAwareLookup
) -> DataFrame:
    """Link each node's higher neighbours to the minimum of the node and its neighbours.

    The result is cheap to rescan.
    """
    joined = min_neighbors.attach(symmetric_edges.filter("other > node"))
    new_edges = joined.selectExpr("other AS node", "least(node, lowest) AS other")
    return new_edges if min_neighbors.is_small() else materialize(new_edges)


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to its minimum neighbour."""
    src = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    joined = _min_neighbors(edges).attach(edges)
    return joined.select(src.alias("node"), F.col("lowest").alias("other")).distinct()
