"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count
is roughly logarithmic in the longest path, and the edge count never grows. A node's neighbours are
only ever aggregated to their minimum, so a high-degree node's edges are not collected in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.operators.skew import with_group_aggregate
from pulselake.session import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``least``, the minimum id in its connected component.

    ``pairs_df`` holds undirected edges as two id columns. The minimum node of each component is omitted.
    """
    edges_df = materialize(_canonicalize_edges(pairs_df))
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.toDF("node", "least")


def _canonicalize_edges(pairs_df: DataFrame) -> DataFrame:
    """Drop self-loops, order each edge as ``high, low`` and deduplicate."""
    edges_df = pairs_df.toDF("one", "other").filter(F.col("one") != F.col("other"))
    return edges_df.select(
        F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low")
    ).distinct()


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.select(
        F.stack(F.lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency_df = with_group_aggregate(
        _symmetrize_edges(edges_df),
        "node",
        "neighbour",
        "least",
        F.min,
        F.least("node", "neighbour"),
    )
    return _canonicalize_edges(
        adjacency_df.filter(F.col("neighbour") > F.col("node")).select(
            "neighbour", "least"
        )
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return _canonicalize_edges(
        with_group_aggregate(
            edges_df, "high", "low", "least", F.min, F.col("low")
        ).select(source_node, "least")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
    )
    return nodes_df.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()
