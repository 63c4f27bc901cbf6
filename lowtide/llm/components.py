"""Connected components via alternating large-star and small-star (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowtide.operators.lookups import look_up
from lowtide.sources.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``root``, the smallest node in its component.

    ``edges`` must have two columns of node ids. The edge count never grows, and the number of
    iterations is logarithmic in practice. Neighbours are reduced to their minimum before each
    shuffle and the minima of high-degree nodes are broadcast, so a huge component causes no skew.
    """
    src_col, dst_col = edges.columns
    edges_to_smaller = stage(
        edges.where(F.col(src_col) != F.col(dst_col)).select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("other"),
        )
    )
    while True:
        edges_to_larger = edges_to_smaller.select(
            F.col("other").alias("node"), F.col("node").alias("other")
        )
        min_neighbours = _find_min_neighbours(edges_to_smaller.union(edges_to_larger))
        if min_neighbours.where("lowest < node AND degree > 1").isEmpty():
            return min_neighbours.select("node", F.col("lowest").alias("root"))
        # Large-star: link each node's larger neighbours to the minimum of its neighbourhood.
        edges_to_smaller = stage(
            _relink_to_min_neighbour(edges_to_larger, min_neighbours).distinct()
        )
        # Small-star: link each node and its smaller neighbours to the smallest of them.
        min_neighbours = _find_min_neighbours(edges_to_smaller)
        edges_to_min = min_neighbours.select("node", F.col("lowest").alias("other"))
        edges_to_smaller = stage(
            _relink_to_min_neighbour(edges_to_smaller, min_neighbours)
            .union(edges_to_min)
            .distinct()
        )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    min_neighbour = F.least(F.min("other"), F.col("node"))
    return stage(
        edges.groupBy("node").agg(
            min_neighbour.alias("lowest"), F.count("*").alias("degree")
        )
    )


def _relink_to_min_neighbour(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    return (
        look_up(edges, min_neighbours, "node", "degree")
        .where("other != lowest")
        .select(F.col("other").alias("node"), F.col("lowest").alias("other"))
    )
