"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.common.cluster import Scratch
from tillbook.operators.joins import lookup


def find_connected_components(scratch: Scratch, pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its connected component.

    ``pairs`` is an edge list with two id columns. No step collects adjacency lists, and the edge
    count never grows. The number of iterations is roughly logarithmic in the longest path length.
    """
    edges = pairs.select(F.greatest(*pairs.columns), F.least(*pairs.columns)).toDF(
        "node", "root"
    )
    edges = scratch.materialize(edges.filter("node != root").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = scratch.materialize(_small_star(_large_star(edges)), "edges")
    return edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    root = F.coalesce("lowest", "root").alias("root")
    return lookup(edges, min_neighbours, ["root"]).select("node", root)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        lookup(edges, _get_min_neighbours(edges), ["node"], "inner")
        .select(new_node.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one parent, which has no parent of its own."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "id")
    )
    role_count = F.count_if(F.col("is_root") == 0) + F.max("is_root")
    return (
        endpoints.groupBy("id")
        .agg(role_count.alias("roles"))
        .filter("roles > 1")
        .count()
        == 0
    )
