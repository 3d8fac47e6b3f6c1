"""Graph algorithms on edge list DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.operators.joins import lookup
from playtally.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges from a `node` to a smaller `parent`, map each `node` to the smallest node in its component.

    Uses the alternating star contraction of Kiveris et al. (2014). Each iteration roughly halves every path,
    so even long paths converge in a few iterations.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
        compressed = lookup(edges, grandparents, "parent").selectExpr(
            "node", "coalesce(smallest, parent) AS parent"
        )
        edges = materialize(compressed.distinct())

        new_child = F.when(
            F.col("parent") == F.col("smallest"), F.col("node")
        ).otherwise(F.col("parent"))
        with_min_parent = lookup(edges, _get_min_parents(edges), "node", "inner")
        edges = materialize(
            with_min_parent.select(
                new_child.alias("node"), F.col("smallest").alias("parent")
            ).distinct()
        )
    return edges


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("links"), F.max("is_child").alias("is_child")
    )
    return degrees.filter("is_child = 1 AND links > 1").isEmpty()
