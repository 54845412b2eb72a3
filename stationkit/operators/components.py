"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.sizing import written


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the graph with the undirected edges `links` (a, b), whose ends
    have any type with an order.

    Returns (node, component) for every node of a link, where component is the smallest node
    reachable. Each round moves every node to its smallest neighbour and keeps the links between
    the nodes that are left, at most half as many, until there are none. Null ends, loops and
    repeated links don't matter.
    """
    edges = written(links.where("a != b").select("a", "b").distinct(), "links")
    moved = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        step = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to")).withColumn("to", F.least("node", "to"))
        step = written(step, "component-step")
        if moved is None:
            moved = step.withColumnRenamed("to", "component")
        else:
            next_ = step.select(F.col("node").alias("component"), "to")
            moved = moved.join(next_, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        moved = written(moved, "components")
        a, b = (step.select(F.col("node").alias(end), F.col("to").alias(f"{end}_to")) for end in ("a", "b"))
        edges = edges.join(a, "a").join(b, "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
        edges = written(edges.where("a != b").distinct(), "links")
    return moved if moved is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
