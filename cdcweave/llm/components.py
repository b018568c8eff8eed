"""Connected components of a graph whose links stay on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cdcweave.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``id`` and ``component``.

    ``links`` has columns ``a`` and ``b``. In each round every node points to its
    smallest neighbour, if that is smaller than itself, pointers are followed to
    their ends, and links are redrawn between the ends. Rounds go on until no link
    is left; a component shrinks to its local minima in each.
    """
    edges = stored(links.where("a != b").select("a", "b").distinct(), "edges")
    nodes = stored(edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("component", F.col("id")), "nodes")
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ends = _followed(stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("end")).toDF("node", "end"), "pointers"))
        nodes = stored(nodes.join(ends, F.col("component") == F.col("node"), "left")
                       .select("id", F.coalesce("end", "component").alias("component")), "nodes")
        moved = (edges.join(ends.toDF("a", "from"), "a").join(ends.toDF("b", "to"), "b").where("from != to")
                 .select(F.least("from", "to").alias("a"), F.greatest("from", "to").alias("b")).distinct())
        edges = stored(moved, "edges")
    return nodes


def _followed(pointers: DataFrame) -> DataFrame:
    """Pointers (node, end) that lead on to nodes which point to themselves."""
    while True:
        further = pointers.join(pointers.toDF("end", "next"), "end")
        if further.where("end != next").isEmpty():
            return pointers
        pointers = stored(further.select("node", F.col("next").alias("end")), "pointers")
