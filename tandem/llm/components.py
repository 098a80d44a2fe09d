"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandem.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Assign every node of `links` (a, b: long) the smallest node it is connected to.

    Returns (node, component), one row per node that occurs in a link. Links may
    repeat, point either way or join a node to itself; rows with a null end are
    ignored; no links give no rows.

    Each round maps every node to the neighbour (or itself) with the smallest
    random priority and applies the map to both ends of all links. A map keeps
    connected nodes connected, and the random order shrinks any shape of
    component, long chains too, by a constant factor a round. Links are only
    joined to a table with one row per node, so a node with very many links
    is no more than a skewed join, which adaptive execution splits.
    """
    both = links.where("a is not null and b is not null").select("a", "b")
    edges = stored(both.where("a != b").union(both.where("a != b").select("b", "a")).distinct(), "links")
    place = stored(both.select(F.col("a").alias("node")).union(both.select("b")).distinct()
                   .withColumn("at", F.col("node")), "nodes")
    turn = 0
    while not edges.isEmpty():
        turn += 1
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), F.col(c).alias("id"))
        moves = stored(edges.groupBy("a").agg(F.least(F.min(rank("b")), F.min(rank("a")))["id"].alias("to")), "moves")
        place = stored(place.join(moves, F.col("at") == F.col("a"), "left")
                       .select("node", F.coalesce("to", "at").alias("at")), "nodes")
        left = edges.join(moves, "a").select(F.col("to").alias("x"), "b")
        other = moves.select(F.col("a").alias("b"), F.col("to").alias("y"))
        edges = stored(left.join(other, "b").where("x != y")
                       .select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links")
    smallest = place.groupBy("at").agg(F.min("node").alias("component"))
    return place.join(smallest, "at").select("node", "component")
