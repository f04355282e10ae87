"""Connected components of a graph given as an edge table, in a logarithmic number of rounds.

The alternating large-star and small-star algorithm (Kiveris et al., 2014):
every edge points from a larger node to a smaller one. A large-star step moves
the smaller end of each edge on to that node's own smallest neighbour; a
small-star step joins all smaller neighbours of a node to the smallest of
them. Edges shrink to stars around each component's smallest node.

Smallest neighbours are partial aggregates, so a node with a third of all edges
ships one row per map task. They are written before edges are joined with them:
both sides of the join then come from files, and adaptive execution can split
the partition of a node that many edges name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petledger.session import Scratch


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component): each node that has an edge, and the smallest node it is connected to.

    ``edges`` may hold repeated edges, both directions, loops and null ends. An
    edge with a null end is ignored; a node that only has a loop is its own
    component; an empty edge table gives an empty result.
    """
    scratch = Scratch(edges.sparkSession)
    known = edges.filter(F.col(left).isNotNull() & F.col(right).isNotNull())
    links = scratch.write(
        known.select(F.greatest(left, right).alias("child"), F.least(left, right).alias("parent")).distinct(),
        "component-edges",
    )
    loops = links.filter("child = parent").select(F.col("child").alias("node"))
    current = links.filter("child <> parent")
    written = None
    while True:
        smallest = scratch.write(_smallest_parent(current), "component-parents")
        onward = smallest.select(F.col("child").alias("parent"), F.col("smallest").alias("further"))
        chained = current.join(onward, "parent", "left_semi").limit(1).count()
        if not chained and current.count() == smallest.count():
            break
        large = current.join(onward, "parent", "left").select("child", F.coalesce("further", "parent").alias("parent"))
        centre = scratch.write(_smallest_parent(large), "component-parents")
        small = (
            large.join(centre, "child")
            .select(F.col("parent").alias("child"), F.col("smallest").alias("parent"))
            .filter("child <> parent")
            .unionByName(centre.select("child", F.col("smallest").alias("parent")))
            .distinct()
        )
        following = scratch.write(small, "component-edges")
        scratch.drop(smallest, centre, *([written] if written is not None else []))
        current = written = following
    scratch.drop(smallest)
    members = current.select(F.col("child").alias("node"), F.col("parent").alias("component"))
    centres = current.select(F.col("parent").alias("node")).unionByName(
        loops.join(current, loops["node"] == current["child"], "left_anti")
    )
    return members.unionByName(centres.distinct().select("node", F.col("node").alias("component")))


def _smallest_parent(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("smallest"))
