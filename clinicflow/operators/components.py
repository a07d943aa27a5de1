"""Connected components, in a number of rounds that grows with the logarithm.

Links come as edges, or as memberships ``(node, group)``: two nodes are linked
when they share a group (a patient seen by two doctors, a phone number held by
two patient records). A group becomes a star around its smallest node, so no
step ever emits all pairs inside a group.

Each round hangs every node's neighbours on the smallest of them, first the
larger neighbours and then the smaller ones. Distances shrink by a factor each
time, so a chain of thousands of links takes a handful of rounds, and there are
never more edges than at the start. When nothing changes any more, every node
hangs directly on the smallest node of its component.

Each round's smallest neighbours are written to the shared work folder. That
keeps plans short, and joins to them can split a node with very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.session import materialize


def _smallest(edges: DataFrame) -> DataFrame:
    """``(u, m)``: each node and the smallest among it and its neighbours ``v``."""
    return materialize(edges.groupBy("u").agg(F.min("v").alias("m"))
                       .select("u", F.least("u", "m").alias("m")), "smallest")


def components_of_edges(edges: DataFrame, u: str = "u", v: str = "v") -> DataFrame:
    """``(node, component)`` for every node with an edge to another node.

    ``component`` is the smallest node that can be reached. Edges have no
    direction; repeated ones, loops and those with a null end change nothing.
    """
    ends = [F.greatest(u, v).alias("u"), F.least(u, v).alias("v")]
    edges = materialize(edges.filter(F.col(u) != F.col(v)).select(*ends).distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.filter("v > u").join(_smallest(both), "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = _smallest(large)
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(small.unionByName(least.withColumnRenamed("m", "v"))
                            .filter("u > v").distinct(), "edges")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")),
                          F.sum(F.hash("u", "v").cast("long"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = state


def connected_components(memberships: DataFrame, node: str = "node",
                         group: str = "group") -> DataFrame:
    """``(node, component)`` for every node of ``memberships``.

    ``component`` is the smallest node id reachable through shared groups.
    """
    rows = materialize(memberships.select(F.col(node).alias("n"), F.col(group).alias("g"))
                       .dropna().distinct(), "memberships")
    centre = materialize(rows.groupBy("g").agg(F.min("n").alias("m")), "centres")
    linked = components_of_edges(rows.join(centre, "g"), "n", "m")
    return (rows.select("n").distinct().join(linked, F.col("n") == F.col("node"), "left")
            .select(F.col("n").alias(node), F.coalesce("component", "n").alias("component")))


def with_component_size(labels: DataFrame, node: str, component: str = "component") -> DataFrame:
    """Add the number of nodes in each node's component."""
    sizes = labels.groupBy(component).agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, component)
