"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.text import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """`(node, component)` for every node of `edges(a, b)`, where `component`
    is the smallest node reachable. Nodes may be of any ordered type; rows
    with a null end are ignored, and repeated edges and loops are harmless.

    Alternates the two star operations: every node hands its larger, then its
    smaller neighbours to the smallest node it knows, until nothing moves. A
    step is a grouped minimum and an equi-join against the stored minima, so
    a node with very many neighbours is never gathered in one place.
    """
    pairs = stored(edges.where("a is not null and b is not null"))
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = stored(pairs.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
        links = _to_smallest(both, both.where("b > a"))
        links = stored(_to_smallest(links, links))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    found = links.groupBy("a").agg(F.min("b").alias("component"))
    return nodes.join(stored(found), F.col("node") == F.col("a"), "left").select(
        "node", F.coalesce("component", "node").alias("component"))


def _to_smallest(seen: DataFrame, moved: DataFrame) -> DataFrame:
    """Links each `b` of `moved`, and each `a`, to the smallest node that `a`
    has in `seen`, itself included."""
    least = stored(seen.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("hub"), F.least("a", "low").alias("low")))
    handed = moved.join(least, F.col("a") == F.col("hub")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = least.select(F.col("hub").alias("a"), F.col("low").alias("b"))
    return handed.union(own).where("a > b").distinct()
