"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cesta.session import materialize


def _lowest(edges: DataFrame, node: str) -> DataFrame:
    """The lowest node that each node has an edge down to, as ``low``."""
    return edges.groupBy(F.col("a").alias(node)).agg(F.min("b").alias("low"))


def _lower_ends(edges: DataFrame) -> DataFrame:
    """Move the lower end of every edge to the lowest node below it."""
    return edges.join(_lowest(edges, "b"), "b", "left").select("a", F.coalesce("low", "b").alias("b")).distinct()


def _join_ends(edges: DataFrame) -> DataFrame:
    """Link every node, and all nodes that it has an edge down to, to the lowest of those."""
    link = lambda node: F.struct(F.col(node).alias("a"), F.col("low").alias("b"))
    return (edges.join(_lowest(edges, "a"), "a").select(F.explode(F.array(link("a"), link("b"))).alias("edge"))
            .select("edge.*").where("a <> b").distinct())


def _unsettled(edges: DataFrame) -> bool:
    """Whether a node has edges down to several nodes, or both up and down."""
    end = lambda node, down: F.struct(F.col(node).alias("node"), F.lit(down).alias("down"))
    ends = edges.select(F.explode(F.array(end("a", True), end("b", False))).alias("end")).select("end.*")
    counts = ends.groupBy("node").agg(F.count_if("down").alias("down"), F.bool_and("down").alias("only_down"))
    return bool(counts.agg(F.bool_or(F.expr("down > 1 or (down = 1 and not only_down)"))).first()[0])


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``, comparable values) with its component's lowest node.

    Alternates the two star steps until every component is a star around its lowest node: each round
    links nodes to the lowest one among their neighbours, so paths shrink by a factor, whatever the size
    of the component.  A node with millions of neighbours costs a partial minimum per task, never a list.
    Every step is written before the next, which keeps the plans small however many rounds there are.
    Null ends and self-links are ignored; nodes without a link are absent.  Returns ``node``, ``component``.
    """
    edges = materialize(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while _unsettled(edges):
        edges = materialize(_join_ends(materialize(_lower_ends(edges), "edges")), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
