"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.session import materialize


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    """Each node ``a`` with ``low``, the least of itself and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b), component being its least node.

    Large-star and small-star steps in turn: each node's neighbours are linked to
    the least of them until every component is a star around its least node. The
    table of edges never grows, and the steps needed grow with the logarithm of
    the longest path. A node with very many edges is reduced before the shuffle
    and its join is split by adaptive execution. Loops and repeated edges are
    harmless; edges with a null end are ignored; no edges give no rows.
    """
    stars = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct()
            )
        before = state
        both = stars.union(stars.select("b", "a"))
        large = both.join(_lowest_neighbours(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        small = large.join(_lowest_neighbours(large), "a")
        stars = materialize(
            small.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(small.select("a", "low"))
            .where("a <> b")
            .distinct()
        )
