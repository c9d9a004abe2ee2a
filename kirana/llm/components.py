"""Connected components of a link table, computed by Spark joins.

Alternating star contraction: every vertex hands its larger neighbours, then its
smaller ones, over to the smallest vertex it knows, until each component is a
star around its smallest member. The number of passes grows with the logarithm
of the component size, and every pass is written to the shared folder, so a lost
executor costs one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.frames import stored


def component_stars(links: DataFrame) -> DataFrame:
    """Map every linked vertex except the smallest of its component to that one.

    ``links`` has long columns a and b; direction, repeats, loops and nulls do
    not matter. Returns (vertex, component).
    """
    stars = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while before != (now := fingerprint(stars)):
        before = now
        stars = stored(small_star(large_star(stars)), "links")
    return stars.select(F.col("a").alias("vertex"), F.col("b").alias("component"))


def fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def large_star(links: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the smallest vertex it knows."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def small_star(links: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(smallest, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(smallest.select("a", F.col("least").alias("b"))).distinct()
