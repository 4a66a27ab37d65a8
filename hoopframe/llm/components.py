"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.session import reliable_checkpoint


def _large_star(links: DataFrame) -> DataFrame:
    """Ties every node's larger neighbours to its smallest neighbour."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Ties every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", "least")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """Each linked node (``node``) with the smallest of its component (``root``).

    ``links`` has two columns of one comparable type; direction, repeats and
    self-links don't matter. Large-star and small-star steps alternate until
    they change nothing, so that long chains take few passes. The links, which
    are read several times, and every pass are written tables."""
    a, b = links.columns
    links = reliable_checkpoint(links.filter(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    state = None
    while True:
        links = reliable_checkpoint(_small_star(_large_star(links)), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
