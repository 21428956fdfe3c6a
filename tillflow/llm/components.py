"""Connected components of a graph whose links are a table, however large."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.storage import written


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each `a` with each of its `b`, and `root`: the smallest of a and all its b."""
    roots = links.groupBy("a").agg(F.min("b").alias("root")).withColumn("root", F.least("a", "root"))
    return links.join(roots, "a")


def components(links: DataFrame) -> DataFrame:
    """(a, root) for every node of `links` (a, b) but the roots: the smallest node of its component.

    Rounds of two steps move links towards small nodes until every component is a star: each node
    links its larger neighbours to its smallest one, then its smaller neighbours likewise. The
    number of rounds grows with the logarithm of the longest path, and no group is collected.
    Links with a null end and links of a node to itself are ignored.
    """
    links = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, now = None, _state(links)
    while now != before:
        both = links.union(links.select("b", "a"))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        small = _to_smallest(large.distinct())
        moved = small.where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = written(moved.union(small.select("a", F.col("root").alias("b"))).distinct(), "links")
        before, now = now, _state(links)
    return links.select("a", F.col("b").alias("root"))
