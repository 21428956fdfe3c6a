"""Joining a large fact to a large dimension when a few keys hold many rows.

A key that holds a large share of the fact (a walk-in customer account, a
default store) would put that share into one task of a shuffle join.  The
hot keys are found exactly, by a grouped count that Spark combines
map-side; a key is hot when it holds at least ``total / max_hot_keys`` rows,
so there can be no more than ``max_hot_keys`` of them and their dimension
rows form a table of bounded size.  Rows with a hot key are joined to a
broadcast of those dimension rows (no shuffle of the hot rows at all); the
other rows take the ordinary shuffle join.  The result is the same multiset
of rows as the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 1000


def hot_keys(fact: DataFrame, key: str, total_rows: int, max_hot_keys: int = MAX_HOT_KEYS) -> DataFrame:
    """Keys holding at least ``total_rows / max_hot_keys`` rows of ``fact`` (never NULL)."""
    threshold = max(1, -(-total_rows // max_hot_keys))
    return (
        fact.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") >= threshold)
        .select(key)
    )


def join_splitting_hot_keys(fact: DataFrame, dim: DataFrame, key: str, hot: DataFrame, how: str = "inner") -> DataFrame:
    """Inner or left join of ``fact`` and ``dim`` on ``key``, hot keys through a broadcast.

    Rows without a key, which a left join keeps, go with the hot ones, so they are not gathered either.

    ``hot`` must be bounded (see ``hot_keys``); it is broadcast, as is the
    part of ``dim`` that matches it.
    """
    hot_b = F.broadcast(hot.select(key).distinct())
    hot_rows = fact.join(hot_b, key, "left_semi")
    cold_rows = fact.join(hot_b, key, "left_anti")
    hot_dim = F.broadcast(dim.join(hot_b, key, "left_semi"))
    if how == "left":
        hot_rows = hot_rows.unionByName(fact.where(F.col(key).isNull()))
        cold_rows = cold_rows.where(F.col(key).isNotNull())
    return hot_rows.join(hot_dim, key, how).unionByName(cold_rows.join(dim, key, how))
