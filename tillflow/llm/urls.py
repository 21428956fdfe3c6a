"""Allow and block verdicts for URLs, by rules on a host and the start of a path.

Each URL is expanded into expressions: every suffix of its host at a dot, with every prefix of its
path at a slash. They meet the rules in an equi-join on a short hash; a full digest and the rest
of the rule's path confirm a match, and the longest rule wins.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """`path` is what a URL's path must start with; `host` stands for itself and its subdomains."""

    verdict: str
    host: str
    path: str


_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What lies between `://` and the path, query or fragment; empty without `://` or for null."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _expressions(host: Column, path: Column) -> Column:
    """Host suffixes with path prefixes: the whole host down to its last part, the empty path up to the last slash."""
    labels, folders = F.split(host, r"\."), F.split(path, "/")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    prefixes = F.transform(
        F.sequence(F.lit(0), F.size(folders) - 1),
        lambda i: F.when(i == 0, "").otherwise(F.concat(F.array_join(F.slice(folders, 1, i), "/"), F.lit("/"))),
    )
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.struct(s.alias("h"), p.alias("p")))))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict for each row of `pages` (page_id, url).

    `rules` has the columns of Rule and may be of any size. Of rules that fit, the longest
    (host and path together) wins, at equal length block before allow; without one, `rule` is null
    and the verdict is `default`. Each distinct host and path is judged once, so repeated rows agree.
    """
    pages = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    keyed = rules.select(
        F.col("verdict").alias("rule_verdict"), F.col("host").alias("rule_host"), F.col("path").alias("rule_path")
    ).withColumn("rule_digest", _digest(F.col("rule_host"), F.regexp_extract("rule_path", r"(?s)\A(.*/)?", 0)))
    expanded = (
        pages.select("host", "path")
        .where("host != ''")
        .distinct()
        .select("host", "path", F.explode(_expressions(F.col("host"), F.col("path"))).alias("e"))
        .select("host", "path", _digest(F.col("e.h"), F.col("e.p")).alias("digest"))
    )
    found = (
        expanded.withColumn("short", F.substring("digest", 1, 8))
        .join(keyed.withColumn("short", F.substring("rule_digest", 1, 8)), "short")
        .where((F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path")))
        .withColumn("rule", F.concat("rule_host", "rule_path"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("n"), F.col("rule_verdict").alias("verdict"), "rule")).alias("best"))
    )
    return pages.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
