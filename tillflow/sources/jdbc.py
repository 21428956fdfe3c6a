"""Reading database tables over JDBC, whole or in parallel slices."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None
) -> DataFrame:
    """The whole table in one partition; fine for small dimensions."""
    return spark.read.jdbc(url, table, properties=dict(properties or {}))


def read_jdbc_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """The whole table in ``num_partitions`` slices of ``column``.

    The bounds only set the slice width: the first slice also takes values
    below ``lower_bound`` and NULLs, the last one values above
    ``upper_bound``, so no row is lost or read twice.
    """
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=dict(properties or {}),
    )
