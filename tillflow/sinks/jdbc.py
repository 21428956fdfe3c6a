"""Appending DataFrames to database tables over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def jdbc_append(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Append ``df`` to ``table`` without touching existing rows.

    A failed write raises (Spark's own error), it is never returned as a value.
    """
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))
