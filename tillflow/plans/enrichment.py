"""Choosing how sales meet the customer table.

Up to ``MAX_BROADCAST_CUSTOMERS`` rows (about 100 MB) the customer table is
broadcast whole, so no customer's sales gather in one task.  Above it, the customers
that hold a large share of the sales are found first (an exact, map-side
combined count) and joined through a broadcast of their rows, so a walk-in
account holding a third of all sales never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators.skew import hot_keys
from tillflow.plans.workspace import new_work_dir

MAX_BROADCAST_CUSTOMERS = 500_000


def needs_hot_key_split(shoppers: DataFrame, max_customers: int = MAX_BROADCAST_CUSTOMERS) -> bool:
    return shoppers.count() > max_customers


def hot_customers(spark: SparkSession, sales: DataFrame) -> DataFrame:
    """Hot customer ids of ``sales`` (which should be a written table), written once."""
    path = new_work_dir(spark, "hot-customers")
    hot_keys(sales, "customer_id", sales.count()).write.parquet(path)
    return spark.read.parquet(path)
