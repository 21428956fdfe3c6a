"""Intermediate tables that several steps read: written once, to the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillflow.plans.workspace import new_work_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(frame: DataFrame, purpose: str) -> DataFrame:
    """`frame` as Parquet under the session's checkpoint folder, read back.

    Later steps then start from files that outlive executors, and the shuffle files behind them
    are deleted as soon as they are written (from Spark 4.1 on).
    """
    spark = frame.sparkSession
    folder, before = new_work_dir(spark, purpose), spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        frame.write.parquet(folder)
    finally:
        spark.conf.unset(_CLEANUP) if before is None else spark.conf.set(_CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(folder)
