"""Writing marts as Parquet tables, partitioned tables, versions and CSV exports.

Writers go through Spark's data sources straight to the target URI; nothing
is staged on a local disk.  Partitioned writes use the ``rebalance`` hint so
adaptive execution splits a hot partition value over several tasks and
merges small ones, and dynamic partition overwrite so only the partition
values present in the written rows are replaced.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite", header: bool | None = None, **options: bool) -> None:
    writer = df.write.format(fmt).mode(mode).options(**options)
    if header is not None:
        writer = writer.option("header", str(header).lower())
    writer.save(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str = "overwrite",
    fmt: str = "parquet",
) -> None:
    """Write ``df`` split into folders by ``partition_by``.

    With ``mode='overwrite'`` only the partitions present in ``df`` are
    replaced (dynamic partition overwrite); the others are kept.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.format(fmt)
        .mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .save(path)
    )


def version_of(run_time: datetime) -> int:
    """Whole epoch seconds of the run time times 1000."""
    return int(run_time.timestamp()) * 1000


def version_path(root: str, mart: str, version: int) -> str:
    return f"{root.rstrip('/')}/{mart}/version={version}"


def publish_snapshot(
    marts: Mapping[str, DataFrame], root: str, run_time: datetime, run_id: str | None = None, version: int | None = None
) -> int:
    """Write every mart under ``<root>/<mart>/version=<v>``; ``v`` is that of the run time unless given.

    With ``run_id``, each attempt writes to a ``run_id=<r>`` folder of its own
    inside the version, so a stopped attempt does not block the next one.

    An existing version is never overwritten: publishing it again fails.
    Older versions stay.
    """
    version = version_of(run_time) if version is None else version
    for name, df in marts.items():
        path = version_path(root, name, version)
        df.write.mode("errorifexists").parquet(f"{path}/run_id={run_id}" if run_id else path)
    return version


def read_snapshot(spark: SparkSession, root: str, mart: str, version: int | None = None) -> DataFrame:
    """One version of a published mart (the latest when ``version`` is None).

    The version folder is a partition, so the filter prunes every other
    version's files.
    """
    df = spark.read.option("basePath", f"{root.rstrip('/')}/{mart}").parquet(f"{root.rstrip('/')}/{mart}")
    df = df.withColumn("version", F.col("version").cast("bigint"))
    if version is None:
        latest = df.agg(F.max("version")).first()[0]
        version = latest
    return df.where(F.col("version") == F.lit(version).cast("bigint"))


def snapshot_versions(spark: SparkSession, root: str, mart: str) -> DataFrame:
    df = spark.read.parquet(f"{root.rstrip('/')}/{mart}")
    return df.select(F.col("version").cast("bigint").alias("version")).distinct()


ROSTER_SCHEMA = T.StructType(
    [
        T.StructField("sales_person_id", T.LongType(), True),
        T.StructField("sales_person_name", T.StringType(), True),
        T.StructField("store_id", T.LongType(), True),
    ]
)


#: Without these, the CSV writer trims names.
NAMES_AS_THEY_ARE = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def roster(sales_team_detail: DataFrame) -> DataFrame:
    """Distinct salesperson and store pairs with the salesperson's name."""
    return sales_team_detail.select(
        "sales_person_id",
        F.concat(F.col("sales_person_first_name"), F.lit(" "), F.col("sales_person_last_name")).alias(
            "sales_person_name"
        ),
        "store_id",
    ).dropDuplicates(["sales_person_id", "store_id"])


def export_roster(spark: SparkSession, mart_path: str, csv_path: str) -> DataFrame:
    """Read the stored sales-team detail mart, write the roster as CSV with a header.

    Returns the roster as read back from the CSV files.
    """
    detail = spark.read.parquet(mart_path)
    write_table(roster(detail), csv_path, fmt="csv", mode="overwrite", header=True, **NAMES_AS_THEY_ARE)
    return spark.read.schema(ROSTER_SCHEMA).options(header=True, multiLine=True).csv(csv_path)
