"""The file ledger: an append-only record of which files each run took.

A run appends one open row ('A') per file before reading any sale, and one
closed row ('I') per file after its marts are published.  A file's identity
is its full location; its current state is its latest row (greatest
``created_date``, and on equal ``created_date`` the closed row first).  The
state is computed with a grouped ``max`` over an ordering struct, which Spark
combines map-side, so no window has to sort a file's whole history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.naming import month_key
from tillflow.schema import CLOSED, LEDGER_COLUMNS, OPEN


def latest_state(ledger: DataFrame) -> DataFrame:
    """One row per ``file_location`` taken from its latest ledger row."""
    latest = ledger.groupBy("file_location").agg(
        F.max(
            F.struct(
                F.col("created_date"),
                (F.col("status") == F.lit(CLOSED)).alias("closed_first"),
                F.col("status"),
                F.col("file_name"),
                F.col("updated_date"),
            )
        ).alias("row")
    )
    return latest.select(
        "file_location",
        F.col("row.file_name").alias("file_name"),
        F.col("row.status").alias("status"),
        F.col("row.created_date").alias("created_date"),
        F.col("row.updated_date").alias("updated_date"),
    )


def stale_files(manifest: DataFrame, latest: DataFrame) -> DataFrame:
    """Listed files whose latest ledger row is still open from an earlier run."""
    open_now = latest.where(F.col("status") == OPEN).select("file_location", "created_date")
    return manifest.join(open_now, "file_location").select("file_location", "file_name", "created_date")


def pending_files(manifest: DataFrame, latest: DataFrame, quarantined: DataFrame | None = None) -> DataFrame:
    """Listed files that no earlier run closed or quarantined."""
    closed = latest.where(F.col("status") == CLOSED).select("file_location")
    pending = manifest.join(closed, "file_location", "left_anti")
    if quarantined is not None:
        pending = pending.join(quarantined.select("file_location").distinct(), "file_location", "left_anti")
    return pending


def next_id(ledger: DataFrame) -> int:
    """The first unused ledger id (a single scalar read from the ledger)."""
    row = ledger.agg(F.max("id").alias("m")).first()
    return int(row["m"] or 0) + 1


def _rows(files: DataFrame, base_id: int, created: datetime, updated: datetime | None, status: str) -> DataFrame:
    return files.select(
        (F.lit(base_id).cast("bigint") + F.monotonically_increasing_id()).alias("id"),
        "file_name",
        "file_location",
        F.lit(created).cast("timestamp").alias("created_date"),
        F.lit(updated).cast("timestamp").alias("updated_date"),
        F.lit(status).alias("status"),
    )


def open_rows(run_files: DataFrame, ledger: DataFrame, run_time: datetime) -> DataFrame:
    """Rows that record ``run_files`` (file_name, file_location) as open.

    Ids are new: above every id in ``ledger`` and unique within the rows.
    ``run_files`` should be a fixed (materialised) list, so that appending
    to the ledger cannot change it.
    """
    return _rows(run_files, next_id(ledger), run_time, None, OPEN).select(*LEDGER_COLUMNS)


def close_rows(opened: DataFrame, ledger: DataFrame, run_time: datetime, close_time: datetime) -> DataFrame:
    """Rows that record the files opened by a run as closed."""
    return _rows(opened, next_id(ledger), run_time, close_time, CLOSED).select(*LEDGER_COLUMNS)


def touched_months(enriched: DataFrame) -> DataFrame:
    """Distinct 'yyyy-MM' months of the given enriched sales (NULL once)."""
    return enriched.select(month_key(F.col("sales_date")).alias("sales_month")).distinct()
