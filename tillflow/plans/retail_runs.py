"""Jobs over a folder of retail tables that write their results.

Each function takes ``(spark, folder)`` like the reports in
``tillflow.plans.retail``, writes under a fresh folder inside the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), and returns what it
wrote, read back.  Runs started here use ``RUN_TIME`` as their clock, so that
reruns over the same folder produce the same ledger rows and version
folders; production callers pass their own run time to ``SalesBatchJob``.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import files as fo
from tillflow.operators import marts as mo
from tillflow.plans import retail
from tillflow.plans.batch import Dimensions, SalesBatchJob, run_id_of
from tillflow.plans.store import OPEN_PHASE, CLOSE_PHASE, SalesStore
from tillflow.plans.workspace import new_work_dir
from tillflow.schema import ENRICHED_COLUMNS, LEDGER_COLUMNS
from tillflow.sinks import files as sink
from tillflow.sources.landing import LandingArea
from tillflow.sources.tables import RetailTables

RUN_TIME = datetime(2025, 2, 1, 0, 0, 0, tzinfo=timezone.utc)
CLOSE_TIME = RUN_TIME + timedelta(hours=1)


def _tables(spark: SparkSession, folder: str) -> RetailTables:
    return RetailTables(spark, folder)


def dimensions(t: RetailTables) -> Dimensions:
    return Dimensions(t.shoppers, t.shops, t.sales_team, t.products)


def seeded_store(spark: SparkSession, t: RetailTables, purpose: str, with_ledger: bool = True) -> SalesStore:
    """A new store whose ledger starts as the folder's ``file_ledger`` (or empty)."""
    store = SalesStore(spark, new_work_dir(spark, purpose))
    if with_ledger:
        store.seed_ledger(t.file_ledger)
    return store


def batch_job(spark: SparkSession, t: RetailTables, store: SalesStore, run_time: datetime = RUN_TIME) -> SalesBatchJob:
    return SalesBatchJob(spark, t.landing, dimensions(t), store, run_time, run_time + timedelta(hours=1))


# -- validation ----------------------------------------------------------------


def quarantine_files(spark: SparkSession, folder: str) -> DataFrame:
    """Append every rejected listed file, with its reason, to a quarantine table.

    Source objects are not touched; the rows of this run are read back.
    """
    t = _tables(spark, folder)
    store = SalesStore(spark, new_work_dir(spark, "quarantine"))
    run_id = run_id_of(RUN_TIME)
    rows = fo.quarantine_rows(fo.file_verdicts(fo.profile_files(t.landing)))
    store.write_quarantine(rows, run_id, RUN_TIME)
    return store.quarantine().where(F.col("run_id") == run_id).drop("run_id", "run_time")


def landing_validation_run(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the folder's landing area into a new store."""
    return validate_landing(_tables(spark, folder).landing, SalesStore(spark, new_work_dir(spark, "validation")), RUN_TIME)


def validate_landing(area: LandingArea, store: SalesStore, run_time: datetime) -> DataFrame:
    """List, classify, read headers, decide, and quarantine the rejects.

    Fails when nothing is listed or when no CSV file is accepted. A run repeated under its run time
    replaces what it wrote.
    """
    run_id = run_id_of(run_time)
    verdicts = store.write_run_table(fo.file_verdicts(fo.profile_files(area)), "verdicts", run_id)
    if verdicts.isEmpty():
        raise RuntimeError("no file is listed under the landing prefix")
    if verdicts.where(F.col("verdict") == fo.ACCEPTED).isEmpty():
        raise RuntimeError("no CSV file under the landing prefix is accepted")
    store.write_quarantine(fo.quarantine_rows(verdicts), run_id, run_time)
    return fo.landing_validation(verdicts)


# -- sinks ---------------------------------------------------------------------


def write_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the enriched sales twice in overwrite mode and read the location back."""
    enriched = retail.enrich_sales(spark, folder)
    path = new_work_dir(spark, "enriched")
    sink.write_table(enriched, path)
    sink.write_table(enriched, path)
    return spark.read.parquet(path).select(*ENRICHED_COLUMNS)


def write_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sales-team detail mart by month, then store; one row per folder."""
    detail = retail.sales_team_detail_mart(spark, folder)
    path = new_work_dir(spark, "sales-team-detail")
    sink.write_partitioned(detail, path, ["sales_month", "store_id"])
    back = spark.read.parquet(path)
    return back.groupBy(
        F.col("sales_month").cast("string").alias("sales_month"),
        F.col("store_id").cast("bigint").alias("store_id"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("total_cost").cast("decimal(18,2)").alias("total_cost"),
    )


def publish_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Publish both detail marts under one version named by the run time."""
    enriched = retail.enriched_sales(spark, folder)
    root = new_work_dir(spark, "snapshots")
    marts = {
        "customer_detail_mart": mo.customer_detail_mart(enriched),
        "sales_team_detail_mart": mo.sales_team_detail_mart(enriched),
    }
    version = sink.publish_snapshot(marts, root, RUN_TIME)
    counts = [
        sink.read_snapshot(spark, root, name, version).agg(
            F.lit(name).alias("mart"),
            F.lit(version).cast("bigint").alias("version"),
            F.count(F.lit(1)).alias("rows"),
        )
        for name in marts
    ]
    return counts[0].unionByName(counts[1])


def sales_roster_export(spark: SparkSession, folder: str) -> DataFrame:
    """Store the sales-team detail mart, then export its roster as CSV."""
    detail = retail.sales_team_detail_mart(spark, folder)
    root = new_work_dir(spark, "roster")
    mart_path = f"{root}/sales_team_detail_mart"
    sink.write_table(detail, mart_path)
    return sink.export_roster(spark, mart_path, f"{root}/roster_csv")


# -- mart jobs -----------------------------------------------------------------


def customer_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the customer detail mart and store the monthly table (replaced on rerun)."""
    enriched = retail.enriched_sales(spark, folder).select(*ENRICHED_COLUMNS)
    root = new_work_dir(spark, "customer-mart")
    detail_path = f"{root}/customer_detail_mart"
    sink.write_table(mo.customer_detail_mart(enriched), detail_path)
    monthly = mo.customer_monthly_sales(spark.read.parquet(detail_path))
    sink.write_table(monthly, f"{root}/customer_monthly_sales")
    return spark.read.parquet(f"{root}/customer_monthly_sales")


def sales_team_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    """Detail mart by month and store, monthly table with incentives, roster CSV."""
    enriched = retail.enriched_sales(spark, folder).select(*ENRICHED_COLUMNS)
    root = new_work_dir(spark, "sales-team-mart")
    detail_path = f"{root}/sales_team_detail_mart"
    sink.write_partitioned(mo.sales_team_detail_mart(enriched), detail_path, ["sales_month", "store_id"])
    detail = spark.read.parquet(detail_path).withColumn("store_id", F.col("store_id").cast("bigint"))
    monthly = mo.sales_team_incentive(
        mo.sales_team_monthly_sales(detail), retail.INCENTIVE_RATE, retail.INCENTIVE_TOP_N
    )
    sink.write_table(monthly, f"{root}/sales_team_monthly_sales")
    sink.export_roster(spark, detail_path, f"{root}/roster_csv")
    return spark.read.parquet(f"{root}/sales_team_monthly_sales")


# -- ledger and batch runs -------------------------------------------------------


def ledger_open(spark: SparkSession, folder: str) -> DataFrame:
    """The open rows a run appends for the accepted pending files."""
    t = _tables(spark, folder)
    store = seeded_store(spark, t, "ledger-open")
    job = batch_job(spark, t, store).plan()
    if job.nothing_to_do:
        return spark.createDataFrame([], store.ledger_rows().schema)
    job.open_ledger()
    return store.ledger().where((F.col("run_id") == job.run_id) & (F.col("phase") == OPEN_PHASE)).select(
        *LEDGER_COLUMNS
    )


def ledger_close(spark: SparkSession, folder: str) -> DataFrame:
    """The closed rows a finished run appends, after both marts are published."""
    t = _tables(spark, folder)
    store = seeded_store(spark, t, "ledger-close")
    job = batch_job(spark, t, store)
    job.run()
    return store.ledger().where((F.col("run_id") == job.run_id) & (F.col("phase") == CLOSE_PHASE)).select(
        *LEDGER_COLUMNS
    )


def sales_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch job over the folder, starting from its ledger; per-file report."""
    t = _tables(spark, folder)
    store = seeded_store(spark, t, "sales-batch")
    return batch_job(spark, t, store).run()
