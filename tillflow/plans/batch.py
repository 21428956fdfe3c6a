"""The batch job: landed files to validated, enriched and published marts.

Steps, in order (each is a method, so a caller can also run them one by one):

1. ``plan``: profile the landing area, take the ledger's latest state,
   report stale files (opened by a run that never closed them; they are
   retried; written to ``stale/run_id=<r>``), keep the pending files and fix
   the run's file list by writing it.  Fails when nothing is listed, or when files are pending but none is
   an accepted CSV; when every file is done the run leaves the store as it is.
2. ``quarantine``: append the run's rejected files, with the reason.
3. ``open_ledger``: append an open row per accepted file, before any sale
   row is read.
4. ``load``: read, type and enrich the sales of the accepted files; the
   typed rows are written first (staging), the enriched rows go to the fact
   table partitioned by month and run, and sales that a dimension does not
   know are kept aside for a later refresh.  With ``strict=True`` the first value
   that does not parse fails the run before anything is published; its
   files stay open in the ledger and the next run retries them.
5. ``publish``: write both detail marts under one new version.
6. ``rebuild_monthly``: rebuild the summary marts for the months this run
   touches, from the fact rows of closed runs plus this run.
7. ``close_ledger``: append a closed row per file, last.

Every table a run writes is keyed by its run id: the run time plus a tag
unique to this attempt.  Readers use only runs whose files the ledger
records as closed, so the partial output of an attempt that stopped is
never read, even when a later attempt reuses the same run time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions.naming import month_key
from tillflow.operators import enrich as eo
from tillflow.operators import files as fo
from tillflow.operators import ledger as lo
from tillflow.operators import marts as mo
from tillflow.operators.skew import hot_keys
from tillflow.plans.enrichment import MAX_BROADCAST_CUSTOMERS, needs_hot_key_split
from tillflow.plans.ingest import ingest
from tillflow.plans.store import CLOSE_PHASE, OPEN_PHASE, SalesStore
from tillflow.plans.workspace import new_work_dir
from tillflow.schema import ENRICHED_COLUMNS, TOTAL
from tillflow.sinks.files import version_of
from tillflow.sources.landing import LandingArea

DONE = "done"


class NothingListed(RuntimeError):
    """The landing area holds no listed file."""


class NoAcceptedFile(RuntimeError):
    """Files are pending but none of them is an accepted CSV."""


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("file_location", T.StringType(), True),
        T.StructField("verdict", T.StringType(), True),
        T.StructField("data_rows", T.LongType(), True),
        T.StructField("enriched_rows", T.LongType(), True),
        T.StructField("total_cost", TOTAL, True),
    ]
)


def run_id_of(run_time: datetime) -> str:
    return f"t{version_of(run_time)}"


@dataclass
class Dimensions:
    shoppers: DataFrame
    shops: DataFrame
    sales_team: DataFrame
    products: DataFrame | None = None


def build_monthly(
    enriched: DataFrame, dims: Dimensions, incentive_rate: Decimal, incentive_top_n: int | None
) -> tuple[DataFrame, DataFrame]:
    """The customer and the sales-team monthly mart, with everyone's present name and address."""
    enriched = enriched.select(*ENRICHED_COLUMNS)
    cust = mo.customer_monthly_sales(mo.customer_detail_mart(enriched))
    cust = mo.with_current_names(cust, ["customer_id", "sales_date_month"], mo.customer_names(dims.shoppers))
    team = mo.sales_team_monthly_sales(mo.sales_team_detail_mart(enriched))
    team = mo.with_current_names(team, ["sales_person_id", "store_id", "sales_month"], mo.salesperson_names(dims.sales_team))
    return cust, mo.sales_team_incentive(team, incentive_rate, incentive_top_n)


@dataclass
class SalesBatchJob:
    spark: SparkSession
    area: LandingArea
    dims: Dimensions
    store: SalesStore
    run_time: datetime
    close_time: datetime | None = None
    incentive_rate: Decimal = Decimal("0.05")
    incentive_top_n: int | None = 1
    max_broadcast_customers: int = MAX_BROADCAST_CUSTOMERS
    strict: bool = False
    run_id: str = field(init=False)

    def __post_init__(self) -> None:
        self.run_id = f"{run_id_of(self.run_time)}-{uuid.uuid4().hex[:8]}"
        self.verdicts: DataFrame | None = None
        self.latest: DataFrame | None = None
        self.stale: DataFrame | None = None
        self.run_files: DataFrame | None = None
        self.accepted: DataFrame | None = None
        self.opened: DataFrame | None = None
        self.staged: DataFrame | None = None
        self.run_fact: DataFrame | None = None
        self.version: int | None = None
        self.products_read: int | None = None
        self.fact_schema: T.StructType | None = None
        self.nothing_to_do = False

    # 1 --------------------------------------------------------------------
    def plan(self) -> "SalesBatchJob":
        profile = fo.profile_files(self.area)
        path = new_work_dir(self.spark, "verdicts")
        fo.file_verdicts(profile).write.parquet(path)
        self.verdicts = verdicts = self.spark.read.parquet(path)
        if verdicts.isEmpty():
            raise NothingListed("no file is listed under the landing prefix")
        self.latest = lo.latest_state(self.store.ledger_rows())
        manifest = verdicts.select("file_location", "file_name", "length", "modified_at")
        self.stale = lo.stale_files(manifest, self.latest)
        pending = lo.pending_files(manifest, self.latest, self.store.quarantine())
        run_files = verdicts.join(pending.select("file_location"), "file_location", "left_semi")
        if run_files.isEmpty():
            self.nothing_to_do = True
            return self
        self.verdicts = self.store.write_run_table(verdicts, "verdicts", self.run_id)
        self.stale = self.store.write_run_table(self.stale, "stale", self.run_id)
        self.run_files = self.store.write_run_table(run_files, "files", self.run_id)
        self.accepted = self.run_files.where(F.col("verdict") == fo.ACCEPTED)
        if self.accepted.isEmpty():
            raise NoAcceptedFile("files are pending but none is an accepted CSV")
        return self

    # 2 --------------------------------------------------------------------
    def quarantine(self) -> "SalesBatchJob":
        if not self.nothing_to_do:
            rows = fo.quarantine_rows(self.run_files)
            self.store.write_quarantine(rows, self.run_id, self.run_time)
        return self

    # 3 --------------------------------------------------------------------
    def open_ledger(self) -> "SalesBatchJob":
        if self.nothing_to_do:
            return self
        ledger = self.store.ledger().where(F.col("run_id") != self.run_id)
        rows = lo.open_rows(self.accepted.select("file_name", "file_location"), ledger, self.run_time)
        self.store.write_ledger(rows, self.run_id, OPEN_PHASE)
        self.opened = self.store.ledger().where(
            (F.col("run_id") == self.run_id) & (F.col("phase") == OPEN_PHASE)
        )
        return self

    # 4 --------------------------------------------------------------------
    def load(self) -> "SalesBatchJob":
        if self.nothing_to_do:
            return self
        ing = ingest(self.spark, self.area, self.accepted)
        self.staged = self.store.write_run_table(ing.conformed(strict=self.strict), "staging", self.run_id)
        hot = self._hot_customers()
        shoppers = F.broadcast(self.dims.shoppers) if hot is None else self.dims.shoppers
        enriched = eo.enrich_sales(
            self.staged, shoppers, self.dims.shops, self.dims.sales_team,
            carry=("file_id", "file_location"), hot_customers=hot,
        ).withColumn("sales_month", month_key(F.col("sales_date")))
        self.fact_schema = T.StructType(
            list(enriched.schema.fields) + [T.StructField("run_id", T.StringType(), True)]
        )
        self.store.write_fact(enriched, self.run_id)
        unmatched = eo.orphan_sales(self.staged, shoppers, self.dims.shops, self.dims.sales_team, hot)
        self.store.write_unmatched(unmatched, self.run_id)
        self.run_fact = self.store.fact(self.fact_schema).where(F.col("run_id") == self.run_id)
        if self.dims.products is not None:
            self.products_read = self.dims.products.count()
        return self

    def _hot_customers(self) -> DataFrame | None:
        """Customers holding a large share of this run's sales, when the
        customer table is too large to broadcast whole; None otherwise."""
        if not needs_hot_key_split(self.dims.shoppers, self.max_broadcast_customers):
            return None
        hot = hot_keys(self.staged, "customer_id", self.staged.count())
        return self.store.write_run_table(hot, "hot_customers", self.run_id)

    # 5 --------------------------------------------------------------------
    def publish(self) -> "SalesBatchJob":
        if self.nothing_to_do:
            return self
        enriched = self.run_fact.select(*ENRICHED_COLUMNS)
        marts = {
            "customer_detail_mart": mo.customer_detail_mart(enriched),
            "sales_team_detail_mart": mo.sales_team_detail_mart(enriched),
        }
        self.version = self.store.publish(marts, self.run_time, self.run_id)
        return self

    # 6 --------------------------------------------------------------------
    def rebuild_monthly(self) -> "SalesBatchJob":
        if self.nothing_to_do:
            return self
        enriched = self.store.months_to_rebuild(self.fact_schema, self.run_id)
        cust, team = build_monthly(enriched, self.dims, self.incentive_rate, self.incentive_top_n)
        self.store.write_monthly(cust, "customer_monthly", "sales_date_month", self.run_id)
        self.store.write_monthly(team, "sales_team_monthly", "sales_month", self.run_id)
        return self

    # 7 --------------------------------------------------------------------
    def close_ledger(self) -> "SalesBatchJob":
        if self.nothing_to_do:
            return self
        close_time = self.close_time or (self.run_time + timedelta(hours=1))
        ledger = self.store.ledger().where(
            (F.col("run_id") != self.run_id) | (F.col("phase") != CLOSE_PHASE)
        )
        rows = lo.close_rows(self.opened.select("file_name", "file_location"), ledger, self.run_time, close_time)
        self.store.write_ledger(rows, self.run_id, CLOSE_PHASE)
        return self

    def run(self) -> DataFrame:
        self.plan().quarantine().open_ledger().load().publish().rebuild_monthly().close_ledger()
        return self.report()

    # report ---------------------------------------------------------------
    def report(self) -> DataFrame:
        """One row per listed file: its verdict and, when accepted, its counts."""
        done = self.latest.where(F.col("status") == "I").select(
            "file_location", F.lit(True).alias("is_done")
        )
        base = self.verdicts.join(done, "file_location", "left").select(
            "file_location",
            "file_id",
            F.when(F.col("is_done"), F.lit(DONE)).otherwise(F.col("verdict")).alias("verdict"),
        )
        if self.nothing_to_do:
            return base.select(
                "file_location",
                "verdict",
                F.lit(None).cast("bigint").alias("data_rows"),
                F.lit(None).cast("bigint").alias("enriched_rows"),
                F.lit(None).cast(TOTAL).alias("total_cost"),
            )
        data_rows = self.staged.groupBy("file_id").agg(F.count(F.lit(1)).alias("data_rows"))
        enriched = self.run_fact.groupBy("file_id").agg(
            F.count(F.lit(1)).alias("enriched_rows"), F.sum("total_cost").cast(TOTAL).alias("total_cost")
        )
        taken = self.accepted.select("file_id", F.lit(True).alias("taken"))
        out = base.join(taken, "file_id", "left").join(data_rows, "file_id", "left").join(enriched, "file_id", "left")
        is_taken = F.col("taken").isNotNull() & (F.col("verdict") == fo.ACCEPTED)
        return out.select(
            "file_location",
            "verdict",
            F.when(is_taken, F.coalesce(F.col("data_rows"), F.lit(0))).cast("bigint").alias("data_rows"),
            F.when(is_taken, F.coalesce(F.col("enriched_rows"), F.lit(0))).cast("bigint").alias("enriched_rows"),
            F.when(is_taken, F.col("total_cost")).cast(TOTAL).alias("total_cost"),
        )
