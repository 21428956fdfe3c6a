"""Reports over a folder of retail tables.

Each function takes ``(spark, folder)``, where ``folder`` holds the landing
and dimension tables as Parquet datasets (``landing_files``,
``landing_lines``, ``file_ledger``, ``shoppers``, ``shops``, ``products``,
``sales_team``), and returns the DataFrame of one report.  They read whole
tables; nothing is sampled or capped.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import enrich as eo
from tillflow.operators import files as fo
from tillflow.operators import ledger as lo
from tillflow.operators import marts as mo
from tillflow.operators import rows as ro
from tillflow.plans import teams
from tillflow.plans.enrichment import hot_customers, needs_hot_key_split
from tillflow.plans.ingest import Ingested, ingest
from tillflow.plans.sizing import broadcast_if_bounded
from tillflow.plans.workspace import new_work_dir
from tillflow.schema import CUSTOMER_DETAIL_COLUMNS, ENRICHED_COLUMNS
from tillflow.sources.tables import RetailTables

INCENTIVE_RATE = Decimal("0.05")
INCENTIVE_TOP_N = 1
# (file, hash) pairs are 16 bytes; this many stay far below executor memory.
MAX_BROADCAST_HASHES = 2_000_000
# (customer, month, total) rows are a few dozen bytes.
MAX_BROADCAST_TOTALS = 2_000_000


def _tables(spark: SparkSession, folder: str) -> RetailTables:
    return RetailTables(spark, folder)


def _ingest(spark: SparkSession, folder: str) -> tuple[RetailTables, Ingested]:
    t = _tables(spark, folder)
    return t, ingest(spark, t.landing)


def _customer_join(
    spark: SparkSession, sales: DataFrame, shoppers: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Sales, customers and hot customers, ready to be joined without gathering one customer's sales in a task."""
    if not needs_hot_key_split(shoppers):
        return sales, F.broadcast(shoppers), None
    path = new_work_dir(spark, "typed-sales")
    sales.write.parquet(path)
    sales = spark.read.parquet(path)
    return sales, shoppers, hot_customers(spark, sales)


def enriched_sales(spark: SparkSession, folder: str, carry: tuple[str, ...] | None = None) -> DataFrame:
    """Typed sales of every accepted file joined to the three dimensions; ``carry`` as in ``enrich_sales``."""
    t, ing = _ingest(spark, folder)
    sales, shoppers, hot = _customer_join(spark, ing.conformed(), t.shoppers)
    return eo.enrich_sales(sales, shoppers, t.shops, t.sales_team, carry, hot)


def _enriched_table(spark: SparkSession, folder: str, columns: Sequence[str] = ENRICHED_COLUMNS) -> DataFrame:
    """The enriched sales, or only these ``columns`` of them, written once to the shared checkpoint folder.

    For reports that read the enriched sales more than once (an aggregate
    joined back, several marts side by side): each branch then scans the
    written table instead of parsing every landed line again.
    """
    path = new_work_dir(spark, "enriched")
    enriched_sales(spark, folder).select(*columns).write.parquet(path)
    return spark.read.parquet(path)


def product_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """What does each product of the catalogue sell per month, and what sells that it does not list?"""
    sales = enriched_sales(spark, folder, carry=("product_name", "quantity"))
    return mo.product_monthly_sales(sales, _tables(spark, folder).products)


def manager_team_sales(spark: SparkSession, folder: str) -> DataFrame:
    """What does the team of each manager sell per month, counting everyone below them?"""
    return teams.manager_team_sales(sales_team_detail_mart(spark, folder), _tables(spark, folder).sales_team)


def late_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which files brought sales of months that were long over when they landed?"""
    t, ing = _ingest(spark, folder)
    return mo.late_sales(ing.conformed(), t.landing.files)


# -- files -------------------------------------------------------------------


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return fo.file_manifest(fo.profile_files(_tables(spark, folder).landing))


def file_classify(spark: SparkSession, folder: str) -> DataFrame:
    return fo.file_classify(fo.profile_files(_tables(spark, folder).landing))


def csv_header_scan(spark: SparkSession, folder: str) -> DataFrame:
    return fo.csv_header_scan(fo.profile_files(_tables(spark, folder).landing))


def header_validate(spark: SparkSession, folder: str) -> DataFrame:
    return fo.header_validate(fo.file_verdicts(fo.profile_files(_tables(spark, folder).landing)))


def base_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return fo.base_name_collisions(fo.profile_files(_tables(spark, folder).landing))


def landing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Validation of every listed file without writing anything."""
    return fo.landing_validation(fo.file_verdicts(fo.profile_files(_tables(spark, folder).landing)))


# -- rows --------------------------------------------------------------------


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    return ro.csv_scan(_ingest(spark, folder)[1].rows)


def fold_extra_columns(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder)[1].folded().drop("file_id", "line_no")


def fold_extra_columns_map(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder)[1].folded_map()


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder)[1].conformed().drop("file_id", "line_no")


def conform_schema_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows, or a failed job at the first value that does not parse."""
    return _ingest(spark, folder)[1].conformed(strict=True).drop("file_id", "line_no")


def union_files(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder)[1].sales()


def unparseable_values(spark: SparkSession, folder: str) -> DataFrame:
    return ro.unparseable_values(_ingest(spark, folder)[1].folded())


def repeated_sale_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated data lines per file; the repeated line hashes are written
    first and broadcast when their count is within the bound."""
    lines = _ingest(spark, folder)[1].lines
    path = new_work_dir(spark, "repeated-hashes")
    ro.repeated_line_hashes(lines).write.parquet(path)
    hashes, _ = broadcast_if_bounded(spark.read.parquet(path), MAX_BROADCAST_HASHES)
    return ro.repeated_sale_rows(lines, hashes)


# -- joins -------------------------------------------------------------------


def join_customer(spark: SparkSession, folder: str) -> DataFrame:
    t, ing = _ingest(spark, folder)
    sales, shoppers, hot = _customer_join(spark, ing.sales(), t.shoppers)
    return eo.join_customer(sales, shoppers, hot_customers=hot)


def join_store(spark: SparkSession, folder: str) -> DataFrame:
    t, ing = _ingest(spark, folder)
    return eo.join_store(ing.sales(), t.shops)


def join_sales_team(spark: SparkSession, folder: str) -> DataFrame:
    t, ing = _ingest(spark, folder)
    return eo.join_sales_team(ing.sales(), t.sales_team)


def enrich_sales(spark: SparkSession, folder: str) -> DataFrame:
    return enriched_sales(spark, folder).select(*ENRICHED_COLUMNS)


def orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    t, ing = _ingest(spark, folder)
    sales, shoppers, hot = _customer_join(spark, ing.sales(), t.shoppers)
    return eo.orphan_sales(sales, shoppers, t.shops, t.sales_team, hot)


# -- marts -------------------------------------------------------------------


def customer_detail_mart(spark: SparkSession, folder: str) -> DataFrame:
    return mo.customer_detail_mart(enriched_sales(spark, folder))


def sales_team_detail_mart(spark: SparkSession, folder: str) -> DataFrame:
    return mo.sales_team_detail_mart(enriched_sales(spark, folder))


def customer_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return mo.customer_monthly_sales(mo.customer_detail_mart(enriched_sales(spark, folder)))


def customer_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return mo.customer_daily_sales(mo.customer_detail_mart(enriched_sales(spark, folder)))


def sales_team_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return mo.sales_team_monthly_sales(mo.sales_team_detail_mart(enriched_sales(spark, folder)))


def sales_team_incentive(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales-team totals; the top seller per store and month earns 5%."""
    monthly = mo.sales_team_monthly_sales(mo.sales_team_detail_mart(enriched_sales(spark, folder)))
    return mo.sales_team_incentive(monthly, INCENTIVE_RATE, INCENTIVE_TOP_N)


def sales_team_incentive_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales-team totals, every row earning 5%."""
    monthly = mo.sales_team_monthly_sales(mo.sales_team_detail_mart(enriched_sales(spark, folder)))
    return mo.sales_team_incentive(monthly, INCENTIVE_RATE, None)


def customer_month_total(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale with its customer's monthly total; the totals are written
    and broadcast back when their count is within the bound."""
    detail = mo.customer_detail_mart(_enriched_table(spark, folder, CUSTOMER_DETAIL_COLUMNS))
    path = new_work_dir(spark, "month-totals")
    mo.customer_month_totals(detail).write.parquet(path)
    totals, _ = broadcast_if_bounded(spark.read.parquet(path), MAX_BROADCAST_TOTALS)
    return mo.customer_month_total(detail, totals)


def customer_mart_date_month(spark: SparkSession, folder: str) -> DataFrame:
    return mo.with_month_as_date(customer_monthly_sales(spark, folder))


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return mo.mart_reconciliation(_enriched_table(spark, folder))


# -- ledger ------------------------------------------------------------------


def _manifest_and_latest(spark: SparkSession, folder: str) -> tuple[RetailTables, DataFrame, DataFrame]:
    t = _tables(spark, folder)
    manifest = fo.file_manifest(fo.profile_files(t.landing))
    return t, manifest, lo.latest_state(t.file_ledger)


def ledger_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    return lo.latest_state(_tables(spark, folder).file_ledger)


def ledger_stale_files(spark: SparkSession, folder: str) -> DataFrame:
    _, manifest, latest = _manifest_and_latest(spark, folder)
    return lo.stale_files(manifest, latest)


def ledger_pending_files(spark: SparkSession, folder: str) -> DataFrame:
    _, manifest, latest = _manifest_and_latest(spark, folder)
    return lo.pending_files(manifest, latest).select("file_location", "file_name", "modified_at")


def touched_months(spark: SparkSession, folder: str) -> DataFrame:
    """Months reached by the accepted files that the ledger still lists as pending."""
    t = _tables(spark, folder)
    profile = fo.profile_files(t.landing)
    latest = lo.latest_state(t.file_ledger)
    pending = lo.pending_files(fo.file_manifest(profile), latest).select("file_location")
    verdicts = fo.file_verdicts(profile).join(pending, "file_location", "left_semi")
    ing = ingest(spark, t.landing, verdicts)
    sales, shoppers, hot = _customer_join(spark, ing.conformed(), t.shoppers)
    return lo.touched_months(eo.enrich_sales(sales, shoppers, t.shops, t.sales_team, hot_customers=hot))
