"""Bringing stored marts in line with customers, stores and staff as they are now.

Sales are enriched with the details known on the day of their run, and those that a dimension did not
know yet are kept aside. A refresh is a run without files: it takes up the kept sales that match by
now, rebuilds the months in which sales were added or someone's details differ, publishes both detail
marts whole with present details, and closes. Until then readers see the store as it was. Versions
published earlier stay as they are.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.naming import month_key
from tillflow.operators import enrich as eo
from tillflow.operators import ledger as lo
from tillflow.operators import marts as mo
from tillflow.plans.batch import Dimensions, build_monthly, run_id_of
from tillflow.plans.enrichment import hot_customers, needs_hot_key_split
from tillflow.plans.store import SalesStore
from tillflow.schema import ENRICHED_COLUMNS


def _state(dims: Dimensions) -> str:
    """Changes whenever a row of the three dimensions does, but not with their order."""
    parts = []
    for table in (eo.customer_dimension(dims.shoppers), eo.store_dimension(dims.shops), eo.sales_person_dimension(dims.sales_team)):
        # Nulls must count: xxhash64 passes over them.
        row = F.xxhash64(*[F.struct(F.col(name).isNull(), F.col(name)) for name in table.columns])
        parts += table.agg(F.count("*"), F.sum(row.cast("decimal(38,0)"))).first()
    return "/".join(map(str, parts))


def _outdated_months(monthly: DataFrame, key: str, month: str, people: DataFrame) -> DataFrame:
    """Months of a stored monthly mart in which someone's details are no longer those in ``people``."""
    details = [name for name in people.columns if name != key]
    present = people.select(key, F.struct(*details).alias("present"))
    differs = ~F.struct(*details).eqNullSafe(F.col("present"))
    return monthly.join(present, key).where(differs).select(F.col(month).alias("sales_month"))


def refresh_dimensions(
    store: SalesStore,
    dims: Dimensions,
    run_time: datetime,
    incentive_rate: Decimal = Decimal("0.05"),
    incentive_top_n: int | None = 1,
) -> bool:
    """Renew the marts; False, with nothing written, if neither sales nor dimensions have changed since the last time."""
    closed = store.closings().agg(F.max("closed_id")).first()[0]
    if closed is None:
        return False
    state, last = _state(dims), store.refreshes().orderBy(F.desc("id")).first()
    if last is not None and last.id == closed and last.state == state:
        return False
    run_id = f"{run_id_of(run_time)}-{uuid.uuid4().hex[:8]}"
    schema, large = store.fact_schema(), needs_hot_key_split(dims.shoppers)

    waiting = store.unmatched().drop("run_id")
    hot = hot_customers(store.spark, waiting) if large else None
    shoppers = dims.shoppers if large else F.broadcast(dims.shoppers)
    found = eo.enrich_sales(waiting, shoppers, dims.shops, dims.sales_team, ("file_id", "file_location"), hot)
    store.write_fact(found.withColumn("sales_month", month_key(F.col("sales_date"))), run_id)
    store.write_unmatched(eo.orphan_sales(waiting, shoppers, dims.shops, dims.sales_team, hot), run_id)

    months = (
        store.fact(schema).where(F.col("run_id") == run_id).select("sales_month")
        .union(_outdated_months(store.customer_monthly(), "customer_id", "sales_date_month", mo.customer_names(dims.shoppers)))
        .union(_outdated_months(store.sales_team_monthly(), "sales_person_id", "sales_month", mo.salesperson_names(dims.sales_team)))
        .distinct()
    )
    customers, team = build_monthly(store.sales_of_months(schema, months, run_id), dims, incentive_rate, incentive_top_n)
    store.write_monthly(customers, "customer_monthly", "sales_date_month", run_id)
    store.write_monthly(team, "sales_team_monthly", "sales_month", run_id)

    sales = store.readable_fact(schema, run_id)
    hot = hot_customers(store.spark, sales) if large else None
    present = eo.renew_details(sales.select(*ENRICHED_COLUMNS), shoppers, dims.shops, dims.sales_team, hot)
    marts = {
        "customer_detail_mart": mo.customer_detail_mart(present),
        "sales_team_detail_mart": mo.sales_team_detail_mart(present),
    }
    store.publish(marts, run_time, run_id)
    store.close_refresh(lo.next_id(store.taken_ids()), state, run_id)
    return True
