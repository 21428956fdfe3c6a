"""Paying sales-team incentives, and settling what later sales change in months already paid.

The store keeps every payment. A settlement pays the difference between the incentives due by the
stored monthly mart and all that was paid before, so payments always add up to what is due, and
settling again without new sales pays nothing.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.plans.batch import run_id_of
from tillflow.plans.store import SalesStore
from tillflow.schema import TOTAL

KEY = ["store_id", "sales_person_id", "sales_month"]


def settle_incentives(store: SalesStore, run_time: datetime) -> DataFrame:
    """Store and return what is newly owed, or negative where it must be repaid.

    One row per store, salesperson and month whose due and paid amounts differ; a missing or NULL
    incentive counts as 0.00.
    """
    nothing = F.lit(0).cast(TOTAL)
    due = store.sales_team_monthly().select(*KEY, "full_name", nothing.alias("paid"), F.col("incentive").alias("due"))
    paid = store.incentive_payments().select(*KEY, "full_name", F.col("settlement").alias("paid"), nothing.alias("due"))
    is_due = F.lit(True).alias("is_due")
    sides = due.select("*", is_due).unionByName(paid, allowMissingColumns=True)
    sums = sides.groupBy(*KEY).agg(
        # The present name, or that of the payments where the month has no sale left.
        F.coalesce(F.max(F.when(F.col("is_due"), F.col("full_name"))), F.max("full_name")).alias("full_name"),
        *[F.coalesce(F.sum(side), nothing).cast(TOTAL).alias(side) for side in ("paid", "due")],
    )
    settled = sums.where("due != paid").select(
        "store_id", "sales_person_id", "full_name", "sales_month", "paid", "due", (F.col("due") - F.col("paid")).cast(TOTAL).alias("settlement")
    )
    return store.write_run_table(settled, "incentive_payments", f"{run_id_of(run_time)}-{uuid.uuid4().hex[:8]}")
