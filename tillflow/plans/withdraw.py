"""Taking a wrongly landed file back out of the stored marts.

A withdrawal is a run of its own: it notes the file as withdrawn, rebuilds the months the file had
sales in, publishes the detail marts anew and closes. Until it closes, readers see the store as it
was. The file stays closed in the ledger, so later runs pass it over, and its source object and the
versions published earlier are left as they are.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tillflow.operators import ledger as lo
from tillflow.operators import marts as mo
from tillflow.plans.batch import Dimensions, build_monthly, run_id_of
from tillflow.plans.store import CLOSE_PHASE, SalesStore, of_runs
from tillflow.schema import CLOSED, ENRICHED_COLUMNS


def withdraw_file(
    store: SalesStore,
    dims: Dimensions,
    file_location: str,
    run_time: datetime,
    incentive_rate: Decimal = Decimal("0.05"),
    incentive_top_n: int | None = 1,
) -> bool:
    """Remove the sales of the file at exactly this location; False if no closed run holds it.

    The new version of the detail marts has the other sales of the runs that took the file.
    """
    here = F.col("file_location") == file_location
    taken = lo.latest_state(store.ledger_rows().where(here)).where(F.col("status") == CLOSED)
    if taken.isEmpty() or not store.withdrawn().where(here).isEmpty():
        return False
    run_id = f"{run_id_of(run_time)}-{uuid.uuid4().hex[:8]}"
    schema = store.fact_schema()
    touched = of_runs(store.fact(schema).where(here), store.closed_runs())
    touched = store.write_run_table(touched.select("sales_month", F.col("run_id").alias("taken_by")).distinct(), "touched", run_id)
    store.write_withdrawn(taken.select("file_location"), run_id)

    months = touched.select("sales_month").distinct()
    enriched = store.sales_of_months(schema, months, run_id)
    customers, team = build_monthly(enriched, dims, incentive_rate, incentive_top_n)
    store.write_monthly(customers, "customer_monthly", "sales_date_month", run_id, months)
    store.write_monthly(team, "sales_team_monthly", "sales_month", run_id, months)

    runs = [row.taken_by for row in touched.select("taken_by").distinct().collect()]
    others = store.readable_fact(schema, run_id).where(F.col("run_id").isin(runs)).select(*ENRICHED_COLUMNS)
    marts = {
        "customer_detail_mart": mo.customer_detail_mart(others),
        "sales_team_detail_mart": mo.sales_team_detail_mart(others),
    }
    store.publish(marts, run_time, run_id)
    closed = lo.close_rows(taken.select("file_name", "file_location"), store.taken_ids(), run_time, run_time)
    store.write_ledger(closed, run_id, CLOSE_PHASE)
    return True
