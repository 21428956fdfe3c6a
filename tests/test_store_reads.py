"""Reading sales back must not gather a run, a file or a month in one task. Sales come from the made-up golden landing area."""

from datetime import datetime, timezone

import golden
from tillflow.plans.batch import SalesBatchJob
from tillflow.plans.store import SalesStore

RUN = datetime(2025, 1, 1, tzinfo=timezone.utc)


def test_sales_are_not_shuffled_by_run_file_or_month(spark, scratch):
    store = SalesStore(spark, scratch)
    SalesBatchJob(spark, golden.landing(spark), golden.dimensions(spark), store, RUN).run()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if every table were large
    try:
        for rows in (store.readable_fact(store.fact_schema()), store.unmatched(), store.customer_monthly(), store.sales_team_monthly()):
            plan = rows._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in next(line for line in plan.splitlines() if "Join" in line)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
