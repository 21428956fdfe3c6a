"""Physical plan properties that matter at scale."""

import os

from tillflow.plans import retail


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_summary_uses_partial_aggregation_not_window(spark, data_root):
    plan = _plan(retail.customer_monthly_sales(spark, os.path.join(data_root, "sf0.001")))
    assert "Window" not in plan
    assert plan.count("HashAggregate") >= 2


def test_lines_are_split_once_and_layouts_broadcast(spark, data_root):
    plan = _plan(retail.enrich_sales(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("regexp_extract_all") == 1
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_scans_prune_columns(spark, data_root):
    plan = _plan(retail.customer_monthly_sales(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<id:bigint,address:string" not in plan
    assert "reviews" not in plan
