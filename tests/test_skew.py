"""The hot-key split join gives exactly the plain join's rows."""

from collections import Counter

import pytest

from tillflow.operators.skew import hot_keys, join_splitting_hot_keys
from tillflow.plans import retail


def test_split_join_equals_plain_join(spark):
    # One key holds about a third of the rows; NULL and unknown keys drop out.
    fact_rows = [(1, i) for i in range(300)] + [(k % 50 + 2, i) for i, k in enumerate(range(600))] + [(None, -1), (999, -2)]
    fact = spark.createDataFrame(fact_rows, "k bigint, v int").repartition(4)
    dim = spark.createDataFrame([(k, f"name{k}") for k in range(1, 60)], "k bigint, name string")
    hot = hot_keys(fact, "k", fact.count(), max_hot_keys=5)
    assert [r.k for r in hot.collect()] == [1]
    split = sorted(tuple(r) for r in join_splitting_hot_keys(fact, dim, "k", hot).select("k", "v", "name").collect())
    plain = sorted(tuple(r) for r in fact.join(dim, "k").select("k", "v", "name").collect())
    assert split == plain and len(plain) == 900


def test_batch_job_uses_split_join_for_large_customer_tables(spark, scratch):
    import golden
    from datetime import datetime, timezone
    from decimal import Decimal
    from tillflow.plans.batch import SalesBatchJob
    from tillflow.plans.store import SalesStore

    job = SalesBatchJob(
        spark, golden.landing(spark), golden.dimensions(spark), SalesStore(spark, scratch),
        datetime(2025, 1, 1, tzinfo=timezone.utc), max_broadcast_customers=1,
    )
    job.run()
    monthly = {(r.customer_id, r.sales_date_month): r.total_sales for r in job.store.customer_monthly().collect()}
    assert monthly[(2, "2023-04")] == Decimal("330.00") and len(monthly) == 4
    assert job.store.spark.read.parquet(job.store.run_table_path("hot_customers", job.run_id)).count() >= 1


def test_left_join_keeps_rows_without_a_match(spark):
    fact = spark.createDataFrame([(1, i) for i in range(30)] + [(None, -1), (None, -2), (2, 5), (999, -3)], "k bigint, v int")
    dim = spark.createDataFrame([(1, "one"), (2, "two")], "k bigint, name string")
    for hot in ([(1,)], [(999,)], []):
        split = join_splitting_hot_keys(fact, dim, "k", spark.createDataFrame(hot, "k bigint"), "left")
        assert Counter(map(tuple, split.select("k", "v", "name").collect())) == Counter(
            map(tuple, fact.join(dim, "k", "left").select("k", "v", "name").collect())
        )


@pytest.mark.parametrize("name", ["join_customer", "orphan_sales", "touched_months", "enrich_sales"])
def test_reports_are_the_same_with_hot_customers_split_out(spark, data_root, monkeypatch, name):
    folder, report = f"{data_root}/sf0.001", getattr(retail, name)
    whole = Counter(map(str, report(spark, folder).collect()))
    monkeypatch.setattr(retail, "needs_hot_key_split", lambda shoppers: True)
    assert Counter(map(str, report(spark, folder).collect())) == whole
