"""Readers of a sales store see closed runs only, wherever a run stops. Sales come from the made-up golden landing area."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

import golden
from tillflow.plans.batch import SalesBatchJob
from tillflow.plans.ingest import ingest
from tillflow.plans.store import SalesStore

RUN = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _job(spark, store, run_time=RUN):
    return SalesBatchJob(spark, golden.landing(spark), golden.dimensions(spark), store, run_time)


def test_stopped_run_is_unseen_and_retried_at_the_same_time(spark, scratch):
    store = SalesStore(spark, scratch)
    stopped = _job(spark, store)
    stopped.plan().quarantine().open_ledger().load().publish().rebuild_monthly()
    assert store.customer_monthly().count() == store.sales_team_monthly().count() == 0
    assert store.snapshot("customer_detail_mart").count() == 0
    retry = _job(spark, store)
    retry.run()
    sales = retry.run_fact.count()
    assert store.snapshot("customer_detail_mart").count() == store.snapshot("customer_detail_mart", retry.version).count() == sales
    assert store.customer_monthly().count() == 4
    later = _job(spark, store, RUN + timedelta(days=1))
    files = {path for path in Path(scratch).rglob("*")}
    later.run()
    assert later.nothing_to_do and {path for path in Path(scratch).rglob("*")} == files


def test_rebuild_reads_only_touched_months(spark, scratch, capsys):
    store = SalesStore(spark, scratch)
    job = _job(spark, store)
    job.run()
    sold = job.run_fact.where("sales_month = '2023-04'").drop("run_id")
    store.write_fact(sold, "next")
    rows = store.months_to_rebuild(job.fact_schema, "next")
    assert {r.sales_month for r in rows.select("sales_month").distinct().collect()} == {"2023-04"}
    assert rows.count() == 2 * sold.count()
    capsys.readouterr()
    rows.explain()
    filters = [line for line in capsys.readouterr().out.splitlines() if "PartitionFilters" in line and "fact" in line]
    assert filters and all("2023-04" in line.split("PartitionFilters")[1] for line in filters)


def test_strict_check_runs_without_reading_columns(spark):
    bad = {f"{golden.PREFIX}/bad.csv": (golden.HEADER_ONLY_CSV + "1,121,tea,05/03/2023,1,NA,1,1\n", RUN)}
    rows = ingest(spark, golden.landing(spark, bad))
    assert rows.conformed().count() == 1
    with pytest.raises(Exception, match="unparseable sales_date: 05/03/2023"):
        rows.conformed(strict=True).count()
