"""The batch job on the golden landing area: reruns, stops and two-run rebuilds."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import golden
from tillflow.plans.batch import NoAcceptedFile, NothingListed, SalesBatchJob
from tillflow.plans.store import SalesStore
from tillflow.sources.landing import from_tables

RUN1 = datetime(2025, 1, 1, tzinfo=timezone.utc)
RUN2 = RUN1 + timedelta(days=1)

EXPECTED_MONTHLY = {
    (1, "2023-03"): Decimal("200.00"),
    (1, "2023-04"): Decimal("64.50"),
    (2, "2023-03"): Decimal("200.00"),
    (2, "2023-04"): Decimal("330.00"),
}


def _monthly(store):
    return {(r.customer_id, r.sales_date_month): r.total_sales for r in store.customer_monthly().collect()}


def test_run_then_rerun_does_nothing(spark, scratch):
    store = SalesStore(spark, scratch)
    area, dims = golden.landing(spark), golden.dimensions(spark)
    report = {r.file_location.rsplit("/", 1)[-1]: r for r in SalesBatchJob(spark, area, dims, store, RUN1).run().collect()}
    assert report["base.csv"].verdict == "accepted" and report["base.csv"].data_rows == 7
    assert report["base.csv"].enriched_rows == 4 and report["extra.csv"].enriched_rows == 4
    assert report["header_only.csv"].data_rows == 0 and report["header_only.csv"].total_cost is None
    assert report["notes.txt"].verdict == "not_csv" and report["notes.txt"].data_rows is None
    assert _monthly(store) == EXPECTED_MONTHLY
    assert store.quarantine().count() == 2
    again = SalesBatchJob(spark, area, dims, store, RUN2).run().collect()
    assert {r.verdict for r in again if r.file_location.endswith(".csv") and "missing" not in r.file_location} == {"done"}
    assert _monthly(store) == EXPECTED_MONTHLY
    assert store.quarantine().count() == 2


def test_restart_after_stop_counts_once(spark, scratch):
    store = SalesStore(spark, scratch)
    area, dims = golden.landing(spark), golden.dimensions(spark)
    SalesBatchJob(spark, area, dims, store, RUN1).plan().quarantine().open_ledger().load().publish().rebuild_monthly()
    second = SalesBatchJob(spark, area, dims, store, RUN2).plan()
    assert second.stale.count() == 3
    second.quarantine().open_ledger().load().publish().rebuild_monthly().close_ledger()
    assert _monthly(store) == EXPECTED_MONTHLY
    latest = store.ledger().where(F.col("status") == "I").select("file_location").distinct().count()
    assert latest == 3


def test_two_runs_rebuild_only_touched_months(spark, scratch):
    store = SalesStore(spark, scratch)
    dims = golden.dimensions(spark)
    files, lines = golden.landing_rows(golden.OBJECTS)
    files_df = spark.createDataFrame(files, "file_id bigint, file_location string, file_name string, modified_at timestamp")
    lines_df = spark.createDataFrame(lines, "file_id bigint, line_no bigint, line string")
    early = files_df.where(F.col("modified_at") < F.lit(datetime(2024, 1, 1, tzinfo=timezone.utc)))
    SalesBatchJob(spark, from_tables(early, lines_df.join(early, "file_id", "left_semi")), dims, store, RUN1).run()
    assert _monthly(store) == {(1, "2023-03"): Decimal("200.00"), (2, "2023-03"): Decimal("200.00"), (1, "2023-04"): Decimal("4.50")}
    SalesBatchJob(spark, from_tables(files_df, lines_df), dims, store, RUN2).run()
    assert _monthly(store) == EXPECTED_MONTHLY


def test_guards(spark, scratch):
    dims = golden.dimensions(spark)
    only_notes = {k: v for k, v in golden.OBJECTS.items() if k.endswith(".txt") or k.endswith("empty.csv")}
    with pytest.raises(NoAcceptedFile):
        SalesBatchJob(spark, golden.landing(spark, only_notes), dims, SalesStore(spark, scratch + "/a"), RUN1).run()
    nothing = {k: v for k, v in golden.OBJECTS.items() if k.endswith("empty.csv")}
    with pytest.raises(NothingListed):
        SalesBatchJob(spark, golden.landing(spark, nothing), dims, SalesStore(spark, scratch + "/b"), RUN1).run()


def test_strict_run_fails_before_publishing(spark, scratch):
    bad = dict(golden.OBJECTS)
    bad[f"{golden.PREFIX}/2023/05/bad.csv"] = (golden.HEADER_ONLY_CSV + "1,121,tea,05/03/2023,1,NA,1,1\n", RUN1)
    store = SalesStore(spark, scratch)
    job = SalesBatchJob(spark, golden.landing(spark, bad), golden.dimensions(spark), store, RUN1, strict=True)
    with pytest.raises(Exception, match="unparseable"):
        job.run()
    assert store.customer_monthly().count() == 0
    assert store.closed_runs().count() == 0


def test_same_run_time_retry_cannot_expose_a_stopped_attempt(spark, scratch):
    store = SalesStore(spark, scratch)
    dims = golden.dimensions(spark)
    files, lines = golden.landing_rows(golden.OBJECTS)
    files_df = spark.createDataFrame(files, "file_id bigint, file_location string, file_name string, modified_at timestamp")
    lines_df = spark.createDataFrame(lines, "file_id bigint, line_no bigint, line string")
    base_only = files_df.where(F.col("file_name") == "base.csv")
    # Attempt 1 at RUN1 loads base.csv and stops before publishing.
    first = SalesBatchJob(spark, from_tables(base_only, lines_df.join(base_only, "file_id", "left_semi")), dims, store, RUN1)
    first.plan().quarantine().open_ledger().load()
    # A later run takes base.csv and closes it.
    SalesBatchJob(spark, from_tables(base_only, lines_df.join(base_only, "file_id", "left_semi")), dims, store, RUN2).run()
    # A retry at RUN1 takes the remaining files, which share months with base.csv.
    retry = SalesBatchJob(spark, from_tables(files_df, lines_df), dims, store, RUN1)
    assert retry.run_id != first.run_id
    retry.run()
    assert _monthly(store) == EXPECTED_MONTHLY
