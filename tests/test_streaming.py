"""The incremental job equals the batch result, also after a stop in mid-batch."""

import os
from dataclasses import replace
from datetime import datetime, timezone

import golden
from pyspark.sql import functions as F

from tillflow.operators import enrich as eo
from tillflow.plans.ingest import ingest
from tillflow.plans.store import SalesStore
from tillflow.schema import ENRICHED_COLUMNS
from tillflow.streaming.incremental import IncrementalSalesJob, arrivals_from_table, closed_fact


# Landed files come from the made-up golden landing area.


class Stop(RuntimeError):
    pass


class StopOnce(IncrementalSalesJob):
    def _rebuild_customer_months(self, run_id):
        super()._rebuild_customer_months(run_id)
        if not getattr(self, "stopped", False):
            self.stopped = True
            raise Stop("stop between sales and ledger close")


def _arrivals(spark, path, wave):
    files, _ = golden.landing_rows(golden.OBJECTS)
    cut = datetime(2023, 5, 1, tzinfo=timezone.utc)
    chosen = [f for f in files if (f[3] < cut) == (wave == 0)]
    spark.createDataFrame(chosen, "file_id bigint, file_location string, file_name string, modified_at timestamp").coalesce(1).write.mode("append").parquet(path)


def _expected(spark):
    d = golden.dimensions(spark)
    enriched = eo.enrich_sales(ingest(spark, golden.landing(spark)).conformed(), d.shoppers, d.shops, d.sales_team)
    return sorted(tuple(r) for r in enriched.select(*ENRICHED_COLUMNS).collect())


def _job(spark, scratch, cls=IncrementalSalesJob):
    _, lines = golden.landing_rows(golden.OBJECTS)
    lines_df = spark.createDataFrame(lines, "file_id bigint, line_no bigint, line string")
    return cls(spark, lines_df, golden.dimensions(spark), SalesStore(spark, scratch + "/store"), scratch + "/cp", monthly=True)


def test_waves_equal_batch(spark, scratch):
    path = scratch + "/arrivals"
    _arrivals(spark, path, 0)
    _job(spark, scratch).run_available(arrivals_from_table(spark, path, 1))
    _arrivals(spark, path, 1)
    job = _job(spark, scratch)
    job.run_available(arrivals_from_table(spark, path, 1))
    assert sorted(tuple(r) for r in closed_fact(job.store).select(*ENRICHED_COLUMNS).collect()) == _expected(spark)


def test_stop_mid_batch_then_restart(spark, scratch):
    path = scratch + "/arrivals"
    _arrivals(spark, path, 0)
    try:
        _job(spark, scratch, StopOnce).run_available(arrivals_from_table(spark, path, 1))
    except Exception as err:
        assert "stop between sales" in str(err)
    _arrivals(spark, path, 1)
    job = _job(spark, scratch)
    job.run_available(arrivals_from_table(spark, path, 1))
    assert sorted(tuple(r) for r in closed_fact(job.store).select(*ENRICHED_COLUMNS).collect()) == _expected(spark)
    monthly = {(r.customer_id, r.sales_date_month): r.total_sales for r in job.store.customer_monthly().collect()}
    assert len(monthly) == 4


def test_stream_of_objects_in_storage(spark, scratch):
    import os
    import time

    from tillflow.sources.landing import lines_of_files
    from tillflow.streaming.incremental import arrivals_from_storage

    root = os.path.join(scratch, "landing")
    items = sorted(golden.OBJECTS.items(), key=lambda kv: kv[1][1])

    def land(batch):
        for location, (text, _) in batch:
            path = os.path.join(root, location.split("incoming/", 1)[1].replace("base.csv", "base [1].csv"))
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "w", encoding="utf-8", newline="") as fh:
                fh.write(text)
            time.sleep(0.01)

    land(items[:3])
    store = SalesStore(spark, scratch + "/store")
    job = IncrementalSalesJob(spark, lines_of_files, golden.dimensions(spark), store, scratch + "/cp")
    job.run_available(arrivals_from_storage(spark, root, max_files_per_trigger=2))
    land(items[3:])
    job.run_available(arrivals_from_storage(spark, root, max_files_per_trigger=2))
    got = sorted(tuple(r) for r in closed_fact(store).select(*ENRICHED_COLUMNS).collect())
    assert got == _expected(spark)
    assert store.quarantine().count() == 2


def test_two_streams_share_a_store_and_a_moved_customer_keeps_one_row(spark, scratch):
    first, second = _job(spark, scratch), _job(spark, scratch)
    for job, wave in ((first, 0), (second, 1)):
        _arrivals(spark, f"{scratch}/arrivals-{wave}", wave)
        job.checkpoint += str(wave)
    first.run_available(arrivals_from_table(spark, f"{scratch}/arrivals-0"))
    moved = second.dims.shoppers.withColumn("address", F.lit("a new address"))
    second.dims = replace(second.dims, shoppers=moved)
    second.run_available(arrivals_from_table(spark, f"{scratch}/arrivals-1"))
    sold = closed_fact(second.store)
    assert sold.count() == len(_expected(spark))
    months = second.store.customer_monthly().collect()
    assert len({(r.customer_id, r.sales_date_month) for r in months}) == len(months)
    assert sum(r.total_sales or 0 for r in months) == sold.agg(F.sum("total_cost")).first()[0]


def test_renewed_checkpoint_neither_loses_nor_doubles_sales(spark, scratch):
    path = scratch + "/arrivals"
    _arrivals(spark, path, 0)
    _arrivals(spark, path, 1)
    expected = _expected(spark)
    for attempt, files_per_batch in enumerate((None, 1)):
        job = _job(spark, scratch)
        job.run_available(arrivals_from_table(spark, path, files_per_batch))
        assert sorted(tuple(r) for r in closed_fact(job.store).select(*ENRICHED_COLUMNS).collect()) == expected
        # The checkpoint is lost, and a new one is made at the same place.
        os.rename(job.checkpoint, f"{job.checkpoint}-lost-{attempt}")
