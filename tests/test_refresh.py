"""A refresh leaves the marts as if all sales had met the present dimensions. Sales come from the made-up golden landing area."""

from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import functions as F

import golden
from tillflow.plans.batch import SalesBatchJob
from tillflow.plans.refresh import refresh_dimensions
from tillflow.plans.store import SalesStore
from tillflow.plans.withdraw import withdraw_file

RUN = datetime(2025, 1, 1, tzinfo=timezone.utc)
DAY = timedelta(days=1)


def _marts(store):
    details = [store.snapshot(mart).drop("version") for mart in ("customer_detail_mart", "sales_team_detail_mart")]
    return [Counter(map(str, mart.collect())) for mart in (store.customer_monthly(), store.sales_team_monthly(), *details)]


def _run(spark, root, dims, objects=golden.OBJECTS, when=RUN):
    store = SalesStore(spark, root)
    SalesBatchJob(spark, golden.landing(spark, objects), dims, store, when).run()
    return store


def _earlier(dims):
    """Customer 1, store 122 and salesperson 2 are not known yet, and addresses differ."""
    return replace(
        dims,
        shoppers=dims.shoppers.where("customer_id != 1").withColumn("address", F.lit("old address")),
        shops=dims.shops.where("id != 122"),
        sales_team=dims.sales_team.where("id != 2").withColumn("pincode", F.lit(None).cast("string")),
    )


def test_refresh_equals_a_run_with_present_dimensions(spark, scratch):
    dims = golden.dimensions(spark)
    expected = _marts(_run(spark, f"{scratch}/now", dims))
    store = _run(spark, f"{scratch}/then", _earlier(dims))
    before, version = _marts(store), store.versions().first().version
    assert before != expected
    assert refresh_dimensions(store, dims, RUN + DAY)
    assert _marts(store) == expected
    assert Counter(map(str, store.snapshot("customer_detail_mart", version).drop("version").collect())) == before[2]
    files = set(Path(scratch).rglob("*"))
    assert not refresh_dimensions(store, dims, RUN + 2 * DAY) and set(Path(scratch).rglob("*")) == files


def test_refresh_between_runs_and_withdrawals(spark, scratch):
    dims = golden.dimensions(spark)
    (first, *_), (second, *_) = sorted(golden.OBJECTS.items())[:2]
    one = {first: golden.OBJECTS[first]}
    store = _run(spark, f"{scratch}/a", _earlier(dims), one)
    assert refresh_dimensions(store, _earlier(dims), RUN + DAY)  # nobody new: what is unknown stays aside
    _run(spark, f"{scratch}/a", _earlier(dims), golden.OBJECTS, RUN + 2 * DAY)
    assert withdraw_file(store, _earlier(dims), second, RUN + 3 * DAY)
    assert refresh_dimensions(store, dims, RUN + 4 * DAY)
    rest = {location: item for location, item in golden.OBJECTS.items() if location != second}
    assert _marts(store) == _marts(_run(spark, f"{scratch}/b", dims, rest))


def test_nothing_to_refresh_in_an_empty_store(spark, scratch):
    assert not refresh_dimensions(SalesStore(spark, scratch), golden.dimensions(spark), RUN)
