"""Withdrawing a file leaves the marts as if it had never landed. Sales come from the made-up golden landing area."""

from collections import Counter
from datetime import datetime, timedelta, timezone

import golden
from tillflow.operators import files as fo
from tillflow.plans.batch import SalesBatchJob
from tillflow.plans.store import SalesStore
from tillflow.plans.withdraw import withdraw_file

RUN = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _marts(store):
    marts = store.customer_monthly(), store.sales_team_monthly(), store.snapshot("customer_detail_mart").drop("version")
    return [Counter(map(str, mart.collect())) for mart in marts]


def _run(spark, root, objects, when=RUN):
    store = SalesStore(spark, root)
    job = SalesBatchJob(spark, golden.landing(spark, objects), golden.dimensions(spark), store, when)
    job.run()
    return store, job


def test_each_file_can_be_withdrawn(spark, scratch):
    dims = golden.dimensions(spark)
    verdicts = fo.file_verdicts(fo.profile_files(golden.landing(spark)))
    accepted = sorted(row.file_location for row in verdicts.where("verdict = 'accepted'").collect())
    for i, gone in enumerate(accepted[:2]):
        store, _ = _run(spark, f"{scratch}/{i}", golden.OBJECTS)
        before = _marts(store)
        assert not withdraw_file(store, dims, "nowhere.csv", RUN + timedelta(days=1)) and _marts(store) == before
        assert withdraw_file(store, dims, gone, RUN + timedelta(days=1))
        rest = {location: item for location, item in golden.OBJECTS.items() if location != gone}
        expected = _marts(_run(spark, f"{scratch}/{i}-rest", rest)[0])
        assert _marts(store) == expected != before
        assert not withdraw_file(store, dims, gone, RUN + timedelta(days=2)) and _marts(store) == expected
        assert _run(spark, f"{scratch}/{i}", golden.OBJECTS, RUN + timedelta(days=3))[1].nothing_to_do


def test_withdrawing_the_only_file_of_a_run_publishes_an_empty_version(spark, scratch):
    first = sorted(golden.OBJECTS)[0]
    store, job = _run(spark, scratch, {first: golden.OBJECTS[first]})
    assert store.snapshot("customer_detail_mart").count() > 0
    assert withdraw_file(store, golden.dimensions(spark), first, RUN + timedelta(days=1))
    assert store.snapshot("customer_detail_mart").count() == store.snapshot("sales_team_detail_mart").count() == 0
    assert store.snapshot("customer_detail_mart", job.version).count() > 0
    assert [r.customer_detail_mart_rows > 0 for r in store.versions().orderBy("version").collect()] == [True, False]


def test_two_runs_of_one_time_keep_their_versions_apart(spark, scratch):
    first, second = sorted(golden.OBJECTS)[:2]
    store, early = _run(spark, scratch, {first: golden.OBJECTS[first]})
    sold = store.snapshot("customer_detail_mart").count()
    _, late = _run(spark, scratch, {location: golden.OBJECTS[location] for location in (first, second)})
    assert late.version == early.version + 1
    assert store.snapshot("customer_detail_mart", early.version).count() == sold
    assert store.snapshot("customer_detail_mart").count() == late.run_fact.count()
