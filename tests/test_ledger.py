from datetime import datetime, timezone

from tillflow.operators import ledger as lo

# Ledger rows and object locations below are made up for the test.
T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
T1 = datetime(2024, 1, 2, tzinfo=timezone.utc)
LOC = "s3a://landing.test/a.csv"


def _ledger(spark, rows):
    return spark.createDataFrame(
        rows,
        "id bigint, file_name string, file_location string, created_date timestamp, "
        "updated_date timestamp, status string",
    )


def test_latest_state_orders_by_time_then_closed_first(spark):
    ledger = _ledger(
        spark,
        [
            (1, "a.csv", LOC, T0, None, "A"),
            (2, "a.csv", LOC, T1, None, "A"),
            (3, "a.csv", LOC, T1, T1, "I"),
            (4, "b.csv", "b.csv", T0, None, "A"),
            (5, "c.csv", "s3a://landing.test/c.csv", T1, None, "A"),
        ],
    )
    got = {r.file_location: r.status for r in lo.latest_state(ledger).collect()}
    assert got == {LOC: "I", "b.csv": "A", "s3a://landing.test/c.csv": "A"}


def test_stale_and_pending(spark):
    ledger = _ledger(
        spark,
        [(1, "a.csv", LOC, T0, T0, "I"), (2, "c.csv", "s3a://landing.test/c.csv", T1, None, "A"), (3, "d.csv", "d.csv", T0, None, "A")],
    )
    manifest = spark.createDataFrame(
        [(LOC, "a.csv", T0), ("s3a://landing.test/c.csv", "c.csv", T0), ("s3a://landing.test/d.csv", "d.csv", T0)],
        "file_location string, file_name string, modified_at timestamp",
    )
    latest = lo.latest_state(ledger)
    assert [r.file_name for r in lo.stale_files(manifest, latest).collect()] == ["c.csv"]
    assert sorted(r.file_name for r in lo.pending_files(manifest, latest).collect()) == ["c.csv", "d.csv"]


def test_open_rows_have_new_unique_ids(spark):
    ledger = _ledger(spark, [(41, "a.csv", LOC, T0, T0, "I")])
    files = spark.createDataFrame([(f"f{i}.csv", f"s3a://x/f{i}.csv") for i in range(50)], "file_name string, file_location string").repartition(4)
    rows = lo.open_rows(files, ledger, T1).collect()
    ids = [r.id for r in rows]
    assert len(set(ids)) == 50 and min(ids) > 41
    assert {r.status for r in rows} == {"A"} and {r.updated_date for r in rows} == {None}
