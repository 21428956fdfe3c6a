from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tillflow.sinks import files as sink


# All rows in these tests are made up for the test.


def test_partitioned_rewrite_keeps_other_months(spark, scratch):
    path = f"{scratch}/mart"
    df = spark.createDataFrame(
        [("2023-01", 1, 10), ("2023-02", 1, 20), (None, 2, 5)], "sales_month string, store_id bigint, v int"
    )
    sink.write_partitioned(df, path, ["sales_month", "store_id"])
    sink.write_partitioned(spark.createDataFrame([("2023-02", 1, 99)], df.schema), path, ["sales_month", "store_id"])
    back = {(r.sales_month, r.v) for r in spark.read.parquet(path).collect()}
    assert back == {("2023-01", 10), ("2023-02", 99), (None, 5)}
    plan = spark.read.parquet(path).where(F.col("sales_month") == "2023-01")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sales_month" in plan


def test_publish_keeps_versions_and_refuses_rewrite(spark, scratch):
    t1 = datetime(2025, 1, 1, tzinfo=timezone.utc)
    t2 = datetime(2025, 2, 1, tzinfo=timezone.utc)
    v1 = sink.publish_snapshot({"m": spark.range(3)}, scratch, t1)
    v2 = sink.publish_snapshot({"m": spark.range(5)}, scratch, t2)
    assert v2 == 1738368000000
    assert sink.read_snapshot(spark, scratch, "m", v1).count() == 3
    assert sink.read_snapshot(spark, scratch, "m").count() == 5
    with pytest.raises(Exception):
        sink.publish_snapshot({"m": spark.range(1)}, scratch, t1)
    assert sink.read_snapshot(spark, scratch, "m", v1).count() == 3


def test_roster_csv_has_header(spark, scratch):
    detail = spark.createDataFrame(
        [(1, "Sam", "One", 121), (1, "Sam", "One", 121), (1, "Sam", "One", 122), (2, "Tia", None, 121)],
        "sales_person_id bigint, sales_person_first_name string, sales_person_last_name string, store_id bigint",
    )
    detail.write.parquet(f"{scratch}/mart")
    back = sink.export_roster(spark, f"{scratch}/mart", f"{scratch}/csv")
    assert sorted(tuple(r) for r in back.collect()) == [(1, "Sam One", 121), (1, "Sam One", 122), (2, None, 121)]
    first_lines = {r.value for r in spark.read.text(f"{scratch}/csv").collect()}
    assert "sales_person_id,sales_person_name,store_id" in first_lines
