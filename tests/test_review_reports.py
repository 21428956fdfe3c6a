"""Reports on products and late files, on a few made-up sales."""

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

import golden
from tillflow.operators import files as fo
from tillflow.operators import marts as mo
from tillflow.plans import retail
from tillflow.plans.retail_runs import validate_landing
from tillflow.plans.store import SalesStore
from tillflow.plans.teams import manager_team_sales


def test_products_per_month(spark):
    sales = spark.createDataFrame(
        [
            (" Tea", date(2024, 1, 2), 2, Decimal("4.00")),
            ("tea ", date(2024, 1, 9), -1, Decimal("-2.00")),
            ("TEA", None, None, None),
            ("Thé", date(2024, 1, 2), 1, Decimal("3.00")),
            (None, date(2024, 2, 1), 1, None),
        ],
        "product_name string, sales_date date, quantity int, total_cost decimal(10,2)",
    )
    products = spark.createDataFrame([(7, "tea"), (3, "Tea "), (4, None), (5, "milk")], "id long, name string")
    rows = {tuple(r) for r in mo.product_monthly_sales(sales, products).collect()}
    assert rows == {
        (3, "Tea ", "2024-01", 1, Decimal("2.00")),
        (3, "Tea ", None, None, None),
        (None, "thé", "2024-01", 1, Decimal("3.00")),
        (None, None, "2024-02", 1, None),
    }


def test_late_sales(spark):
    landed = datetime(2024, 3, 31, 23, 30, tzinfo=timezone.utc)
    files = spark.createDataFrame([(1, landed), (2, landed)], "file_id long, modified_at timestamp")
    sales = spark.createDataFrame(
        [
            (1, "a", date(2024, 2, 29), Decimal("1.50")),
            (1, "a", date(2024, 2, 29), Decimal("1.50")),
            (1, "a", date(2024, 2, 1), None),
            (1, "a", date(2024, 1, 1), None),
            (1, "a", date(2024, 3, 1), Decimal("9.00")),
            (1, "a", None, Decimal("9.00")),
            (2, "b", date(2024, 3, 30), Decimal("9.00")),
        ],
        "file_id long, file_location string, sales_date date, total_cost decimal(10,2)",
    )
    day = date(2024, 3, 31)
    assert {tuple(r) for r in mo.late_sales(sales, files).collect()} == {
        ("a", day, "2024-02", 3, Decimal("3.00")),
        ("a", day, "2024-01", 1, None),
    }


def test_team_sales_count_everyone_below_once(spark):
    # 1 leads 2, who leads 3; 4 and 5 lead each other; 6 names themselves, 7 someone unknown.
    staff = [(1, None, "A", "A"), (2, 1, "B", None), (3, 2, "C", "C"), (4, 5, "D", "D"), (5, 4, "E", "E"), (6, 6, "F", "F"), (7, 99, "G", "G")]
    sales_team = spark.createDataFrame(staff, "id long, manager_id long, first_name string, last_name string")
    sales = [(3, "2024-01", 1), (3, "2024-01", 1), (2, "2024-01", None), (1, None, 5), (4, "2024-01", 7), (5, "2024-01", 8), (6, "2024-01", 9), (2, "2024-02", None)]
    detail = spark.createDataFrame(
        [(person, month, cost and Decimal(cost)) for person, month, cost in sales],
        "sales_person_id long, sales_month string, total_cost decimal(10,2)",
    )
    assert {tuple(r) for r in manager_team_sales(detail, sales_team).collect()} == {
        (1, "A A", "2024-01", Decimal(2)),
        (1, "A A", None, Decimal(5)),
        (1, "A A", "2024-02", None),
        (2, None, "2024-01", Decimal(2)),
        (2, None, "2024-02", None),
        (4, "D D", "2024-01", Decimal(15)),
        (5, "E E", "2024-01", Decimal(15)),
    }


def test_quarantine_history_numbers_runs_and_keeps_one_copy(spark, scratch):
    store = SalesStore(spark, scratch)
    runs = [datetime(2024, 1, day, tzinfo=timezone.utc) for day in (9, 2, 9)]
    for run_time in runs:
        validate_landing(golden.landing(spark), store, run_time)
    rows = fo.quarantine_history(store.quarantine()).collect()
    days = {}
    for row in sorted(rows, key=lambda r: r.occurrence):
        days.setdefault(row.file_location, []).append((row.run_time.day, row.occurrence))
    assert len(days) == 2 and all(seen == [(2, 1), (9, 2)] for seen in days.values())


def test_products_account_for_all_sales(spark, data_root):
    folder = f"{data_root}/sf0.001"
    total = [
        report(spark, folder).agg(F.sum("total_sales")).first()[0]
        for report in (retail.product_monthly_sales, retail.customer_monthly_sales)
    ]
    assert total[0] == total[1] > 0
