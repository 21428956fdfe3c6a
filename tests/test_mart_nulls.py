"""NULL dates and costs in the customer marts (rows made up for the test)."""

from datetime import date
from decimal import Decimal

from tillflow.operators.marts import customer_daily_sales, customer_month_total, customer_monthly_sales

ROWS = [
    (1, "Ada", "North", "1 Hill Rd", "111", "900", date(2023, 3, 3), Decimal("10.00")),
    (1, "Ada", "North", "1 Hill Rd", "111", "900", date(2023, 3, 3), Decimal("10.00")),
    (1, "Ada", "North", "1 Hill Rd", "111", "900", date(2023, 3, 9), None),
    (1, "Ada", "North", "1 Hill Rd", "111", "900", None, Decimal("5.00")),
    (2, "Ben", None, None, None, None, date(2023, 4, 1), None),
]
SCHEMA = (
    "customer_id bigint, first_name string, last_name string, address string, pincode string, "
    "phone_number string, sales_date date, total_cost decimal(10,2)"
)


def test_monthly_daily_and_month_total(spark):
    detail = spark.createDataFrame(ROWS, SCHEMA)
    monthly = {(r.customer_id, r.sales_date_month): (r.full_name, r.total_sales) for r in customer_monthly_sales(detail).collect()}
    assert monthly == {
        (1, "2023-03"): ("Ada North", Decimal("20.00")),
        (1, None): ("Ada North", Decimal("5.00")),
        (2, "2023-04"): (None, None),
    }
    daily = {(r.customer_id, r.sales_date): r.total_sales for r in customer_daily_sales(detail).collect()}
    assert daily == {
        (1, date(2023, 3, 3)): Decimal("20.00"),
        (1, date(2023, 3, 9)): None,
        (1, None): Decimal("5.00"),
        (2, date(2023, 4, 1)): None,
    }
    totals = [(r.sales_date_month, r.month_total) for r in customer_month_total(detail).collect()]
    assert sorted(totals, key=repr) == sorted(
        [("2023-03", Decimal("20.00"))] * 3 + [(None, Decimal("5.00")), ("2023-04", None)], key=repr
    )
