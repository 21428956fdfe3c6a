"""Month totals write only the columns they return. The sale is made up."""

from tillflow.plans import retail
from tillflow.schema import CUSTOMER_DETAIL_COLUMNS, ENRICHED_COLUMNS


def test_stores_only_customer_details(spark, monkeypatch):
    values = {"customer_id": "1L", "sales_date": "date'2024-05-02'", "total_cost": "cast(2.50 as decimal(10,2))"}
    sale = spark.range(3).selectExpr(*[f"{values.get(name, 'string(1)')} as {name}" for name in ENRICHED_COLUMNS])
    monkeypatch.setattr(retail, "enriched_sales", lambda *_: sale)
    read = []
    whole = retail.mo.customer_detail_mart
    monkeypatch.setattr(retail.mo, "customer_detail_mart", lambda sales: read.append(sales.columns) or whole(sales))
    rows = retail.customer_month_total(spark, "unused").collect()
    assert read == [list(CUSTOMER_DETAIL_COLUMNS)]
    assert [str(row.month_total) for row in rows] == ["7.50"] * 3
