"""Incentive payments add up to what is due, on a made-up monthly mart."""

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from tillflow.plans.settlement import settle_incentives
from tillflow.plans.store import CLOSE_PHASE, SALES_TEAM_MONTHLY_SCHEMA, SalesStore
from tillflow.schema import LEDGER_SCHEMA

RUN = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _close_month(spark, store, number, incentives):
    """A closed run that leaves these incentives (store, person, name, amount, month)."""
    rows = [(shop, person, name, Decimal(100), amount and Decimal(amount), month) for shop, person, name, amount, month in incentives]
    store.write_monthly(spark.createDataFrame(rows, SALES_TEAM_MONTHLY_SCHEMA), "sales_team_monthly", "sales_month", f"r{number}")
    store.write_ledger(spark.createDataFrame([(number, "a.csv", "a.csv", RUN, RUN, "I")], LEDGER_SCHEMA), f"r{number}", CLOSE_PHASE)


def test_settlements_pay_differences_once(spark, scratch):
    store = SalesStore(spark, scratch)
    _close_month(spark, store, 1, [(1, 7, "A B", "5.00", "2024-01"), (1, 8, None, "0.00", "2024-01"), (1, 7, "A B", "2.00", None)])
    first = {(r.sales_person_id, r.sales_month): r.settlement for r in settle_incentives(store, RUN).collect()}
    assert first == {(7, "2024-01"): Decimal(5), (7, None): Decimal(2)}
    _close_month(spark, store, 2, [(1, 7, "A C", "0.00", "2024-01"), (1, 8, None, "6.00", "2024-01"), (1, 9, "X Y", None, "2024-01")])
    second = {tuple(r) for r in settle_incentives(store, RUN).collect()}
    assert second == {
        (1, 7, "A C", "2024-01", Decimal(5), Decimal(0), Decimal(-5)),
        (1, 8, None, "2024-01", Decimal(0), Decimal(6), Decimal(6)),
    }
    assert settle_incentives(store, RUN).isEmpty()
    assert store.incentive_payments().agg(F.sum("settlement")).first()[0] == Decimal(8)
