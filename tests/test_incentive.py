"""Incentive rules on hand-made monthly totals (made up for the test)."""

from decimal import Decimal

from tillflow.operators.marts import sales_team_incentive

ROWS = [
    (121, 1, "A One", "2023-03", None),
    (121, 2, "B Two", "2023-03", Decimal("100.00")),
    (121, 3, "C Three", "2023-03", Decimal("100.00")),
    (121, 4, "D Four", "2023-03", Decimal("50.00")),
    (122, 5, "E Five", "2023-03", Decimal("-334.50")),
    (122, 6, "F Six", None, Decimal("10.10")),
]
SCHEMA = "store_id bigint, sales_person_id bigint, full_name string, sales_month string, total_sales decimal(18,2)"


def _incentives(spark, top_n):
    df = sales_team_incentive(spark.createDataFrame(ROWS, SCHEMA), Decimal("0.05"), top_n)
    return {r.sales_person_id: r.incentive for r in df.collect()}


def test_ties_share_places_and_null_takes_none(spark):
    got = _incentives(spark, 2)
    assert got == {
        1: None,
        2: Decimal("5.00"),
        3: Decimal("5.00"),
        4: Decimal("0.00"),
        5: Decimal("-16.73"),
        6: Decimal("0.51"),
    }


def test_flat_rate_rounds_half_away_from_zero(spark):
    got = _incentives(spark, None)
    assert got[5] == Decimal("-16.73") and got[4] == Decimal("2.50") and got[1] is None
