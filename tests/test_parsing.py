from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions.parsing import parse_iso_date, parse_money, parse_whole_number

# Values made up for the test, including deliberately unparseable ones.
CASES = [
    # text, whole number, money, date
    ("42", 42, Decimal("42.00"), None),
    (" 42", 42, Decimal("42.00"), None),
    ("+7", 7, Decimal("7.00"), None),
    ("-3", -3, Decimal("-3.00"), None),
    ("42.0", None, Decimal("42.00"), None),
    ("12.345", None, None, None),
    ("1e3", None, None, None),
    ("NA", None, None, None),
    ("two", None, None, None),
    ("3 pcs", None, None, None),
    ("[1, 2, 3]", None, None, None),
    ("99999999999999999999", None, None, None),
    ("2023-02-28", None, None, date(2023, 2, 28)),
    ("2023-02-30", None, None, None),
    ("05/03/2023", None, None, None),
    ("2023-3-5", None, None, None),
    (None, None, None, None),
]


def test_parsers(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "s string")
    rows = df.select(
        parse_whole_number(F.col("s"), T.LongType()).alias("n"),
        parse_money(F.col("s")).alias("m"),
        parse_iso_date(F.col("s")).alias("d"),
    ).collect()
    for case, row in zip(CASES, rows):
        assert (row.n, row.m, row.d) == case[1:], case[0]


def test_quantity_out_of_int_range(spark):
    df = spark.createDataFrame([("3000000000",)], "s string")
    assert df.select(parse_whole_number(F.col("s"), T.IntegerType())).first()[0] is None


def test_trailing_line_ends_are_not_part_of_a_value(spark):
    row = spark.range(1).select(parse_whole_number(F.lit("42\r")), parse_money(F.lit("1.5\n")), parse_iso_date(F.lit("2024-01-01\r"))).first()
    assert tuple(row) == (None, None, None)
