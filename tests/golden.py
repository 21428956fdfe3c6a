"""A small landing area built in the tests, with the awkward cases on purpose.

All names, people and values here are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans.batch import Dimensions
from tillflow.sources.landing import LandingArea, from_tables

PREFIX = "s3a://landing.test/incoming"

BASE_CSV = """customer_id,store_id,product_name,sales_date,sales_person_id,price,quantity,total_cost
1,121,sugar,2023-03-03,1,50,2,100
1,121,sugar,2023-03-03,1,50,2,100
2,121,oats,2023-03-31,2,200,1,200
1,122,soap,2023-04-01,4,1.5,3,4.5
99,121,sugar,2023-03-05,1,50,1,50
1,999,sugar,2023-03-05,1,50,1,50
1,121,sugar,2023-03-05,77,50,1,50
"""

EXTRA_CSV = """store_id,customer_id,product_name,sales_date,sales_person_id,price,quantity,total_cost,payment_mode,coupon
122,2,oil,2023-04-02,4,110,1,110,UPI,007
122,2,oil,2023-04-02,4,110,2,220,,
121,1,salt,2023-04-09,1,20,1,20,cash,
121,1,salt,2023-04-09,2,20,2,40,,010
"""

HEADER_ONLY_CSV = "customer_id,store_id,product_name,sales_date,sales_person_id,price,quantity,total_cost\n"

MISSING_CSV = """customer_id,product_name,sales_date,sales_person_id,price,quantity,total_cost,payment_mode
3,sugar,2023-03-03,"[1, 2, 3]",50,2,100,cash
"""

OBJECTS: dict[str, tuple[str, datetime]] = {
    f"{PREFIX}/2023/03/base.csv": (BASE_CSV, datetime(2023, 4, 1, tzinfo=timezone.utc)),
    f"{PREFIX}/2023/04/extra.csv": (EXTRA_CSV, datetime(2024, 2, 1, tzinfo=timezone.utc)),
    f"{PREFIX}/manual/header_only.csv": (HEADER_ONLY_CSV, datetime(2023, 5, 1, tzinfo=timezone.utc)),
    f"{PREFIX}/manual/missing.csv": (MISSING_CSV, datetime(2023, 5, 2, tzinfo=timezone.utc)),
    f"{PREFIX}/manual/notes.txt": ("any text\n", datetime(2023, 5, 3, tzinfo=timezone.utc)),
    f"{PREFIX}/manual/empty.csv": ("", datetime(2023, 5, 4, tzinfo=timezone.utc)),
}


def landing_rows(objects: dict[str, tuple[str, datetime]]):
    files, lines = [], []
    for file_id, (location, (text, modified)) in enumerate(sorted(objects.items()), start=1):
        files.append((file_id, location, location.rsplit("/", 1)[-1], modified))
        if text:
            body = text[:-1] if text.endswith("\n") else text
            for no, line in enumerate(body.split("\n")):
                lines.append((file_id, no, line))
    return files, lines


def landing(spark: SparkSession, objects: dict[str, tuple[str, datetime]] = OBJECTS) -> LandingArea:
    files, lines = landing_rows(objects)
    files_df = spark.createDataFrame(
        files, "file_id bigint, file_location string, file_name string, modified_at timestamp"
    )
    lines_df = spark.createDataFrame(lines, "file_id bigint, line_no bigint, line string")
    return from_tables(files_df, lines_df)


def dimensions(spark: SparkSession) -> Dimensions:
    shoppers = spark.createDataFrame(
        [
            (1, "Ada", "North", "1 Hill Rd", "111111", "9000000001", date(2020, 1, 1)),
            (2, "Ben", None, "2 Vale St", None, None, None),
            (3, "Cy", "West", "3 Moor Ln", "333333", "9000000003", date(2021, 1, 1)),
        ],
        "customer_id bigint, first_name string, last_name string, address string, pincode string, "
        "phone_number string, customer_joining_date date",
    )
    shops = spark.createDataFrame(
        [
            (121, "Market Sq", "560001", "Mia Manager", date(2019, 1, 1), None),
            (122, "Dock Rd", None, "Raj Boss ", date(2019, 6, 1), "good"),
        ],
        "id bigint, address string, store_pincode string, store_manager_name string, "
        "store_opening_date date, reviews string",
    )
    team = spark.createDataFrame(
        [
            (1, "Sam", "One", 10, "N", "A St", "100001", date(2020, 1, 1)),
            (2, "Tia", "Two", 10, "N", "B St", "100002", date(2020, 2, 1)),
            (4, "Uma", "Four", 10, "N", None, None, date(2020, 4, 1)),
            (10, "Val", "Lead", None, "Y", "C St", "100010", date(2018, 1, 1)),
        ],
        "id bigint, first_name string, last_name string, manager_id bigint, is_manager string, "
        "address string, pincode string, joining_date date",
    )
    products = spark.createDataFrame(
        [(1, "sugar", Decimal("50.00"), Decimal("45.00"), None, None, None)],
        "id bigint, name string, current_price decimal(10,2), old_price decimal(10,2), "
        "created_date timestamp, updated_date timestamp, expiry_date date",
    )
    return Dimensions(shoppers, shops, team, products)


def collect_set(df: DataFrame) -> list:
    return sorted((tuple(r) for r in df.collect()), key=repr)
