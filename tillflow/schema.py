"""Column names and types of the sales data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight columns every landed sales file must carry, in canonical order.
MANDATORY_COLUMNS: tuple[str, ...] = (
    "customer_id",
    "store_id",
    "product_name",
    "sales_date",
    "sales_person_id",
    "price",
    "quantity",
    "total_cost",
)

MONEY = T.DecimalType(10, 2)
TOTAL = T.DecimalType(18, 2)

# Canonical typed sales fact: the mandatory columns plus the folded extras.
SALES_TYPES: dict[str, T.DataType] = {
    "customer_id": T.LongType(),
    "store_id": T.LongType(),
    "product_name": T.StringType(),
    "sales_date": T.DateType(),
    "sales_person_id": T.LongType(),
    "price": MONEY,
    "quantity": T.IntegerType(),
    "total_cost": MONEY,
    "additional_columns": T.StringType(),
}

SALES_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SALES_TYPES.items()])

SALE_KEEP_COLUMNS: tuple[str, ...] = (
    "customer_id",
    "store_id",
    "sales_person_id",
    "sales_date",
    "total_cost",
    "additional_columns",
)

CUSTOMER_COLUMNS: tuple[str, ...] = ("first_name", "last_name", "address", "pincode", "phone_number")

STORE_COLUMNS: tuple[str, ...] = ("store_address", "store_manager_name")

SALES_PERSON_COLUMNS: tuple[str, ...] = (
    "sales_person_first_name",
    "sales_person_last_name",
    "sales_person_address",
    "sales_person_pincode",
    "manager_id",
    "is_manager",
    "joining_date",
)

ENRICHED_COLUMNS: tuple[str, ...] = (
    SALE_KEEP_COLUMNS + CUSTOMER_COLUMNS + STORE_COLUMNS + SALES_PERSON_COLUMNS
)

CUSTOMER_DETAIL_COLUMNS: tuple[str, ...] = (
    "customer_id",
    "first_name",
    "last_name",
    "address",
    "pincode",
    "phone_number",
    "sales_date",
    "total_cost",
)

SALES_TEAM_DETAIL_COLUMNS: tuple[str, ...] = (
    "store_id",
    "sales_person_id",
    "sales_person_first_name",
    "sales_person_last_name",
    "store_manager_name",
    "manager_id",
    "is_manager",
    "sales_person_address",
    "sales_person_pincode",
    "sales_date",
    "total_cost",
    "sales_month",
)

LEDGER_COLUMNS: tuple[str, ...] = (
    "id",
    "file_name",
    "file_location",
    "created_date",
    "updated_date",
    "status",
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("file_location", T.StringType(), True),
        T.StructField("created_date", T.TimestampType(), True),
        T.StructField("updated_date", T.TimestampType(), True),
        T.StructField("status", T.StringType(), True),
    ]
)

OPEN = "A"
CLOSED = "I"
