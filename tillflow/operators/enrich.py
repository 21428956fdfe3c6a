"""Joining sales to the customer, store and sales-team dimensions.

Dimensions are renamed and pruned before joining, so the enriched fact has
unique column names and each dimension contributes only what the marts use.
All joins are inner: a sale whose customer, store or salesperson is NULL or
unknown is dropped (``orphan_sales`` reports those).  Dimension keys are
unique, so each surviving sale gives exactly one row and repeated sales stay.

Join strategy is left to Catalyst and adaptive execution: small dimensions
(stores, staff) fall under the broadcast threshold from their Parquet sizes,
the customer table may not, and callers can name the hot customers whose
sales must not gather in one task.  The joins are ordered smallest dimension first, which gives the same
rows as the customer-store-staff order because inner joins commute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.skew import join_splitting_hot_keys
from tillflow.schema import (
    CUSTOMER_COLUMNS,
    ENRICHED_COLUMNS,
    SALE_KEEP_COLUMNS,
    SALES_PERSON_COLUMNS,
    STORE_COLUMNS,
)


def customer_dimension(shoppers: DataFrame) -> DataFrame:
    return shoppers.select("customer_id", *CUSTOMER_COLUMNS)


def store_dimension(shops: DataFrame) -> DataFrame:
    return shops.select(
        F.col("id").alias("store_id"),
        F.col("address").alias("store_address"),
        "store_manager_name",
    )


def sales_person_dimension(sales_team: DataFrame) -> DataFrame:
    return sales_team.select(
        F.col("id").alias("sales_person_id"),
        F.col("first_name").alias("sales_person_first_name"),
        F.col("last_name").alias("sales_person_last_name"),
        F.col("address").alias("sales_person_address"),
        F.col("pincode").alias("sales_person_pincode"),
        "manager_id",
        "is_manager",
        "joining_date",
    )


def _sale_part(sales: DataFrame, carry: tuple[str, ...]) -> DataFrame:
    return sales.select(*carry, *SALE_KEEP_COLUMNS)


def _carry(sales: DataFrame, carry: tuple[str, ...] | None) -> tuple[str, ...]:
    if carry is None:
        carry = tuple(c for c in ("file_id", "file_location") if c in sales.columns)
    return carry


def _with_customers(sales: DataFrame, customers: DataFrame, hot_customers: DataFrame | None, how: str = "inner") -> DataFrame:
    if hot_customers is None:
        return sales.join(customers, "customer_id", how)
    return join_splitting_hot_keys(sales, customers, "customer_id", hot_customers, how)


def join_customer(
    sales: DataFrame,
    shoppers: DataFrame,
    carry: tuple[str, ...] | None = None,
    hot_customers: DataFrame | None = None,
) -> DataFrame:
    """Sales of known customers; ``hot_customers`` as in ``enrich_sales``."""
    carry = _carry(sales, carry)
    joined = _with_customers(_sale_part(sales, carry), customer_dimension(shoppers), hot_customers)
    return joined.select(*carry, *SALE_KEEP_COLUMNS, *CUSTOMER_COLUMNS)


def join_store(sales: DataFrame, shops: DataFrame, carry: tuple[str, ...] | None = None) -> DataFrame:
    carry = _carry(sales, carry)
    joined = _sale_part(sales, carry).join(store_dimension(shops), "store_id")
    return joined.select(*carry, *SALE_KEEP_COLUMNS, *STORE_COLUMNS)


def join_sales_team(sales: DataFrame, sales_team: DataFrame, carry: tuple[str, ...] | None = None) -> DataFrame:
    carry = _carry(sales, carry)
    joined = _sale_part(sales, carry).join(sales_person_dimension(sales_team), "sales_person_id")
    return joined.select(*carry, *SALE_KEEP_COLUMNS, *SALES_PERSON_COLUMNS)


def enrich_sales(
    sales: DataFrame,
    shoppers: DataFrame,
    shops: DataFrame,
    sales_team: DataFrame,
    carry: tuple[str, ...] | None = None,
    hot_customers: DataFrame | None = None,
) -> DataFrame:
    """Sales known to all three dimensions, with the enriched columns.

    Columns named in ``carry`` (by default ``file_id``/``file_location`` when
    present) ride along in front so that callers can trace rows to files.
    ``hot_customers`` (a bounded table of customer ids, see
    ``tillflow.operators.skew.hot_keys``) sends those customers' sales
    through a broadcast join instead of the shuffle join.
    """
    carry = _carry(sales, carry)
    partial = (
        _sale_part(sales, carry)
        .join(store_dimension(shops), "store_id")
        .join(sales_person_dimension(sales_team), "sales_person_id")
    )
    joined = _with_customers(partial, customer_dimension(shoppers), hot_customers)
    return joined.select(*carry, *ENRICHED_COLUMNS)


def renew_details(
    enriched: DataFrame,
    shoppers: DataFrame,
    shops: DataFrame,
    sales_team: DataFrame,
    hot_customers: DataFrame | None = None,
) -> DataFrame:
    """Enriched sales with the present details of their customer, store and salesperson.

    No sale is dropped: whoever is missing from a dimension keeps the details stored with the sale.
    ``hot_customers`` as in ``enrich_sales``.
    """
    for key, dimension in (
        ("store_id", store_dimension(shops)),
        ("sales_person_id", sales_person_dimension(sales_team)),
        ("customer_id", customer_dimension(shoppers)),
    ):
        details = [name for name in dimension.columns if name != key]
        present = dimension.select(key, F.struct(*details).alias("present"))
        if key == "customer_id":
            enriched = _with_customers(enriched, present, hot_customers, "left")
        else:
            enriched = enriched.join(present, key, "left")
        known = F.col("present").isNotNull()
        enriched = enriched.withColumns(
            {name: F.when(known, F.col(f"present.{name}")).otherwise(F.col(name)) for name in details}
        ).drop("present")
    return enriched


def orphan_sales(
    sales: DataFrame,
    shoppers: DataFrame,
    shops: DataFrame,
    sales_team: DataFrame,
    hot_customers: DataFrame | None = None,
) -> DataFrame:
    """Sales that enrichment drops, with the keys that failed to match.

    Each dimension contributes a left join on its key only (one boolean per
    key), so the three lookups stay narrow; ``unmatched`` lists 'customer',
    'store' and 'sales_person' in that order.  ``hot_customers`` as in ``enrich_sales``.
    """
    cust = shoppers.select("customer_id", F.lit(True).alias("has_customer"))
    store = shops.select(F.col("id").alias("store_id"), F.lit(True).alias("has_store"))
    staff = sales_team.select(F.col("id").alias("sales_person_id"), F.lit(True).alias("has_sales_person"))
    flagged = sales.join(store, "store_id", "left").join(staff, "sales_person_id", "left")
    flagged = _with_customers(flagged, cust, hot_customers, "left")
    unmatched = F.filter(
        F.array(
            F.when(F.col("has_customer").isNull(), F.lit("customer")),
            F.when(F.col("has_store").isNull(), F.lit("store")),
            F.when(F.col("has_sales_person").isNull(), F.lit("sales_person")),
        ),
        lambda x: x.isNotNull(),
    )
    base = [c for c in sales.columns]
    return flagged.select(*base, unmatched.alias("unmatched")).where(F.size("unmatched") > 0)
