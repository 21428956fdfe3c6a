"""Detail and summary marts over the enriched sales.

Summaries use ``groupBy`` so Spark aggregates map-side before the shuffle;
a customer holding a large share of all sales then costs one partial row per
task rather than a skewed partition.  Totals are exact decimals,
``decimal(18,2)``.  Every summary also keeps ``sales_count`` internally when
asked, the number of enriched sales it covers, for reconciliation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.naming import full_name, month_key, month_start
from tillflow.schema import CUSTOMER_DETAIL_COLUMNS, ENRICHED_COLUMNS, SALES_TEAM_DETAIL_COLUMNS, TOTAL


def customer_detail_mart(enriched: DataFrame) -> DataFrame:
    return enriched.select(*CUSTOMER_DETAIL_COLUMNS)


def sales_team_detail_mart(enriched: DataFrame) -> DataFrame:
    return enriched.withColumn("sales_month", month_key(F.col("sales_date"))).select(
        *SALES_TEAM_DETAIL_COLUMNS
    )


def _total(col: str = "total_cost") -> F.Column:
    return F.sum(col).cast(TOTAL)


def customer_monthly_sales(customer_detail: DataFrame, with_count: bool = False) -> DataFrame:
    """Spend per customer and 'yyyy-MM' month with full name, address and phone.

    Name, address and phone are functions of ``customer_id`` (a dimension
    key), so adding them to the grouping key leaves the groups unchanged and
    keeps every aggregate buffer fixed-width: Spark then uses hash
    aggregation with a map-side partial step instead of sorting all rows.
    """
    grouped = (
        customer_detail.withColumn("sales_date_month", month_key(F.col("sales_date")))
        .groupBy("customer_id", "sales_date_month", "first_name", "last_name", "address", "phone_number")
        .agg(_total().alias("total_sales"), F.count(F.lit(1)).alias("sales_count"))
        .withColumn("full_name", full_name(F.col("first_name"), F.col("last_name")))
    )
    cols = ["customer_id", "full_name", "address", "phone_number", "sales_date_month", "total_sales"]
    return grouped.select(*cols, *(["sales_count"] if with_count else []))


def customer_names(shoppers: DataFrame) -> DataFrame:
    name = full_name(F.col("first_name"), F.col("last_name"))
    return shoppers.select("customer_id", name.alias("full_name"), "address", "phone_number")


def salesperson_names(sales_team: DataFrame) -> DataFrame:
    name = full_name(F.col("first_name"), F.col("last_name"))
    return sales_team.select(F.col("id").alias("sales_person_id"), name.alias("full_name"))


def with_current_names(monthly: DataFrame, keys: list[str], people: DataFrame) -> DataFrame:
    """One row per ``keys``, with the names and addresses that ``people`` holds now.

    Stored sales carry a person's details as of their run, so a month summed over several runs
    has a row for each state of them.  ``people`` has the first of ``keys`` once per person.
    """
    summed = monthly.groupBy(*keys).agg(_total("total_sales").alias("total_sales"))
    return summed.join(people, keys[0], "left").select(*monthly.columns)


def customer_daily_sales(customer_detail: DataFrame, with_count: bool = False) -> DataFrame:
    grouped = customer_detail.groupBy("customer_id", "sales_date").agg(
        _total().alias("total_sales"), F.count(F.lit(1)).alias("sales_count")
    )
    cols = ["customer_id", "sales_date", "total_sales"]
    return grouped.select(*cols, *(["sales_count"] if with_count else []))


def sales_team_monthly_sales(sales_team_detail: DataFrame, with_count: bool = False) -> DataFrame:
    """Sales per store, salesperson and month with the salesperson's full name.

    The name columns are functions of ``sales_person_id`` and join the
    grouping key for the same reason as in ``customer_monthly_sales``.
    """
    grouped = (
        sales_team_detail.groupBy(
            "store_id", "sales_person_id", "sales_month", "sales_person_first_name", "sales_person_last_name"
        )
        .agg(_total().alias("total_sales"), F.count(F.lit(1)).alias("sales_count"))
        .withColumn("full_name", full_name(F.col("sales_person_first_name"), F.col("sales_person_last_name")))
    )
    cols = ["store_id", "sales_person_id", "full_name", "sales_month", "total_sales"]
    return grouped.select(*cols, *(["sales_count"] if with_count else []))


def sales_team_incentive(
    monthly: DataFrame, rate: Decimal = Decimal("0.05"), top_n: int | None = 1
) -> DataFrame:
    """Add ``incentive`` = round(total_sales * rate, 2), halves away from zero.

    With ``top_n`` set, only rows whose place in their store and month is at
    most ``top_n`` earn it (place = 1 + number of rows with a strictly larger
    total, so ties share a place) and the rest get 0.00; a NULL total takes no
    place and gets NULL.  The window runs over the monthly summary, one row
    per salesperson, so its partitions are bounded by staff per store.
    """
    rate_lit = F.lit(Decimal(str(rate)))
    earned = F.round(F.col("total_sales") * rate_lit, 2).cast(TOTAL)
    if top_n is None:
        incentive = earned
    else:
        by_store_month = Window.partitionBy("store_id", "sales_month").orderBy(
            F.col("total_sales").desc_nulls_last()
        )
        place = F.rank().over(by_store_month)
        incentive = (
            F.when(F.col("total_sales").isNull(), F.lit(None).cast(TOTAL))
            .when(place <= F.lit(top_n), earned)
            .otherwise(F.lit(Decimal("0.00")).cast(TOTAL))
        )
    return monthly.withColumn("incentive", incentive)


def customer_month_totals(customer_detail: DataFrame) -> DataFrame:
    """One row per (customer, month): ``t_customer_id``, ``t_month``, ``month_total``."""
    detail = customer_detail.withColumn("sales_date_month", month_key(F.col("sales_date")))
    return detail.groupBy(
        F.col("customer_id").alias("t_customer_id"), F.col("sales_date_month").alias("t_month")
    ).agg(_total().alias("month_total"))


def customer_month_total(customer_detail: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Every detail row with its customer's total for that month.

    Computed as an aggregate joined back on (customer, month) rather than a
    window: the aggregate is combined map-side, and the join back is either
    a broadcast of the totals (when the caller has size-checked them) or a
    shuffle join that adaptive execution can split for a hot customer, which
    a window partition cannot.
    """
    detail = customer_detail.withColumn("sales_date_month", month_key(F.col("sales_date")))
    if totals is None:
        totals = customer_month_totals(customer_detail)
    joined = detail.join(
        totals,
        (F.col("customer_id") == F.col("t_customer_id"))
        & F.col("sales_date_month").eqNullSafe(F.col("t_month")),
    )
    return joined.select(*CUSTOMER_DETAIL_COLUMNS, "sales_date_month", "month_total")


def with_month_as_date(customer_monthly: DataFrame) -> DataFrame:
    """The monthly mart for a target whose month column is a DATE (first day)."""
    return customer_monthly.withColumn("sales_date_month", month_start(F.col("sales_date_month")))


def mart_reconciliation(enriched: DataFrame) -> DataFrame:
    """Row counts and money totals of every mart side by side.

    Each line is computed from the mart it names; the summary marts report
    how many enriched sales they summed.  All six lines agree when the marts
    account for exactly the enriched sales.
    """
    enriched = enriched.select(*ENRICHED_COLUMNS)
    cust = customer_detail_mart(enriched)
    team = sales_team_detail_mart(enriched)

    def detail_line(name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.lit(name).alias("output"),
            F.count(F.lit(1)).alias("source_rows"),
            _total().alias("total"),
        )

    def summary_line(name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.lit(name).alias("output"),
            F.coalesce(F.sum("sales_count"), F.lit(0)).cast("bigint").alias("source_rows"),
            _total("total_sales").alias("total"),
        )

    lines = [
        detail_line("enrich_sales", enriched),
        detail_line("customer_detail_mart", cust),
        detail_line("sales_team_detail_mart", team),
        summary_line("customer_monthly_sales", customer_monthly_sales(cust, with_count=True)),
        summary_line("customer_daily_sales", customer_daily_sales(cust, with_count=True)),
        summary_line("sales_team_monthly_sales", sales_team_monthly_sales(team, with_count=True)),
    ]
    out = lines[0]
    for df in lines[1:]:
        out = out.unionByName(df)
    return out


def product_monthly_sales(enriched: DataFrame, products: DataFrame) -> DataFrame:
    """Quantity and spend per product and month.

    Names match the catalogue's without regard to case and outer spaces; of catalogue rows that
    share a name, the smallest id counts. Sales of unlisted products keep their own cleaned name
    with a NULL product_id. Sales are summed before the join, so it only meets summary rows.
    """
    sold = enriched.groupBy(
        F.lower(F.trim("product_name")).alias("sold_name"), month_key(F.col("sales_date")).alias("sales_month")
    ).agg(F.sum("quantity").cast("bigint").alias("quantity"), _total().alias("total_sales"))
    listed = products.groupBy(F.lower(F.trim("name")).alias("sold_name")).agg(F.min(F.struct("id", "name")).alias("product"))
    return sold.join(listed, "sold_name", "left").select(
        F.col("product.id").cast("bigint").alias("product_id"),
        F.coalesce("product.name", "sold_name").alias("product_name"),
        "sales_month",
        "quantity",
        "total_sales",
    )


def late_sales(conformed: DataFrame, files: DataFrame, days: int = 30) -> DataFrame:
    """Per file and month, the sales dated more than ``days`` days before the file landed (UTC).

    Sales without a date are never late. Each file's sales are summed by day before they meet the
    file's landing time, so a huge file is no hot key.
    """
    by_day = conformed.groupBy("file_id", "file_location", "sales_date").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("total_cost").alias("cost")
    )
    landed = F.to_date(F.to_utc_timestamp("modified_at", F.current_timezone()))
    return (
        by_day.join(files.select("file_id", landed.alias("landed_on")), "file_id")
        .where(F.date_diff("landed_on", "sales_date") > days)
        .groupBy("file_id", "file_location", "landed_on", month_key(F.col("sales_date")).alias("sales_month"))
        .agg(F.sum("sales").alias("late_sales"), _total("cost").alias("total_cost"))
        .drop("file_id")
    )
