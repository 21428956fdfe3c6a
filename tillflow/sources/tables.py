"""Reading the retail tables kept as Parquet, one dataset per table, in a folder."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillflow.sources.landing import LandingArea, from_tables

TABLE_NAMES = (
    "landing_files",
    "landing_lines",
    "file_ledger",
    "shoppers",
    "shops",
    "products",
    "sales_team",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RetailTables:
    """Lazy handles on the tables of one folder, each resolved once."""

    spark: SparkSession
    folder: str
    _handles: dict[str, DataFrame] = field(default_factory=dict, compare=False, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._handles:
            self._handles[name] = read_table(self.spark, self.folder, name)
        return self._handles[name]

    @property
    def landing(self) -> LandingArea:
        return from_tables(self.table("landing_files"), self.table("landing_lines"))

    @property
    def shoppers(self) -> DataFrame:
        return self.table("shoppers")

    @property
    def shops(self) -> DataFrame:
        return self.table("shops")

    @property
    def sales_team(self) -> DataFrame:
        return self.table("sales_team")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def file_ledger(self) -> DataFrame:
        return self.table("file_ledger")
