"""The tables a sales job keeps under one root folder.

* ``ledger``: the file ledger, partitioned by ``run_id`` and ``phase``
  (``seed``, ``open``, ``close``), so every write of a run is idempotent:
  rewriting a run's phase replaces exactly its own rows.
* ``quarantine``: rejected files with the reason, partitioned by ``run_id``.
* ``staging/run_id=<r>``: the typed sales of one run, written before
  enrichment; it fixes what the run read and cuts the lineage to the lines.
* ``fact``: enriched sales with their file, partitioned by ``sales_month``
  and ``run_id``; monthly rebuilds read only the touched months of closed
  runs (partition pruning), and a retried run replaces its own partitions.
* ``marts/<name>/version=<v>/run_id=<r>``: detail marts published per run.
* ``versions/run_id=<r>``: each published version with its row counts, empty ones included.
* ``unmatched/run_id=<r>``: typed sales whose customer, store or salesperson was unknown to the run.
* ``refreshes/run_id=<r>``: closed runs that took no file but renewed people's and stores' details.
* ``customer_monthly`` / ``sales_team_monthly``: summary marts partitioned
  by month and run; a month is read as the last closed run left it.
* ``incentive_payments/run_id=<r>``: what each settlement of incentives paid.
* ``withdrawn``: files taken back out after their run, by the run that did so.
* ``runs/run_id=<r>``: the verdicts of the files a run took.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.schema import CLOSED, ENRICHED_COLUMNS, LEDGER_COLUMNS, LEDGER_SCHEMA, SALE_KEEP_COLUMNS, SALES_TYPES, TOTAL
from tillflow.sinks.files import publish_snapshot, version_of, version_path, write_partitioned

SEED = "seed"
OPEN_PHASE = "open"
CLOSE_PHASE = "close"

_PARTITION = [T.StructField("run_id", T.StringType(), True), T.StructField("phase", T.StringType(), True)]
STORED_LEDGER_SCHEMA = T.StructType(list(LEDGER_SCHEMA.fields) + _PARTITION)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_location", T.StringType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("missing_columns", T.ArrayType(T.StringType()), True),
        T.StructField("run_time", T.TimestampType(), True),
        T.StructField("run_id", T.StringType(), True),
    ]
)

WITHDRAWN_SCHEMA = T.StructType([T.StructField("file_location", T.StringType(), True), _PARTITION[0]])

#: Detail marts that every version has.
DETAIL_MARTS = ("customer_detail_mart", "sales_team_detail_mart")

VERSION_SCHEMA = T.StructType(
    [T.StructField("version", T.LongType(), True), T.StructField("run_time", T.TimestampType(), True)]
    + [T.StructField(f"{mart}_rows", T.LongType(), True) for mart in DETAIL_MARTS]
    + [_PARTITION[0]]
)

UNMATCHED_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType(), True), T.StructField("file_location", T.StringType(), True)]
    + [T.StructField(name, SALES_TYPES[name], True) for name in SALE_KEEP_COLUMNS]
    + [_PARTITION[0]]
)

#: The stored fact before any sale is in it.
FACT_SCHEMA = T.StructType(
    list(UNMATCHED_SCHEMA.fields[:-1])
    + [
        T.StructField(name, {"manager_id": T.LongType(), "joining_date": T.DateType()}.get(name, T.StringType()), True)
        for name in ENRICHED_COLUMNS[len(SALE_KEEP_COLUMNS) :]
    ]
)

#: ``id`` gives a refresh its place among the ledger's ids, ``state`` tells whether the dimensions have changed since.
REFRESH_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), True), T.StructField("state", T.StringType(), True), _PARTITION[0]]
)

CUSTOMER_MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("full_name", T.StringType(), True),
        T.StructField("address", T.StringType(), True),
        T.StructField("phone_number", T.StringType(), True),
        T.StructField("total_sales", TOTAL, True),
        T.StructField("sales_date_month", T.StringType(), True),
    ]
)

SALES_TEAM_MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType(), True),
        T.StructField("sales_person_id", T.LongType(), True),
        T.StructField("full_name", T.StringType(), True),
        T.StructField("total_sales", TOTAL, True),
        T.StructField("incentive", TOTAL, True),
        T.StructField("sales_month", T.StringType(), True),
    ]
)

INCENTIVE_PAYMENT_SCHEMA = T.StructType(
    [f for f in SALES_TEAM_MONTHLY_SCHEMA if f.name not in ("total_sales", "incentive")]
    + [T.StructField(name, TOTAL, True) for name in ("paid", "due", "settlement")]
)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType | None, expected: T.StructType | None = None) -> DataFrame:
    """The table at ``path``, or an empty one of that schema; without ``schema``, as stored or else as ``expected``."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema or expected)
        raise


def of_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """The rows whose ``run_id`` is in ``runs``.

    Runs are few and each holds many rows. Joined by a shuffle, all rows of a run would meet in one
    task, so the list of runs goes to the rows instead.
    """
    return rows.join(F.broadcast(runs.select("run_id")), "run_id", "left_semi")


def without_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """The rows of other files than ``files`` (``file_location``), a short list that goes to the rows like that of runs."""
    return rows.join(F.broadcast(files.select("file_location")), "file_location", "left_anti")


@dataclass(frozen=True)
class SalesStore:
    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    # ledger ---------------------------------------------------------------
    def ledger(self) -> DataFrame:
        """All ledger rows, with their ``run_id`` and ``phase``."""
        return _read_or_empty(self.spark, self.path("ledger"), STORED_LEDGER_SCHEMA)

    def ledger_rows(self) -> DataFrame:
        return self.ledger().select(*LEDGER_COLUMNS)

    def seed_ledger(self, rows: DataFrame) -> None:
        """Take over the rows of an existing ledger table as they are."""
        self.write_ledger(rows.select(*LEDGER_COLUMNS), SEED, SEED)

    def write_ledger(self, rows: DataFrame, run_id: str, phase: str) -> None:
        tagged = rows.select(*LEDGER_COLUMNS).withColumn("run_id", F.lit(run_id)).withColumn("phase", F.lit(phase))
        write_partitioned(tagged, self.path("ledger"), ["run_id", "phase"])

    def closings(self) -> DataFrame:
        """Each closed run with the last id its closing took; ids grow with every close."""
        closed = self.ledger().where((F.col("phase") == CLOSE_PHASE) & (F.col("status") == CLOSED))
        closed = closed.select("run_id", "id").union(self.refreshes().select("run_id", "id"))
        return closed.groupBy("run_id").agg(F.max("id").alias("closed_id"))

    def closed_runs(self) -> DataFrame:
        """Ids of the runs whose output counts."""
        return self.closings().select("run_id")

    def taken_ids(self) -> DataFrame:
        """The ids that ledger rows and refreshes have, in ``id``."""
        return self.ledger().select("id").union(self.refreshes().select("id"))

    # published versions -----------------------------------------------------
    def versions(self) -> DataFrame:
        """Every version that closed runs have published: number, run time and row counts."""
        return of_runs(_read_or_empty(self.spark, self.path("versions"), VERSION_SCHEMA), self.closed_runs())

    def publish(self, marts: dict[str, DataFrame], run_time: datetime, run_id: str) -> int:
        """Write the detail marts as a new version and record it; readers see it once the run is closed.

        A version is named by its run time. Where a closed run of the same second has that number,
        the next free one is taken, so no version ever holds two runs.
        """
        first = version_of(run_time)
        last = self.versions().where(F.col("version").between(first, first + 999)).agg(F.max("version")).first()[0]
        version = first if last is None else last + 1
        publish_snapshot(marts, self.path("marts"), run_time, run_id, version)
        rows = [self._published(mart, version, run_id).count() for mart in DETAIL_MARTS]
        record = self.spark.createDataFrame([(version, run_time, *rows, run_id)], VERSION_SCHEMA)
        write_partitioned(record, self.path("versions"), ["run_id"])
        return version

    def _published(self, mart: str, version: int, run_id: str) -> DataFrame:
        return self.spark.read.parquet(f"{version_path(self.path('marts'), mart, version)}/run_id={run_id}")

    def snapshot(self, mart: str, version: int | None = None) -> DataFrame:
        """A detail mart as a closed run published it: one version, or else the latest, even if that is empty."""
        found = self.versions()
        if version is not None:
            found = found.where(F.col("version") == version)
        latest = found.orderBy(F.desc("version")).first()
        if latest is None:
            return self.spark.read.parquet(self.path(f"marts/{mart}")).drop("run_id").limit(0)
        return self._published(mart, latest.version, latest.run_id).withColumn("version", F.lit(latest.version))

    # refreshes ------------------------------------------------------------------
    def refreshes(self) -> DataFrame:
        return _read_or_empty(self.spark, self.path("refreshes"), REFRESH_SCHEMA)

    def close_refresh(self, refresh_id: int, state: str, run_id: str) -> None:
        record = self.spark.createDataFrame([(refresh_id, state, run_id)], REFRESH_SCHEMA)
        write_partitioned(record, self.path("refreshes"), ["run_id"])

    def write_unmatched(self, sales: DataFrame, run_id: str) -> None:
        columns = [name for name in UNMATCHED_SCHEMA.names if name != "run_id"]
        write_partitioned(sales.select(*columns).withColumn("run_id", F.lit(run_id)), self.path("unmatched"), ["run_id"])

    def unmatched(self) -> DataFrame:
        """Sales of closed runs still without a customer, store or salesperson, but for withdrawn files.

        A refresh writes anew what it could not match, so rows of runs closed before it no longer count.
        """
        last = self.refreshes().agg(F.max("id")).first()[0] or 0
        runs = self.closings().where(F.col("closed_id") >= last)
        rows = _read_or_empty(self.spark, self.path("unmatched"), UNMATCHED_SCHEMA)
        return without_files(of_runs(rows, runs), of_runs(self.withdrawn(), self.closed_runs()))

    # quarantine -----------------------------------------------------------
    def quarantine(self) -> DataFrame:
        return _read_or_empty(self.spark, self.path("quarantine"), QUARANTINE_SCHEMA)

    def write_quarantine(self, rows: DataFrame, run_id: str, run_time: datetime) -> None:
        """Keep a run's rejected files beside those of other runs; repeating a run replaces its own."""
        tagged = rows.select("file_location", "file_name", "reason", "missing_columns").withColumns(
            {"run_time": F.lit(run_time).cast("timestamp"), "run_id": F.lit(run_id)}
        )
        write_partitioned(tagged, self.path("quarantine"), ["run_id"])

    # run tables -----------------------------------------------------------
    def run_table_path(self, kind: str, run_id: str) -> str:
        return self.path(f"{kind}/run_id={run_id}")

    def write_run_table(self, df: DataFrame, kind: str, run_id: str) -> DataFrame:
        """Write a run's table (replacing an earlier attempt) and read it back."""
        path = self.run_table_path(kind, run_id)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    # fact -----------------------------------------------------------------
    def write_fact(self, enriched: DataFrame, run_id: str) -> None:
        write_partitioned(
            enriched.withColumn("run_id", F.lit(run_id)), self.path("fact"), ["sales_month", "run_id"]
        )

    def fact(self, schema: T.StructType) -> DataFrame:
        return _read_or_empty(self.spark, self.path("fact"), schema)

    def months_to_rebuild(self, schema: T.StructType, run_id: str) -> DataFrame:
        """All readable sales of the months that ``run_id`` touches: those of closed runs and its own.

        The months, a short list, are given as literals, so other months' folders are not read.
        """
        touched = self.fact(schema).where(F.col("run_id") == run_id).select("sales_month").distinct()
        return self.sales_of_months(schema, touched, run_id)

    def sales_of_months(self, schema: T.StructType, months: DataFrame, run_id: str) -> DataFrame:
        found = [row.sales_month for row in months.collect()]
        wanted = F.col("sales_month").isin([month for month in found if month is not None])
        if None in found:
            wanted = wanted | F.col("sales_month").isNull()
        return self.readable_fact(schema, run_id).where(wanted)

    def readable_fact(self, schema: T.StructType, run_id: str | None = None) -> DataFrame:
        """The sales of closed runs, and of ``run_id``, without those of withdrawn files."""
        runs = self.closed_runs()
        if run_id:
            runs = runs.union(self.spark.range(1).select(F.lit(run_id).alias("run_id")))
        return without_files(of_runs(self.fact(schema), runs), of_runs(self.withdrawn(), runs))

    def fact_schema(self) -> T.StructType:
        """The columns of the stored fact; months are text, though they look like dates."""
        partitions = [T.StructField(name, T.StringType(), True) for name in ("sales_month", "run_id")]
        stored = _read_or_empty(self.spark, self.path("fact"), None, FACT_SCHEMA).schema
        return T.StructType([f for f in stored if f.name not in ("sales_month", "run_id")] + partitions)

    def incentive_payments(self) -> DataFrame:
        """All incentives paid and repaid so far (``settlement``), with what was paid and due at the time."""
        return _read_or_empty(self.spark, self.path("incentive_payments"), INCENTIVE_PAYMENT_SCHEMA)

    # withdrawn files --------------------------------------------------------
    def withdrawn(self) -> DataFrame:
        """Locations of files whose sales no longer count once the run that withdrew them is closed."""
        return _read_or_empty(self.spark, self.path("withdrawn"), WITHDRAWN_SCHEMA)

    def write_withdrawn(self, files: DataFrame, run_id: str) -> None:
        write_partitioned(files.select("file_location", F.lit(run_id).alias("run_id")), self.path("withdrawn"), ["run_id"])

    # summary marts ----------------------------------------------------------
    def write_monthly(self, df: DataFrame, mart: str, month: str, run_id: str, months: DataFrame | None = None) -> None:
        """Write a run's months. Of ``months``, those without sales get a row without keys, which
        readers leave out, so that they don't fall back to an earlier run's rows."""
        if months is not None:
            wanted = months.select(F.col("sales_month").alias("wanted_month"))
            found = wanted.join(df, F.col("wanted_month").eqNullSafe(F.col(month)), "left")
            df = found.withColumn(month, F.col("wanted_month")).select(*df.columns)
        write_partitioned(df.withColumn("run_id", F.lit(run_id)), self.path(mart), [month, "run_id"])

    def _monthly(self, mart: str, schema: T.StructType, month: str) -> DataFrame:
        """Each month as the last closed run that rebuilt it left it (ledger ids grow with every close)."""
        df = _read_or_empty(self.spark, self.path(mart), T.StructType([*schema.fields, _PARTITION[0]]))
        last = (
            df.select("run_id", F.col(month).alias("month"))
            .distinct()
            .join(self.closings(), "run_id")
            .groupBy("month")
            .agg(F.max_by("run_id", "closed_id").alias("last_run"))
        )
        return df.join(F.broadcast(last), (F.col("run_id") == F.col("last_run")) & F.col(month).eqNullSafe(F.col("month")), "left_semi")

    def customer_monthly(self) -> DataFrame:
        df = self._monthly("customer_monthly", CUSTOMER_MONTHLY_SCHEMA, "sales_date_month")
        df = df.where(F.col("customer_id").isNotNull())
        return df.select("customer_id", "full_name", "address", "phone_number", "sales_date_month", "total_sales")

    def sales_team_monthly(self) -> DataFrame:
        df = self._monthly("sales_team_monthly", SALES_TEAM_MONTHLY_SCHEMA, "sales_month")
        df = df.where(F.col("store_id").isNotNull())
        return df.select("store_id", "sales_person_id", "full_name", "sales_month", "total_sales", "incentive")
