"""Processing landed files incrementally with Structured Streaming.

The stream carries one row per landed file (``file_id, file_location,
file_name, modified_at``); the streaming source's checkpoint remembers which
files were taken, so each file is handed over once and a file rewritten in
place is not taken again.  Each micro-batch runs the batch steps on its own
files through ``foreachBatch``:

verdicts and quarantine, ledger open, typed and enriched sales into the fact
table, optionally the monthly customer mart for the months the batch
touches, and ledger close.

Every table a batch writes is partitioned by a run id derived from the batch
id and the stream's own id, and written with dynamic partition overwrite, so a batch that Spark
replays after a failure replaces its own partial output instead of adding
to it.  Readers of the fact table use only closed runs.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.naming import month_key
from tillflow.operators import enrich as eo
from tillflow.operators import files as fo
from tillflow.operators import ledger as lo
from tillflow.operators import marts as mo
from tillflow.plans.batch import Dimensions
from tillflow.plans.enrichment import hot_customers, needs_hot_key_split
from tillflow.plans.ingest import ingest
from tillflow.plans.sizing import broadcast_if_bounded
from tillflow.plans.store import CLOSE_PHASE, OPEN_PHASE, SalesStore
from tillflow.schema import ENRICHED_COLUMNS
from tillflow.sinks.files import write_partitioned
from tillflow.sources.landing import LandingArea, object_columns

ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), True),
        T.StructField("file_location", T.StringType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("modified_at", T.TimestampType(), True),
    ]
)


# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def arrivals_from_storage(spark: SparkSession, prefix: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """A stream of the objects landing under ``prefix`` (content is not read).

    ``maxFileAge`` is raised so that a file landing with an old modification
    time is still taken.  Micro-batches are capped at ``max_files_per_trigger``
    files, which bounds the path list ``lines_of_files`` reads per batch; a
    backlog is worked through in several batches, none of it skipped.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", "36500d")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(prefix).select(*object_columns())


def arrivals_from_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed-file rows appended as Parquet files under ``path``."""
    reader = spark.readStream.schema(ARRIVAL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark made and stored in the checkpoint when the stream first started there.

    A restarted stream keeps it. One that starts over with a new checkpoint has another, even in the
    same folder.
    """
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def run_id_of_batch(batch_id: int, stream: str) -> str:
    """The same for a replayed batch, and different for the batches of other streams."""
    return f"b{batch_id:010d}-{stream}"


def closed_fact(store: SalesStore) -> DataFrame:
    """Enriched sales of the runs the ledger records as closed, without withdrawn files."""
    return store.readable_fact(store.fact_schema())


@dataclass
class IncrementalSalesJob:
    """Batch steps per micro-batch of landed files.

    ``lines`` is either a line table covering every object (kept as a table
    of lines) or a function giving the lines of a batch's files, such as
    ``tillflow.sources.landing.lines_of_files`` for objects in storage.
    """

    spark: SparkSession
    lines: DataFrame | Callable[[SparkSession, DataFrame], DataFrame]
    dims: Dimensions
    store: SalesStore
    checkpoint: str
    monthly: bool = False
    verdicts_only: bool = False
    fact_schema: T.StructType | None = None

    def _run_time(self) -> datetime:
        return datetime.now(timezone.utc).replace(microsecond=0)

    def process_batch(self, arrivals: DataFrame, batch_id: int) -> None:
        spark = self.spark
        run_id = run_id_of_batch(batch_id, stream_id(spark, self.checkpoint))
        run_time = self._run_time()
        keep_cols = ["file_id", "file_location", "file_name", "modified_at"]
        keep_cols += ["length"] if "length" in arrivals.columns else []
        files = self.store.write_run_table(arrivals.select(*keep_cols), "arrivals", run_id)
        if files.isEmpty():
            return
        if callable(self.lines):
            area = LandingArea(files, self.lines(spark, files))
        else:
            keep, _ = broadcast_if_bounded(files.select("file_id"))
            area = LandingArea(files, self.lines.join(keep, "file_id", "left_semi"))
        verdicts = fo.file_verdicts(fo.profile_files(area))
        if self.verdicts_only:
            self._emit_verdicts(verdicts, run_id, run_time)
            return
        latest = lo.latest_state(self.store.ledger().where(F.col("run_id") != run_id).select(
            "id", "file_name", "file_location", "created_date", "updated_date", "status"
        ))
        pending = lo.pending_files(verdicts.select("file_location"), latest)
        run_files = self.store.write_run_table(
            verdicts.join(pending, "file_location", "left_semi"), "files", run_id
        )
        self.store.write_quarantine(fo.quarantine_rows(run_files), run_id, run_time)
        accepted = run_files.where(F.col("verdict") == fo.ACCEPTED)
        if accepted.isEmpty():
            return
        others = self.store.ledger().where(F.col("run_id") != run_id)
        opened = lo.open_rows(accepted.select("file_name", "file_location"), others, run_time)
        self.store.write_ledger(opened, run_id, OPEN_PHASE)

        ing = ingest(spark, area, accepted)
        staged = self.store.write_run_table(ing.conformed(), "staging", run_id)
        hot = hot_customers(spark, staged) if needs_hot_key_split(self.dims.shoppers) else None
        shoppers = F.broadcast(self.dims.shoppers) if hot is None else self.dims.shoppers
        enriched = eo.enrich_sales(
            staged, shoppers, self.dims.shops, self.dims.sales_team,
            carry=("file_id", "file_location"), hot_customers=hot,
        ).withColumn("sales_month", month_key(F.col("sales_date")))
        self.store.write_fact(enriched, run_id)
        unmatched = eo.orphan_sales(staged, shoppers, self.dims.shops, self.dims.sales_team, hot)
        self.store.write_unmatched(unmatched, run_id)

        if self.monthly:
            self.fact_schema = enriched.withColumn("run_id", F.lit(run_id)).schema
            self._rebuild_customer_months(run_id)

        opened_back = self.store.ledger().where((F.col("run_id") == run_id) & (F.col("phase") == OPEN_PHASE))
        others = self.store.ledger().where((F.col("run_id") != run_id) | (F.col("phase") != CLOSE_PHASE))
        closed = lo.close_rows(
            opened_back.select("file_name", "file_location"), others, run_time, run_time + timedelta(seconds=1)
        )
        self.store.write_ledger(closed, run_id, CLOSE_PHASE)

    def _emit_verdicts(self, verdicts: DataFrame, run_id: str, run_time: datetime) -> None:
        """Append each file's verdict once: files already emitted are skipped."""
        path = self.store.path("verdicts_stream")
        fresh = verdicts.select(
            "file_location", "file_name", "is_csv", "header", "missing_columns", "verdict"
        )
        try:
            seen = self.spark.read.parquet(path).where(F.col("run_id") != run_id).select("file_location")
            fresh = fresh.join(seen, "file_location", "left_anti")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
        fresh = self.store.write_run_table(fresh, "verdict_batches", run_id)
        write_partitioned(fresh.withColumn("run_id", F.lit(run_id)), path, ["run_id"])
        rejected = fresh.where(F.col("verdict") != fo.ACCEPTED).select(
            "file_location", "file_name", F.col("verdict").alias("reason"),
            F.when(F.col("is_csv"), F.col("missing_columns")).alias("missing_columns"),
        )
        self.store.write_quarantine(rejected, run_id, run_time)

    def _rebuild_customer_months(self, run_id: str) -> None:
        """Rewrite the monthly customer mart for the months this batch touches."""
        rows = self.store.months_to_rebuild(self.fact_schema, run_id)
        monthly = mo.customer_monthly_sales(mo.customer_detail_mart(rows.select(*ENRICHED_COLUMNS)))
        monthly = mo.with_current_names(monthly, ["customer_id", "sales_date_month"], mo.customer_names(self.dims.shoppers))
        self.store.write_monthly(monthly, "customer_monthly", "sales_date_month", run_id)

    def start(self, arrivals: DataFrame) -> StreamingQuery:
        """Take every file available now, batch by batch, then stop."""
        return (
            arrivals.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def run_available(self, arrivals: DataFrame) -> None:
        query = self.start(arrivals)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
