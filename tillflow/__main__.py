"""Command line: run the batch job or one report over a folder of tables.

    python -m tillflow batch --tables DIR --store DIR [--run-time ISO] [--seed-ledger]
    python -m tillflow stream --landing URI --tables DIR --store DIR --checkpoint DIR [--monthly]
    python -m tillflow report NAME --tables DIR --out PATH

``batch`` runs the whole landed-files-to-marts job into the store folder and
prints the per-file report.  ``stream`` takes every object newly landed under
``--landing`` since the last call (the checkpoint remembers), batch by batch,
then stops.  ``report`` runs one report of
``tillflow.plans.retail`` (or ``retail_runs``) and prints it, or writes it as
Parquet to ``--out``.  The Spark session comes from ``spark-submit`` or, when
run directly, a local session.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    return (
        SparkSession.builder.appName("tillflow")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillflow")
    sub = parser.add_subparsers(dest="command", required=True)
    batch = sub.add_parser("batch", help="run the batch job over a folder of tables")
    batch.add_argument("--tables", required=True)
    batch.add_argument("--store", required=True)
    batch.add_argument("--run-time", default=None, help="ISO time of the run (default: now, UTC)")
    batch.add_argument("--seed-ledger", action="store_true", help="start the store's ledger from file_ledger")
    stream = sub.add_parser("stream", help="process newly landed objects incrementally")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--tables", required=True)
    stream.add_argument("--store", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--monthly", action="store_true", help="keep the customer monthly mart current")
    stream.add_argument("--files-per-batch", type=int, default=1000)
    report = sub.add_parser("report", help="run one report over a folder of tables")
    report.add_argument("name")
    report.add_argument("--tables", required=True)
    report.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "batch":
        from tillflow.plans.batch import SalesBatchJob
        from tillflow.plans.retail_runs import dimensions
        from tillflow.plans.store import SalesStore
        from tillflow.sources.tables import RetailTables

        run_time = (
            datetime.fromisoformat(args.run_time).astimezone(timezone.utc)
            if args.run_time
            else datetime.now(timezone.utc).replace(microsecond=0)
        )
        tables = RetailTables(spark, args.tables)
        store = SalesStore(spark, args.store)
        if args.seed_ledger and store.ledger().isEmpty():
            store.seed_ledger(tables.file_ledger)
        job = SalesBatchJob(spark, tables.landing, dimensions(tables), store, run_time)
        report = store.write_run_table(job.run(), "reports", job.run_id)
        report.groupBy("verdict").count().show(truncate=False)
        print(f"one row per file: {store.run_table_path('reports', job.run_id)}")
    elif args.command == "stream":
        from tillflow.plans.retail_runs import dimensions
        from tillflow.plans.store import SalesStore
        from tillflow.sources.landing import lines_of_files
        from tillflow.sources.tables import RetailTables
        from tillflow.streaming.incremental import IncrementalSalesJob, arrivals_from_storage

        tables = RetailTables(spark, args.tables)
        job = IncrementalSalesJob(
            spark, lines_of_files, dimensions(tables), SalesStore(spark, args.store), args.checkpoint,
            monthly=args.monthly,
        )
        job.run_available(arrivals_from_storage(spark, args.landing, args.files_per_batch))
    else:
        from tillflow.plans import retail, retail_runs

        fn = getattr(retail, args.name, None) or getattr(retail_runs, args.name)
        df = fn(spark, args.tables)
        df.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
