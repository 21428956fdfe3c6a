"""From a landing area to typed sales rows, with the file list fixed first.

``ingest`` composes the file and row operators.  The per-file table (layouts
of the accepted files) is written as a Parquet table in the shared
checkpoint folder: that fixes the run's file list, cuts the lineage back to
the per-file aggregation (one pass over the lines), and makes its row count
cheap, which decides whether it is joined to the lines as a broadcast.  The lines are read once
more, without a shuffle, to produce the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import files as fo
from tillflow.operators import rows as ro
from tillflow.plans.sizing import broadcast_if_bounded
from tillflow.plans.workspace import new_work_dir
from tillflow.sources.landing import LandingArea


@dataclass
class Ingested:
    profile: DataFrame
    verdicts: DataFrame
    layouts: DataFrame
    accepted_files: int
    lines: DataFrame
    rows: DataFrame

    def folded(self) -> DataFrame:
        return ro.fold_extra_columns(self.rows)

    def folded_map(self) -> DataFrame:
        return ro.fold_extra_columns_map(self.rows)

    def conformed(self, strict: bool = False) -> DataFrame:
        return ro.conform_schema(self.folded(), strict=strict)

    def sales(self) -> DataFrame:
        return ro.union_files(self.conformed())


def file_verdicts(area: LandingArea) -> DataFrame:
    return fo.file_verdicts(fo.profile_files(area))


def ingest(
    spark: SparkSession,
    area: LandingArea,
    verdicts: DataFrame | None = None,
) -> Ingested:
    """Validate and scan ``area``; ``verdicts`` may be given already restricted
    (for example to the files a run takes)."""
    profile = fo.profile_files(area)
    if verdicts is None:
        verdicts = fo.file_verdicts(profile)
    layouts_path = new_work_dir(spark, "layouts")
    ro.accepted_layouts(verdicts).write.parquet(layouts_path)
    layouts = spark.read.parquet(layouts_path)
    joined_layouts, count = broadcast_if_bounded(layouts)
    lines = ro.data_lines(area, joined_layouts)
    rows = ro.split_rows(lines)
    return Ingested(profile, verdicts, layouts, count, lines, rows)
