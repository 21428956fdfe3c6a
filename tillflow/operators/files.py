"""File-level operators: listing, classification, headers and verdicts.

Everything here produces one row per object, so outputs are small next to
the lines.  The lines are touched once, by ``profile_files``: a single
partial (map-side) aggregation per object gives its byte length and its
header line, so a huge object costs a bounded amount of shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.csvtext import (
    BYTE_ORDER_MARK,
    split_csv_names,
    strip_byte_order_mark,
    strip_carriage_return,
)
from tillflow.schema import MANDATORY_COLUMNS
from tillflow.sources.landing import LandingArea

NOT_CSV = "not_csv"
MISSING_COLUMNS = "missing_columns"
DUPLICATE_COLUMNS = "duplicate_columns"
ACCEPTED = "accepted"


def profile_files(area: LandingArea) -> DataFrame:
    """One row per object with ``length``, ``header_line_no`` and ``header_text``.

    The byte-order mark is removed from the object's first line only and one
    trailing carriage return from every line; the header is the first line
    that is then non-empty.  ``header_text`` is NULL for an object with no
    such line.
    """
    clean = strip_carriage_return(F.col("line"))
    candidate = F.struct(F.col("line_no").alias("no"), clean.alias("text"))
    per_file = area.lines.groupBy("file_id").agg(
        F.sum(F.octet_length("line") + F.lit(1)).cast("bigint").alias("length"),
        F.min("line_no").alias("first_no"),
        F.min(F.when(clean != "", candidate)).alias("first_filled"),
        F.min(F.when((clean != "") & (clean != BYTE_ORDER_MARK), candidate)).alias("first_text"),
    )
    # A first line that is only a byte-order mark is empty once the mark is
    # removed, so the header is the next filled line.
    bom_only_first = (F.col("first_filled.no") == F.col("first_no")) & (
        F.col("first_filled.text") == BYTE_ORDER_MARK
    )
    header = F.when(bom_only_first, F.col("first_text")).otherwise(F.col("first_filled"))
    per_file = per_file.select(
        "file_id",
        "length",
        header.getField("no").alias("header_line_no"),
        F.when(
            header.getField("no") == F.col("first_no"), strip_byte_order_mark(header.getField("text"))
        )
        .otherwise(header.getField("text"))
        .alias("header_text"),
    )
    files = area.files
    if "length" in files.columns:
        # The listed size is exact; lines read through a text reader may have
        # lost a byte-order mark or a missing final newline.
        files = files.withColumnRenamed("length", "listed_length")
        length = F.coalesce(F.col("listed_length"), F.col("length"), F.lit(0).cast("bigint"))
    else:
        length = F.coalesce(F.col("length"), F.lit(0).cast("bigint"))
    return files.join(per_file, "file_id", "left").select(
        "file_id",
        "file_location",
        "file_name",
        "modified_at",
        length.cast("bigint").alias("length"),
        "header_line_no",
        "header_text",
    )


def is_listed(profile: DataFrame) -> Column:
    name = F.col("file_name")
    return (F.col("length") >= 1) & ~name.startswith("_") & ~name.startswith(".")


def listed_files(profile: DataFrame) -> DataFrame:
    """Objects at least one byte long whose name does not start with '_' or '.'."""
    return profile.where(is_listed(profile))


def file_manifest(profile: DataFrame) -> DataFrame:
    return listed_files(profile).select("file_location", "file_name", "length", "modified_at")


def is_csv_name(name: Column) -> Column:
    """Case-sensitive '.csv' suffix; the content is not examined."""
    return name.endswith(".csv")


def file_classify(profile: DataFrame) -> DataFrame:
    return listed_files(profile).select("file_location", is_csv_name(F.col("file_name")).alias("is_csv"))


def header_names(header_text: Column) -> Column:
    return F.when(header_text.isNull(), F.array().cast("array<string>")).otherwise(
        split_csv_names(header_text)
    )


def csv_header_scan(profile: DataFrame) -> DataFrame:
    return (
        listed_files(profile)
        .where(is_csv_name(F.col("file_name")))
        .select("file_location", header_names(F.col("header_text")).alias("header"))
    )


def _required(required: Sequence[str]) -> Column:
    return F.array(*[F.lit(c) for c in required])


def missing_names(header: Column, required: Sequence[str] = MANDATORY_COLUMNS) -> Column:
    """Required names absent from the header, in required order (exact match)."""
    return F.filter(_required(required), lambda name: ~F.array_contains(header, name))


def duplicated_names(header: Column, required: Sequence[str] = MANDATORY_COLUMNS) -> Column:
    """Required names that occur more than once in the header, in required order."""
    return F.filter(
        _required(required), lambda name: F.size(F.filter(header, lambda h: h == name)) > 1
    )


def file_verdicts(profile: DataFrame, required: Sequence[str] = MANDATORY_COLUMNS) -> DataFrame:
    """Every listed file with its classification, header and verdict.

    Columns: file_id, file_location, file_name, modified_at, length, is_csv,
    header_line_no, header (NULL for non-CSV), missing_columns,
    duplicate_columns (NULL for non-CSV) and verdict.
    """
    is_csv = is_csv_name(F.col("file_name"))
    header = F.when(is_csv, header_names(F.col("header_text")))
    with_lists = listed_files(profile).select(
        "file_id",
        "file_location",
        "file_name",
        "modified_at",
        "length",
        is_csv.alias("is_csv"),
        "header_line_no",
        header.alias("header"),
    )
    missing = F.when(F.col("is_csv"), missing_names(F.col("header"), required))
    dups = F.when(F.col("is_csv"), duplicated_names(F.col("header"), required))
    with_lists = with_lists.withColumn("missing_columns", missing).withColumn("duplicate_columns", dups)
    verdict = (
        F.when(~F.col("is_csv"), F.lit(NOT_CSV))
        .when(F.size("missing_columns") > 0, F.lit(MISSING_COLUMNS))
        .when(F.size("duplicate_columns") > 0, F.lit(DUPLICATE_COLUMNS))
        .otherwise(F.lit(ACCEPTED))
    )
    return with_lists.withColumn("verdict", verdict)


def header_validate(verdicts: DataFrame) -> DataFrame:
    return verdicts.where("is_csv").select(
        "file_location",
        "missing_columns",
        "duplicate_columns",
        (F.col("verdict") == ACCEPTED).alias("accepted"),
    )


def quarantine_rows(verdicts: DataFrame) -> DataFrame:
    """Rejected files with the reason; accepted files never appear."""
    return verdicts.where(F.col("verdict") != ACCEPTED).select(
        "file_location",
        "file_name",
        F.col("verdict").alias("reason"),
        F.when(F.col("is_csv"), F.col("missing_columns")).alias("missing_columns"),
    )


def quarantine_history(quarantine: DataFrame) -> DataFrame:
    """Every run that set a file aside, with the file's runs numbered in time order from 1."""
    nth = F.row_number().over(Window.partitionBy("file_location").orderBy("run_time", "run_id"))
    return quarantine.select(
        "file_location", "run_time", "file_name", "reason", "missing_columns", nth.cast("bigint").alias("occurrence")
    )


def landing_validation(verdicts: DataFrame) -> DataFrame:
    return verdicts.select(
        "file_location", "file_name", "is_csv", "header", "missing_columns", "verdict"
    )


def base_name_collisions(profile: DataFrame) -> DataFrame:
    """Listed files sharing their exact base name with another listed file."""
    listed = listed_files(profile).select("file_location", "file_name")
    counts = listed.groupBy("file_name").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return listed.join(counts, "file_name").select("file_location", "file_name", "copies")
