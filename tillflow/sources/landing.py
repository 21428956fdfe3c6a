"""The landing area: every object under a landing prefix, and its lines.

All validation and parsing works on two DataFrames:

* ``files``: one row per object, ``file_id, file_location, file_name,
  modified_at`` (``file_id`` is any orderable, joinable key), and ``length``
  in bytes when the source lists it (storage does; otherwise it is derived
  from the lines);
* ``lines``: one row per physical line, ``file_id, line_no, line``, where
  ascending ``line_no`` gives the object's order and ``line`` excludes its
  ``\\n`` (a CRLF line keeps its ``\\r``).

An object's bytes are its lines in order, each followed by ``\\n``; an object
without lines is zero bytes long.  Two sources produce this shape:
``from_tables`` for a landing area kept as tables (a raw zone of lines), and
``from_storage`` for objects under a storage URI, listed by Spark without
reading their content and read line by line with the text source.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.naming import base_name


@dataclass(frozen=True)
class LandingArea:
    files: DataFrame
    lines: DataFrame

    def restrict(self, file_ids: DataFrame) -> "LandingArea":
        """The same area seen through a subset of its files (``file_id`` rows)."""
        keep = file_ids.select("file_id").distinct()
        return LandingArea(
            self.files.join(keep, "file_id", "left_semi"),
            self.lines.join(keep, "file_id", "left_semi"),
        )


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a DataFrame read as fewer splits than the session has cores.

    Parsing lines is CPU-bound, and a line table stored as a couple of large
    row groups would otherwise be parsed by a couple of tasks.  Inputs that
    already arrive as at least ``min_partitions`` splits (every large input
    does) are returned unchanged, so this never adds a shuffle at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def from_tables(files: DataFrame, lines: DataFrame, min_partitions: int | None = None) -> LandingArea:
    return LandingArea(
        files.select("file_id", "file_location", "file_name", "modified_at"),
        spread(lines.select("file_id", "line_no", "line"), min_partitions),
    )


def _text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The lines of the objects; each knows its object, so no join has to move them."""
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(paths)
        .select(
            F.col("_metadata.file_path").alias("file_id"),
            F.struct(
                F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("pos"),
            ).alias("line_no"),
            F.col("value").alias("line"),
        )
    )


def object_columns() -> list[Column]:
    """What a landing area needs of Spark's ``binaryFile`` source, batch or stream.

    ``path`` is decoded while ``_metadata.file_path`` is URL-encoded; the encoded spelling is the
    one that lines know too, so it is the ``file_id``.
    """
    return [
        F.col("_metadata.file_path").alias("file_id"),
        F.col("path").alias("file_location"),
        base_name(F.col("path")).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length"),
    ]


def from_storage(spark: SparkSession, prefix: str) -> LandingArea:
    """Objects under ``prefix`` at any depth, listed without reading their bytes.

    The listing comes from the ``binaryFile`` source with ``content`` pruned;
    Spark's listing leaves out zero-byte objects and names starting with '_'
    or '.', which the manifest drops anyway.  Lines are read with the text
    source; their order within an object is the split's start offset followed
    by the row's position inside that split.
    """
    objects = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(prefix)
    return LandingArea(objects.select(*object_columns()), _text_lines(spark, prefix))


def lines_of_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The lines of exactly the listed objects in ``files`` (``file_location``).

    Used per micro-batch: the batch's object paths (bounded by the stream's
    files per trigger) are read with the text source, so objects that landed
    after a DataFrame was defined are read too.
    """
    paths = [r.file_location for r in files.select("file_location").distinct().collect()]
    if not paths:
        return spark.createDataFrame([], "file_id string, line_no struct<block:bigint,pos:bigint>, line string")
    return _text_lines(spark, [glob_escape(p) for p in paths])


def glob_escape(path: str) -> str:
    """Escape the characters Hadoop path globbing treats specially."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)
