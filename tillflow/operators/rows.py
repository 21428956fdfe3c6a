"""Row-level operators: from the lines of accepted files to the typed sales fact.

``accepted_layouts`` turns each accepted file's header into positions (where
every mandatory name sits, which positions are extras, which positions key
the name-to-value map).  That table has one row per file, so the callers join
it to the lines as a broadcast when its size is checked (see
``tillflow.plans.sizing``); the lines are then split, bound and typed without
any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.csvtext import split_csv_values, strip_carriage_return
from tillflow.functions.parsing import (
    all_parse,
    parse_iso_date,
    parse_money,
    parse_whole_number,
)
from tillflow.operators.files import ACCEPTED
from tillflow.schema import MANDATORY_COLUMNS, SALES_SCHEMA, SALES_TYPES
from tillflow.sources.landing import LandingArea


def _pos_col(name: str) -> str:
    return f"pos_{name}"


def accepted_layouts(verdicts: DataFrame, required: Sequence[str] = MANDATORY_COLUMNS) -> DataFrame:
    """One row per accepted file: where each value of a data line belongs."""
    req = F.array(*[F.lit(c) for c in required])
    header = F.col("header")
    positions = F.sequence(F.lit(1), F.size(header))
    return verdicts.where(F.col("verdict") == ACCEPTED).select(
        "file_id",
        "file_location",
        "header_line_no",
        "header",
        *[F.array_position(header, F.lit(c)).cast("int").alias(_pos_col(c)) for c in required],
        F.filter(positions, lambda i: ~F.array_contains(req, F.element_at(header, i))).alias(
            "extra_pos"
        ),
        F.filter(
            positions, lambda i: F.array_position(header, F.element_at(header, i)) == i
        ).alias("key_pos"),
    )


def data_lines(area: LandingArea, layouts: DataFrame) -> DataFrame:
    """Lines after each accepted file's header that are non-empty without their CR.

    ``layouts`` should already carry the broadcast decision of the caller.
    Output keeps the layout columns plus ``line`` (CR removed) and ``line_no``.
    """
    clean = strip_carriage_return(F.col("line"))
    return (
        area.lines.join(layouts, "file_id")
        .where(F.col("line_no") > F.col("header_line_no"))
        .withColumn("line", clean)
        .where(F.col("line") != "")
    )


def _value_at(pos: Column) -> Column:
    return F.when(pos > 0, F.try_element_at(F.col("values"), pos))


def split_rows(lines: DataFrame) -> DataFrame:
    """Add ``values``, the line split into fields.

    The split is produced by a generator (one element per line) rather than
    a plain projection: filters that Catalyst infers downstream, such as
    the not-null keys of inner joins, cannot be pushed below a generator
    that produces their input, so each line is split exactly once instead of
    once per pushed-down predicate.
    """
    return lines.select("*", F.explode(F.array(split_csv_values(F.col("line")))).alias("values"))


def csv_scan(rows: DataFrame) -> DataFrame:
    """Each data line as a map from its file's header names to its values."""
    keys = F.transform(F.col("key_pos"), lambda i: F.element_at(F.col("header"), i))
    vals = F.transform(F.col("key_pos"), lambda i: F.try_element_at(F.col("values"), i))
    return rows.select("file_location", F.map_from_arrays(keys, vals).alias("fields"))


def _mandatory_text(required: Sequence[str]) -> list[Column]:
    return [_value_at(F.col(_pos_col(c))).alias(c) for c in required]


def fold_extra_columns(rows: DataFrame, required: Sequence[str] = MANDATORY_COLUMNS) -> DataFrame:
    """Mandatory values as text plus the extras joined by ','.

    ``additional_columns`` is NULL for a file without extra columns, else the
    row's non-NULL extra values in header order joined by ',' (no escaping),
    the empty string when all of them are NULL.  Internal columns
    ``file_id`` and ``line_no`` are kept for callers that trace rows back.
    """
    extras = F.transform(F.col("extra_pos"), lambda i: F.try_element_at(F.col("values"), i))
    folded = F.when(F.size("extra_pos") > 0, F.array_join(extras, ","))
    return rows.select(
        "file_id",
        "file_location",
        "line_no",
        *_mandatory_text(required),
        folded.alias("additional_columns"),
    )


def fold_extra_columns_map(rows: DataFrame, required: Sequence[str] = MANDATORY_COLUMNS) -> DataFrame:
    """Mandatory values as text plus the extras as a name-to-value map.

    ``extras`` is NULL for a file without extra columns; names whose value is
    NULL are left out, so it is an empty map when all are NULL.  A name that
    repeats among the extras keeps its first value.
    """
    header = F.col("header")
    extra_keys = F.filter(F.col("extra_pos"), lambda i: F.array_contains(F.col("key_pos"), i))
    pairs = F.transform(
        extra_keys,
        lambda i: F.struct(
            F.element_at(header, i).alias("k"), F.try_element_at(F.col("values"), i).alias("v")
        ),
    )
    kept = F.filter(pairs, lambda p: p.getField("v").isNotNull())
    as_map = F.map_from_entries(kept)
    empty = F.create_map().cast("map<string,string>")
    extras = F.when(F.size("extra_pos") > 0, F.when(F.size(kept) > 0, as_map).otherwise(empty))
    return rows.select("file_location", *_mandatory_text(required), extras.alias("extras"))


def _parsers() -> dict[str, callable]:
    return {
        "customer_id": lambda c: parse_whole_number(c, SALES_TYPES["customer_id"]),
        "store_id": lambda c: parse_whole_number(c, SALES_TYPES["store_id"]),
        "product_name": lambda c: c,
        "sales_date": parse_iso_date,
        "sales_person_id": lambda c: parse_whole_number(c, SALES_TYPES["sales_person_id"]),
        "price": parse_money,
        "quantity": lambda c: parse_whole_number(c, SALES_TYPES["quantity"]),
        "total_cost": parse_money,
    }


def conform_schema(folded: DataFrame, strict: bool = False) -> DataFrame:
    """Type the folded text into the canonical sales columns.

    Unparseable values become NULL; with ``strict=True`` the first one fails
    the job instead, so nothing is returned or written.  The check is a
    filter, which also runs when a caller reads no typed column.
    ``total_cost`` is taken as given.  ``file_location`` (and the internal
    ``file_id``/``line_no``) stay in front.
    """
    parsers = _parsers()
    if strict:
        folded = folded.where(all_parse({c: parsers[c](F.col(c)) for c in MANDATORY_COLUMNS}))
    cols = [parsers[c](F.col(c)).cast(SALES_TYPES[c]).alias(c) for c in MANDATORY_COLUMNS]
    cols.append(F.col("additional_columns"))
    keep = [c for c in ("file_id", "file_location", "line_no") if c in folded.columns]
    return folded.select(*keep, *cols)


def union_files(conformed: DataFrame) -> DataFrame:
    """The conformed rows of all accepted files as one fact with the fixed schema.

    Binding happened by name per file, so this is a projection; with no
    accepted rows it is an empty DataFrame with the nine typed columns.
    """
    return conformed.select(*[F.col(f.name).cast(f.dataType) for f in SALES_SCHEMA.fields])


def unparseable_values(folded: DataFrame) -> DataFrame:
    """Per accepted file and mandatory column, values that typing turned into NULL.

    Aggregated per file first (map-side partial sums), then unpivoted, so a
    huge file adds no skew.
    """
    parsers = _parsers()
    checked = [c for c in MANDATORY_COLUMNS if c != "product_name"]
    bad = {
        c: F.sum(F.when(F.col(c).isNotNull() & parsers[c](F.col(c)).isNull(), 1).otherwise(0))
        for c in checked
    }
    per_file = folded.groupBy("file_location").agg(*[v.cast("bigint").alias(k) for k, v in bad.items()])
    stacked = per_file.select(
        "file_location",
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bad_values")) for c in checked]
            )
        ).alias("kv"),
    )
    return stacked.select("file_location", "kv.column_name", "kv.bad_values").where("bad_values > 0")


def _hashed(lines: DataFrame) -> DataFrame:
    return lines.select("file_id", "file_location", "line", F.xxhash64("line").alias("line_hash"))


def repeated_line_hashes(lines: DataFrame) -> DataFrame:
    """(file_id, line_hash) pairs seen more than once: only 64-bit hashes are
    counted, combined map-side, so no line text crosses the network."""
    return (
        _hashed(lines)
        .groupBy("file_id", "line_hash")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("file_id", "line_hash")
    )


def repeated_sale_rows(lines: DataFrame, repeated_hashes: DataFrame | None = None) -> DataFrame:
    """Data lines (CR removed) occurring at least twice in the same file.

    Only lines whose hash repeats in their file (``repeated_line_hashes``,
    which the caller may have written and size-checked for a broadcast) are
    grouped by their exact text.  A hash collision can only add a candidate,
    which the exact count removes, so the result is exact.
    """
    if repeated_hashes is None:
        repeated_hashes = repeated_line_hashes(lines)
    candidates = _hashed(lines).join(repeated_hashes, ["file_id", "line_hash"], "left_semi")
    return (
        candidates.groupBy("file_location", "line")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
    )
