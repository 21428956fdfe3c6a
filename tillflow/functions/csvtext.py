"""Column expressions that read one physical CSV line.

Lines are split with JVM-side regular expressions, so parsing stays inside
whole-stage code generation and needs no per-file schema: each file keeps its
own header and the values are bound to it afterwards.

Splitting rule (RFC 4180 quoting, no escape character): a field is a run of
characters that are not commas, where a double quote opens a section that
runs to the next double quote, commas included.  A fully quoted field loses
its outer quotes and each doubled quote inside stands for one quote; stray
quotes in other fields are dropped.  Nothing is trimmed.  A quote left open
runs to the end of the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field followed by its comma; the line gets a closing comma appended, so
# every field, the last included, ends in one.  The third alternative lets an
# unterminated quote run to the end of the line.
_FIELD = r'((?:[^,"]++|"[^"]*+"|"[^"]*(?=,$))*+),'
_FULLY_QUOTED = r'\A"(?:[^"]++|"")*+"\z'

BYTE_ORDER_MARK = "\ufeff"


def strip_carriage_return(line: Column) -> Column:
    """Drop one carriage return at the very end of the line."""
    return F.when(line.endswith("\r"), F.regexp_replace(line, "\r\\z", "")).otherwise(line)


def strip_byte_order_mark(text: Column) -> Column:
    """Drop a byte-order mark at the start of the text."""
    return F.regexp_replace(text, "\\A\ufeff", "")


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - F.lit(2))
    return F.when(field.rlike(_FULLY_QUOTED), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(
        F.replace(field, F.lit('"'), F.lit(""))
    )


def split_csv_names(line: Column) -> Column:
    """Split a header line into its names; empty names stay empty strings.

    Most lines hold no quote, and then every comma splits, which takes a fraction of the time.
    """
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1)
    return F.when(line.contains('"'), F.transform(raw, _unquote)).otherwise(F.split(line, ","))


def split_csv_values(line: Column) -> Column:
    """Split a data line into its values; empty values become NULL."""
    return F.transform(split_csv_names(line), lambda v: F.nullif(v, F.lit("")))
