"""Small text expressions shared by the marts and the file ledger."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_key(date_col: Column) -> Column:
    """The 'yyyy-MM' text of a date; NULL for a NULL date."""
    return F.date_format(date_col, "yyyy-MM")


def month_start(month_text: Column) -> Column:
    """First day of a 'yyyy-MM' month as a date; NULL stays NULL."""
    return F.to_date(F.concat(month_text, F.lit("-01")), "yyyy-MM-dd")


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name, unchanged; NULL if either is NULL."""
    return F.concat(first, F.lit(" "), last)


def base_name(path: Column) -> Column:
    """Last segment of a slash-separated path."""
    return F.substring_index(path, "/", -1)


def epoch_millis(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp times 1000, as used for version folders."""
    return F.unix_seconds(ts) * F.lit(1000)
