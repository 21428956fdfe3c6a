"""Strict text-to-type parsers for landed sales values.

Each parser first checks the text against the exact accepted shape and only
then casts with ``try_cast``/``try_to_date``, so shapes that Spark's cast
would accept loosely ('42.0' as an integer, '1e3' or '12.345' as money)
become NULL instead of a silently changed value.  Surrounding spaces are
removed first; NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.schema import MONEY

WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
MONEY_AMOUNT = r"\A[+-]?[0-9]+(\.[0-9]{1,2})?\z"
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_whole_number(text: Column, data_type: T.DataType = T.LongType()) -> Column:
    """Optional sign and digits only; out-of-range values give NULL."""
    t = F.trim(text)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast(data_type))


def parse_money(text: Column) -> Column:
    """Optional sign, digits and at most two decimals, as decimal(10,2)."""
    t = F.trim(text)
    return F.when(t.rlike(MONEY_AMOUNT), t.try_cast(MONEY))


def parse_iso_date(text: Column) -> Column:
    """'yyyy-MM-dd' naming a real calendar day."""
    t = F.trim(text)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def all_parse(parsed: dict[str, Column]) -> Column:
    """True, or a job failure that names the first text column whose value did not parse."""
    errors = [
        F.when(F.col(name).isNotNull() & value.isNull(), F.concat(F.lit(f"unparseable {name}: "), F.col(name)))
        for name, value in parsed.items()
    ]
    error = F.coalesce(*errors)
    return F.when(error.isNull(), F.lit(True)).otherwise(F.raise_error(error).cast("boolean"))
