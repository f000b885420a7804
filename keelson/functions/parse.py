"""Strict, NULL-on-failure parsing of landed text fields.

Casts alone are too lenient (``'2024-3-5'`` casts to a date, ``'1e3'`` to a decimal),
so each parser first checks the exact text shape and only then casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelson.functions.text import full_match

DATE_SHAPE = r"\d{4}-\d{2}-\d{2}"
TIMESTAMP_SHAPE = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
# An optionally signed plain decimal with at most 10 integer digits, spaces around allowed.
PLAIN_DECIMAL_SHAPE = r" *[+-]?\d{1,10}(\.\d+)? *"
INTEGER_SHAPE = r" *[+-]?\d+ *"


def parse_date_strict(c: Column) -> Column:
    """``yyyy-MM-dd`` and a real calendar date, else NULL."""
    return F.when(full_match(c, DATE_SHAPE), c.try_cast("date"))


def parse_timestamp_strict(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` and a real calendar time, else NULL (as ``timestamp_ntz``)."""
    return F.when(full_match(c, TIMESTAMP_SHAPE), c.try_cast("timestamp_ntz"))


def is_plain_decimal(c: Column) -> Column:
    return full_match(c, PLAIN_DECIMAL_SHAPE)


def is_integer_text(c: Column) -> Column:
    return full_match(c, INTEGER_SHAPE)


def parse_amount(c: Column, precision: int = 12, scale: int = 2) -> Column:
    """A money amount as ``decimal(precision, scale)``, rounded half up.

    NULL unless the text is an optionally signed plain decimal (spaces around allowed)
    whose value fits the type; ``'$1,234.50'``, ``'n/a'`` and ``'1,2.34'`` give NULL.
    """
    return F.when(is_plain_decimal(c), F.trim(c).try_cast(f"decimal({precision},{scale})"))
