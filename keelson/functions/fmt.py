"""Display formatting used by the dashboard and agent reports.

``format_number`` rounds half to even, as Python's formatting of the same figures does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_currency(c: Column, decimals: int = 2) -> Column:
    """``$1,234.56``; NULL stays NULL."""
    return F.when(c.isNotNull(), F.concat(F.lit("$"), F.format_number(c, decimals)))


def format_count(c: Column) -> Column:
    """``1,234``; NULL stays NULL."""
    return F.when(c.isNotNull(), F.format_number(c, 0))


def format_percent(c: Column, decimals: int = 1) -> Column:
    """``23.4%`` for a value already in percent; NULL stays NULL."""
    return F.when(c.isNotNull(), F.concat(F.regexp_replace(F.format_number(c, decimals), ",", ""), F.lit("%")))
