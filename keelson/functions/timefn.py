"""Time helpers that never depend on the session time zone.

The platform stores wall-clock UTC as ``timestamp_ntz``. Literals are built by casting
text, and conversions to instants (needed by ``withWatermark``) go through epoch
microseconds, so results are the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "1970-01-01 00:00:00"


def ntz_lit(value) -> Column:
    """A ``timestamp_ntz`` literal from text, a ``datetime`` or a ``date``."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(str(value)).cast("timestamp_ntz")


def date_lit(value) -> Column:
    """A ``date`` literal from text, a ``date`` or a ``datetime`` (its date)."""
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(str(value)[:10]).cast("date")


def ntz_to_instant(c: Column) -> Column:
    """Read a wall-clock UTC ``timestamp_ntz`` as the instant it names (``timestamp``)."""
    micros = F.timestamp_diff("MICROSECOND", ntz_lit(_EPOCH_NTZ), c)
    return F.timestamp_micros(micros)


def instant_to_ntz(c: Column) -> Column:
    """An instant (``timestamp``) as wall-clock UTC ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), ntz_lit(_EPOCH_NTZ))


def to_datetime(value) -> _dt.datetime:
    """Parse ``'YYYY-MM-DD[ HH:MM:SS]'`` (or pass through a datetime/date)."""
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    text = str(value).replace("T", " ")
    return _dt.datetime.fromisoformat(text if len(text) > 10 else text + " 00:00:00")
