"""Column-level helpers built only from Spark's built-in expressions (JVM-side, codegen-friendly)."""

from keelson.functions.fmt import format_count, format_currency, format_percent
from keelson.functions.parse import (
    is_integer_text,
    is_plain_decimal,
    parse_amount,
    parse_date_strict,
    parse_timestamp_strict,
)
from keelson.functions.text import (
    CONTROL_AND_SPACE,
    EMAIL_PATTERN,
    full_match,
    normalize_email,
    strip_control,
    strip_whitespace,
    trim_spaces,
)
from keelson.functions.timefn import date_lit, instant_to_ntz, ntz_lit, ntz_to_instant

__all__ = [
    "CONTROL_AND_SPACE",
    "EMAIL_PATTERN",
    "date_lit",
    "format_count",
    "format_currency",
    "format_percent",
    "full_match",
    "instant_to_ntz",
    "is_integer_text",
    "is_plain_decimal",
    "normalize_email",
    "ntz_lit",
    "ntz_to_instant",
    "parse_amount",
    "parse_date_strict",
    "parse_timestamp_strict",
    "strip_control",
    "strip_whitespace",
    "trim_spaces",
]
