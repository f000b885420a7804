"""Text cleansing expressions.

Spark's ``trim`` removes only U+0020; landing files also need control characters
removed, and the agent's reply parser needs Python-style white space stripping. Each
variant is a separate helper so call sites say which one they mean.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The platform's e-mail rule, as declared for the customer tables.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+\-]+@[a-zA-Z0-9.\-]+\.[a-zA-Z]{2,}$"

# Every character from U+0000 to U+0020 (controls, tab, newlines and space).
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))

# White space as Python's str.strip() sees it, as a Java regex character class.
_PY_WHITESPACE = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 only (tabs and newlines stay)."""
    return F.trim(c)


def strip_control(c: Column) -> Column:
    """Remove leading and trailing characters up to U+0020 (spaces, tabs, newlines, controls)."""
    return F.btrim(c, F.lit(CONTROL_AND_SPACE))


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space the way Python's ``str.strip()`` does."""
    return F.regexp_replace(c, rf"^{_PY_WHITESPACE}+|{_PY_WHITESPACE}+$", "")


def normalize_email(c: Column) -> Column:
    """Lower-case, then trim spaces: the platform's canonical e-mail form."""
    return F.trim(F.lower(c))


def full_match(c: Column, pattern: str) -> Column:
    """True when the whole string matches ``pattern``.

    Spark's ``rlike`` searches and its ``$`` accepts a trailing newline, so the pattern
    is anchored with ``\\A`` and ``\\z`` (the true end of text). NULL stays NULL.
    """
    body = pattern
    if body.startswith("^"):
        body = body[1:]
    if body.endswith("$") and not body.endswith(r"\$"):
        body = body[:-1]
    return c.rlike(rf"\A(?:{body})\z")
