"""Property tests: strict text parsers, change sets, merges and history against rules written in plain Python."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keelson.functions import parse_amount, parse_date_strict

AMOUNT = re.compile(r" *[+-]?\d{1,10}(\.\d+)? *")
DATE = re.compile(r"\d{4}-\d{2}-\d{2}")

amount_text = st.one_of(
    st.from_regex(r"\A[ ]?[+-]?[0-9]{1,12}(\.[0-9]{0,4})?[ ]?\Z"),
    st.text(alphabet="0123456789.,$- +e", max_size=12),
)
date_text = st.one_of(
    st.from_regex(r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\Z"),
    st.dates(min_value=dt.date(1000, 1, 1)).map(lambda d: d.isoformat()),
    st.text(alphabet="0123456789-/ ", max_size=11),
)


def py_amount(text):
    if text is None or not AMOUNT.fullmatch(text):
        return None
    value = Decimal(text.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** 10 else None


def py_date(text):
    if text is None or not DATE.fullmatch(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def spark_values(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


@settings(max_examples=15, deadline=None)
@given(st.lists(amount_text, min_size=1, max_size=40))
def test_amount_parser_follows_rules(spark, values):
    assert spark_values(spark, values, parse_amount) == [py_amount(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(date_text, min_size=1, max_size=40))
def test_date_parser_follows_rules(spark, values):
    assert spark_values(spark, values, parse_date_strict) == [py_date(v) for v in values]


customer_rows = st.lists(
    st.tuples(st.integers(1, 5), st.sampled_from(["a", "b", None]), st.sampled_from(["x@y.z", None])),
    max_size=8,
)


landed_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 4)),
        st.sampled_from([" Ann ", "Bob", None, "\tCy"]),
        st.sampled_from([" A@X.COM ", "b@x.com", None]),
        st.sampled_from(["2024-01-01 10:00:00", "2024-02-30 10:00:00", "bad", None]),
        st.sampled_from([dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), None]),
        st.sampled_from(["f1", "f2", None]),
    ),
    max_size=8,
)
target_rows = st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["old", None])), max_size=5)


def py_created(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text):
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


def null_lowest(values):
    return tuple((v is not None, v if v is not None else 0) for v in values)


snapshot_rows = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from(["a", "b"]),
              st.sampled_from([dt.datetime(2024, 1, d) for d in (1, 5, 9)])),
    max_size=6, unique_by=lambda r: r[0],
)
