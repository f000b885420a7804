"""Edge rows built in the test, one case per rule the operators must get right."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from keelson.functions import parse_amount, parse_date_strict, parse_timestamp_strict
from keelson.operators import cleanse, marts, models
from keelson.schemas import CUSTOMERS, CUSTOMERS_RAW, ORDERS, ORDERS_RAW

TS = dt.datetime


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_strict_parsers(spark):
    df = one_col(spark, ["$1,234.50", "1.005", "-12.00", " 12.00 ", "n/a", "1,2.34", None, "99999999999.00", "+5", "1e3"])
    got = [r[0] for r in df.select(parse_amount(F.col("v"))).collect()]
    assert got == [None, Decimal("1.01"), Decimal("-12.00"), Decimal("12.00"), None, None, None, None,
                   Decimal("5.00"), None]
    dates = one_col(spark, ["2024-02-29", "2024-02-30", "2024/03/05", "2024-3-5", "", None])
    assert [r[0] for r in dates.select(parse_date_strict(F.col("v"))).collect()] == [
        dt.date(2024, 2, 29), None, None, None, None, None]
    stamps = one_col(spark, ["2024-01-05 08:30:00", "2024-02-30 10:00:00", "2024-01-05T08:30:00", "2024-01-05", "unknown"])
    assert [r[0] for r in stamps.select(parse_timestamp_strict(F.col("v"))).collect()] == [
        TS(2024, 1, 5, 8, 30), None, None, None, None]


def raw_customers(spark, rows):
    return spark.createDataFrame(rows, CUSTOMERS_RAW)


def test_normalize_emails_keeps_only_whole_matches(spark):
    rows = [(1, "a", e, None, TS(2024, 1, 1), "f") for e in [" A@B.CO ", "a@b.c", None, "a@b.co\n", "zoë@x.com", "a@@b.com"]]
    out = cleanse.normalize_emails(raw_customers(spark, rows)).collect()
    assert [r.email for r in out] == ["a@b.co"]


def test_split_order_amounts(spark):
    rows = [(i, 1, "2024-01-01", a, "shipped", TS(2024, 1, 1), "f")
            for i, a in enumerate(["$1,234.50", "1,2,3", "-5.00", "1.005", None, " 12.00", "n/a"])]
    out = {r.order_id: (r.total_amount_clean, r.valid)
           for r in cleanse.split_order_amounts(spark.createDataFrame(rows, ORDERS_RAW)).collect()}
    assert out == {0: ("1234.50", True), 1: ("123", True), 2: ("-5.00", False), 3: ("1.005", False),
                   5: (" 12.00", False), 6: ("n/a", False)}


def test_dead_letter_reasons_in_order(spark):
    rows = [
        (None, 1, "x", "x", "x"), (1, None, "2024-01-01", "1", "shipped"), (2, 1, "2024-02-30", "1", "shipped"),
        (3, 1, "2024-01-01", "$1", "shipped"), (4, 1, "2024-01-01", "1", "lost"), (5, 1, None, None, None),
        (6, 1, "2024-01-01", " 1.5 ", " Delivered "),
    ]
    df = spark.createDataFrame([(*r, TS(2024, 1, 1), "f") for r in rows], ORDERS_RAW)
    got = {r.order_id: r.reason for r in cleanse.route_order_dead_letters(df).collect()}
    assert got == {None: "missing order_id", 1: "missing customer_id", 2: "bad order_date", 3: "bad total_amount",
                   4: "bad status", 5: None, 6: None}


def test_segments_and_rates(spark):
    as_of = "2025-01-01 00:00:00"
    today = dt.date(2025, 1, 1)
    cust = spark.createDataFrame([(i, f" n{i} ", f" N{i}@X.COM ", TS(2020, 1, 1)) for i in range(1, 7)], CUSTOMERS)
    orders = [
        (1, 1, today - dt.timedelta(days=30), Decimal("10.00"), "CANCELLED"),
        (2, 2, today - dt.timedelta(days=31), Decimal("10.00"), "DELIVERED"),
        (3, 3, today - dt.timedelta(days=90), None, "RETURNED"),
        (4, 4, today - dt.timedelta(days=91), Decimal("1.00"), "DELIVERED"),
        (5, 5, None, Decimal("2.00"), "DELIVERED"),
        (6, 4, today - dt.timedelta(days=200), Decimal("2.00"), "CANCELLED"),
        (7, 4, None, Decimal("0.01"), "CANCELLED"),
    ]
    mart = {r.customer_id: r for r in marts.build_customer_mart(cust, spark.createDataFrame(orders, ORDERS), as_of).collect()}
    assert [mart[i].customer_segment for i in range(1, 7)] == ["ACTIVE", "AT_RISK", "AT_RISK", "LAPSED", "LAPSED", "NO_ORDERS"]
    assert mart[6].lifetime_value == Decimal("0.00") and mart[6].cancellation_rate_pct is None
    assert mart[3].lifetime_value == Decimal("0.00") and mart[3].avg_order_value == Decimal("0")
    assert mart[4].cancellation_rate_pct == Decimal("66.67") and mart[1].cancellation_rate_pct == Decimal("100.00")
    assert mart[1].customer_name == "n1" and mart[1].email == "n1@x.com"
    summary = {r.customer_id: r for r in marts.customer_order_summary(cust, spark.createDataFrame(orders, ORDERS)).collect()}
    assert summary[6].lifetime_value is None and summary[6].total_orders == 0
    assert summary[3].lifetime_value is None and summary[3].total_orders == 1


def test_promotion_counts_rows_unless_reviewers_asked(spark):
    registry = spark.createDataFrame(
        [("m", "v1", "dev", False), ("m", "v2", "dev", True)], "model_name string, model_version string, stage string, is_active boolean")
    approvals = spark.createDataFrame(
        [("m", "v1", "prod", "r1", "APPROVE"), ("m", "v1", "prod", "r1", "APPROVE"), ("m", "v9", "prod", "r2", "APPROVE"),
         ("m", "v9", "prod", "r3", "APPROVE"), ("m", "v2", "prod", "r2", "approve")],
        "model_name string, model_version string, environment string, reviewer string, decision string")
    rows = {r.model_version: (r.stage, r.is_active) for r in models.promote_with_approvals(registry, approvals).collect()}
    assert rows == {"v1": ("prod", True), "v2": ("dev", True)}
    strict = {r.model_version: r.stage for r in models.promote_with_approvals(registry, approvals, distinct_reviewers=True).collect()}
    assert strict == {"v1": "dev", "v2": "dev"}


def test_csv_landing_stream(spark, tmp_path):
    from keelson.streaming import landing

    stage = tmp_path / "stage"
    stage.mkdir()
    # Landing files below are made up for the test, including a malformed line.
    (stage / "20240101T060000000000~s3~bucket~c~one.csv").write_text(
        "customer_id,name,email,created_at\n"
        '1,"x ""y"", z", A@B.CO ,\n'
        "2,NULL,null,2024-01-01 00:00:00\n"
        f"3,{'n' * 101},a@b.co,\n"
        "x4,name,a@b.co,\n"
        '5," tab\tname ","a@b.co\n",\n'
    )
    out = str(tmp_path / "landed")
    dlq = str(tmp_path / "dlq")
    ck = str(tmp_path / "ck")
    landing.land_customer_files(spark, str(stage), out, dlq, ck, layout="arrival")
    landed = {r.customer_id: r for r in spark.read.parquet(out).collect()}
    assert landed[1].name == 'x "y", z' and landed[1].email == "a@b.co" and landed[1].created_at is None
    assert landed[2].name is None and landed[2].email is None
    assert landed[5].name == "tab\tname" and landed[5].email == "a@b.co"
    assert landed[1]._source_file == "s3://bucket/c/one.csv" and landed[1]._loaded_at == TS(2024, 1, 1, 6)
    reasons = sorted(r.reason for r in spark.read.parquet(dlq).collect())
    assert reasons == ["bad customer_id", "name too long"]
    landing.land_customer_files(spark, str(stage), out, dlq, ck, layout="arrival")
    assert spark.read.parquet(out).count() == 3
    (stage / "20240102T060000000000~s3~bucket~c~two.csv").write_text("customer_id,name,email,created_at\n7,n,e,\n")
    landing.land_customer_files(spark, str(stage), out, dlq, ck, layout="arrival")
    assert spark.read.parquet(out).count() == 4
    assert os.path.isdir(ck)


def test_format_report_text(spark):
    from keelson.operators import reports

    df = spark.createDataFrame([(1234.565, 1234567, 23.45), (None, None, None)], "v double, n bigint, p double")
    rows = reports.format_report(df, currency=["v"], counts=["n"], percents=["p"]).collect()
    # Formatting rounds the exact binary value half to even, as Python's format() does.
    assert (rows[0].v_text, rows[0].n_text, rows[0].p_text) == (
        f"${1234.565:,.2f}", f"{1234567:,}", f"{23.45:.1f}%")
    assert (rows[1].v_text, rows[1].n_text, rows[1].p_text) == (None, None, None)


def test_clustered_write_splits_a_large_tie_group(spark, tmp_path):
    from keelson.sources import write_clustered

    rows = [(i, None) for i in range(3000)] + [(i, dt.date(2024, 1, 1 + i % 28)) for i in range(3000, 4000)]
    df = spark.createDataFrame(rows, "customer_id bigint, last_order_date date")
    out = write_clustered(df, str(tmp_path / "mart"), ["last_order_date"], partitions=8, tiebreak=["customer_id"])
    per_file = out.groupBy(F.input_file_name()).count().collect()
    assert out.count() == 4000 and max(r["count"] for r in per_file) < 3000
