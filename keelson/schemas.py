"""Declared schemas of the platform's tables.

Landing files are read with fixed all-text schemas (no inference); curated tables
carry the declared types, NOT NULL columns and maximum text lengths that the contract
conformance step checks.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Fields of a landed customer CSV file, all read as text.
CUSTOMER_FILE_FIELDS = ("customer_id", "name", "email", "created_at")
# Fields of a landed order CSV file, all read as text.
ORDER_FILE_FIELDS = ("order_id", "customer_id", "order_date", "total_amount", "status")

# Accepted order statuses.
ORDER_STATUSES = ("PENDING", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED")
# Customer lifecycle segments of the mart.
CUSTOMER_SEGMENTS = ("NO_ORDERS", "ACTIVE", "AT_RISK", "LAPSED")


def all_text(fields, corrupt_column: str | None = None) -> StructType:
    cols = [StructField(f, StringType(), True) for f in fields]
    if corrupt_column:
        cols.append(StructField(corrupt_column, StringType(), True))
    return StructType(cols)


CUSTOMERS_RAW = StructType([
    StructField("customer_id", LongType()),
    StructField("name", StringType()),
    StructField("email", StringType()),
    StructField("created_at", StringType()),
    StructField("_loaded_at", TimestampNTZType()),
    StructField("_source_file", StringType()),
])

ORDERS_RAW = StructType([
    StructField("order_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("order_date", StringType()),
    StructField("total_amount", StringType()),
    StructField("status", StringType()),
    StructField("_loaded_at", TimestampNTZType()),
    StructField("_source_file", StringType()),
])

CUSTOMERS = StructType([
    StructField("customer_id", LongType(), False),
    StructField("name", StringType()),
    StructField("email", StringType()),
    StructField("created_at", TimestampNTZType()),
])

ORDERS = StructType([
    StructField("order_id", LongType(), False),
    StructField("customer_id", LongType(), False),
    StructField("order_date", DateType()),
    StructField("total_amount", DecimalType(12, 2)),
    StructField("status", StringType()),
])

# Maximum lengths (code points) declared for curated text columns.
CUSTOMER_TEXT_LIMITS = {"name": 100, "email": 255}
ORDER_TEXT_LIMITS = {"order_date": 20, "total_amount": 20, "status": 20}

MART_COLUMNS = (
    "customer_sk", "customer_id", "customer_name", "email", "customer_since", "total_orders",
    "lifetime_value", "avg_order_value", "first_order_date", "last_order_date", "cancelled_orders",
    "returned_orders", "customer_segment", "cancellation_rate_pct", "mart_updated_at",
)
