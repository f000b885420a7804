"""Typing and normalizing landed customer and order records.

Every function is a single projection/filter over its input, so it fuses into one
whole-stage-codegen stage with the scan and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions import (
    EMAIL_PATTERN,
    full_match,
    is_plain_decimal,
    normalize_email,
    parse_amount,
    parse_date_strict,
    parse_timestamp_strict,
    strip_control,
    trim_spaces,
)
from keelson.schemas import CUSTOMER_TEXT_LIMITS, ORDER_STATUSES


# In-flight normalization while landing files.

def normalize_customer_fields(df: DataFrame) -> DataFrame:
    """Trim names; lower-case then trim e-mails (trimming removes characters up to U+0020)."""
    return df.withColumns({
        "name": strip_control(F.col("name")),
        "email": strip_control(F.lower(F.col("email"))),
    })


def normalize_order_status(df: DataFrame) -> DataFrame:
    """Upper-case then trim the status (characters up to U+0020); NULL stays NULL."""
    return df.withColumn("status", strip_control(F.upper(F.col("status"))))


# Typing landed changes for the curated tables.

def typed_customer_columns() -> dict[str, Column]:
    return {
        "name": trim_spaces(F.col("name")),
        "email": normalize_email(F.col("email")),
        "created_at": parse_timestamp_strict(F.col("created_at")),
    }


def type_customers(changes: DataFrame) -> DataFrame:
    """Landed customer records with a key, typed for the curated table.

    Names lose surrounding spaces, e-mails are normalized and an unparseable
    ``created_at`` becomes NULL. Landing columns are kept for ordering changes.
    """
    return changes.filter(F.col("customer_id").isNotNull()).withColumns(typed_customer_columns())


def type_orders(changes: DataFrame) -> DataFrame:
    """Landed order records with both keys, typed: strict date, decimal amount, upper-case status.

    A bad date or amount becomes NULL and the row stays.
    """
    return (
        changes.filter(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
        .withColumns({
            "order_date": parse_date_strict(F.col("order_date")),
            "total_amount": parse_amount(F.col("total_amount")),
            "status": F.upper(trim_spaces(F.col("status"))),
        })
    )


def load_orders(orders_raw: DataFrame) -> DataFrame:
    """Curated orders from landed order records (repeats and repeated ids stay)."""
    return type_orders(orders_raw).select("order_id", "customer_id", "order_date", "total_amount", "status")


def staged_customers(customers: DataFrame) -> DataFrame:
    """Staging view of customers: trimmed ``customer_name``, normalized e-mail, keyed rows only."""
    return customers.filter(F.col("customer_id").isNotNull()).select(
        "customer_id",
        trim_spaces(F.col("name")).alias("customer_name"),
        normalize_email(F.col("email")).alias("email"),
        "created_at",
    )


def staged_orders(orders: DataFrame) -> DataFrame:
    """Staging view of orders: normalized status, rows with both keys only."""
    return orders.filter(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()).withColumn(
        "status", F.upper(trim_spaces(F.col("status")))
    )


# Batch cleansing jobs on the landing tables.

def normalize_emails(customers_raw: DataFrame) -> DataFrame:
    """Landed customers whose normalized e-mail matches the platform pattern as a whole string."""
    email = normalize_email(F.col("email"))
    return customers_raw.withColumn("email", email).filter(full_match(F.col("email"), EMAIL_PATTERN))


VALID_AMOUNT = r"\d+(\.\d{1,2})?"


def split_order_amounts(orders_raw: DataFrame) -> DataFrame:
    """Landed orders with a non-NULL amount, the amount stripped of ``$`` and ``,`` and a ``valid`` flag.

    ``valid`` rows feed the valid-orders table and the rest the rejected table; NULL
    amounts are in neither (as the cleansing procedure has always done).
    """
    clean = F.regexp_replace(F.col("total_amount"), "[$,]", "")
    return (
        orders_raw.filter(F.col("total_amount").isNotNull())
        .withColumn("total_amount_clean", clean)
        .withColumn("valid", full_match(F.col("total_amount_clean"), VALID_AMOUNT))
    )


def order_dead_letter_reason() -> Column:
    """First failing rule of a landed order record, or NULL when it can be loaded."""
    status = F.upper(trim_spaces(F.col("status")))
    return (
        F.when(F.col("order_id").isNull(), F.lit("missing order_id"))
        .when(F.col("customer_id").isNull(), F.lit("missing customer_id"))
        .when(F.col("order_date").isNotNull() & parse_date_strict(F.col("order_date")).isNull(), F.lit("bad order_date"))
        .when(
            F.col("total_amount").isNotNull()
            & ~(is_plain_decimal(F.col("total_amount")) & parse_amount(F.col("total_amount")).isNotNull()),
            F.lit("bad total_amount"),
        )
        .when(F.col("status").isNotNull() & ~status.isin(*ORDER_STATUSES), F.lit("bad status"))
    )


def route_order_dead_letters(orders_raw: DataFrame) -> DataFrame:
    """Every landed order record with its dead-letter ``reason`` (NULL when loadable)."""
    return orders_raw.withColumn("reason", order_dead_letter_reason()).withColumn(
        "dead_letter", F.col("reason").isNotNull()
    )


def conform_customers(customers_raw: DataFrame) -> DataFrame:
    """Typed customer changes checked against the curated table's declared contract.

    ``violations`` lists, in order, a NULL key, over-long name or e-mail and an
    unparseable ``created_at``. A NULL ``created_at`` is filled with the load time,
    which is the curated table's default.
    """
    name = trim_spaces(F.col("name"))
    email = normalize_email(F.col("email"))
    parsed = parse_timestamp_strict(F.col("created_at"))
    violations = F.array_compact(F.array(
        F.when(F.col("customer_id").isNull(), F.lit("customer_id null")),
        F.when(F.length(name) > CUSTOMER_TEXT_LIMITS["name"], F.lit("name too long")),
        F.when(F.length(email) > CUSTOMER_TEXT_LIMITS["email"], F.lit("email too long")),
        F.when(F.col("created_at").isNotNull() & parsed.isNull(), F.lit("created_at unparsed")),
    ))
    return customers_raw.select(
        "customer_id",
        name.alias("name"),
        email.alias("email"),
        F.when(F.col("created_at").isNull(), F.col("_loaded_at")).otherwise(parsed).alias("created_at"),
        "_loaded_at",
        violations.alias("violations"),
        (F.size(violations) == 0).alias("ok"),
    )
