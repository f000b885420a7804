"""Analyst questions, top-k lists, dashboard figures and display formatting.

Top-k lists sort with an explicit NULL order and a key tie-breaker, then ``limit``:
Spark plans that as ``TakeOrderedAndProject`` (a bounded heap per task, k rows
shuffled per task), so ranking never sorts or moves the whole table. The rank column
is added over those k rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions import date_lit, format_count, format_currency, format_percent


def ranked_top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with ``rank`` = 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_customers(summary: DataFrame, k: int = 5, nulls_first: bool = False) -> DataFrame:
    """Top ``k`` customers by lifetime value; NULL values last (first with ``nulls_first``), ties by id."""
    value = F.desc_nulls_first("lifetime_value") if nulls_first else F.desc_nulls_last("lifetime_value")
    top = ranked_top_k(summary, [value, F.asc("customer_id")], k)
    return top.select("rank", "customer_id", "name", "lifetime_value")


def dashboard_kpis(summary: DataFrame, top_n: int | None = 50) -> DataFrame:
    """Customer count, order total and revenue over the top ``top_n`` customers (all when None)."""
    rows = summary
    if top_n is not None:
        rows = summary.orderBy(F.desc_nulls_last("lifetime_value"), F.asc("customer_id")).limit(top_n)
    return rows.agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_orders").cast("bigint").alias("orders"),
        F.sum("lifetime_value").cast("decimal(22,2)").alias("revenue"),
    )


def total_order_count(summary: DataFrame) -> DataFrame:
    """Sum of per-customer order counts (orders of unknown customers are not counted)."""
    return summary.agg(F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint").alias("total_order_count"))


def least_recent_customers(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers whose last order is oldest, ties by id."""
    dated = summary.filter(F.col("last_order_date").isNotNull())
    top = ranked_top_k(dated, [F.asc("last_order_date"), F.asc("customer_id")], k)
    return top.select("rank", "customer_id", "name", "last_order_date")


def frequent_customers(summary: DataFrame, more_than: int = 10) -> DataFrame:
    """Customers with strictly more than ``more_than`` orders, most orders first."""
    return (
        summary.filter(F.col("total_orders") > more_than)
        .select("customer_id", "name", "total_orders")
        .orderBy(F.desc("total_orders"), F.asc("customer_id"))
    )


def average_order_value(summary: DataFrame) -> DataFrame:
    """Unweighted mean of per-customer mean order values over customers with orders."""
    per_customer = F.when(
        (F.col("total_orders") > 0) & F.col("lifetime_value").isNotNull(),
        F.col("lifetime_value").cast("double") / F.col("total_orders").cast("double"),
    )
    return summary.agg(F.avg(per_customer).alias("avg_order_value"))


def in_period(date_col: Column, start, end) -> Column:
    """Half-open period test ``start <= date < end``; NULL dates are outside."""
    return (date_col >= date_lit(start)) & (date_col < date_lit(end))


def top_customers_in_period(customers: DataFrame, orders: DataFrame, start, end, k: int = 10) -> DataFrame:
    """Top ``k`` customers by revenue in ``[start, end)``, with their names.

    Only the k winners are joined back to customers: their ids restrict the customer
    scan with a semi-join against a k-row broadcast, so the name lookup never shuffles
    the customer table.
    """
    per_customer = orders.filter(in_period(F.col("order_date"), start, end)).groupBy("customer_id").agg(
        F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
    )
    top = ranked_top_k(per_customer, [F.desc_nulls_last("revenue"), F.asc("customer_id")], k)
    names = (
        customers.join(F.broadcast(top.select("customer_id")), "customer_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.min("name").alias("name"))
    )
    return top.join(F.broadcast(names), "customer_id", "left").select(
        "rank", "customer_id", "name", "revenue", "orders"
    ).orderBy("rank")


def orders_in_period(orders: DataFrame, start, end) -> DataFrame:
    """Number of order rows dated in ``[start, end)``."""
    return orders.filter(in_period(F.col("order_date"), start, end)).agg(F.count(F.lit(1)).alias("order_count"))


def inactive_customers(customers: DataFrame, orders: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Customers without an order in ``[as_of - days, as_of]``, never-ordered included.

    One aggregate per customer yields both the recent-order flag and the last order
    date at or before ``as_of``; a left join then keeps the inactive customer rows.
    """
    today = date_lit(as_of)
    dated = orders.filter(F.col("order_date") <= today)
    per_customer = dated.groupBy("customer_id").agg(
        F.max(F.col("order_date") >= F.date_sub(today, days)).alias("_recent"),
        F.max("order_date").alias("last_order_date"),
    )
    return (
        customers.join(per_customer, "customer_id", "left")
        .filter(~F.coalesce(F.col("_recent"), F.lit(False)))
        .select("customer_id", "name", "last_order_date")
    )


def format_report(df: DataFrame, currency=(), counts=(), percents=(), suffix: str = "_text") -> DataFrame:
    """Add display text for any report: ``$1,234.56`` for currency columns, ``1,234`` for counts and
    ``23.4%`` for percent columns (values already in percent); NULL stays NULL."""
    added = {}
    added.update({f"{c}{suffix}": format_currency(F.col(c), 2) for c in currency})
    added.update({f"{c}{suffix}": format_count(F.col(c)) for c in counts})
    added.update({f"{c}{suffix}": format_percent(F.col(c), 1) for c in percents})
    return df.withColumns(added)


def format_segment_report(report: DataFrame) -> DataFrame:
    """Display text for the segment report: ``1,234``, ``23.4%``, ``$1,234.56``."""
    return report.select(
        "customer_segment",
        format_count(F.col("customer_count")).alias("customer_count_text"),
        format_percent(F.col("pct_of_total"), 1).alias("pct_text"),
        format_currency(F.col("avg_lifetime_value"), 2).alias("avg_lifetime_value_text"),
    )
