"""Customer order summary, customer mart and segment report.

Orders are aggregated per customer *before* the join with customers. The aggregate
runs partially on each map task (so a customer holding a large share of all orders
costs one partial row per task, not a hot shuffle partition) and the join then sees
one row per customer on the order side; repeated customer rows each get their own
totals instead of doubling them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions import md5_hex, normalize_email, ntz_lit, trim_spaces
from keelson.functions.timefn import to_datetime


def order_summary_totals(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").alias("lifetime_value"),
        F.max("order_date").alias("last_order_date"),
    )


def customer_order_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer row: order count (0 without orders), lifetime value (NULL without orders), last order date."""
    totals = order_summary_totals(orders)
    return customers.join(totals, "customer_id", "left").select(
        "customer_id",
        "name",
        F.coalesce(F.col("total_orders"), F.lit(0).cast("bigint")).alias("total_orders"),
        F.col("lifetime_value").cast("decimal(22,2)").alias("lifetime_value"),
        "last_order_date",
    )


FIGURES = {
    "total_orders": F.sum, "order_value": F.sum, "valued_orders": F.sum, "first_order_date": F.min,
    "last_order_date": F.max, "cancelled_orders": F.sum, "returned_orders": F.sum,
}
"""Order figures of a customer, each with the function that adds figures of further orders."""


def order_figures(orders: DataFrame) -> DataFrame:
    """Per customer id: counts, sums and first and last dates that can be added up over sets of orders."""
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_amount").cast("decimal(22,2)").alias("order_value"),
        F.count("total_amount").alias("valued_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_if(F.col("status") == "CANCELLED").alias("cancelled_orders"),
        F.count_if(F.col("status") == "RETURNED").alias("returned_orders"),
    )


def add_figures(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The figures of two disjoint sets of orders as one, without reading the orders again."""
    types = dict(stored.dtypes)
    return stored.unionByName(new).groupBy("customer_id").agg(*[
        add(c).cast(types[c]).alias(c) for c, add in FIGURES.items()
    ], *[F.max(c).alias(c) for c in stored.columns if c != "customer_id" and c not in FIGURES])


def metrics_from_figures(customers: DataFrame, figures: DataFrame) -> DataFrame:
    """Per customer row: staged attributes and order metrics (0 value and mean without orders)."""
    zero = F.lit(0).cast("bigint")
    mean = F.try_divide(F.col("order_value"), F.col("valued_orders").cast("decimal(20,0)"))
    return customers.join(figures, "customer_id", "left").select(
        "customer_id",
        trim_spaces(F.col("name")).alias("customer_name"),
        normalize_email(F.col("email")).alias("email"),
        F.col("created_at").alias("customer_since"),
        F.coalesce("total_orders", zero).alias("total_orders"),
        F.coalesce(F.col("order_value"), F.lit(0)).cast("decimal(22,2)").alias("lifetime_value"),
        F.coalesce(mean, F.lit(0)).cast("decimal(16,6)").alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        F.coalesce("cancelled_orders", zero).alias("cancelled_orders"),
        F.coalesce("returned_orders", zero).alias("returned_orders"),
    )


def customer_order_metrics(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer row: staged attributes and metrics over all given orders."""
    return metrics_from_figures(customers, order_figures(orders))


def customer_segment(total_orders: Column, last_order_date: Column, today: Column,
                     active_days: int = 30, at_risk_days: int = 90) -> Column:
    """NO_ORDERS, ACTIVE (last order within 30 days), AT_RISK (within 90) or LAPSED."""
    return (
        F.when(total_orders == 0, F.lit("NO_ORDERS"))
        .when(last_order_date >= F.date_sub(today, active_days), F.lit("ACTIVE"))
        .when(last_order_date >= F.date_sub(today, at_risk_days), F.lit("AT_RISK"))
        .otherwise(F.lit("LAPSED"))
    )


def cancellation_rate_pct(cancelled: Column, total: Column) -> Column:
    """100 * cancelled / total in decimal, rounded half up to 2 places; NULL without orders."""
    ratio = F.try_divide(cancelled.cast("decimal(20,0)") * F.lit(100), total.cast("decimal(20,0)"))
    return F.when(total > 0, F.round(ratio, 2)).cast("decimal(5,2)")


def customer_mart(metrics: DataFrame, as_of) -> DataFrame:
    """Mart rows from customer metrics: surrogate key, segment, cancellation rate and build time."""
    as_of_ts = ntz_lit(to_datetime(as_of))
    today = as_of_ts.cast("date")
    return metrics.select(
        md5_hex(F.col("customer_id")).alias("customer_sk"),
        "customer_id",
        "customer_name",
        "email",
        "customer_since",
        "total_orders",
        "lifetime_value",
        "avg_order_value",
        "first_order_date",
        "last_order_date",
        "cancelled_orders",
        "returned_orders",
        customer_segment(F.col("total_orders"), F.col("last_order_date"), today).alias("customer_segment"),
        cancellation_rate_pct(F.col("cancelled_orders"), F.col("total_orders")).alias("cancellation_rate_pct"),
        as_of_ts.alias("mart_updated_at"),
    )


def build_customer_mart(customers: DataFrame, orders: DataFrame, as_of) -> DataFrame:
    """Full build of the customer mart as of ``as_of``."""
    return customer_mart(customer_order_metrics(customers, orders), as_of)


def refreshed_mart(stored: DataFrame, customers: DataFrame, figures: DataFrame, as_of) -> DataFrame:
    """The mart's next state from its stored state and the customers' current order figures.

    ``figures`` also has ``changed_at``: when orders were last added to a customer's figures.
    Segments are judged at ``as_of`` for everyone. A row keeps its ``mart_updated_at`` unless its
    segment changed or orders were added since.
    """
    before = stored.groupBy("customer_id").agg(F.max("mart_updated_at").alias("_updated_at"), F.max("customer_segment").alias("_segment"))
    before = before.join(figures.select("customer_id", "changed_at"), "customer_id", "left")
    same = (F.col("customer_segment") == F.col("_segment")) & ~F.coalesce(F.col("changed_at") > F.col("_updated_at"), F.lit(False))
    fresh = customer_mart(metrics_from_figures(customers, figures), as_of)
    return fresh.join(before, "customer_id", "left").withColumn(
        "mart_updated_at", F.when(same, F.col("_updated_at")).otherwise(F.col("mart_updated_at"))).select(*fresh.columns)


def customer_segment_report(mart: DataFrame) -> DataFrame:
    """Per segment: customers, share of all mart rows, mean value, orders and order value.

    Means are exact decimal sums divided in double, so no intermediate rounding. The
    share uses a window over the (at most four) aggregated rows.
    """
    per_segment = mart.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("lifetime_value").alias("_lv"),
        F.count("lifetime_value").alias("_lv_n"),
        F.sum("total_orders").alias("_orders"),
        F.count("total_orders").alias("_orders_n"),
        F.sum("avg_order_value").alias("_aov"),
        F.count("avg_order_value").alias("_aov_n"),
    )
    everyone = F.sum("customer_count").over(Window.partitionBy())
    pct = F.round(F.col("customer_count").cast("decimal(20,0)") * F.lit(100) / everyone.cast("decimal(20,0)"), 2)

    def mean(total: str, n: str) -> Column:
        return F.try_divide(F.col(total).cast("double"), F.col(n).cast("double"))

    return per_segment.select(
        "customer_segment",
        "customer_count",
        pct.cast("decimal(5,2)").alias("pct_of_total"),
        mean("_lv", "_lv_n").alias("avg_lifetime_value"),
        mean("_orders", "_orders_n").alias("avg_orders"),
        mean("_aov", "_aov_n").alias("avg_order_value"),
    ).orderBy(F.desc_nulls_last("avg_lifetime_value"), "customer_segment")
