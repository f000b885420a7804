"""Customer analytics jobs: order summary, analyst questions, dashboard figures, the mart.

All of them start from the curated ``customers`` table and the orders loaded from the
order landing table (``load_orders``), so the typed order rules live in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators import cleanse, marts, reports
from keelson.sources import TableSet, new_table_path, write_clustered

AS_OF = "2025-01-01 00:00:00"

# Curated orders as loaded from the landing table (shared by the SQL statements below).
LOADED_ORDERS_SQL = r"""
SELECT order_id, customer_id,
       CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(order_date AS DATE) END AS order_date,
       CASE WHEN regexp_full_match(total_amount, ' *[+-]?\d{1,10}(\.\d+)? *')
            THEN TRY_CAST(trim(total_amount) AS DECIMAL(12,2)) END AS total_amount,
       upper(trim(status)) AS status
FROM orders_raw
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH o AS ({LOADED_ORDERS_SQL}),
t AS (SELECT customer_id, count(*) AS total_orders, sum(total_amount) AS lifetime_value,
             max(order_date) AS last_order_date FROM o GROUP BY customer_id)
SELECT c.customer_id, c.name, CAST(coalesce(t.total_orders, 0) AS BIGINT) AS total_orders,
       CAST(t.lifetime_value AS DECIMAL(22,2)) AS lifetime_value, t.last_order_date
FROM customers c LEFT JOIN t ON c.customer_id = t.customer_id
"""

TOP_CUSTOMERS_SQL = f"""
WITH s AS ({CUSTOMER_ORDER_SUMMARY_SQL})
SELECT CAST(row_number() OVER (ORDER BY lifetime_value DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
       customer_id, name, lifetime_value
FROM s ORDER BY lifetime_value DESC NULLS LAST, customer_id LIMIT 5
"""

DASHBOARD_KPIS_SQL = f"""
WITH s AS ({CUSTOMER_ORDER_SUMMARY_SQL}),
top AS (SELECT * FROM s ORDER BY lifetime_value DESC NULLS LAST, customer_id LIMIT 50)
SELECT CAST(count(*) AS BIGINT) AS customers, CAST(sum(total_orders) AS BIGINT) AS orders,
       CAST(sum(lifetime_value) AS DECIMAL(22,2)) AS revenue FROM top
"""

TOTAL_ORDER_COUNT_SQL = f"""
WITH s AS ({CUSTOMER_ORDER_SUMMARY_SQL})
SELECT CAST(coalesce(sum(total_orders), 0) AS BIGINT) AS total_order_count FROM s
"""

LEAST_RECENT_CUSTOMERS_SQL = f"""
WITH s AS ({CUSTOMER_ORDER_SUMMARY_SQL})
SELECT CAST(row_number() OVER (ORDER BY last_order_date, customer_id) AS INTEGER) AS rank,
       customer_id, name, last_order_date
FROM s WHERE last_order_date IS NOT NULL ORDER BY last_order_date, customer_id LIMIT 10
"""

FREQUENT_CUSTOMERS_SQL = f"""
WITH s AS ({CUSTOMER_ORDER_SUMMARY_SQL})
SELECT customer_id, name, total_orders FROM s WHERE total_orders > 10
ORDER BY total_orders DESC, customer_id
"""

AVERAGE_ORDER_VALUE_SQL = f"""
WITH s AS ({CUSTOMER_ORDER_SUMMARY_SQL})
SELECT avg(CASE WHEN total_orders > 0 AND lifetime_value IS NOT NULL
                THEN CAST(lifetime_value AS DOUBLE) / total_orders END) AS avg_order_value FROM s
"""

TOP_CUSTOMERS_IN_PERIOD_SQL = f"""
WITH o AS ({LOADED_ORDERS_SQL}),
p AS (SELECT customer_id, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue, count(*) AS orders
      FROM o WHERE order_date >= DATE '2024-10-01' AND order_date < DATE '2025-01-01' GROUP BY customer_id),
top AS (SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_id) AS rk FROM p),
n AS (SELECT customer_id, min(name) AS name FROM customers GROUP BY customer_id)
SELECT CAST(rk AS INTEGER) AS rank, top.customer_id, n.name, revenue, CAST(orders AS BIGINT) AS orders
FROM top LEFT JOIN n ON top.customer_id = n.customer_id WHERE rk <= 10 ORDER BY rk
"""

ORDERS_IN_PERIOD_SQL = f"""
WITH o AS ({LOADED_ORDERS_SQL})
SELECT CAST(count(*) AS BIGINT) AS order_count FROM o
WHERE order_date >= DATE '2024-12-01' AND order_date < DATE '2025-01-01'
"""

INACTIVE_CUSTOMERS_SQL = f"""
WITH o AS ({LOADED_ORDERS_SQL}),
recent AS (SELECT DISTINCT customer_id FROM o
           WHERE order_date >= DATE '2025-01-01' - INTERVAL 90 DAY AND order_date <= DATE '2025-01-01'),
last AS (SELECT customer_id, max(order_date) AS last_order_date FROM o
         WHERE order_date <= DATE '2025-01-01' GROUP BY customer_id)
SELECT c.customer_id, c.name, CAST(l.last_order_date AS DATE) AS last_order_date
FROM customers c LEFT JOIN last l ON c.customer_id = l.customer_id
WHERE c.customer_id NOT IN (SELECT customer_id FROM recent)
"""

CUSTOMER_MART_SQL = f"""
WITH o AS ({LOADED_ORDERS_SQL}),
m AS (SELECT customer_id, count(*) AS total_orders, sum(total_amount) AS lifetime_value,
             avg(total_amount) AS aov, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
             count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled_orders,
             count(*) FILTER (WHERE status = 'RETURNED') AS returned_orders
      FROM o GROUP BY customer_id)
SELECT md5(CAST(c.customer_id AS VARCHAR)) AS customer_sk, c.customer_id, trim(c.name) AS customer_name,
       trim(lower(c.email)) AS email, c.created_at AS customer_since,
       CAST(coalesce(m.total_orders, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(m.lifetime_value, 0) AS DECIMAL(22,2)) AS lifetime_value,
       CAST(round(coalesce(m.aov, 0), 6) AS DECIMAL(16,6)) AS avg_order_value,
       m.first_order_date, m.last_order_date,
       CAST(coalesce(m.cancelled_orders, 0) AS BIGINT) AS cancelled_orders,
       CAST(coalesce(m.returned_orders, 0) AS BIGINT) AS returned_orders,
       CASE WHEN coalesce(m.total_orders, 0) = 0 THEN 'NO_ORDERS'
            WHEN m.last_order_date >= DATE '2025-01-01' - INTERVAL 30 DAY THEN 'ACTIVE'
            WHEN m.last_order_date >= DATE '2025-01-01' - INTERVAL 90 DAY THEN 'AT_RISK'
            ELSE 'LAPSED' END AS customer_segment,
       CAST(CASE WHEN coalesce(m.total_orders, 0) > 0
                 THEN round(CAST(m.cancelled_orders AS DECIMAL(20,0)) * 100 / CAST(m.total_orders AS DECIMAL(20,0)), 2)
            END AS DECIMAL(5,2)) AS cancellation_rate_pct,
       TIMESTAMP '2025-01-01 00:00:00' AS mart_updated_at
FROM customers c LEFT JOIN m ON c.customer_id = m.customer_id
"""

CUSTOMER_SEGMENT_REPORT_SQL = f"""
WITH mart AS ({CUSTOMER_MART_SQL}),
g AS (SELECT customer_segment, count(*) AS customer_count,
             CAST(sum(lifetime_value) AS DOUBLE) / count(lifetime_value) AS avg_lifetime_value,
             CAST(sum(total_orders) AS DOUBLE) / count(total_orders) AS avg_orders,
             CAST(sum(avg_order_value) AS DOUBLE) / count(avg_order_value) AS avg_order_value
      FROM mart GROUP BY customer_segment)
SELECT customer_segment, CAST(customer_count AS BIGINT) AS customer_count,
       CAST(round(CAST(customer_count AS DECIMAL(20,0)) * 100 / CAST(sum(customer_count) OVER () AS DECIMAL(20,0)), 2)
            AS DECIMAL(5,2)) AS pct_of_total,
       avg_lifetime_value, avg_orders, avg_order_value
FROM g ORDER BY avg_lifetime_value DESC NULLS LAST, customer_segment
"""


def loaded_orders(tables: TableSet) -> DataFrame:
    return cleanse.load_orders(tables.orders_raw)


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer order count, lifetime value and last order date (the dashboard's view)."""
    t = TableSet(spark, tables_dir)
    return marts.customer_order_summary(t.customers, loaded_orders(t))


def top_customers(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` customers by lifetime value (5 in the golden question, 50 on the dashboard)."""
    return reports.top_customers(customer_order_summary(spark, tables_dir), k)


def dashboard_kpis(spark: SparkSession, tables_dir: str, top_n: int | None = 50) -> DataFrame:
    """Headline figures over the top customers the dashboard shows."""
    return reports.dashboard_kpis(customer_order_summary(spark, tables_dir), top_n)


def total_order_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.total_order_count(customer_order_summary(spark, tables_dir))


def least_recent_customers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.least_recent_customers(customer_order_summary(spark, tables_dir), k)


def frequent_customers(spark: SparkSession, tables_dir: str, more_than: int = 10) -> DataFrame:
    return reports.frequent_customers(customer_order_summary(spark, tables_dir), more_than)


def average_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.average_order_value(customer_order_summary(spark, tables_dir))


def top_customers_in_period(spark: SparkSession, tables_dir: str, start: str = "2024-10-01",
                            end: str = "2025-01-01", k: int = 10) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return reports.top_customers_in_period(t.customers, loaded_orders(t), start, end, k)


def orders_in_period(spark: SparkSession, tables_dir: str, start: str = "2024-12-01",
                     end: str = "2025-01-01") -> DataFrame:
    t = TableSet(spark, tables_dir)
    return reports.orders_in_period(loaded_orders(t), start, end)


def inactive_customers(spark: SparkSession, tables_dir: str, as_of: str = "2025-01-01", days: int = 90) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return reports.inactive_customers(t.customers, loaded_orders(t), as_of, days)


def customer_mart(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The customer mart as a lazy plan (not written)."""
    t = TableSet(spark, tables_dir)
    return marts.build_customer_mart(t.customers, loaded_orders(t), as_of)


def build_customer_mart(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                        output_path: str | None = None) -> DataFrame:
    """Full build of the customer mart, written laid out by ``last_order_date``; returns the written mart."""
    path = output_path or new_table_path(spark, "fct_customer_orders")
    return write_clustered(customer_mart(spark, tables_dir, as_of), path, ["last_order_date"], tiebreak=["customer_id"])


def customer_segment_report(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return marts.customer_segment_report(customer_mart(spark, tables_dir, as_of))


def format_segment_report(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return reports.format_segment_report(customer_segment_report(spark, tables_dir, as_of))
