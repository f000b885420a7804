"""Ingestion jobs: cleansing the landing tables, incremental loads and merges, history.

Jobs that keep state (checkpoints, table versions) take an optional ``work_dir``. With
a fixed ``work_dir`` a scheduled rerun consumes only what arrived since the last run;
without one, the job runs in a fresh folder under the shared folder and consumes the
whole landing table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from keelson.operators import changes, cleanse, marts
from keelson.schemas import CUSTOMERS, CUSTOMERS_RAW, ORDERS, ORDERS_RAW
from keelson.sources import TableSet, new_table_path, publish_table, read_published, write_json_lines, write_table
from keelson.streaming.incremental import (
    append_new_rows,
    apply_changes_incrementally,
    read_appended,
    stream_table,
)

AS_OF = "2025-01-01 00:00:00"
log = logging.getLogger(__name__)


def write_run_report(spark: SparkSession, path: str, counts: dict[str, int]) -> None:
    """Record the rows written per table: logged, and kept as a small table beside the outputs."""
    for table, n in counts.items():
        log.info("wrote %d rows to %s", n, table)
    spark.createDataFrame(list(counts.items()), "table_name string, rows_written bigint").coalesce(1).write.mode(
        "overwrite").parquet(path)


def job_dir(spark: SparkSession, name: str, work_dir: str | None) -> str:
    return work_dir.rstrip("/") if work_dir else new_table_path(spark, name)


# Cleansing the landing tables.

NORMALIZED_CUSTOMERS_SQL = r"""
SELECT customer_id, name, trim(lower(email)) AS email, created_at, _loaded_at, _source_file
FROM customers_raw
WHERE regexp_full_match(trim(lower(email)), '[a-zA-Z0-9._%+\-]+@[a-zA-Z0-9.\-]+\.[a-zA-Z]{2,}')
"""

SPLIT_ORDER_AMOUNTS_SQL = r"""
SELECT *, regexp_full_match(total_amount_clean, '\d+(\.\d{1,2})?') AS valid
FROM (SELECT *, regexp_replace(total_amount, '[$,]', '', 'g') AS total_amount_clean
      FROM orders_raw WHERE total_amount IS NOT NULL)
"""

ROUTED_ORDERS_SQL = r"""
SELECT *, reason IS NOT NULL AS dead_letter FROM (
  SELECT *, CASE
    WHEN order_id IS NULL THEN 'missing order_id'
    WHEN customer_id IS NULL THEN 'missing customer_id'
    WHEN order_date IS NOT NULL AND NOT (regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}')
         AND TRY_CAST(order_date AS DATE) IS NOT NULL) THEN 'bad order_date'
    WHEN total_amount IS NOT NULL AND NOT (regexp_full_match(total_amount, ' *[+-]?\d{1,10}(\.\d+)? *')
         AND TRY_CAST(trim(total_amount) AS DECIMAL(12,2)) IS NOT NULL) THEN 'bad total_amount'
    WHEN status IS NOT NULL AND upper(trim(status)) NOT IN ('PENDING','SHIPPED','DELIVERED','CANCELLED','RETURNED')
         THEN 'bad status'
  END AS reason FROM orders_raw)
"""

CONFORMED_CUSTOMERS_SQL = r"""
WITH t AS (
  SELECT customer_id, trim(name) AS name, trim(lower(email)) AS email, created_at AS created_text,
         CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN TRY_CAST(created_at AS TIMESTAMP) END AS parsed, _loaded_at
  FROM customers_raw),
v AS (
  SELECT *, list_filter([
      CASE WHEN customer_id IS NULL THEN 'customer_id null' END,
      CASE WHEN length(name) > 100 THEN 'name too long' END,
      CASE WHEN length(email) > 255 THEN 'email too long' END,
      CASE WHEN created_text IS NOT NULL AND parsed IS NULL THEN 'created_at unparsed' END], lambda x: x IS NOT NULL) AS violations
  FROM t)
SELECT customer_id, name, email, CASE WHEN created_text IS NULL THEN _loaded_at ELSE parsed END AS created_at,
       _loaded_at, violations, len(violations) = 0 AS ok
FROM v
"""

ORDER_LOAD_HIGH_WATER_MARK_SQL = """
SELECT coalesce(max(_loaded_at), TIMESTAMP '1900-01-01 00:00:00') AS high_water_mark FROM orders_raw
"""


def normalize_customer_emails(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Replace the normalized-customer table (valid e-mails only) as a whole and return it.

    ``table`` is where readers find it; without one, a new table is made in the shared folder. The
    row count is logged, kept in a report table and attached to the result as ``rows_written``.
    """
    table = table or new_table_path(spark, "customers_normalized")
    n = publish_table(cleanse.normalize_emails(TableSet(spark, tables_dir).customers_raw), table)
    write_run_report(spark, f"{table}_report", {"customers_normalized": n})
    out = read_published(spark, table)
    out.rows_written = n
    return out


def split_order_amounts(spark: SparkSession, tables_dir: str, valid_table: str | None = None,
                        rejected_table: str | None = None) -> DataFrame:
    """Replace the valid-orders and rejected-orders tables; return all split rows with ``valid``.

    Both tables come from one written, flagged scan. The counts are logged, kept in a report table
    and attached as ``valid_rows`` and ``rejected_rows``.
    """
    root = new_table_path(spark, "orders_split")
    flagged = write_table(cleanse.split_order_amounts(TableSet(spark, tables_dir).orders_raw), f"{root}/flagged")
    valid_n = publish_table(flagged.filter("valid").drop("valid"), valid_table or f"{root}/orders_normalized")
    rejected_n = publish_table(flagged.filter("NOT valid").drop("valid"), rejected_table or f"{root}/orders_rejected")
    write_run_report(spark, f"{root}/report", {"orders_normalized": valid_n, "orders_rejected": rejected_n})
    flagged.valid_rows, flagged.rejected_rows = valid_n, rejected_n
    return flagged


def route_order_dead_letters(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Write loadable order records and dead letters to separate tables; return all rows with reasons.

    The loadable table is ``<root>/dead_letter=false`` and the dead-letter table
    ``<root>/dead_letter=true``.
    """
    root = output_root or new_table_path(spark, "orders_routed")
    routed = cleanse.route_order_dead_letters(TableSet(spark, tables_dir).orders_raw)
    # One pass writes both tables: <root>/dead_letter=false (loadable) and <root>/dead_letter=true.
    routed.write.partitionBy("dead_letter").parquet(root)
    return spark.read.schema(routed.schema).parquet(root).select(*routed.columns)


def conform_customers_to_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.conform_customers(TableSet(spark, tables_dir).customers_raw)


def order_load_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest ``_loaded_at`` already landed (1900-01-01 when none), to bound the next read."""
    return changes.high_water_mark(TableSet(spark, tables_dir).orders_raw, "_loaded_at")


# Incremental loads and merges.

def load_orders(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Append landed order records not yet loaded to the curated orders table; return the table."""
    root = job_dir(spark, "orders", work_dir)
    landed = stream_table(spark, tables_dir, "orders_raw", ORDERS_RAW)
    append_new_rows(cleanse.load_orders(landed), f"{root}/table", f"{root}/_checkpoint")
    return read_appended(spark, f"{root}/table", ORDERS)


def merge_customer_changes(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Upsert landed customer records not yet applied into the curated customers; return the next state."""
    root = job_dir(spark, "customers", work_dir)
    t = TableSet(spark, tables_dir)
    landed = stream_table(spark, tables_dir, "customers_raw", CUSTOMERS_RAW)
    return apply_changes_incrementally(
        spark, landed, t.customers.select(*CUSTOMERS.fieldNames()), f"{root}/versions", f"{root}/_checkpoint",
        changes.merge_customers,
    )


def customer_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net inserts, updates and deletes the customer merge makes to the curated table."""
    t = TableSet(spark, tables_dir)
    before = t.customers
    after = changes.merge_customers(before, t.customers_raw)
    return changes.table_changes(before, after, "customer_id", changes.VALUE_COLUMNS)


def snapshot_customer_history(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                              first_snapshot_at: str = "2024-12-31 00:00:00",
                              output_path: str | None = None) -> DataFrame:
    """Type-2 customer history after two snapshots: the curated table, then the merged one."""
    t = TableSet(spark, tables_dir)
    first = changes.start_history(t.customers)
    merged = changes.merge_customers(t.customers, t.customers_raw)
    history = changes.snapshot_history(first, merged, as_of)
    return write_table(history, output_path or new_table_path(spark, "customers_snapshot"))


def refresh_customer_mart(spark: SparkSession, tables_dir: str, stored_as_of: str = "2024-12-30 00:00:00",
                          as_of: str = AS_OF, lookback_hours: int = 48, output_path: str | None = None) -> DataFrame:
    """Incremental refresh of the customer mart with a lookback on order dates.

    The stored mart is the build at ``stored_as_of`` over orders landed before it. Only
    customers with an order dated inside the lookback (in the fresh orders or in their
    stored row) are recomputed: their orders are semi-joined to those keys before the
    aggregation, so the refresh shuffles recent customers' orders only.
    """
    t = TableSet(spark, tables_dir)
    orders_then = cleanse.load_orders(t.orders_raw.filter(F.col("_loaded_at") < F.lit(stored_as_of).cast("timestamp_ntz")))
    stored = write_table(marts.build_customer_mart(t.customers, orders_then, stored_as_of),
                         new_table_path(spark, "fct_customer_orders_stored"))
    return refresh_mart(stored, t.customers, cleanse.load_orders(t.orders_raw), as_of, lookback_hours,
                        output_path or new_table_path(spark, "fct_customer_orders"))


def refresh_mart(stored: DataFrame, customers: DataFrame, orders: DataFrame, as_of, lookback_hours: int,
                 output_path: str) -> DataFrame:
    cutoff = changes.lookback_cutoff(as_of, lookback_hours)
    spark = stored.sparkSession
    selected = write_table(changes.recent_keys(orders, "order_date", cutoff).unionByName(
        changes.recent_keys(stored, "last_order_date", cutoff)
    ).distinct(), new_table_path(spark, "recent_customers"))
    fresh = write_table(marts.build_customer_mart(
        customers.join(selected, "customer_id", "left_semi"),
        orders.join(selected, "customer_id", "left_semi"),
        as_of,
    ), new_table_path(spark, "recomputed_customers"))
    return write_table(changes.incremental_mart(stored, fresh, selected), output_path)


def sync_mart_columns(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Carry the stored mart over to a changed definition, then refresh it.

    The new definition drops ``email`` (personal data leaves the mart), widens
    ``cancellation_rate_pct`` and adds ``returned_rate_pct``. Stored rows are projected
    onto it (the new column is NULL until a customer is recomputed) and the refresh
    fills recomputed customers under the new definition.
    """
    t = TableSet(spark, tables_dir)
    orders = cleanse.load_orders(t.orders_raw)
    stored = write_table(marts.build_customer_mart(t.customers, orders, "2024-12-30 00:00:00"),
                         new_table_path(spark, "fct_customer_orders_v1"))
    fields = [f for f in stored.schema.fields if f.name != "email"]
    fields = [StructField(f.name, DecimalType(7, 2)) if f.name == "cancellation_rate_pct" else f for f in fields]
    new_schema = StructType([*fields, StructField("returned_rate_pct", DecimalType(7, 2))])
    synced = changes.sync_columns(stored, new_schema)
    cutoff = changes.lookback_cutoff(as_of, 48)
    selected = changes.recent_keys(orders, "order_date", cutoff)
    fresh = marts.build_customer_mart(
        t.customers.join(selected, "customer_id", "left_semi"), orders.join(selected, "customer_id", "left_semi"), as_of
    ).withColumn("returned_rate_pct", marts.cancellation_rate_pct(F.col("returned_orders"), F.col("total_orders")))
    return write_table(changes.incremental_mart(synced, fresh, selected), new_table_path(spark, "fct_customer_orders_v2"))


def convert_landing_files(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Convert landed order records to JSON Lines with inferred column types.

    The landed text columns are written as CSV, read back with schema inference (the
    flow's record conversion) and written as JSON Lines; returns the JSON records.
    """
    root = output_path or new_table_path(spark, "orders_json")
    fields = ["order_id", "customer_id", "order_date", "total_amount", "status"]
    as_landed = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    TableSet(spark, tables_dir).orders_raw.select(*fields).write.options(**as_landed).csv(f"{root}/csv")
    inferred = spark.read.options(**as_landed).option("inferSchema", "true").csv(f"{root}/csv")
    write_json_lines(inferred, f"{root}/json")
    return spark.read.schema(inferred.schema).json(f"{root}/json")
