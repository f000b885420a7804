"""Quality checks and ingestion jobs against SQL statements of the same results, plus properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keelson.plans import ingest


def test_split_counts_add_up(spark, duck, tables_dir):
    flagged = ingest.split_order_amounts(spark, tables_dir)
    non_null = duck.execute("SELECT count(*) FROM orders_raw WHERE total_amount IS NOT NULL").fetchone()[0]
    assert flagged.valid_rows + flagged.rejected_rows == non_null


def test_route_dead_letters_partition_the_input(spark, duck, tables_dir):
    routed = ingest.route_order_dead_letters(spark, tables_dir)
    assert routed.count() == duck.execute("SELECT count(*) FROM orders_raw").fetchone()[0]


def test_load_orders_is_incremental(spark, duck, tables_dir, tmp_path):
    work = str(tmp_path / "orders")
    first = ingest.load_orders(spark, tables_dir, work_dir=work)
    expected = duck.execute(
        "SELECT count(*) FROM orders_raw WHERE order_id IS NOT NULL AND customer_id IS NOT NULL").fetchone()[0]
    assert first.count() == expected
    again = ingest.load_orders(spark, tables_dir, work_dir=work)
    assert again.count() == expected


def test_history_intervals_never_overlap(spark, tables_dir):
    hist = ingest.snapshot_customer_history(spark, tables_dir)
    bad = hist.alias("a").join(hist.alias("b"), "customer_id").filter(
        (F.col("a.scd_id") != F.col("b.scd_id"))
        & (F.col("a.valid_from") < F.coalesce(F.col("b.valid_to"), F.lit("9999-01-01").cast("timestamp_ntz")))
        & (F.col("b.valid_from") < F.coalesce(F.col("a.valid_to"), F.lit("9999-01-01").cast("timestamp_ntz")))
        & (F.col("a.valid_from") != F.col("b.valid_from"))
    )
    assert bad.count() == 0
    assert hist.filter(F.col("valid_to").isNull()).count() > 0


def test_refresh_keeps_idle_customers_stored_rows(spark, tables_dir):
    refreshed = ingest.refresh_customer_mart(spark, tables_dir)
    assert refreshed.filter("mart_updated_at = TIMESTAMP_NTZ'2024-12-30 00:00:00'").count() > 0
    assert refreshed.count() >= refreshed.filter("mart_updated_at = TIMESTAMP_NTZ'2025-01-01 00:00:00'").count()


def test_sync_mart_columns_follows_new_definition(spark, tables_dir):
    out = ingest.sync_mart_columns(spark, tables_dir)
    assert "email" not in out.columns and "returned_rate_pct" in out.columns
    assert dict(out.dtypes)["cancellation_rate_pct"] == "decimal(7,2)"


def test_convert_landing_files_infers_types(spark, tables_dir):
    out = ingest.convert_landing_files(spark, tables_dir)
    types = dict(out.dtypes)
    assert types["order_id"] in ("int", "bigint") and types["status"] == "string"


def test_conversion_keeps_spaces_around_text(spark, tmp_path):
    rows = [(1, 2, "2024-01-01", "3.50", " shipped "), (2, 2, None, None, "a \"quoted\", word")]
    schema = "order_id long, customer_id long, order_date string, total_amount string, status string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "orders_raw.parquet"))
    found = ingest.convert_landing_files(spark, str(tmp_path), str(tmp_path / "out"))
    assert {r.status for r in found.collect()} == {" shipped ", "a \"quoted\", word"}


def test_partition_values_keep_their_type(spark, tmp_path):
    from keelson.sources import write_table

    runs = spark.createDataFrame([("000000001", 1)], "run_id string, n int")
    assert write_table(runs, str(tmp_path / "runs"), partition_by="run_id").first().run_id == "000000001"
