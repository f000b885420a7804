"""Churn features against a per-customer recount, and the model's held-out quality."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from keelson.operators import cleanse
from keelson.plans import churn
from keelson.sources import TableSet


def test_snapshot_features_match_direct_counts(spark, tables_dir):
    t = TableSet(spark, tables_dir)
    orders = cleanse.load_orders(t.orders_raw)
    snaps = churn.customer_snapshots(t.customers, orders, "2023-01-02", "2025-01-01")
    day = "2024-06-03"
    direct = churn.current_features(t.customers, orders, day)
    got = snaps.filter(F.col("snapshot_day") == F.lit(day).cast("date")).drop("label")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, direct.collect()))
    future = orders.filter((F.col("order_date") > F.lit(day).cast("date"))
                           & (F.col("order_date") <= F.date_add(F.lit(day).cast("date"), 30)))
    active = {r.customer_id for r in future.select("customer_id").distinct().collect()}
    labels = {r.customer_id: r.label for r in snaps.filter(F.col("snapshot_day") == F.lit(day).cast("date")).collect()}
    assert all((lbl == 0.0) == (cid in active) for cid, lbl in labels.items())


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_tasks_hold_a_bounded_number_of_orders(spark, tables_dir, monkeypatch, threshold):
    t = TableSet(spark, tables_dir)
    orders = cleanse.load_orders(t.orders_raw)
    dated = orders.filter("order_date <= DATE '2025-01-01'").count()
    monkeypatch.setattr(churn, "TASK_ORDERS", 500)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        snapshots = churn.customer_snapshots(t.customers, orders, "2023-01-02", "2025-01-01")
        tasks = snapshots.select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert tasks > 0.9 * dated / 500


def test_model_beats_chance_on_held_out_snapshots(spark, tables_dir):
    registry = churn.train_churn_risk_model(spark, tables_dir)
    row = registry.filter("registered_by = 'churn_trainer'").first()
    metrics = json.loads(row.metrics)
    assert row.is_active is False and metrics["test_rows"] > 0
    assert metrics["auc_roc"] > 0.6


def test_every_active_customer_is_scored_from_few_orders_a_task(spark, tables_dir, monkeypatch):
    monkeypatch.setattr(churn, "TASK_ORDERS", 5000)
    scores = churn.customer_churn_scores(spark, tables_dir).collect()
    t = TableSet(spark, tables_dir)
    active = churn.current_features(t.customers, cleanse.load_orders(t.orders_raw), "2025-01-01").select("customer_id").collect()
    assert sorted(r.customer_id for r in scores) == sorted(r.customer_id for r in active)
    assert all(0 <= r.churn_probability <= 1 and r.risk_band in ("low", "medium", "high") for r in scores)
