"""Churn-risk model: daily customer features, a time-split classifier and its registration.

Features are computed per (customer, snapshot day) for snapshot days every
``every_days`` days. Each order contributes to the snapshots it can affect: the next
``window_days / every_days`` snapshots for the trailing-window features and the
snapshots in the 30 days before it for the label. So the work is a bounded expansion
of the orders (never customers x days) followed by one aggregation keyed by
(customer, day), in tasks that each hold all orders of their customers.

The label is churn: no order in the 30 days after the snapshot. Only customers with
an order in the trailing window are scored. The model (logistic regression) trains on
earlier snapshots and is measured on later ones (held-out ROC-AUC and PR-AUC), then
registered as a new, inactive ``churn_risk`` version with those metrics.
"""

from __future__ import annotations

import json
import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import date_lit
from keelson.operators import cleanse, models
from keelson.sources import TableSet, new_table_path, write_table

FEATURES = ("recency_days", "orders_90d", "value_90d", "cancelled_90d", "returned_90d", "tenure_days")
HORIZON_DAYS = 30
# Orders whose snapshot rows one task adds up in memory (about 20 rows of 100 to 200 bytes each at most).
TASK_ORDERS = 100_000


def customer_snapshots(customers: DataFrame, orders: DataFrame, origin: str, end: str,
                       every_days: int = 7, window_days: int = 90) -> DataFrame:
    """Features and churn label per (customer, snapshot day) with an order in the trailing window.

    Orders are first reduced per customer and the snapshots that they count for: at most three
    groups per customer and snapshot period, so a customer with many orders costs a handful of rows
    before the expansion, not one row per order and snapshot. Tasks get about ``TASK_ORDERS`` orders
    each, so that the snapshot rows that one task keeps in memory don't grow with the table.
    """
    o = orders.filter(F.col("order_date").isNotNull() & (F.col("order_date") <= date_lit(end)))
    tasks = max(1, math.ceil(o.count() / TASK_ORDERS))
    offset = F.datediff("order_date", date_lit(origin))
    every = F.lit(every_days)
    last_snapshot = F.floor(F.datediff(F.date_sub(date_lit(end), HORIZON_DAYS), date_lit(origin)) / every).cast("int")
    # Snapshot k sees an order in its window when order_date <= day(k) < order_date + window_days,
    # and as a future order (not churned) when day(k) < order_date <= day(k) + horizon.
    grouped = o.select(
        "customer_id", "order_date", "total_amount", "status",
        F.greatest(F.ceil((offset - F.lit(HORIZON_DAYS)) / every).cast("int"), F.lit(0)).alias("k_future"),
        F.ceil(offset / every).cast("int").alias("k_first"),
        F.least(F.floor((offset + F.lit(window_days - 1)) / every).cast("int"), last_snapshot).alias("k_last"),
    ).filter("k_future <= k_last").repartition(tasks, "customer_id", "k_future", "k_first", "k_last").groupBy(
        "customer_id", "k_future", "k_first", "k_last"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_amount").alias("value"),
        F.count_if(F.col("status") == "CANCELLED").alias("cancelled"),
        F.count_if(F.col("status") == "RETURNED").alias("returned"),
        F.max("order_date").alias("last_date"),
    )
    # Dealt out like the orders: else a join would deal the orders out again, to fewer and larger tasks.
    since = customers.repartition(tasks, "customer_id").groupBy("customer_id").agg(F.min("created_at").alias("_created_at"))
    seen = F.col("k") >= F.col("k_first")
    # All groups of a customer lie in one task, which expands and adds them up without a further shuffle.
    return (
        grouped.repartition(tasks, "customer_id").join(since, "customer_id", "left")
        .select("*", F.explode(F.sequence("k_future", "k_last")).alias("k"))
        .withColumn("snapshot_day", F.date_add(date_lit(origin), F.col("k") * every_days))
        .groupBy("customer_id", "snapshot_day").agg(
            F.min(F.when(seen, F.datediff("snapshot_day", "last_date"))).cast("int").alias("recency_days"),
            F.sum(F.when(seen, F.col("n"))).alias("orders_90d"),
            F.coalesce(F.sum(F.when(seen, F.col("value"))), F.lit(0)).cast("double").alias("value_90d"),
            F.sum(F.when(seen, F.col("cancelled"))).alias("cancelled_90d"),
            F.sum(F.when(seen, F.col("returned"))).alias("returned_90d"),
            F.min("_created_at").alias("_created_at"),
            F.when(F.max(~seen), F.lit(0.0)).otherwise(F.lit(1.0)).alias("label"),
        ).filter(F.col("orders_90d").isNotNull())
        .select(
            "customer_id", "snapshot_day", *FEATURES[:-1],
            F.coalesce(F.datediff("snapshot_day", F.col("_created_at").cast("date")), F.lit(0)).cast("double").alias("tenure_days"),
            "label",
        )
    )


def train_and_evaluate(snapshots: DataFrame, split_day: str):
    """Fit on snapshots whose labels are complete by ``split_day``; return the model and its metrics on later ones."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    train = snapshots.filter(F.date_add("snapshot_day", HORIZON_DAYS) < date_lit(split_day))
    test = snapshots.filter(F.col("snapshot_day") >= date_lit(split_day))
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train)
    scored = model.transform(test)
    roc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    pr = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderPR").evaluate(scored)
    counts = test.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("rate")).first()
    return model, {"auc_roc": round(roc, 4), "auc_pr": round(pr, 4), "test_rows": int(counts["n"]),
                   "churn_rate": round(float(counts["rate"] or 0.0), 4)}


def train_churn_risk_model(spark: SparkSession, tables_dir: str, origin: str = "2023-01-02",
                           split_day: str = "2024-07-01", end: str = "2025-01-01", version: str | None = None,
                           output_root: str | None = None) -> DataFrame:
    """Build features, train, evaluate on held-out snapshots, save the model and register it.

    Returns the written next registry state; the new version is inactive with its
    held-out metrics as JSON.
    """
    root = output_root or new_table_path(spark, "churn_risk_model")
    t = TableSet(spark, tables_dir)
    snapshots = write_table(customer_snapshots(t.customers, cleanse.load_orders(t.orders_raw), origin, end),
                            f"{root}/snapshots")
    model, metrics = train_and_evaluate(snapshots, split_day)
    model.write().save(f"{root}/model")
    registry = t.model_registry
    version = version or f"v{end[:4]}.{end[5:7]}.{end[8:10]}"
    new = spark.createDataFrame(
        [("churn_risk", version, "team-retention-ml", "medium", "dev", f"{root}/model", "daily_customer_features_v1",
          f"{origin} to {end}", json.dumps(metrics, sort_keys=True))],
        "model_name string, model_version string, owner string, risk_tier string, stage string, "
        "artifact_uri string, feature_contract_version string, train_data_window string, metrics string",
    )
    nxt = models.register_models(registry, new, f"{end} 00:00:00", "churn_trainer")
    return write_table(nxt, f"{root}/model_registry")


# Risk bands of a churn probability.
RISK_BANDS = ((0.7, "high"), (0.4, "medium"))


def current_features(customers: DataFrame, orders: DataFrame, day: str, window_days: int = 90) -> DataFrame:
    """Features as of ``day`` for customers with an order in the trailing window (one aggregate per customer)."""
    d = date_lit(day)
    recent = orders.filter(
        F.col("order_date").isNotNull() & (F.col("order_date") <= d) & (F.col("order_date") > F.date_sub(d, window_days)))
    feats = recent.groupBy("customer_id").agg(
        F.min(F.datediff(d, "order_date")).alias("recency_days"),
        F.count(F.lit(1)).alias("orders_90d"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("value_90d"),
        F.count_if(F.col("status") == "CANCELLED").alias("cancelled_90d"),
        F.count_if(F.col("status") == "RETURNED").alias("returned_90d"),
    )
    since = customers.groupBy("customer_id").agg(F.min("created_at").alias("_created_at"))
    return feats.join(since, "customer_id", "left").select(
        "customer_id", d.alias("snapshot_day"), *FEATURES[:-1],
        F.coalesce(F.datediff(d, F.col("_created_at").cast("date")), F.lit(0)).cast("double").alias("tenure_days"),
    )


def score_churn(model, features: DataFrame) -> DataFrame:
    """Churn probability and risk band per customer from a fitted pipeline."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(features).withColumn(
        "churn_probability", vector_to_array(F.col("probability")).getItem(1))
    band = None
    for threshold, name in RISK_BANDS:
        cond = F.col("churn_probability") >= threshold
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    return scored.select("customer_id", "snapshot_day", "churn_probability", band.otherwise(F.lit("low")).alias("risk_band"))


def customer_churn_scores(spark: SparkSession, tables_dir: str, as_of: str = "2025-01-01",
                          output_root: str | None = None) -> DataFrame:
    """Train the churn model, then score every customer active in the last 90 days as of ``as_of``.

    Writes the scores under the shared folder for the dashboard and returns them.
    """
    from pyspark.ml import PipelineModel

    root = output_root or new_table_path(spark, "customer_churn_scores")
    registry = train_churn_risk_model(spark, tables_dir, end=as_of[:10], output_root=f"{root}/training")
    newest = registry.filter((F.col("model_name") == "churn_risk") & (F.col("registered_by") == "churn_trainer"))
    model = PipelineModel.load(newest.select("artifact_uri").first()["artifact_uri"])
    t = TableSet(spark, tables_dir)
    features = current_features(t.customers, cleanse.load_orders(t.orders_raw), as_of[:10])
    return write_table(score_churn(model, features), f"{root}/scores")
