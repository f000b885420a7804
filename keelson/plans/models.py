"""Model-operations jobs over the registry, approvals, lineage, deployments and prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import models, reports
from keelson.sources import TableSet, new_table_path, write_table

AS_OF = "2025-01-01 00:00:00"

# Exact daily health (p95 by linear interpolation), shared by the statements below.
EXACT_HEALTH_SQL = """
SELECT CAST(event_ts AS DATE) AS event_day, model_name, model_version, count(*) AS request_count,
       quantile_cont(CAST(latency_ms AS DOUBLE), 0.95) AS p95_latency_ms,
       avg(drift_score) AS avg_drift_score, avg(quality_signal) AS avg_quality_signal
FROM model_prediction_log GROUP BY ALL
"""

MODEL_HEALTH_ALERTS_SQL = f"""
WITH h AS ({EXACT_HEALTH_SQL}),
f AS (SELECT *, coalesce(p95_latency_ms > 1000, false) AS latency_breach,
             coalesce(avg_drift_score > 0.15, false) AS drift_breach,
             coalesce(avg_quality_signal < 0.80, false) AS quality_breach
      FROM h WHERE event_day = DATE '2024-12-31')
SELECT event_day, model_name, model_version, p95_latency_ms, avg_drift_score, avg_quality_signal,
       latency_breach, drift_breach, quality_breach
FROM f WHERE latency_breach OR drift_breach OR quality_breach
"""

TRIGGERS_SQL = f"""
WITH h AS ({EXACT_HEALTH_SQL}),
l AS (SELECT *, CASE model_name WHEN 'churn_risk' THEN 1000 WHEN 'fraud_risk' THEN 350 ELSE 1000 END AS p95_limit,
             CASE model_name WHEN 'churn_risk' THEN 0.15 WHEN 'fraud_risk' THEN 0.10 ELSE 0.15 END AS drift_limit
      FROM h),
o AS (SELECT *, coalesce(p95_latency_ms > p95_limit, false) AS over FROM l),
p AS (SELECT *, lag(event_day) OVER w AS prev_day, lag(over) OVER w AS prev_over FROM o
      WINDOW w AS (PARTITION BY model_name, model_version ORDER BY event_day))
SELECT *, over AND coalesce(prev_day = event_day - 1 AND prev_over, false) AS latency_trigger,
       coalesce(avg_drift_score > drift_limit, false) AS drift_trigger,
       coalesce(avg_quality_signal < 0.80, false) AS quality_trigger
FROM p
"""

ROLLBACK_TRIGGERS_SQL = f"""
SELECT event_day, model_name, model_version, latency_trigger, drift_trigger, quality_trigger
FROM ({TRIGGERS_SQL}) t WHERE latency_trigger OR drift_trigger OR quality_trigger
"""

DAILY_MODEL_MONITORING_SQL = f"""
SELECT t.event_day, t.model_name, t.model_version, CAST(t.request_count AS BIGINT) AS request_count,
       t.p95_latency_ms, t.avg_drift_score, t.avg_quality_signal,
       coalesce(t.p95_latency_ms > 1000, false) AS latency_breach,
       coalesce(t.avg_drift_score > 0.15, false) AS drift_breach,
       coalesce(t.avg_quality_signal < 0.80, false) AS quality_breach,
       t.latency_trigger, t.drift_trigger, t.quality_trigger,
       EXISTS (SELECT 1 FROM model_registry r WHERE r.model_name = t.model_name AND r.model_version = t.model_version)
         AS registered
FROM ({TRIGGERS_SQL}) t
"""

ROLLBACK_TARGET_SQL = f"""
WITH h AS ({EXACT_HEALTH_SQL}),
latest AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY model_name, model_version ORDER BY event_day DESC) = 1),
healthy AS (SELECT DISTINCT model_name, model_version FROM latest
            WHERE coalesce(p95_latency_ms <= 1000, true) AND coalesce(avg_drift_score <= 0.15, true)
              AND coalesce(avg_quality_signal >= 0.80, true)),
active AS (SELECT model_name, model_version AS active_version, registered_at AS active_at
           FROM model_registry WHERE coalesce(is_active, false)
           QUALIFY row_number() OVER (PARTITION BY model_name
                                      ORDER BY registered_at DESC NULLS LAST, model_version DESC) = 1),
cand AS (SELECT r.model_name, r.model_version, r.registered_at FROM model_registry r
         JOIN healthy USING (model_name, model_version))
SELECT a.model_name, a.active_version,
       (SELECT arg_max(c.model_version, (c.registered_at, c.model_version)) FROM cand c
        WHERE c.model_name = a.model_name AND c.registered_at < a.active_at) AS rollback_version
FROM active a
"""

RETRAINING_DUE_SQL = """
WITH w AS (SELECT model_name, CAST(CAST(event_ts AS DATE) - CAST(isodow(CAST(event_ts AS DATE)) - 1 AS INTEGER) AS DATE) AS week,
                  drift_score, quality_signal FROM model_prediction_log),
weekly AS (SELECT model_name, week, avg(drift_score) AS drift, avg(quality_signal) AS quality
           FROM w WHERE week < DATE '2025-01-01' GROUP BY ALL),
last AS (SELECT model_name, max(week) AS last_week FROM weekly GROUP BY ALL),
cur AS (SELECT l.model_name, l.last_week, x.drift, x.quality, p.quality AS prev_quality
        FROM last l JOIN weekly x ON x.model_name = l.model_name AND x.week = l.last_week
        LEFT JOIN weekly p ON p.model_name = l.model_name AND p.week = CAST(l.last_week - 7 AS DATE)),
reg AS (SELECT model_name, max(registered_at) AS registered_at FROM model_registry GROUP BY ALL),
out AS (SELECT m.model_name, c.last_week, coalesce(c.drift > 0.15, false) AS drift_due,
               coalesce(c.quality < 0.80 AND c.prev_quality < 0.80, false) AS quality_due,
               CAST(floor(epoch_us(TIMESTAMP '2025-01-01 00:00:00' - r.registered_at) / 86400000000) AS INTEGER) AS days_since_registration
        FROM (SELECT DISTINCT model_name FROM model_prediction_log) m
        LEFT JOIN cur c USING (model_name) LEFT JOIN reg r USING (model_name))
SELECT *, (drift_due OR quality_due) AND coalesce(days_since_registration >= 30, false) AS due FROM out
"""

ACTIVATE_MODEL_VERSIONS_SQL = """
WITH req AS (SELECT model_name, arg_max(model_version, (decided_at, model_version)) AS requested_version
             FROM model_approvals WHERE environment = 'prod' AND decision = 'APPROVE' GROUP BY model_name)
SELECT r.model_name, r.model_version, r.stage, r.registered_at,
       CASE WHEN q.requested_version IS NOT NULL THEN r.model_version = q.requested_version ELSE r.is_active END AS is_active
FROM model_registry r LEFT JOIN req q USING (model_name)
"""

PROMOTE_WITH_APPROVALS_SQL = """
WITH g AS (SELECT model_name, model_version FROM model_approvals WHERE environment = 'prod'
           GROUP BY ALL HAVING count(*) FILTER (WHERE decision = 'APPROVE') >= 2)
SELECT r.model_name, r.model_version,
       CASE WHEN g.model_name IS NOT NULL THEN 'prod' ELSE r.stage END AS stage,
       CASE WHEN g.model_name IS NOT NULL THEN true ELSE r.is_active END AS is_active
FROM model_registry r LEFT JOIN g USING (model_name, model_version)
"""

ACTIVE_MODELS_SQL = """
SELECT model_name, model_version, owner, risk_tier, stage, artifact_uri, registered_at
FROM model_registry WHERE coalesce(is_active, false)
ORDER BY registered_at DESC NULLS LAST, model_name, model_version
"""

RECENT_DEPLOYMENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, event_id) AS INTEGER) AS rank,
       event_id, model_name, model_version, environment, event_type, event_status, approved_by, created_at
FROM model_deployment_events ORDER BY created_at DESC NULLS LAST, event_id LIMIT 20
"""

MODEL_LINEAGE_REPORT_SQL = """
WITH l AS (SELECT model_name, model_version,
                  list_sort(list_distinct(list(code_commit_sha))) AS commit_shas,
                  list_sort(list_distinct(list(dataset_version))) AS dataset_versions,
                  list_sort(list_distinct(list(build_id))) AS build_ids
           FROM model_lineage GROUP BY ALL)
SELECT r.model_name, r.model_version, coalesce(l.commit_shas, []) AS commit_shas,
       coalesce(l.dataset_versions, []) AS dataset_versions, coalesce(l.build_ids, []) AS build_ids,
       l.model_name IS NOT NULL AS has_lineage
FROM model_registry r LEFT JOIN l USING (model_name, model_version)
"""

ACCEPTANCE_GATE_SQL = """
WITH c(model_name, criterion, op, threshold) AS (VALUES
  ('churn_risk', 'auc_roc', '>=', 0.84), ('churn_risk', 'p95_latency_ms', '<=', 900.0),
  ('churn_risk', 'drift_score', '<=', 0.12), ('fraud_risk', 'auc_pr', '>=', 0.72),
  ('fraud_risk', 'p95_latency_ms', '<=', 300.0), ('fraud_risk', 'drift_score', '<=', 0.08)),
v AS (SELECT r.model_name, r.model_version, c.criterion, c.op, CAST(c.threshold AS DOUBLE) AS threshold,
             json_extract(TRY_CAST(r.metrics AS JSON), '$.' || c.criterion) AS j
      FROM model_registry r JOIN c USING (model_name)),
n AS (SELECT *, CASE WHEN json_type(j) IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(j AS DOUBLE) END AS value FROM v)
SELECT model_name, model_version, criterion, threshold, value,
       CASE WHEN value IS NULL THEN 'unknown'
            WHEN (op = '>=' AND value >= threshold) OR (op = '<=' AND value <= threshold) THEN 'pass'
            ELSE 'fail' END AS outcome
FROM n
"""

CANARY_SPLIT_SQL = """
WITH risk AS (SELECT model_name, bool_or(risk_tier = 'high') AS high FROM model_registry GROUP BY ALL),
b AS (SELECT l.request_id, l.model_name,
             CAST(CAST(('0x' || substr(md5(l.request_id), 1, 8)) AS UBIGINT) % 100 AS INTEGER) AS bucket,
             CASE WHEN coalesce(r.high, false) THEN 5 ELSE 10 END AS percent
      FROM model_prediction_log l LEFT JOIN risk r USING (model_name))
SELECT *, CASE WHEN bucket < percent THEN 'candidate' ELSE 'current' END AS route FROM b
"""


def model_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily health per model version with approximate p95 latency."""
    return models.model_health_daily(TableSet(spark, tables_dir).model_prediction_log)


def recent_model_health(spark: SparkSession, tables_dir: str, as_of: str = "2025-01-01", days: int = 7) -> DataFrame:
    return models.recent_model_health(model_health_daily(spark, tables_dir), as_of, days)


def exact_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.model_health_daily(TableSet(spark, tables_dir).model_prediction_log, exact_p95=True)


def model_health_alerts(spark: SparkSession, tables_dir: str, as_of: str = "2025-01-01",
                        environment: str = "prod") -> DataFrame:
    return models.model_health_alerts(exact_health(spark, tables_dir), as_of, environment)


def rollback_triggers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.rollback_triggers(exact_health(spark, tables_dir))


def rollback_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    # Percentiles are only worked out for the days that count: the latest one of each version.
    days = write_table(models.latest_days(t.model_prediction_log), new_table_path(spark, "latest_model_days"))
    recent = t.model_prediction_log.withColumn("event_day", F.col("event_ts").cast("date")).join(
        days, ["event_day", "model_name", "model_version"], "left_semi")
    return models.rollback_target(t.model_registry, models.model_health_daily(recent, exact_p95=True))


def retraining_due(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, environment: str = "prod") -> DataFrame:
    t = TableSet(spark, tables_dir)
    return models.retraining_due(t.model_prediction_log, t.model_registry, as_of, environment)


def daily_model_monitoring(spark: SparkSession, tables_dir: str, as_of: str = "2025-01-01",
                           output_root: str | None = None) -> DataFrame:
    """The daily monitoring run: health with every breach and trigger flag per version and day.

    Writes the daily health table, yesterday's alerts and the retraining-due list under
    ``output_root`` and returns the written health table. The health aggregate is
    written once and the alerts are derived from the written table.
    """
    root = output_root or new_table_path(spark, "model_monitoring")
    t = TableSet(spark, tables_dir)
    health = models.model_health_daily(t.model_prediction_log, exact_p95=True)
    registered = t.model_registry.select("model_name", "model_version").distinct().withColumn("registered", F.lit(True))
    flagged = models.trigger_flags(health).withColumns(models.breach_flags(models.ENVIRONMENT_SLOS["prod"]))
    flagged = flagged.join(registered, ["model_name", "model_version"], "left").select(
        "event_day", "model_name", "model_version", "request_count",
        F.col("p95_latency_ms").cast("double").alias("p95_latency_ms"), "avg_drift_score", "avg_quality_signal",
        "latency_breach", "drift_breach", "quality_breach", "latency_trigger", "drift_trigger", "quality_trigger",
        F.coalesce("registered", F.lit(False)).alias("registered"),
    )
    written = write_table(flagged, f"{root}/model_health_daily", partition_by=None)
    write_table(models.model_health_alerts(written, as_of), f"{root}/model_health_alerts")
    write_table(models.retraining_due(t.model_prediction_log, t.model_registry, as_of), f"{root}/retraining_due")
    return written


def activate_model_versions(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Activate each model's latest prod-approved version; write and return the next registry state."""
    t = TableSet(spark, tables_dir)
    nxt = models.activate_model_versions(t.model_registry, models.latest_prod_approvals(t.model_approvals))
    written = write_table(nxt, output_path or new_table_path(spark, "model_registry"))
    return written.select("model_name", "model_version", "stage", "registered_at", "is_active")


def promote_with_approvals(spark: SparkSession, tables_dir: str, required: int = 2,
                           output_path: str | None = None) -> DataFrame:
    """Promote versions with enough prod approvals; write and return the next registry state."""
    t = TableSet(spark, tables_dir)
    nxt = models.promote_with_approvals(t.model_registry, t.model_approvals, required)
    written = write_table(nxt, output_path or new_table_path(spark, "model_registry"))
    return written.select("model_name", "model_version", "stage", "is_active")


def register_model_versions(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, user: str = "mlops_registrar",
                            output_path: str | None = None) -> DataFrame:
    """Register built versions (those with lineage) that are not yet in the registry.

    New rows take the model's owner and risk tier from its registered versions, stage
    'dev', the standard artifact location and no metrics; they start inactive. Versions
    already registered are left untouched. Writes and returns the next registry state.
    """
    t = TableSet(spark, tables_dir)
    registry = t.model_registry
    owners = registry.groupBy("model_name").agg(
        F.min("owner").alias("owner"), F.max("risk_tier").alias("risk_tier"))
    built = t.model_lineage.groupBy("model_name", "model_version").agg(
        F.max("feature_pipeline_version").alias("feature_contract_version"))
    new = built.join(owners, "model_name", "left").select(
        "model_name", "model_version",
        F.coalesce("owner", F.lit("unassigned")).alias("owner"),
        F.coalesce("risk_tier", F.lit("medium")).alias("risk_tier"),
        F.lit("dev").alias("stage"),
        F.concat(F.lit("@model_stage/"), F.col("model_name"), F.lit("/"), F.col("model_version"), F.lit("/model.bin")).alias("artifact_uri"),
        "feature_contract_version",
        F.lit(None).cast("string").alias("metrics"),
    )
    nxt = models.register_models(registry, new, as_of, user)
    return write_table(nxt, output_path or new_table_path(spark, "model_registry"))


def log_deployment_events(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                          output_path: str | None = None) -> DataFrame:
    """Append a PROMOTE audit event for each version granted by prod approvals.

    The approver list and approval count go into JSON details; the event id is a hash
    of the event's content, so running the job again appends nothing. Writes and
    returns the events table.
    """
    t = TableSet(spark, tables_dir)
    approvals = t.model_approvals.filter((F.col("environment") == "prod") & (F.col("decision") == "APPROVE"))
    grants = models.granted_promotions(t.model_approvals).filter("granted").join(
        t.model_registry.select("model_name", "model_version").distinct(), ["model_name", "model_version"], "left_semi")
    reviewers = approvals.groupBy("model_name", "model_version").agg(
        F.sort_array(F.collect_set("reviewer")).alias("reviewers"), F.max("decided_at").alias("created_at"))
    new = grants.join(reviewers, ["model_name", "model_version"]).select(
        F.lit(None).cast("string").alias("event_id"),
        "model_name", "model_version",
        F.lit("prod").alias("environment"),
        F.lit("PROMOTE").alias("event_type"),
        F.lit("SUCCESS").alias("event_status"),
        F.array_join("reviewers", ",").alias("approved_by"),
        F.to_json(F.struct(F.col("approvals"), F.col("reviewers"))).alias("details"),
        "created_at",
    )
    nxt = models.log_deployment_events(t.model_deployment_events, new, as_of)
    return write_table(nxt, output_path or new_table_path(spark, "model_deployment_events"))


def active_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.active_models(TableSet(spark, tables_dir).model_registry)


def recent_deployments(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    events = TableSet(spark, tables_dir).model_deployment_events
    top = reports.ranked_top_k(events, [F.desc_nulls_last("created_at"), F.asc("event_id")], k)
    return top.select("rank", "event_id", "model_name", "model_version", "environment", "event_type",
                      "event_status", "approved_by", "created_at")


def model_lineage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return models.model_lineage_report(t.model_registry, t.model_lineage)


def acceptance_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.acceptance_gate(spark, TableSet(spark, tables_dir).model_registry)


def canary_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return models.canary_split(t.model_prediction_log, t.model_registry)


PROMOTION_READINESS_SQL = f"""
WITH traffic AS (
  SELECT model_name, model_version, quantile_cont(CAST(latency_ms AS DOUBLE), 0.95) AS p95_latency_ms,
         avg(drift_score) AS avg_drift_score, avg(quality_signal) AS avg_quality_signal, count(*) AS n
  FROM model_prediction_log
  WHERE event_ts >= TIMESTAMP '2024-12-25 00:00:00' AND event_ts < TIMESTAMP '2025-01-01 00:00:00' GROUP BY ALL),
judged AS (
  SELECT r.model_name, r.model_version, p95_latency_ms, avg_drift_score, avg_quality_signal, list_filter([
    CASE WHEN NOT EXISTS (FROM model_lineage l WHERE l.model_name = r.model_name AND l.model_version = r.model_version) THEN 'lineage' END,
    CASE WHEN EXISTS (FROM ({ACCEPTANCE_GATE_SQL}) g WHERE g.model_name = r.model_name AND g.model_version = r.model_version AND outcome <> 'pass') THEN 'acceptance' END,
    CASE WHEN (SELECT count(DISTINCT reviewer) FROM model_approvals a WHERE a.model_name = r.model_name AND a.model_version = r.model_version
               AND environment = 'prod' AND decision = 'APPROVE') < CASE risk_tier WHEN 'high' THEN 2 ELSE 1 END THEN 'approvals' END,
    CASE WHEN n IS NULL THEN 'traffic' END,
    CASE WHEN n > 0 AND NOT coalesce(p95_latency_ms <= CASE r.model_name WHEN 'fraud_risk' THEN 350 ELSE 1000 END, false) THEN 'latency' END,
    CASE WHEN n > 0 AND NOT coalesce(avg_drift_score <= CASE r.model_name WHEN 'fraud_risk' THEN 0.10 ELSE 0.15 END, false) THEN 'drift' END,
    CASE WHEN n > 0 AND NOT coalesce(avg_quality_signal >= 0.80, false) THEN 'quality' END], lambda x: x IS NOT NULL) AS blockers
  FROM model_registry r LEFT JOIN traffic t ON t.model_name = r.model_name AND t.model_version = r.model_version
  WHERE r.is_active IS DISTINCT FROM true)
SELECT *, len(blockers) = 0 AS ready FROM judged
"""


def promotion_readiness(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Which inactive versions may go to production now, and what blocks each of the others."""
    t = TableSet(spark, tables_dir)
    gate = models.acceptance_gate(spark, t.model_registry)
    return models.promotion_readiness(t.model_registry, t.model_lineage, t.model_approvals, t.model_prediction_log, gate, as_of)
