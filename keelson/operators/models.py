"""Model operations: registry transitions, approvals, health, alerts, gates and canary routing.

Daily health is one aggregation keyed by (day, model, version) over the prediction
log. The log is skewed (one model takes most requests), which only matters for
shuffles keyed by model: the aggregation combines partially on each map task, and
per-model lookups are joined by broadcast after a size check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions import date_lit, md5_bucket, ntz_lit
from keelson.functions.timefn import to_datetime


@dataclass(frozen=True)
class Slo:
    """Scoring limits of an environment: p95 latency (ms), drift ceiling, quality floor."""

    p95_ms: float
    drift: float
    quality: float


# Scoring limits per environment.
ENVIRONMENT_SLOS = {
    "prod": Slo(1000, 0.15, 0.80),
    "staging": Slo(1200, 0.20, 0.75),
    "dev": Slo(1500, 0.25, 0.70),
}

# Rollback limits per model (p95 ms, drift); other models use the default. Quality floor is shared.
ROLLBACK_LIMITS = {"churn_risk": (1000.0, 0.15), "fraud_risk": (350.0, 0.10)}
ROLLBACK_DEFAULT = (1000.0, 0.15)
ROLLBACK_QUALITY_FLOOR = 0.80

# Retraining policy per environment: drift limit, quality floor, minimum days between runs.
RETRAINING_POLICY = {"prod": (0.15, 0.80, 30), "staging": (0.20, 0.75, 14), "dev": (0.25, 0.70, 7)}

# Acceptance criteria per model: (metric key, comparison, threshold).
ACCEPTANCE_CRITERIA = {
    "churn_risk": [("auc_roc", ">=", 0.84), ("p95_latency_ms", "<=", 900.0), ("drift_score", "<=", 0.12)],
    "fraud_risk": [("auc_pr", ">=", 0.72), ("p95_latency_ms", "<=", 300.0), ("drift_score", "<=", 0.08)],
}

# Share of traffic routed to a candidate version, by risk.
CANARY_PERCENT = 10
CANARY_PERCENT_HIGH_RISK = 5

HEALTH_KEYS = ("event_day", "model_name", "model_version")


# Health.

def model_health_daily(log: DataFrame, exact_p95: bool = False) -> DataFrame:
    """Per (day, model, version): requests, mean and p95 latency, mean quality and drift.

    The default p95 is ``percentile_approx`` (mergeable sketches, relative rank error
    1/10000). ``exact_p95`` uses ``percentile`` (linear interpolation at 0.95*(n-1));
    its buffer holds one count per distinct latency, so memory follows the number of
    distinct values, not rows.
    """
    p95 = (
        F.percentile(F.col("latency_ms").cast("double"), 0.95)
        if exact_p95 else F.percentile_approx("latency_ms", 0.95, 10000)
    )
    return log.groupBy(F.col("event_ts").cast("date").alias("event_day"), "model_name", "model_version").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.round(F.avg("latency_ms"), 6).cast("decimal(14,6)").alias("avg_latency_ms"),
        p95.alias("p95_latency_ms"),
        F.avg("quality_signal").alias("avg_quality_signal"),
        F.avg("drift_score").alias("avg_drift_score"),
    )


def latest_days(log: DataFrame) -> DataFrame:
    """The last day with requests of each model version."""
    return log.groupBy("model_name", "model_version").agg(F.max(F.col("event_ts").cast("date")).alias("event_day"))


def recent_model_health(health: DataFrame, as_of, days: int = 7) -> DataFrame:
    """The last ``days`` + 1 calendar days of health, rounded for display, newest first."""
    today = date_lit(as_of)
    recent = health.filter((F.col("event_day") >= F.date_sub(today, days)) & (F.col("event_day") <= today))
    return recent.select(
        *HEALTH_KEYS,
        "request_count",
        F.round("avg_latency_ms", 1).cast("decimal(15,1)").alias("avg_latency_ms"),
        F.round("p95_latency_ms", 1).cast("decimal(11,1)").alias("p95_latency_ms"),
        F.round("avg_quality_signal", 3).alias("avg_quality_signal"),
        F.round("avg_drift_score", 3).alias("avg_drift_score"),
    ).orderBy(F.desc("event_day"), "model_name", "model_version")


def breach_flags(slo: Slo) -> dict[str, Column]:
    """Breach flags against ``slo``; a NULL measure never breaches."""
    return {
        "latency_breach": F.coalesce(F.col("p95_latency_ms") > slo.p95_ms, F.lit(False)),
        "drift_breach": F.coalesce(F.col("avg_drift_score") > slo.drift, F.lit(False)),
        "quality_breach": F.coalesce(F.col("avg_quality_signal") < slo.quality, F.lit(False)),
    }


def model_health_alerts(health: DataFrame, as_of, environment: str = "prod") -> DataFrame:
    """Yesterday's (``as_of`` - 1 day) health rows breaching the environment's limits."""
    flagged = health.filter(F.col("event_day") == F.date_sub(date_lit(as_of), 1)).withColumns(
        breach_flags(ENVIRONMENT_SLOS[environment])
    )
    return flagged.filter(F.col("latency_breach") | F.col("drift_breach") | F.col("quality_breach")).select(
        *HEALTH_KEYS, F.col("p95_latency_ms").cast("double").alias("p95_latency_ms"),
        "avg_drift_score", "avg_quality_signal", "latency_breach", "drift_breach", "quality_breach",
    )


def _limit_for_model(limits: dict, default, index: int) -> Column:
    expr = None
    for name, values in limits.items():
        cond = F.col("model_name") == name
        expr = F.when(cond, F.lit(values[index])) if expr is None else expr.when(cond, F.lit(values[index]))
    return expr.otherwise(F.lit(default[index])) if expr is not None else F.lit(default[index])


def trigger_flags(health: DataFrame) -> DataFrame:
    """Rollback triggers per health row: p95 over the model's limit on this and the previous
    calendar day, drift over its limit, quality under the floor (NULL never triggers).
    The previous day comes from a ``lag`` over each version's daily rows."""
    p95_limit = _limit_for_model(ROLLBACK_LIMITS, ROLLBACK_DEFAULT, 0)
    drift_limit = _limit_for_model(ROLLBACK_LIMITS, ROLLBACK_DEFAULT, 1)
    over = F.coalesce(F.col("p95_latency_ms") > p95_limit, F.lit(False))
    by_version = Window.partitionBy("model_name", "model_version").orderBy("event_day")
    with_prev = health.withColumn("_over", over).withColumns({
        "_prev_day": F.lag("event_day").over(by_version),
        "_prev_over": F.lag("_over").over(by_version),
    })
    return with_prev.withColumns({
        "latency_trigger": F.col("_over") & F.coalesce(
            (F.col("_prev_day") == F.date_sub(F.col("event_day"), 1)) & F.col("_prev_over"), F.lit(False)),
        "drift_trigger": F.coalesce(F.col("avg_drift_score") > drift_limit, F.lit(False)),
        "quality_trigger": F.coalesce(F.col("avg_quality_signal") < ROLLBACK_QUALITY_FLOOR, F.lit(False)),
    }).drop("_over", "_prev_day", "_prev_over")


def rollback_triggers(health: DataFrame) -> DataFrame:
    flagged = trigger_flags(health)
    return flagged.filter(F.col("latency_trigger") | F.col("drift_trigger") | F.col("quality_trigger")).select(
        *HEALTH_KEYS, "latency_trigger", "drift_trigger", "quality_trigger"
    )


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def retraining_due(log: DataFrame, registry: DataFrame, as_of, environment: str = "prod") -> DataFrame:
    """Models due for retraining: last week's drift over the limit, or quality under the floor in
    that week and the week before, and at least the minimum days since the latest registration."""
    drift_limit, quality_floor, min_days = RETRAINING_POLICY[environment]
    as_of_ts = ntz_lit(to_datetime(as_of))
    weekly = log.groupBy("model_name", week_start(F.col("event_ts").cast("date")).alias("week")).agg(
        F.avg("drift_score").alias("drift"), F.avg("quality_signal").alias("quality"),
    )
    by_week = Window.partitionBy("model_name").orderBy("week")
    before = F.when(F.lag("week").over(by_week) == F.date_sub("week", 7), F.lag("quality").over(by_week))
    past = F.when(F.col("week").cast("timestamp_ntz") < as_of_ts, F.struct("week", "drift", "quality", "before"))
    last = weekly.withColumn("before", before).groupBy("model_name").agg(F.max(past).alias("last"))
    registered = registry.groupBy("model_name").agg(F.max("registered_at").alias("_registered_at"))
    known = F.col("last").isNotNull()
    out = last.join(registered, "model_name", "left").select(
        "model_name",
        F.col("last.week").alias("last_week"),
        F.when(known, F.coalesce(F.col("last.drift") > drift_limit, F.lit(False))).alias("drift_due"),
        F.when(known, F.coalesce((F.col("last.quality") < quality_floor) & (F.col("last.before") < quality_floor), F.lit(False))).alias("quality_due"),
        F.when(known, F.timestamp_diff("DAY", F.col("_registered_at"), as_of_ts).cast("int")).alias("days_since_registration"),
    )
    return out.withColumn(
        "due",
        (F.coalesce(F.col("drift_due"), F.lit(False)) | F.coalesce(F.col("quality_due"), F.lit(False)))
        & F.coalesce(F.col("days_since_registration") >= min_days, F.lit(False)),
    )


def rollback_target(registry: DataFrame, health: DataFrame, slo: Slo = ENVIRONMENT_SLOS["prod"]) -> DataFrame:
    """Per model with an active version: the latest-registered healthy version registered before it."""
    by_version = Window.partitionBy("model_name", "model_version").orderBy(F.desc("event_day"))
    latest = health.withColumn("_rn", F.row_number().over(by_version)).filter("_rn = 1")
    healthy_versions = latest.filter(
        F.coalesce(F.col("p95_latency_ms") <= slo.p95_ms, F.lit(True))
        & F.coalesce(F.col("avg_drift_score") <= slo.drift, F.lit(True))
        & F.coalesce(F.col("avg_quality_signal") >= slo.quality, F.lit(True))
    ).select("model_name", "model_version").distinct()
    active = registry.filter(F.coalesce(F.col("is_active"), F.lit(False))).groupBy("model_name").agg(
        F.max(F.struct("registered_at", "model_version")).alias("_a")
    ).select("model_name", F.col("_a.model_version").alias("active_version"), F.col("_a.registered_at").alias("_active_at"))
    candidates = registry.join(healthy_versions, ["model_name", "model_version"], "left_semi").select(
        "model_name", "model_version", "registered_at")
    best = active.join(candidates, "model_name", "left").filter(
        F.col("registered_at") < F.col("_active_at")
    ).groupBy("model_name").agg(F.max(F.struct("registered_at", "model_version")).alias("_b"))
    return active.join(best, "model_name", "left").select(
        "model_name", "active_version", F.col("_b.model_version").alias("rollback_version"))


# Registry transitions.

def latest_prod_approvals(approvals: DataFrame) -> DataFrame:
    """Per model: the version of its latest 'APPROVE' row for 'prod' (ties by larger version)."""
    approved = approvals.filter((F.col("environment") == "prod") & (F.col("decision") == "APPROVE"))
    return approved.groupBy("model_name").agg(
        F.max(F.struct("decided_at", "model_version")).alias("_l")
    ).select("model_name", F.col("_l.model_version").alias("requested_version"))


def activate_model_versions(registry: DataFrame, requests: DataFrame) -> DataFrame:
    """Next registry state: each requested model has exactly its requested version active
    (none when that version is not registered); other models keep their flags."""
    joined = registry.join(requests.select("model_name", "requested_version"), "model_name", "left")
    return joined.withColumn(
        "is_active",
        F.when(F.col("requested_version").isNotNull(), F.col("model_version") == F.col("requested_version"))
        .otherwise(F.col("is_active")),
    ).drop("requested_version")


def granted_promotions(approvals: DataFrame, required: int = 2, distinct_reviewers: bool = False) -> DataFrame:
    """Versions with a prod approval request, and whether at least ``required`` prod 'APPROVE' rows grant it."""
    prod = approvals.filter(F.col("environment") == "prod")
    approve = F.col("decision") == "APPROVE"
    count = (
        F.count_distinct(F.when(approve, F.col("reviewer"))) if distinct_reviewers else F.count_if(approve)
    )
    return prod.groupBy("model_name", "model_version").agg(count.alias("approvals")).withColumn(
        "granted", F.col("approvals") >= required)


def promote_with_approvals(registry: DataFrame, approvals: DataFrame, required: int = 2,
                           distinct_reviewers: bool = False) -> DataFrame:
    """Next registry state: granted versions move to stage 'prod' and become active."""
    grants = granted_promotions(approvals, required, distinct_reviewers).filter("granted").select(
        "model_name", "model_version", F.lit(True).alias("_granted"))
    joined = registry.join(grants, ["model_name", "model_version"], "left")
    granted = F.coalesce(F.col("_granted"), F.lit(False))
    return joined.withColumns({
        "stage": F.when(granted, F.lit("prod")).otherwise(F.col("stage")),
        "is_active": F.when(granted, F.lit(True)).otherwise(F.col("is_active")),
    }).drop("_granted")


def register_models(registry: DataFrame, new: DataFrame, as_of, user: str) -> DataFrame:
    """Next registry state with ``new`` versions added as inactive; registered versions are
    immutable, so a version already present is ignored. Defaults fill omitted columns."""
    as_of_ts = ntz_lit(to_datetime(as_of))
    defaults = {
        "registered_at": as_of_ts,
        "registered_by": F.lit(user),
        "is_active": F.lit(False),
    }
    cols = registry.columns
    new_rows = new.select(*[
        (F.col(c) if c in new.columns and c not in ("is_active",) else defaults.get(c, F.lit(None))).cast(
            dict(registry.dtypes)[c]).alias(c)
        for c in cols
    ]).withColumn("metrics", F.when(F.try_parse_json(F.col("metrics")).isNotNull(), F.col("metrics")))
    fresh = new_rows.join(registry.select("model_name", "model_version"), ["model_name", "model_version"], "left_anti")
    fresh = fresh.dropDuplicates(["model_name", "model_version"])
    return registry.unionByName(fresh)


def deployment_event_id(*cols: Column) -> Column:
    """Reproducible event id: MD5 of the event's content, so a replayed append adds nothing new."""
    return F.md5(F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols]))


def log_deployment_events(events: DataFrame, new: DataFrame, as_of) -> DataFrame:
    """Events table after appending ``new`` events (id by content hash; replays add nothing)."""
    as_of_ts = ntz_lit(to_datetime(as_of))
    keyed = new.withColumn("created_at", F.coalesce(F.col("created_at"), as_of_ts)).withColumn(
        "event_id",
        deployment_event_id(F.col("model_name"), F.col("model_version"), F.col("environment"),
                            F.col("event_type"), F.col("created_at")),
    ).select(*events.columns)
    fresh = keyed.join(events.select("event_id"), "event_id", "left_anti").dropDuplicates(["event_id"])
    return events.unionByName(fresh)


def active_models(registry: DataFrame) -> DataFrame:
    return registry.filter(F.coalesce(F.col("is_active"), F.lit(False))).select(
        "model_name", "model_version", "owner", "risk_tier", "stage", "artifact_uri", "registered_at",
    ).orderBy(F.desc_nulls_last("registered_at"), "model_name", "model_version")


def model_lineage_report(registry: DataFrame, lineage: DataFrame) -> DataFrame:
    """Per registry row: sorted distinct commits, datasets and builds; ``has_lineage``."""
    def distinct_sorted(c: str) -> Column:
        return F.sort_array(F.collect_set(F.col(c)))

    per_version = lineage.groupBy("model_name", "model_version").agg(
        distinct_sorted("code_commit_sha").alias("commit_shas"),
        distinct_sorted("dataset_version").alias("dataset_versions"),
        distinct_sorted("build_id").alias("build_ids"),
        F.lit(True).alias("has_lineage"),
    )
    empty = F.array().cast("array<string>")
    return registry.select("model_name", "model_version").join(per_version, ["model_name", "model_version"], "left").select(
        "model_name", "model_version",
        F.coalesce("commit_shas", empty).alias("commit_shas"),
        F.coalesce("dataset_versions", empty).alias("dataset_versions"),
        F.coalesce("build_ids", empty).alias("build_ids"),
        F.coalesce("has_lineage", F.lit(False)).alias("has_lineage"),
    )


def json_number(text: Column, key: str) -> Column:
    """The value at ``key`` of a JSON object held as text, when it is a number; else NULL."""
    value = F.try_variant_get(F.try_parse_json(text), f"$.{key}", "variant")
    is_number = F.schema_of_variant(value).rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$")
    return F.when(is_number, F.try_variant_get(value, "$", "double"))


def acceptance_gate(spark: SparkSession, registry: DataFrame, criteria: dict | None = None) -> DataFrame:
    """Each registry row of a model with criteria, per criterion: threshold, value and outcome."""
    criteria = criteria or ACCEPTANCE_CRITERIA
    rows = [(m, key, op, float(th)) for m, items in criteria.items() for key, op, th in items]
    table = spark.createDataFrame(rows, "model_name string, criterion string, op string, threshold double")
    joined = registry.join(F.broadcast(table), "model_name")
    keys = sorted({key for _, key, _, _ in rows})
    value = None
    for key in keys:
        expr = json_number(F.col("metrics"), key)
        value = F.when(F.col("criterion") == key, expr) if value is None else value.when(F.col("criterion") == key, expr)
    joined = joined.withColumn("value", value)
    passed = F.when(F.col("op") == ">=", F.col("value") >= F.col("threshold")).otherwise(F.col("value") <= F.col("threshold"))
    return joined.select(
        "model_name", "model_version", "criterion", "threshold", "value",
        F.when(F.col("value").isNull(), F.lit("unknown")).when(passed, F.lit("pass")).otherwise(F.lit("fail")).alias("outcome"),
    )


def promotion_readiness(registry: DataFrame, lineage: DataFrame, approvals: DataFrame, log: DataFrame, gate: DataFrame,
                        as_of, days: int = 7) -> DataFrame:
    """Each inactive version with its measures over the last ``days`` and what keeps it from production.

    ``gate`` is the outcome of ``acceptance_gate``. High-risk models need two reviewers, others one.
    Latency, drift and quality only block once there is traffic; a missing measure then blocks.
    """
    version = ["model_name", "model_version"]
    until = ntz_lit(to_datetime(as_of))
    traffic = log.filter((F.col("event_ts") >= F.timestamp_add("DAY", F.lit(-days), until)) & (F.col("event_ts") < until)).groupBy(*version).agg(
        F.percentile(F.col("latency_ms").cast("double"), 0.95).alias("p95_latency_ms"), F.avg("drift_score").alias("avg_drift_score"),
        F.avg("quality_signal").alias("avg_quality_signal"), F.lit(True).alias("_traffic"))
    traced = lineage.select(*version).distinct().withColumn("_lineage", F.lit(True))
    rejected = gate.filter("outcome <> 'pass'").select(*version).distinct().withColumn("_rejected", F.lit(True))
    approved = approvals.filter("environment = 'prod' AND decision = 'APPROVE'").groupBy(*version).agg(F.count_distinct("reviewer").alias("_reviewers"))

    joined = registry.filter(~F.coalesce(F.col("is_active"), F.lit(False)))
    for side in (traffic, traced, rejected, approved):
        joined = joined.join(side, version, "left")
    seen = F.col("_traffic").isNotNull()

    def unless(holds: Column) -> Column:
        return ~F.coalesce(holds, F.lit(False))

    blockers = F.array_compact(F.array(*[F.when(blocked, F.lit(name)) for name, blocked in {
        "lineage": F.col("_lineage").isNull(),
        "acceptance": F.col("_rejected").isNotNull(),
        "approvals": F.coalesce("_reviewers", F.lit(0)) < F.when(F.col("risk_tier") == "high", 2).otherwise(1),
        "traffic": ~seen,
        "latency": seen & unless(F.col("p95_latency_ms") <= _limit_for_model(ROLLBACK_LIMITS, ROLLBACK_DEFAULT, 0)),
        "drift": seen & unless(F.col("avg_drift_score") <= _limit_for_model(ROLLBACK_LIMITS, ROLLBACK_DEFAULT, 1)),
        "quality": seen & unless(F.col("avg_quality_signal") >= ROLLBACK_QUALITY_FLOOR),
    }.items()]))
    return joined.select(*version, "p95_latency_ms", "avg_drift_score", "avg_quality_signal", blockers.alias("blockers")).withColumn(
        "ready", F.size("blockers") == 0)


def canary_split(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Route each request to 'candidate' when its stable MD5 bucket falls under the model's share."""
    risk = registry.groupBy("model_name").agg(F.max(F.col("risk_tier") == "high").alias("_high"))
    percent = F.when(F.coalesce(F.col("_high"), F.lit(False)), F.lit(CANARY_PERCENT_HIGH_RISK)).otherwise(
        F.lit(CANARY_PERCENT))
    joined = log.select("request_id", "model_name").join(risk, "model_name", "left")
    bucket = md5_bucket(F.col("request_id"), 100)
    return joined.select(
        "request_id", "model_name", bucket.alias("bucket"), percent.cast("int").alias("percent"),
    ).withColumn(
        "route", F.when(F.col("bucket") < F.col("percent"), F.lit("candidate")).otherwise(F.lit("current"))
    )
