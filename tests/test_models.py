"""Model-operations jobs against SQL statements of the same results, and the p95 rank bound."""

from __future__ import annotations

import pytest

from keelson.plans import models as jobs
from tests.conftest import assert_matches_sql

CASES = [
    (jobs.model_health_alerts, jobs.MODEL_HEALTH_ALERTS_SQL),
    (jobs.rollback_triggers, jobs.ROLLBACK_TRIGGERS_SQL),
    (jobs.daily_model_monitoring, jobs.DAILY_MODEL_MONITORING_SQL),
    (jobs.rollback_target, jobs.ROLLBACK_TARGET_SQL),
    (jobs.retraining_due, jobs.RETRAINING_DUE_SQL),
    (jobs.activate_model_versions, jobs.ACTIVATE_MODEL_VERSIONS_SQL),
    (jobs.promote_with_approvals, jobs.PROMOTE_WITH_APPROVALS_SQL),
    (jobs.active_models, jobs.ACTIVE_MODELS_SQL),
    (jobs.recent_deployments, jobs.RECENT_DEPLOYMENTS_SQL),
    (jobs.model_lineage_report, jobs.MODEL_LINEAGE_REPORT_SQL),
    (jobs.acceptance_gate, jobs.ACCEPTANCE_GATE_SQL),
    (jobs.canary_split, jobs.CANARY_SPLIT_SQL),
    (jobs.promotion_readiness, jobs.PROMOTION_READINESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, tables_dir, job, sql):
    assert_matches_sql(job(spark, tables_dir), duck, sql)


def test_health_p95_within_rank_bound(spark, duck, tables_dir):
    got = {
        (str(r.event_day), r.model_name, r.model_version): r
        for r in jobs.model_health_daily(spark, tables_dir).collect()
    }
    groups = duck.execute("""
        SELECT CAST(CAST(event_ts AS DATE) AS VARCHAR), model_name, model_version,
               list(latency_ms ORDER BY latency_ms) FILTER (WHERE latency_ms IS NOT NULL), count(*)
        FROM model_prediction_log GROUP BY ALL""").fetchall()
    assert len(groups) == len(got)
    for day, name, version, values, n_rows in groups:
        row = got[(day, name, version)]
        assert row.request_count == n_rows
        if not values:
            assert row.p95_latency_ms is None
            continue
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == row.p95_latency_ms]
        assert ranks and any(abs(rk - 0.95 * n) <= 0.01 * n + 1 for rk in ranks), (day, name, version)


def test_register_ignores_registered_versions(spark, duck, tables_dir):
    out = jobs.register_model_versions(spark, tables_dir)
    n_registry = duck.execute("SELECT count(*) FROM model_registry").fetchone()[0]
    assert out.count() >= n_registry
    again = out.groupBy("model_name", "model_version").count().filter("count > 1")
    before = duck.execute(
        "SELECT count(*) FROM (SELECT 1 FROM model_registry GROUP BY model_name, model_version HAVING count(*) > 1)"
    ).fetchone()[0]
    assert again.count() == before
    assert out.filter("registered_by = 'mlops_registrar' AND is_active").count() == 0


def test_deployment_log_replay_adds_nothing(spark, tables_dir, tmp_path):
    first = jobs.log_deployment_events(spark, tables_dir, output_path=str(tmp_path / "e1"))
    assert first.filter("event_type = 'PROMOTE' AND approved_by IS NOT NULL").count() > 0
    from keelson.operators import models
    from pyspark.sql import functions as F

    new = first.filter(F.col("details").contains("reviewers")).drop("event_id").withColumn(
        "event_id", F.lit(None).cast("string"))
    assert models.log_deployment_events(first, new, "2025-01-01").count() == first.count()
