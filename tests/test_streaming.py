"""Streams fed in two waves, restarted from their checkpoints, compared with the batch results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from keelson.operators import models
from keelson.streaming import alerts
from tests.conftest import assert_same_rows, rows_of

TS = dt.datetime
HISTORY = ("query_id string, start_time timestamp_ntz, session_id bigint, query_text string, "
           "total_elapsed_time bigint, credits_used_cloud_services decimal(18,6), rows_produced bigint, "
           "error_code string, error_message string")


def history_rows(start, n, errors_every):
    return [(f"q{start:%H%M}-{i}", start + dt.timedelta(minutes=i), 1, "CALL ORDER_ANALYST()", 1000, Decimal("0.1"), 1,
             "E1" if i % errors_every == 0 else None, None) for i in range(n)]


LOG = ("event_ts timestamp_ntz, model_name string, model_version string, request_id string, "
       "latency_ms decimal(10,2), prediction string, input_hash string, quality_signal double, drift_score double")


def test_model_health_stream_matches_batch(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    rows = [(TS(2024, 12, d, h), "m", "v1", f"r{d}{h}", Decimal(100 + h), None, None, 0.9, 0.1)
            for d in (1, 2, 3) for h in range(0, 24, 3)]
    rows.append((TS(2024, 12, 2, 23, 59), "m", "v1", "late", None, None, None, None, None))
    spark.createDataFrame(rows[:16], LOG).coalesce(1).write.parquet(f"{src}/a1")
    spark.createDataFrame(rows[16:], LOG).coalesce(1).write.parquet(f"{src}/a2")
    schema = spark.createDataFrame([], LOG).schema
    alerts.stream_model_health(spark, f"{src}/*", schema, out, ck)
    spark.createDataFrame([(TS(2024, 12, 9), "tick", "tick", None, None, None, None, None, None)], LOG).coalesce(1).write.parquet(f"{src}/a3")
    got = alerts.stream_model_health(spark, f"{src}/*", schema, out, ck).filter("model_name = 'm'")
    batch = models.model_health_daily(spark.createDataFrame(rows, LOG))
    assert_same_rows(rows_of(got), rows_of(batch))


def test_model_health_stream_counts_rows_up_to_a_day_late(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    schema = spark.createDataFrame([], LOG).schema
    early = [(TS(2024, 12, d, h), "m", "v1", None, Decimal(50), None, None, 0.8, 0.2) for d in (1, 2) for h in (1, 21)]
    late = [(TS(2024, 12, 1, 22), "m", "v1", "late", Decimal(70), None, None, 0.7, 0.3)]
    tick = [(TS(2024, 12, 9), "tick", "tick", None, None, None, None, None, None)]
    spark.createDataFrame(early, LOG).coalesce(1).write.parquet(f"{src}/a1")
    alerts.stream_model_health(spark, f"{src}/*", schema, out, ck)
    spark.createDataFrame(late, LOG).coalesce(1).write.parquet(f"{src}/a2")
    alerts.stream_model_health(spark, f"{src}/*", schema, out, ck)
    spark.createDataFrame(tick, LOG).coalesce(1).write.parquet(f"{src}/a3")
    got = alerts.stream_model_health(spark, f"{src}/*", schema, out, ck).filter("model_name = 'm'")
    counts = {str(r.event_day): r.request_count for r in got.collect()}
    assert counts == {"2024-12-01": 3, "2024-12-02": 2}
