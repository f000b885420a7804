"""Agent monitoring and evaluation jobs over query history and recorded evaluation runs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import evals, usage
from keelson.sources import TableSet, mounted_folder, new_table_path, write_json_by_key, write_table

AS_OF = "2025-01-01 00:00:00"

AGENT_QUERIES_SQL = "SELECT * FROM query_history WHERE query_text ILIKE '%ORDER_ANALYST%'"

AGENT_DAILY_USAGE_SQL = f"""
SELECT CAST(start_time AS DATE) AS day, count(*) AS invocations, count(DISTINCT session_id) AS unique_sessions,
       avg(total_elapsed_time / 1000.0) AS avg_latency_seconds,
       CAST(sum(credits_used_cloud_services) AS DECIMAL(28,6)) AS credits_used
FROM ({AGENT_QUERIES_SQL})
WHERE start_time >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 7 DAY AND start_time <= TIMESTAMP '2025-01-01 00:00:00'
GROUP BY 1 ORDER BY 1 DESC
"""

SLOWEST_TOOL_CALLS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_elapsed_time DESC NULLS LAST, query_id) AS INTEGER) AS rank,
       query_id, CAST(start_time AS DATE) AS day, query_text, total_elapsed_time / 1000.0 AS elapsed_seconds,
       credits_used_cloud_services AS credits
FROM query_history
WHERE query_text ILIKE '%customer_orders_lookup%'
  AND start_time >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 7 DAY AND start_time <= TIMESTAMP '2025-01-01 00:00:00'
ORDER BY total_elapsed_time DESC NULLS LAST, query_id LIMIT 50
"""

SLOW_AGENT_QUERIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_elapsed_time DESC, query_id) AS INTEGER) AS rank,
       query_id, start_time, total_elapsed_time / 1000.0 AS elapsed_seconds, rows_produced,
       credits_used_cloud_services, substr(query_text, 1, 500) AS query_snippet
FROM ({AGENT_QUERIES_SQL})
WHERE start_time >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 30 DAY AND start_time <= TIMESTAMP '2025-01-01 00:00:00'
  AND total_elapsed_time > 10000
ORDER BY total_elapsed_time DESC, query_id LIMIT 20
"""

FAILED_AGENT_QUERIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY start_time DESC, query_id) AS INTEGER) AS rank,
       query_id, start_time, error_code, error_message, substr(query_text, 1, 500) AS query_snippet
FROM ({AGENT_QUERIES_SQL})
WHERE start_time >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 7 DAY AND start_time <= TIMESTAMP '2025-01-01 00:00:00'
  AND error_code IS NOT NULL
ORDER BY start_time DESC, query_id LIMIT 50
"""

DAILY_AGENT_CREDITS_SQL = f"""
SELECT CAST(start_time AS DATE) AS day, CAST(sum(credits_used_cloud_services) AS DECIMAL(28,6)) AS credits,
       count(*) AS query_count
FROM ({AGENT_QUERIES_SQL})
WHERE start_time >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 30 DAY AND start_time <= TIMESTAMP '2025-01-01 00:00:00'
GROUP BY 1 ORDER BY 1 DESC
"""

DAILY_CREDIT_ALERT_SQL = f"""
SELECT day, credits, CAST(10.0 AS DECIMAL(28,6)) AS credit_limit FROM ({DAILY_AGENT_CREDITS_SQL}) WHERE credits > 10.0
"""

ERROR_RATE_ALERT_SQL = f"""
WITH w AS (SELECT time_bucket(INTERVAL 15 MINUTE, start_time) AS window_start, count(*) AS queries,
                  count(error_code) AS errors
           FROM ({AGENT_QUERIES_SQL}) WHERE start_time IS NOT NULL GROUP BY 1)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, queries, errors,
       errors * 100.0 / queries AS error_rate_pct
FROM w WHERE errors * 100.0 / queries > 5.0
"""

LATENCY_ALERT_SQL = f"""
WITH a AS (SELECT start_time, total_elapsed_time FROM ({AGENT_QUERIES_SQL}) WHERE start_time IS NOT NULL),
x AS (SELECT unnest([time_bucket(INTERVAL 5 MINUTE, start_time),
                     time_bucket(INTERVAL 5 MINUTE, start_time) - INTERVAL 5 MINUTE,
                     time_bucket(INTERVAL 5 MINUTE, start_time) - INTERVAL 10 MINUTE]) AS window_start,
             total_elapsed_time FROM a),
w AS (SELECT window_start, count(*) AS queries, avg(total_elapsed_time / 1000.0) AS avg_latency_seconds FROM x GROUP BY 1)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, queries, avg_latency_seconds
FROM w WHERE avg_latency_seconds > 30
"""

MONTHLY_QUOTA_STATUS_SQL = """
WITH d AS (SELECT CAST(start_time AS DATE) AS day,
                  CAST(coalesce(sum(credits_used_cloud_services), 0) AS DECIMAL(28,6)) AS day_credits
           FROM query_history WHERE start_time IS NOT NULL GROUP BY 1),
m AS (SELECT *, CAST(sum(day_credits) OVER (PARTITION BY date_trunc('month', day) ORDER BY day) AS DECIMAL(38,6))
                AS month_to_date FROM d)
SELECT day, day_credits, month_to_date, CAST(month_to_date AS DOUBLE) * 100.0 / 100.0 AS pct_of_quota,
       CASE WHEN CAST(month_to_date AS DOUBLE) * 100.0 / 100.0 >= 110 THEN 'suspend_immediate'
            WHEN CAST(month_to_date AS DOUBLE) * 100.0 / 100.0 >= 100 THEN 'suspend'
            WHEN CAST(month_to_date AS DOUBLE) * 100.0 / 100.0 >= 90 THEN 'notify_90'
            WHEN CAST(month_to_date AS DOUBLE) * 100.0 / 100.0 >= 75 THEN 'notify_75' ELSE 'ok' END AS level
FROM m
"""


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableSet(spark, tables_dir).query_history


def agent_daily_usage(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, days: int = 7) -> DataFrame:
    return usage.agent_daily_usage(_history(spark, tables_dir), as_of, days)


def slowest_tool_calls(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, tool: str = usage.AGENT_TOOL,
                       days: int = 7, k: int = 50) -> DataFrame:
    return usage.slowest_tool_calls(_history(spark, tables_dir), as_of, tool, days, k)


def slow_agent_queries(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return usage.slow_agent_queries(_history(spark, tables_dir), as_of)


def failed_agent_queries(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return usage.failed_agent_queries(_history(spark, tables_dir), as_of)


def daily_agent_credits(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    return usage.daily_agent_credits(_history(spark, tables_dir), as_of, days)


def daily_credit_alert(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, limit: float = 10.0) -> DataFrame:
    return usage.daily_credit_alert(daily_agent_credits(spark, tables_dir, as_of), limit)


def error_rate_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.error_rate_alert(_history(spark, tables_dir))


def latency_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.latency_alert(_history(spark, tables_dir))


def monthly_quota_status(spark: SparkSession, tables_dir: str, quota: float = 100.0) -> DataFrame:
    return usage.monthly_quota_status(_history(spark, tables_dir), quota)


# Evaluation runs.

def _eval_inputs(spark: SparkSession, tables_dir: str):
    t = TableSet(spark, tables_dir)
    return t.raw_responses, t.judge_outputs, t.ground_truth


def parse_agent_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evals.parse_agent_responses(TableSet(spark, tables_dir).raw_responses)


def agent_tool_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the agent asked of its tools, call by call, to see how questions become requests."""
    return evals.agent_tool_calls(TableSet(spark, tables_dir).raw_responses)


def build_judge_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, _, gt = _eval_inputs(spark, tables_dir)
    return evals.build_judge_prompts(evals.answered_questions(raw, gt))


def parse_judge_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, judge, _ = _eval_inputs(spark, tables_dir)
    return evals.parse_judge_scores(raw, judge)


def weighted_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, judge, _ = _eval_inputs(spark, tables_dir)
    scores = evals.weighted_scores(evals.parse_judge_scores(raw, judge))
    return scores.select("run_id", "question_id", "overall_score")


def tool_call_correct(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, _, gt = _eval_inputs(spark, tables_dir)
    return evals.tool_call_correct(evals.answered_questions(raw, gt))


def graded(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, judge, gt = _eval_inputs(spark, tables_dir)
    return evals.grade_questions(raw, judge, gt)


def grade_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graded(spark, tables_dir).drop("content", "tool_names")


def eval_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions that a release of the agent broke, with the runs before and after, to trace bad releases."""
    results = graded(spark, tables_dir).drop("content", "tool_names", "judge_scores", "question")
    return evals.eval_regressions(write_table(results, new_table_path(spark, "graded_questions")))


def eval_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.eval_trend(graded(spark, tables_dir))


def eval_score_alert(spark: SparkSession, tables_dir: str, minimum: float = 0.80) -> DataFrame:
    return usage.eval_score_alert(graded(spark, tables_dir), minimum)


def evaluate_agent_runs(spark: SparkSession, tables_dir: str, question_id: str | None = None,
                        category: str | None = None, questions_path: str | None = None,
                        output_root: str | None = None) -> DataFrame:
    """Score every recorded run end to end and give each run its verdict.

    The question set comes from the evaluation table, or from a JSON-array file when
    ``questions_path`` is given, filtered by id or category (an empty selection is an
    error). Judge prompts, result rows (a table partitioned by run, with judge scores
    and replies as JSON documents) and one JSON result file per run are written under
    ``output_root``; the per-run verdicts are written and returned.
    """
    root = output_root or new_table_path(spark, "eval_runs")
    raw, judge, gt = _eval_inputs(spark, tables_dir)
    if questions_path:
        items = evals.select_eval_items(spark, questions_path, question_id, category)
    else:
        items = gt
        if question_id is not None:
            items = items.filter(F.col("id") == question_id)
        if category is not None:
            items = items.filter(F.col("category") == category)
        if items.isEmpty():
            raise ValueError("no evaluation questions selected")
    answered = write_table(evals.answered_questions(raw, items), f"{root}/answered")
    write_table(evals.build_judge_prompts(answered), f"{root}/judge_prompts")
    # All rows of a run lie in one task, so each run gets one result file. Both layouts and the
    # verdicts come from these tasks' rows; nothing reads the run folders back.
    results = evals.grade_questions(raw, judge, items, answered=answered).repartition("run_id").persist()
    try:
        records = evals.result_records(results)
        records.write.partitionBy("run_id").parquet(f"{root}/results")
        beside = mounted_folder(answered)
        write_json_by_key(records, f"{root}/result_files", "run_id", beside and f"{os.path.dirname(beside)}/result_files")
        return write_table(evals.suite_verdict(results), f"{root}/verdicts")
    finally:
        results.unpersist()


def agent_monitoring_alerts(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every fired agent alert: error-rate and latency windows, credit days, low-scoring runs."""
    measures = ["start_time", "total_elapsed_time", "credits_used_cloud_services", "error_code"]
    # The long query texts are searched once; the alerts share what that finds.
    agent = write_table(usage.agent_queries(_history(spark, tables_dir)).select(*measures), new_table_path(spark, "agent_queries"))
    return usage.agent_monitoring_alerts(
        usage.error_rate_alert(agent, pattern=None), usage.latency_alert(agent, pattern=None),
        usage.daily_credit_alert(usage.daily_credits(agent)),
        usage.eval_score_alert(graded(spark, tables_dir)),
    )
