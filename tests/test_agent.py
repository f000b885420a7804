"""Agent usage jobs against SQL statements; evaluation scoring against the rules restated in plain Python."""

from __future__ import annotations

import json
import os
from collections import Counter
from decimal import Decimal
from urllib.parse import unquote

import pytest

from pyspark.sql import functions as F
from keelson.plans import agent as jobs
from keelson.sources import write_json_by_key
from tests.conftest import assert_matches_sql

CASES = [
    (jobs.agent_daily_usage, jobs.AGENT_DAILY_USAGE_SQL),
    (jobs.slowest_tool_calls, jobs.SLOWEST_TOOL_CALLS_SQL),
    (jobs.slow_agent_queries, jobs.SLOW_AGENT_QUERIES_SQL),
    (jobs.failed_agent_queries, jobs.FAILED_AGENT_QUERIES_SQL),
    (jobs.daily_agent_credits, jobs.DAILY_AGENT_CREDITS_SQL),
    (jobs.daily_credit_alert, jobs.DAILY_CREDIT_ALERT_SQL),
    (jobs.error_rate_alert, jobs.ERROR_RATE_ALERT_SQL),
    (jobs.latency_alert, jobs.LATENCY_ALERT_SQL),
    (jobs.monthly_quota_status, jobs.MONTHLY_QUOTA_STATUS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, tables_dir, job, sql):
    assert_matches_sql(job(spark, tables_dir), duck, sql)


# The scoring rules restated in plain Python.

def py_judge(output):
    try:
        obj = json.loads(output, parse_float=Decimal)
    except (TypeError, ValueError):
        return Decimal(0), "parse error"
    if not isinstance(obj, dict):
        return Decimal(0), "parse error"
    if "score" not in obj:
        return Decimal(0), obj.get("reason")
    s = obj["score"]
    if isinstance(s, bool) or not isinstance(s, (int, Decimal)):
        return Decimal(0), "parse error"
    return Decimal(s), obj.get("reason")


WEIGHTS = {"correctness": Decimal("0.5"), "groundedness": Decimal("0.3"), "completeness": Decimal("0.2")}


def expected_scores(duck):
    raw = duck.execute("SELECT DISTINCT run_id, question_id FROM raw_responses").fetchall()
    judge = duck.execute("SELECT DISTINCT run_id, question_id, criterion, output FROM judge_outputs").fetchall()
    best = {}
    for run, q, crit, out in judge:
        if crit not in WEIGHTS:
            continue
        s, r = py_judge(out)
        key = (run, q, crit)
        cand = (-s, r is not None, r or "")
        if key not in best or cand < best[key][0]:
            best[key] = (cand, s, r)
    scores = {}
    for run, q in raw:
        for crit in WEIGHTS:
            hit = best.get((run, q, crit))
            scores[(run, q, crit)] = (hit[1], hit[2]) if hit else (Decimal(0), "no response")
    return scores


def test_parse_judge_scores_matches_plain_python_rules(spark, duck, tables_dir):
    want = expected_scores(duck)
    got = {(r.run_id, r.question_id, r.criterion): (r.score, r.reason)
           for r in jobs.parse_judge_scores(spark, tables_dir).collect()}
    assert set(got) == set(want)
    for key, (score, reason) in want.items():
        assert abs(got[key][0] - float(score)) < 1e-9 and got[key][1] == (None if reason is None else str(reason)), key


def test_weighted_scores_match_plain_python_rules(spark, duck, tables_dir):
    scores = expected_scores(duck)
    want = {}
    for (run, q, crit), (s, _) in scores.items():
        want[(run, q)] = want.get((run, q), Decimal(0)) + s * WEIGHTS[crit]
    got = {(r.run_id, r.question_id): r.overall_score for r in jobs.weighted_scores(spark, tables_dir).collect()}
    assert set(got) == set(want)
    for key, value in want.items():
        assert abs(got[key] - float(value)) < 1e-9


def test_grade_and_verdicts_are_consistent(spark, tables_dir):
    graded = jobs.grade_questions(spark, tables_dir)
    rows = graded.collect()
    assert rows and all(r.passed == (Decimal(str(r.overall_score)) >= Decimal("0.60")) for r in rows)
    assert all(r.category is not None for r in rows)
    verdicts = jobs.evaluate_agent_runs(spark, tables_dir).collect()
    by_run = {}
    for r in rows:
        by_run.setdefault(r.run_id, []).append(r)
    assert {v.run_id for v in verdicts} == set(by_run)
    for v in verdicts:
        rs = by_run[v.run_id]
        assert v.questions == len(rs)
        errored = sum(r.agent_error is not None for r in rs)
        assert v.errored == errored
        if errored == len(rs):
            assert v.verdict == "SKIPPED"
        elif all(r.passed for r in rs) and Decimal(str(sum(r.overall_score for r in rs) / len(rs))) >= Decimal("0.80") - Decimal("1e-12"):
            assert v.verdict == "PASSED"
        else:
            assert v.verdict == "FAILED"


def test_judge_prompts_cover_every_answered_question(spark, tables_dir):
    prompts = jobs.build_judge_prompts(spark, tables_dir)
    graded = jobs.grade_questions(spark, tables_dir)
    assert prompts.count() == 3 * graded.count()
    row = prompts.first()
    assert row.criterion in row.prompt and '"score"' in row.prompt


def test_agent_alert_kinds(spark, tables_dir):
    kinds = {r.kind for r in jobs.agent_monitoring_alerts(spark, tables_dir).select("kind").distinct().collect()}
    assert kinds <= {"error_rate", "latency", "daily_credits", "eval_score"}


def test_each_run_gets_one_result_file(spark, tables_dir, tmp_path):
    verdicts = jobs.evaluate_agent_runs(spark, tables_dir, output_root=str(tmp_path / "runs")).collect()
    files = Counter(unquote(p.parent.name.removeprefix("run_id=")) for p in (tmp_path / "runs" / "result_files").glob("*/*.json"))
    assert files == Counter(v.run_id for v in verdicts)
    saved = spark.read.option("basePath", str(tmp_path / "runs" / "results")).parquet(str(tmp_path / "runs" / "results"))
    assert saved.count() == sum(v.questions for v in verdicts)


def test_result_files_written_by_tasks_equal_those_of_the_table_writer(spark, tmp_path):
    # Made-up run ids with characters that folder names escape.
    runs = ["plain", "a/b:c=d%20 é", "", None, "0001", "{x}[y]^'\"?*#\\"]
    rows = [(run, f"q{i}", f"line\nof {run}", [i], None) for run in runs for i in range(3)]
    df = spark.createDataFrame(rows, "run_id string, question_id string, reply string, doc array<int>, error string")
    df = df.withColumn("doc", F.parse_json(F.to_json("doc"))).repartition(4, "run_id").persist()
    direct, plain = tmp_path / "direct files", tmp_path / "plain"
    write_json_by_key(df, str(direct), "run_id", str(direct))
    write_json_by_key(df, str(plain), "run_id")
    found, expected = ({p.name: (len(files := list(p.glob("*.json"))), sorted("".join(f.read_text("utf-8") for f in files).splitlines()))
                        for p in folder.glob("run_id=*")} for folder in (direct, plain))
    df.unpersist()
    assert found == expected and len(found) == 5
    # Spark's writer leaves a checksum beside each file; these files are the tasks' own.
    assert not list(direct.glob("*/.*")) and (direct / "_SUCCESS").exists()


def test_run_files_on_a_shared_disk_are_written_by_the_tasks(spark, tables_dir, tmp_path):
    jobs.evaluate_agent_runs(spark, tables_dir, output_root=str(tmp_path / "some runs"))
    files = tmp_path / "some runs" / "result_files"
    assert list(files.glob("*/*.json")) and not list(files.glob("*/.*.crc"))


# Made-up replies of the agent, each with the answer text and tools that it means.
REPLIES = [
    (200, 'data: {"choices":[{"delta":{"content":[{"type":"text","text":"Hel"},{"type":"text","text":"lo"}]}}]}', "Hello", []),
    (200, ': note\r\n\r\ndata: {"choices":[{"delta":{"content":[{"type":"tool_use","name":"lookup"}]}}]}\r\ndata: [DONE]\r\ndata: {"choices":[{"delta":{"content":[{"type":"text","text":"late"}]}}]}', "", ["lookup"]),
    (200, '{"choices":[{"delta":{"content":[{"type":"tool_call","tool_use":{"name":"inner"}}]}}]}', "", ["inner"]),
    (200, 'data: {"choices":[{"delta":{"content":[{"type":"text","text":"x"}]}}]} trailing', "", []),
    (200, "data: {'choices':[{'delta':{'content':[{'type':'text','text':'x'}]}}]}", "", []),
    (200, 'data: {"choices":[]},{"choices":[{"delta":{"content":[{"type":"text","text":"x"}]}}]}', "", []),
    (200, 'data: {"choices":[{"delta":{"content":[{"type":"text","text":"x"}]}}]}] junk', "", []),
    (200, 'data: {"choices":[{"delta":{"content":[{"type":"text","text":"x"}]}}]}} junk', "", []),
    (200, None, "", []),
]
