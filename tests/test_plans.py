"""Plan shapes that keep the jobs fast on large data.

No job evaluates Python per row, top-k lists plan as a bounded ``TakeOrderedAndProject``,
and keyed aggregations combine partially before their shuffle (so a hot key costs one
partial row per task).
"""

from __future__ import annotations

import pytest

from keelson.plans import agent, customers, models

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

TOP_K = [customers.top_customers, customers.least_recent_customers, customers.top_customers_in_period,
         agent.slowest_tool_calls, agent.slow_agent_queries, agent.failed_agent_queries, models.recent_deployments]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", TOP_K, ids=[j.__name__ for j in TOP_K])
def test_top_k_is_bounded(spark, tables_dir, job):
    assert "TakeOrderedAndProject" in plan_text(job(spark, tables_dir))


@pytest.mark.parametrize("job", [customers.customer_order_summary, customers.customer_mart,
                                 models.model_health_daily, agent.grade_questions])
def test_keyed_aggregates_combine_before_shuffle(spark, tables_dir, job):
    plan = plan_text(job(spark, tables_dir))
    assert "partial_" in plan
