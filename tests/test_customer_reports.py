"""Customer summary, analyst questions and the mart, checked against SQL statements of the same results."""

from __future__ import annotations

import pytest

from keelson.plans import customers as jobs
from tests.conftest import assert_matches_sql

CASES = [
    (jobs.customer_order_summary, jobs.CUSTOMER_ORDER_SUMMARY_SQL),
    (jobs.top_customers, jobs.TOP_CUSTOMERS_SQL),
    (jobs.dashboard_kpis, jobs.DASHBOARD_KPIS_SQL),
    (jobs.total_order_count, jobs.TOTAL_ORDER_COUNT_SQL),
    (jobs.least_recent_customers, jobs.LEAST_RECENT_CUSTOMERS_SQL),
    (jobs.frequent_customers, jobs.FREQUENT_CUSTOMERS_SQL),
    (jobs.average_order_value, jobs.AVERAGE_ORDER_VALUE_SQL),
    (jobs.top_customers_in_period, jobs.TOP_CUSTOMERS_IN_PERIOD_SQL),
    (jobs.orders_in_period, jobs.ORDERS_IN_PERIOD_SQL),
    (jobs.inactive_customers, jobs.INACTIVE_CUSTOMERS_SQL),
    (jobs.customer_mart, jobs.CUSTOMER_MART_SQL),
    (jobs.build_customer_mart, jobs.CUSTOMER_MART_SQL),
    (jobs.customer_segment_report, jobs.CUSTOMER_SEGMENT_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, tables_dir, job, sql):
    assert_matches_sql(job(spark, tables_dir), duck, sql)
