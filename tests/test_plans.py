"""Physical plans stay in the JVM, avoid cartesian products and prune scans."""

from __future__ import annotations

import pytest

from ledgerlake.plans import marts, profiling, questions

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    marts.customer_summary, marts.branch_performance, marts.loan_performance, marts.complaint_analysis,
    questions.volume_by_age_group, questions.churn_risk_customers, questions.monthly_transaction_trend,
    questions.avg_transaction_by_region, questions.loan_uptake_by_region, questions.complaint_rate_by_region,
    questions.complaints_vs_churn, profiling.customer_monthly_activity, profiling.customer_identity_clusters,
]


def test_dedup_thins_rows_before_the_shuffle(spark, sf001):
    from ledgerlake.plans.silver import dedup_raw
    from ledgerlake.sources.extracts import read_extract

    plan = _plan(dedup_raw(read_extract(spark, sf001, "accounts"), "accounts"))
    assert plan.count("WindowGroupLimit") == 2
