"""Physical plan properties: no shuffle in staging, no join in the funnel, no Python UDFs."""

from __future__ import annotations

import pytest

from eventlens.plans import queries
from eventlens.plans.build import Build


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def build(spark, data_dir):
    return Build(spark, f"{data_dir}/sf0.01")


def test_staging_has_no_exchange(build):
    for df in (build.stg_events, build.stg_item_events):
        assert "Exchange" not in plan_text(df)


def test_staging_prunes_and_pushes_the_window(build):
    text = plan_text(build.stg_events)
    assert "PushedFilters" in text and "20231101" in text


def test_funnel_has_no_join_and_one_session_shuffle(build):
    text = plan_text(build.funnel_session_paths)
    assert "Join" not in text
    assert text.count("Exchange hashpartitioning") == 1


def test_no_python_udf_in_any_lazy_job(spark, data_dir, build):
    lazy = ["fct_sessions", "fct_orders", "ordered_funnel", "mart_daily_performance",
            "mart_weekly_executive", "mart_product_performance", "mart_customer_summary",
            "mart_purchase_cohorts", "mart_executive_scorecard", "mart_conversion_comparisons",
            "dq_results", "top_products", "inactivity_sessions", "next_page_transitions",
            "approx_daily_distinct_users", "product_affinity_pairs"]
    for name in lazy:
        text = plan_text(getattr(build, name))
        assert "PythonUDF" not in text and "EvalPython" not in text, name
