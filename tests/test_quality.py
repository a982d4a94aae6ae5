"""Every check passes on consistent tables and fires on corrupted ones; the gate blocks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlens.operators import quality
from eventlens.plans.build import Build


@pytest.fixture(scope="module")
def build(spark, data_dir):
    return Build(spark, f"{data_dir}/sf0.001")


def _checks(b, **override):
    parts = dict(raw=b.raw, events=b.stg_events, sessions=b.fct_sessions, orders=b.fct_orders,
                 daily=b.mart_daily_performance, cohorts=b.mart_purchase_cohorts)
    parts.update(override)
    m = quality.check_measures(parts["raw"], parts["events"], parts["sessions"],
                               parts["orders"], parts["daily"], parts["cohorts"], b.start, b.end)
    return {r.check_name: r for r in quality.dq_results(m).collect()}


def test_all_error_checks_pass_on_shipped_tables(build):
    dq = _checks(build)
    assert len(dq) == 15
    assert [n for n, r in dq.items() if r.severity == "ERROR" and r.status != "PASS"] == []


def test_each_error_check_fires(build):
    b = build
    dup_session = b.fct_sessions.unionByName(b.fct_sessions.limit(1))
    dup_order = b.fct_orders.unionByName(b.fct_orders.limit(1))
    cases = {
        "source_to_stage_event_count": dict(events=b.stg_events.limit(10)),
        "session_primary_key_unique": dict(sessions=dup_session),
        "order_primary_key_unique": dict(orders=dup_order),
        "session_dates_in_expected_range": dict(sessions=b.fct_sessions.withColumn(
            "session_date", F.lit(dt.date(2020, 1, 1)))),
        "nonnegative_order_revenue": dict(orders=b.fct_orders.withColumn(
            "order_revenue_usd", F.lit(-1.0))),
        "orders_reconcile_to_governed_order_keys": dict(orders=dup_order),
        "daily_mart_sessions_reconcile": dict(daily=b.mart_daily_performance.withColumn(
            "sessions", F.col("sessions") + 1)),
        "daily_mart_revenue_reconciles_to_orders": dict(daily=b.mart_daily_performance
                                                        .withColumn("revenue_usd", F.lit(1e6))),
        "daily_mart_transactions_reconcile_to_orders": dict(
            daily=b.mart_daily_performance.withColumn("transactions", F.lit(10_000))),
        "cohort_retention_not_above_one": dict(cohorts=b.mart_purchase_cohorts.withColumn(
            "observed_purchaser_retention_rate", F.lit(2.0))),
    }
    for name, override in cases.items():
        r = _checks(b, **override)[name]
        assert r.status == "FAIL" and r.failure_count > 0, name


def test_gate_blocks_and_sorts(spark, build):
    dq = build.dq_results
    rows = quality.publish_gate(dq).collect()
    order = {"FAIL": 1, "WARN": 2, "PASS": 3}
    keys = [(order[r.status], r.check_name) for r in rows]
    assert keys == sorted(keys) and len(rows) == 15
    broken = dq.withColumn("failure_count", F.when(F.col("check_name") ==
                                                   "nonnegative_order_revenue", 3)
                           .otherwise(F.col("failure_count"))) \
        .withColumn("status", F.when(F.col("failure_count") == 0, "PASS")
                    .when(F.col("severity") == "WARN", "WARN").otherwise("FAIL"))
    with pytest.raises(quality.PublishBlocked):
        quality.publish_gate(broken)
    null_count = dq.withColumn("status", F.when(F.col("check_name") ==
                                                "daily_mart_sessions_reconcile", None)
                               .otherwise(F.col("status")))
    with pytest.raises(quality.PublishBlocked):
        quality.publish_gate(null_count)
