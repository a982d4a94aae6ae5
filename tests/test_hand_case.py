"""The thirteen-event case, worked out by hand from the rules."""

from __future__ import annotations

import datetime as dt

import pytest

from eventlens.plans.build import Build
from events import HAND_WINDOW, hand_case_rows, write_source

D = dt.date


@pytest.fixture(scope="module")
def build(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hand"))
    write_source(spark, folder, hand_case_rows(), f"{data_dir}/sf0.001")
    return Build(spark, folder, *HAND_WINDOW)


def test_sessions(build):
    s = {r.session_key: r for r in build.fct_sessions.collect()}
    assert len(s) == 5
    assert sorted(r.user_type for r in s.values()) == [
        "New Session", "New Session", "Returning Session", "Returning Session",
        "Unknown Session"]
    assert sum(r.has_purchase for r in s.values()) == 4
    assert s["u1.200"].has_purchase == 1 and s["u1.200"].transaction_count == 0
    assert s["u2.100"].session_date == D(2020, 11, 30)


def test_orders(build):
    o = {r.order_key: r for r in build.fct_orders.collect()}
    assert set(o) == {"u1|tx|T1", "u1.300|purchase-session-fallback", "u2|tx|T1"}
    assert (o["u1|tx|T1"].order_date, o["u1|tx|T1"].order_revenue_usd) == (D(2020, 11, 1), 50.0)
    assert o["u1|tx|T1"].session_key == "u1.100"
    fb = o["u1.300|purchase-session-fallback"]
    assert (fb.order_date, fb.order_revenue_usd, fb.order_key_source) == \
        (D(2020, 12, 1), 30.0, "purchase_session_fallback")
    assert o["u2|tx|T1"].order_revenue_usd is None
    assert o["u1.300|purchase-session-fallback"].order_number_observed == 2
    assert o["u1.300|purchase-session-fallback"].days_since_previous_order == 30


def test_funnel(build):
    assert [r.sessions for r in build.ordered_funnel.orderBy("stage_order").collect()] == \
        [3, 2, 1, 1]


def test_weeks(build):
    w = build.mart_weekly_executive.orderBy("week_start").collect()
    assert [r.week_start for r in w] == [D(2020, 10, 26), D(2020, 11, 2), D(2020, 11, 30)]
    assert [r.revenue_usd for r in w] == [50.0, 0.0, 30.0]
    assert [r.revenue_week_over_week_change for r in w] == [None, -1.0, None]
    assert [r.revenue_four_week_moving_average for r in w] == pytest.approx([50.0, 25.0, 80 / 3])


def test_cohorts(build):
    c = [(r.cohort_month.month, r.months_since_first_purchase, r.revenue_usd,
          r.observed_purchaser_retention_rate)
         for r in build.mart_purchase_cohorts.orderBy("cohort_month", "purchase_month").collect()]
    assert c == [(11, 0, 50.0, 1.0), (11, 1, 30.0, 1.0), (12, 0, 0.0, 1.0)]


def test_scorecard(build):
    s = build.mart_executive_scorecard.first()
    assert s.session_conversion_rate == pytest.approx(0.8)
    assert s.average_order_value_usd == pytest.approx(80 / 3)
    assert s.cart_abandonment_rate == pytest.approx(1 / 3)
    assert s.observed_repeat_purchase_rate == pytest.approx(0.5)
    assert s.median_days_to_second_observed_purchase == 30


def test_checks(build):
    dq = {r.check_name: r for r in build.dq_results.collect()}
    assert len(dq) == 15
    assert all(r.status == "PASS" for r in dq.values() if r.severity == "ERROR")
    assert [dq[n].failure_count for n in (
        "events_missing_session_id", "purchase_events_missing_transaction_id",
        "duplicate_purchase_event_rows", "governed_orders_zero_revenue",
        "aggregate_funnel_ordering")] == [1, 2, 2, 1, 1]
