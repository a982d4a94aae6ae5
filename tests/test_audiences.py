"""Alerts, distinct browsers of any range, the KPI cube and recommendations on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from eventlens.operators import alerts, audiences, recommendations

START, END = dt.date(2023, 11, 1), dt.date(2024, 1, 31)
DAYS = [START + dt.timedelta(days=i) for i in range((END - START).days + 1)]


@pytest.fixture(scope="module")
def sessions(spark):
    r = random.Random(3)
    rows = []
    for i in range(500):
        orders = r.choice([0, 0, 1, 2])
        rows.append((f"u{r.randrange(90)}", r.choice(DAYS[5:60]), r.choice("AB"), r.choice(["mobile", "desktop"]), r.choice(["France", "(not set)"]),
                     r.choice(["New", "Returning"]), int(orders > 0), orders, orders * 12.5))
    return spark.createDataFrame(rows, "user_pseudo_id string, session_date date, acquisition_channel string, device_category string, country string, "
                                       "user_type string, has_purchase int, transaction_count long, session_revenue_usd double")


def test_cube_equals_counting_every_level(sessions):
    want = defaultdict(list)
    for s in sessions.collect():
        full = (s.session_date.replace(day=1), s.acquisition_channel, s.device_category, s.country, s.user_type)
        for keep in product((True, False), repeat=5):
            want[tuple(v if k else None for v, k in zip(full, keep, strict=True))].append(s)
    got = {tuple(r[:5]): r for r in audiences.kpi_cube(sessions).collect()}
    assert set(got) == set(want)
    for key, rows in want.items():
        r, orders, revenue = got[key], sum(s.transaction_count for s in rows), sum(s.session_revenue_usd for s in rows)
        assert (r.sessions, r.users, r.purchase_sessions, r.transactions) == (
            len(rows), len({s.user_pseudo_id for s in rows}), sum(s.has_purchase for s in rows), orders)
        assert r.revenue_usd == pytest.approx(revenue) and r.revenue_per_session_usd == pytest.approx(revenue / len(rows))
        assert r.average_order_value_usd == (pytest.approx(revenue / orders) if orders else None)


def test_every_range_is_answered_from_daily_summaries(spark, sessions, scratch_dir):
    path = f"{scratch_dir}/users"
    audiences.store_daily_users(sessions, path)
    reloaded = DAYS[10]
    other = sessions.limit(3).selectExpr("concat('new', user_pseudo_id) user_pseudo_id", f"date'{reloaded}' session_date")
    audiences.store_daily_users(other, path)  # loading a date again replaces that date alone
    active = {(s.user_pseudo_id, s.session_date) for s in sessions.collect() if s.session_date != reloaded} | {tuple(r) for r in other.collect()}
    rows = audiences.distinct_users_any_range(spark.read.parquet(path), START, END).collect()
    assert len(rows) == len({(r.start_date, r.end_date) for r in rows}) == len(DAYS) * (len(DAYS) + 1) // 2
    for r in rows:
        exact = len({u for u, d in active if r.start_date <= d <= r.end_date})
        assert abs(r.approx_users - exact) <= 0.05 * exact


def test_an_outage_and_only_an_outage_raises_an_alert(spark):
    outage = DAYS[40]
    events = [(d, "purchase") for i, d in enumerate(DAYS) for _ in range(20 + i % 3) if d != outage] + [(DAYS[0], "scroll")]
    visits = [(d,) for d in DAYS]
    orders = [(d, x) for d in DAYS for x in (0.1, 0.2, None)] + [(DAYS[50], 0.0)]
    rows = alerts.daily_metric_alerts(spark.createDataFrame(events, "event_date date, event_name string"), spark.createDataFrame(visits, "session_date date"),
                                      spark.createDataFrame(orders, "order_date date, order_revenue_usd double"), START, END).collect()
    assert len(rows) == len(DAYS) * 7
    assert {(r.metric_date, r.metric) for r in rows if r.is_alert} == {(outage, "purchase_events"), (DAYS[50], "zero_revenue_orders")}
    count = Counter(d for d, name in events if name == "purchase")
    for r in rows:
        if r.metric == "purchase_events":
            at = DAYS.index(r.metric_date)
            before = [count[d] for d in DAYS[max(0, at - 28):at]]
            assert r.value == count[r.metric_date]
            assert (r.baseline_mean, r.baseline_stddev) == ((pytest.approx(statistics.mean(before)), pytest.approx(statistics.pstdev(before))) if at >= 7 else (None, None))


@pytest.fixture(scope="module")
def interest(spark):
    """Two groups of browsers, each keen on ten products of its own; purchases follow views."""
    r, rows, day = random.Random(1), [], dt.datetime(2024, 1, 1)
    for u in range(120):
        group = "AB"[u % 2]
        for k in r.sample(range(16), 8):
            rows.append((f"u{u}", f"{group}{k}", "view_item", day + dt.timedelta(minutes=len(rows)), "seen"))
            if k % 4 == 0:
                rows.append((f"u{u}", f"{group}{k}", "purchase", day + dt.timedelta(minutes=len(rows)), "seen"))
    rows += [("u0", "(not set)", "purchase", day, ""), ("u0", None, "purchase", day, ""), (None, "A1", "view_item", day, ""), ("u999", "A1", "scroll", day, "")]
    return recommendations.product_interest(spark.createDataFrame(rows, "user_pseudo_id string, item_id string, event_name string, event_ts timestamp, x string"))


@pytest.mark.parametrize("block", [recommendations.CATALOGUE_BLOCK, 7])
def test_recommendations_follow_taste_and_leave_out_purchases(interest, monkeypatch, block):
    monkeypatch.setattr(recommendations, "CATALOGUE_BLOCK", block)
    bought = {(r.user_pseudo_id, r.item_id) for r in interest.where("event_name = 'purchase'").collect()}
    lists = defaultdict(list)
    for r in recommendations.product_recommendations(interest).orderBy("user_pseudo_id", "rank").collect():
        lists[r.user_pseudo_id].append(r)
    assert len(lists) == 120
    for user, rows in lists.items():
        assert [r["rank"] for r in rows] == list(range(1, 11)) and len({r.item_id for r in rows}) == 10
        assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)
        assert not any((user, r.item_id) in bought for r in rows)
    own = [r.item_id[0] == "AB"[int(user[1:]) % 2] for user, rows in lists.items() for r in rows[:5]]
    assert sum(own) > 0.85 * len(own)


def test_recommendations_are_judged_on_later_purchases(interest):
    later = interest.where("event_name = 'view_item'").select("user_pseudo_id", "item_id", F.lit("purchase").alias("event_name"), F.lit(dt.datetime(2024, 2, 1)).alias("event_ts"))
    rows = {r.method: r for r in recommendations.recommendation_quality(interest.union(later), dt.date(2024, 1, 20)).collect()}
    fresh = later.select("user_pseudo_id", "item_id").exceptAll(interest.where("event_name = 'purchase'").select("user_pseudo_id", "item_id")).count()
    assert rows["recommendations"].held_out_purchases == rows["bestsellers"].held_out_purchases == fresh
    assert rows["recommendations"].hit_rate_at_ten > rows["bestsellers"].hit_rate_at_ten


def test_a_small_catalogue_gives_short_lists(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [("a", "x", "purchase", day), ("a", "y", "view_item", day), ("b", "x", "view_item", day)]
    few = recommendations.product_recommendations(spark.createDataFrame(rows, "user_pseudo_id string, item_id string, event_name string, event_ts timestamp"))
    assert {(r.user_pseudo_id, r.item_id) for r in few.collect()} == {("a", "y"), ("b", "x"), ("b", "y")}
