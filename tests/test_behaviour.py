"""Behaviour reports against plain Python over small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from eventlens.operators import behaviour

START, END = dt.date(2023, 11, 1), dt.date(2024, 1, 31)


def at(minutes: float) -> dt.datetime:
    return dt.datetime(2023, 11, 5) + dt.timedelta(minutes=minutes)


@pytest.fixture(scope="module")
def sessions(spark):
    """300 sessions of 40 browsers, with a fortnight in which nobody came."""
    r = random.Random(5)
    rows = []
    for i in range(300):
        day = START + dt.timedelta(days=r.choice([*range(3, 30), *range(44, 92)]))
        orders = r.choice([0, 0, 0, 1, 2])
        rows.append((f"s{i}", f"u{r.randrange(40)}", day, r.choice("AB"), r.choice(["New", "Old"]),
                     r.choice(["desktop", "mobile"]), r.choice([0.0, 1.5, 9.25, r.random() * 60]),
                     r.randrange(1, 9), orders, orders * r.choice([0.0, 12.5, 80.0])))
    rows.append(("s300", "u0", END, "C", "New", "tablet", 4.5, 3, 0, 0.0))
    return spark.createDataFrame(
        rows, "session_key string, user_pseudo_id string, session_date date, "
              "acquisition_channel string, user_type string, device_category string, "
              "engagement_time_seconds double, event_count long, transaction_count long, "
              "session_revenue_usd double")


def occurring(values: list, percent: int):
    """The smallest value that at least ``percent`` of the values do not exceed."""
    return sorted(values)[math.ceil(len(values) * percent / 100) - 1]


def test_engagement_quantiles_are_values_that_occur(sessions):
    groups = defaultdict(list)
    for s in sessions.collect():
        groups[s.acquisition_channel, s.user_type].append(s)
    got = {(r[0], r[1]): tuple(r[2:]) for r in
           behaviour.session_engagement_distribution(sessions).collect()}
    assert got == {
        key: (len(g), *[occurring([s.engagement_time_seconds for s in g], p) for p in (25, 50, 75, 90)],
              *[occurring([s.event_count for s in g], p) for p in (25, 50, 75, 90)])
        for key, g in groups.items()}


def test_rolling_users_equal_distinct_counts_on_every_date(sessions):
    active = {(s.user_pseudo_id, s.session_date) for s in sessions.collect()}
    rows = behaviour.rolling_active_users(sessions, START, END).orderBy("activity_date").collect()
    assert len(rows) == 92
    for r in rows:
        want = [len({u for u, d in active if 0 <= (r.activity_date - d).days < n}) for n in (1, 7, 28)]
        assert [r.users_1day, r.users_7day, r.users_28day] == want
        assert r.stickiness == (want[0] / want[2] if want[2] else None)


def test_revenue_drivers_add_up(sessions):
    week = defaultdict(lambda: [0, 0, 0.0])
    for s in sessions.collect():
        key = (s.session_date - dt.timedelta(days=s.session_date.weekday()), s.acquisition_channel, s.device_category)
        for i, v in enumerate((1, s.transaction_count, s.session_revenue_usd)):
            week[key][i] += v
    first, last = min(k[0] for k in week), max(k[0] for k in week)
    wanted = {(w + dt.timedelta(days=d), *rest) for w, *rest in week for d in (0, 7)}
    got = {tuple(r[:3]): r for r in behaviour.weekly_revenue_drivers(sessions).collect()}
    assert set(got) == {k for k in wanted if first < k[0] <= last}
    for key, r in got.items():
        s, t, v = week.get(key, (0, 0, 0.0))
        s0, t0, v0 = week.get((key[0] - dt.timedelta(days=7), *key[1:]), (0, 0, 0.0))
        assert (r.sessions, r.transactions) == (s, t)
        assert (r.revenue_usd, r.revenue_change_usd) == pytest.approx((v, v - v0))
        effects = [r.traffic_effect_usd, r.order_rate_effect_usd, r.order_value_effect_usd]
        if t0:
            assert effects == pytest.approx([v0 * (s / s0 - 1), v0 * (t / t0 - s / s0), v - v0 * t / t0])
        else:
            assert effects == [None, None, None]


def test_second_purchase_curve_keeps_cut_off_customers_at_risk(spark):
    day = dt.date(2024, 1, 21)
    customers = spark.createDataFrame(
        [(day, 0), (day, 3), (day, 3), (day, None), (dt.date(2024, 1, 28), None), (dt.date(2024, 1, 30), None)],
        "first_observed_purchase_date date, days_to_second_observed_purchase long")
    rows = behaviour.second_purchase_curve(customers, END).orderBy("days_since_first_purchase").collect()
    # Of six, one returns at once; of the four still watched on day 3, two more do.
    assert [tuple(r[:3]) for r in rows] == [(0, 6, 1), (3, 4, 2)]
    assert [r.repurchased_share for r in rows] == pytest.approx([1 / 6, 1 - 5 / 6 * 2 / 4])
    alone = customers.where("days_to_second_observed_purchase = 3")
    assert behaviour.second_purchase_curve(alone, END).first().repurchased_share == 1.0
    assert behaviour.second_purchase_curve(customers.where("days_to_second_observed_purchase is null"), END).count() == 0


def test_checkout_steps_count_in_order_only(spark):
    steps = behaviour.CHECKOUT_EVENTS
    events = spark.createDataFrame(
        [("a", e, at(5)) for e in steps]                                  # all at one time
        + [("b", steps[0], at(9)), ("b", steps[1], at(8)), ("b", steps[2], at(10))]  # a step too early
        + [("c", steps[0], at(1)), ("c", steps[0], at(7)), ("c", steps[1], at(3))]   # a step repeated
        + [("d", steps[3], at(1)), (None, steps[0], at(1)), ("e", None, at(1))],
        "session_key string, event_name string, event_ts timestamp")
    devices = spark.createDataFrame([("a", "desktop"), ("b", "mobile"), ("c", "desktop"), ("d", "tablet"), ("e", "tablet")],
                                    "session_key string, device_category string")
    got = behaviour.checkout_step_funnel(events, devices).orderBy("device_category", "step_order").collect()
    assert [tuple(r) for r in got] == [
        ("desktop", 1, steps[0], 2, None, None, None), ("desktop", 2, steps[1], 2, 0, 1.0, 0.0),
        ("desktop", 3, steps[2], 1, 1, 0.5, 0.5), ("desktop", 4, steps[3], 1, 0, 1.0, 0.0),
        ("mobile", 1, steps[0], 1, None, None, None), ("mobile", 2, steps[1], 0, 1, 0.0, 1.0),
        ("mobile", 3, steps[2], 0, 0, None, None), ("mobile", 4, steps[3], 0, 0, None, None)]


def test_purchase_lag_starts_at_the_first_view(spark):
    schema = "user_pseudo_id string, session_key string, event_name string, item_category string, event_ts timestamp"
    views = spark.createDataFrame(
        [("u", "u.1", "view_item", "Mugs", at(60)), ("u", "u.2", "view_item", "Mugs", at(90)),
         ("v", "v.1", "view_item", "Mugs", at(0)), ("v", "v.1", "view_item", None, at(0)),
         ("w", "w.1", "view_item", "Mugs", at(50)), ("x", None, "view_item", "Mugs", at(0)),
         ("x", "x.1", "add_to_cart", "Mugs", at(0))], schema)
    bought = spark.createDataFrame(
        [("u", "u.1", "purchase", "Mugs", at(30)), ("u", "u.3", "purchase", "Mugs", at(150)),
         ("u", "u.3", "purchase", "Mugs", at(150)), ("u", "u.4", "purchase", "Mugs", at(900)),
         ("v", "v.1", "purchase", "Mugs", at(0)), ("v", "v.2", "purchase", "", at(120)),
         ("w", "w.1", "purchase", "mugs", at(70)), ("x", "x.1", "purchase", "Mugs", at(9))], schema)
    got = {r[0]: tuple(r[1:]) for r in behaviour.product_view_to_purchase_lag(views, bought).collect()}
    assert got == {"Mugs": (2, 0.0, 0.0, 1.5, 1.5), "(not set)": (1, 2.0, 2.0, 2.0, 2.0)}
