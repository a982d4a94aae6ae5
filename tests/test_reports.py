"""Marts, headline reports and source profiles against plain Python over made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics as stats
from collections import defaultdict

import pytest
from events import event, item, raw_frame

from eventlens.operators import analysis, marts, products, profiling, staging

START = dt.date(2023, 12, 28)
SESSION = ["session_key", "user_pseudo_id", "session_date", "acquisition_channel", "acquisition_source", "acquisition_medium", "acquisition_campaign",
           "device_category", "country", "user_type", "is_engaged_session", "has_product_view", "has_add_to_cart", "has_begin_checkout", "has_purchase",
           "transaction_count", "session_revenue_usd", "event_count", "page_view_count", "engagement_time_seconds"]


def rate(a, b):
    return a / b if b else None


def close(got, want):
    """Equal rows by key; doubles may differ by rounding."""
    assert set(got) == set(want)
    for key, values in want.items():
        assert got[key] == pytest.approx(values), key


def grouped(rows, *names):
    out = defaultdict(list)
    for r in rows:
        out[tuple(getattr(r, n) for n in names)].append(r)
    return out


def picked(df, keys, names):
    return {tuple(r[k] for k in keys): {n: r[n] for n in names} for r in df.collect()}


def figures(rows):
    """The measures that most reports share."""
    n, buys = len(rows), sum(r.has_purchase for r in rows)
    orders, revenue = sum(r.transaction_count for r in rows), sum(r.session_revenue_usd for r in rows)
    return {"sessions": n, "users": len({r.user_pseudo_id for r in rows}), "purchase_sessions": buys, "transactions": orders, "revenue_usd": revenue,
            "session_conversion_rate": rate(buys, n), "average_order_value_usd": rate(revenue, orders), "revenue_per_session_usd": rate(revenue, n)}


def monday(day):
    return day - dt.timedelta(days=day.weekday())


@pytest.fixture(scope="module")
def sessions(spark):
    r = random.Random(9)
    rows = []
    for i in range(250):
        orders = r.choice([0, 0, 1, 2])
        view, cart, checkout = r.randrange(2), r.randrange(2), r.randrange(2)
        rows.append((f"s{i}", f"u{r.randrange(60)}", START + dt.timedelta(days=r.randrange(34)), r.choice(["Direct", "Organic Search", "Email"]), "x", "y", r.choice("mn"),
                     r.choice(["mobile", "desktop", "tablet"]), "France", r.choice(["New", "Returning"]), r.randrange(2), view, cart, checkout, int(orders > 0),
                     orders, orders * r.choice([0.0, 9.5, 70.25]), r.randrange(1, 20), r.randrange(5), r.random() * 50))
    types = ["string"] * 2 + ["date"] + ["string"] * 7 + ["bigint"] * 6 + ["double"] + ["bigint"] * 2 + ["double"]
    return spark.createDataFrame(rows, ", ".join(map(" ".join, zip(SESSION, types, strict=True))))


@pytest.mark.parametrize("report, key, extra", [(analysis.channel_performance, "acquisition_channel", set()), (analysis.user_type_performance, "user_type", {"revenue_per_session_usd"})])
def test_performance_by_group(sessions, report, key, extra):
    want = {k: {n: v for n, v in figures(g).items() if n not in extra} for k, g in grouped(sessions.collect(), key).items()}
    close(picked(report(sessions), [key], next(iter(want.values()))), want)


def test_performance_by_device(sessions):
    want = {}
    for key, g in grouped(sessions.collect(), "device_category").items():
        views, carts = sum(r.has_product_view for r in g), sum(r.has_add_to_cart for r in g)
        want[key] = {"product_view_sessions": views, "add_to_cart_sessions": carts, "add_to_cart_rate": rate(carts, views),
                     **{n: v for n, v in figures(g).items() if n not in ("transactions", "average_order_value_usd")}}
    close(picked(analysis.device_performance(sessions), ["device_category"], next(iter(want.values()))), want)


def test_daily_mart_and_the_reports_over_it(sessions):
    rows = sessions.collect()
    mart = marts.mart_daily_performance(sessions)
    want = {}
    for key, g in grouped(rows, *marts.DAILY_DIMENSIONS).items():
        carts, checkouts = [r for r in g if r.has_add_to_cart], [r for r in g if r.has_begin_checkout]
        views, engaged = sum(r.has_product_view for r in g), sum(r.is_engaged_session for r in g)
        want[key] = {**figures(g), "engaged_sessions": engaged, "product_view_sessions": views, "add_to_cart_sessions": len(carts), "checkout_sessions": len(checkouts),
                     "events": sum(r.event_count for r in g), "page_views": sum(r.page_view_count for r in g), "engagement_rate": rate(engaged, len(g)),
                     "product_view_rate": rate(views, len(g)), "add_to_cart_rate": rate(len(carts), views),
                     "cart_abandonment_rate": rate(sum(not r.has_purchase for r in carts), len(carts)),
                     "checkout_completion_rate": rate(sum(r.has_purchase for r in checkouts), len(checkouts)),
                     "avg_engagement_seconds_per_session": sum(r.engagement_time_seconds for r in g) / len(g)}
    close(picked(mart, marts.DAILY_DIMENSIONS, next(iter(want.values()))), want)

    weeks = defaultdict(list)
    for r in rows:
        weeks[monday(r.session_date), r.acquisition_channel].append(r)
    want = {k: {n: v for n, v in figures(g).items() if n != "users"} for k, g in weeks.items()}
    close(picked(analysis.weighted_kpi_rollup(mart), ["week_start", "acquisition_channel"], next(iter(want.values()))), want)

    days, want = grouped(rows, "session_date"), {}
    for (day,), g in days.items():
        near = [figures(days[d,]) for d in (day - dt.timedelta(days=i) for i in range(7)) if (d,) in days]
        want[day,] = {"revenue_usd": figures(g)["revenue_usd"], "revenue_7day_moving_average": stats.mean(x["revenue_usd"] for x in near),
                      "conversion_7day_rate": sum(x["purchase_sessions"] for x in near) / sum(x["sessions"] for x in near)}
    close(picked(analysis.daily_trend(mart), ["session_date"], next(iter(want.values()))), want)


def test_filtered_cards_and_segment_shares(sessions):
    rows, end = sessions.collect(), dt.date(2024, 1, 31)
    some = [r for r in rows if dt.date(2024, 1, 1) <= r.session_date <= end and r.acquisition_channel != "Email" and r.device_category != "tablet"]
    last, prior = (sum(r.session_revenue_usd for r in some if a <= (end - r.session_date).days < a + 7) for a in (0, 7))
    want = {(): {**{n: v for n, v in figures(some).items() if n != "revenue_per_session_usd"}, "last_week_revenue_usd": last, "prior_week_revenue_usd": prior,
                 "revenue_week_over_week_change": rate(last - prior, prior)}}
    close(picked(analysis.filtered_kpis(sessions), [], want[()]), want)

    revenue = sum(r.session_revenue_usd for r in rows)
    want = {k: {"session_share": len(g) / len(rows), "revenue_share": figures(g)["revenue_usd"] / revenue} for k, g in grouped(rows, "user_type").items()}
    close(picked(analysis.segment_share(sessions), ["user_type"], ["session_share", "revenue_share"]), want)


def test_customers_segments_and_weekly_orders(spark, sessions):
    first = dt.date(2024, 1, 1)
    made = {"a": [(0, 10.0)], "b": [(0, 5.0), (9, None), (40, 15.0)], "c": [(3, 1.0), (4, 2.0), (5, 3.0), (6, 0.0)]}
    rows = [(u, first + dt.timedelta(days=d), v, i) for u, orders in made.items() for i, (d, v) in enumerate(orders, 1)]
    orders = spark.createDataFrame(rows, "user_pseudo_id string, order_date date, order_revenue_usd double, order_number_observed int")
    customers = marts.mart_customer_summary(orders)
    got = {r.user_pseudo_id: tuple(r)[1:] for r in customers.collect()}
    day = [first + dt.timedelta(days=i) for i in range(41)]
    assert got == {"a": (day[0], day[0], 1, 10.0, 10.0, None, 1, False, None, 0, "One-time Purchaser"),
                   "b": (day[0], day[40], 3, 20.0, 10.0, day[9], 2, True, 9, 40, "Repeat Purchaser (2-3)"),
                   "c": (day[3], day[6], 4, 6.0, 1.5, day[4], 1, True, 1, 3, "Loyal Purchaser (4+)")}
    assert [tuple(r) for r in analysis.customer_segments(customers).collect()] == [
        ("Repeat Purchaser (2-3)", 1, 3, 20.0, 10.0, 9), ("One-time Purchaser", 1, 1, 10.0, 10.0, None), ("Loyal Purchaser (4+)", 1, 4, 6.0, 1.5, 1)]
    trend = analysis.weekly_trend(marts.mart_weekly_executive(sessions), orders).collect()
    assert [r.week_start for r in trend] == sorted({monday(s.session_date) for s in sessions.collect()})[1:]
    counts = {r.week_start: (r.governed_orders, r.zero_revenue_orders, r.zero_revenue_order_rate) for r in trend}
    assert counts[day[0]] == (6, 1, 1 / 6) and counts[day[7]] == (1, 1, 1.0) and counts[day[14]] == (None, None, None)


@pytest.fixture(scope="module")
def raw(spark):
    """Two sessions of views and carts, an order that fires twice, and rows without names or ids."""
    mug, pen = item("p1", " Mug ", 2, 20.0), item("p2", "Pen", 1, 3.0, category="")
    rows = [event("u1", 1, 1, "2024-01-01 10:00", "view_item", items=[mug, pen]), event("u1", 1, 1, "2024-01-01 10:01", "add_to_cart", items=[mug]),
            event("u1", 1, 1, "2024-01-01 10:02", "purchase", "T1", 23.0, items=[mug, pen]),
            event("u1", 2, 2, "2024-01-02 10:00", "purchase", "T1", 0.0, items=[item("p1", " Mug ", 3, 0.0), pen]),
            event("u2", 1, 1, "2024-01-01 11:00", "view_item", items=[mug]), event("u2", 1, 1, "2024-01-01 11:00", "begin_checkout"),
            event("u2", 1, 1, "2024-01-01 12:00", "purchase", "(not set)", None, items=[item("p3", "mug", 1, 7.0)]),
            event(None, 1, 1, "2024-01-02 11:00", None, source="", medium=None, device="", country=None)]
    return raw_frame(spark, rows)


def test_product_mart_counts_an_order_line_once(raw):
    items = staging.stg_item_events(raw)
    mart = products.mart_product_performance(items)
    names = ["product_view_events", "add_to_cart_events", "purchase_item_events", "product_view_users", "purchasing_users", "units_purchased", "item_revenue_usd", "view_to_purchase_rate"]
    day = dt.date(2024, 1, 1)
    assert {k: tuple(v.values()) for k, v in picked(mart, ["event_date", "item_id", "item_category"], names).items()} == {
        (day, "p1", "Drinkware"): (2, 1, 1, 2, 1, 3, 20.0, 0.5), (day, "p2", "(not set)"): (1, 0, 1, 1, 1, 1, 3.0, 1.0), (day, "p3", "Drinkware"): (0, 0, 1, 0, 1, 1, 7.0, None)}
    assert [tuple(r) for r in products.top_products(mart).collect()] == [
        (1, "Mug", "Drinkware", 1, 3, 20.0), (2, "mug", "Drinkware", 1, 1, 7.0), (3, "Pen", "(not set)", 1, 1, 3.0)]
    assert {r.item_category: tuple(r)[1:] for r in products.product_user_rates(items).collect()} == {
        "Drinkware": (2, 1, 2, 0.5, 1.0), "(not set)": (1, 0, 1, 0.0, 1.0)}


def test_source_profiles(raw):
    assert tuple(profiling.profile_coverage(raw).first()) == (dt.date(2024, 1, 1), dt.date(2024, 1, 2), 8, 2, 3, 2)
    assert [tuple(r) for r in profiling.profile_event_taxonomy(raw).collect()] == [
        ("purchase", 3, 2), ("view_item", 2, 2), (None, 1, 0), ("add_to_cart", 1, 1), ("begin_checkout", 1, 1)]
    assert [tuple(r) for r in profiling.profile_param_inventory(raw).collect()] == [("ga_session_id", 8, 4), ("ga_session_number", 8, 4)]
    assert tuple(profiling.profile_completeness(raw).first()) == (8, 1, 0, 1, 1, 1, 1)
    assert profiling.profile_purchase_telemetry(raw).first().asDict() == {
        "purchase_event_count": 3, "purchases_without_usable_transaction_id": 1, "distinct_customer_transaction_ids": 1, "governed_order_keys": 2,
        "purchase_event_revenue_usd": 23.0, "purchases_missing_revenue": 1, "purchases_with_negative_revenue": 0, "duplicate_purchase_event_rows": 1}
    assert [tuple(r) for r in profiling.profile_daily_funnel_coverage(raw).collect()] == [(dt.date(2024, 1, 1), 2, 1, 1, 2), (dt.date(2024, 1, 2), 0, 0, 0, 1)]
