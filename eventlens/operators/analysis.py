"""Breakdowns of the facts by channel, device, user type, segment and week.

All of these are grouped aggregates over the session or order fact (or over a mart), with
rates as ratios of sums. Presentation order is applied last; it is a sort of a few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.rates import count_where, relative_change, safe_rate
from eventlens.operators.marts import element_median, week_start


def _bsum(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _revenue(c: str = "session_revenue_usd") -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def channel_performance(sessions: DataFrame) -> DataFrame:
    """Sessions, users, purchases, orders, revenue and three rates by acquisition channel."""
    out = sessions.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_pseudo_id").alias("users"),
        _bsum("has_purchase").alias("purchase_sessions"),
        _bsum("transaction_count").alias("transactions"),
        _revenue().alias("revenue_usd"))
    return out.withColumns({
        "session_conversion_rate": safe_rate("purchase_sessions", "sessions"),
        "average_order_value_usd": safe_rate("revenue_usd", "transactions"),
        "revenue_per_session_usd": safe_rate("revenue_usd", "sessions"),
    }).orderBy(F.desc("revenue_usd"), "acquisition_channel")


def device_performance(sessions: DataFrame) -> DataFrame:
    """Sessions, users, funnel stage sessions, revenue and rates by first-event device."""
    out = sessions.groupBy("device_category").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_pseudo_id").alias("users"),
        _bsum("has_product_view").alias("product_view_sessions"),
        _bsum("has_add_to_cart").alias("add_to_cart_sessions"),
        _bsum("has_purchase").alias("purchase_sessions"),
        _revenue().alias("revenue_usd"))
    return out.withColumns({
        "add_to_cart_rate": safe_rate("add_to_cart_sessions", "product_view_sessions"),
        "session_conversion_rate": safe_rate("purchase_sessions", "sessions"),
        "revenue_per_session_usd": safe_rate("revenue_usd", "sessions"),
    }).orderBy(F.desc("sessions"), "device_category")


def user_type_performance(sessions: DataFrame) -> DataFrame:
    """Channel-style measures by session user type."""
    out = sessions.groupBy("user_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_pseudo_id").alias("users"),
        _bsum("has_purchase").alias("purchase_sessions"),
        _bsum("transaction_count").alias("transactions"),
        _revenue().alias("revenue_usd"))
    return out.withColumns({
        "session_conversion_rate": safe_rate("purchase_sessions", "sessions"),
        "average_order_value_usd": safe_rate("revenue_usd", "transactions"),
    }).orderBy(F.desc("sessions"), "user_type")


def customer_segments(customers: DataFrame) -> DataFrame:
    """Purchasers, orders, revenue, mean order value and median gap by purchase-count segment."""
    out = customers.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("purchasers"),
        _bsum("transaction_count").alias("transactions"),
        F.coalesce(F.sum("observed_revenue_usd"), F.lit(0.0)).alias("observed_revenue_usd"),
        F.avg("average_order_value_usd").alias("unweighted_customer_average_order_value_usd"),
        element_median("days_to_second_observed_purchase").cast("bigint")
        .alias("median_days_to_second_observed_purchase"))
    return out.orderBy(F.desc("observed_revenue_usd"), "customer_segment")


WEEKLY_TREND_COLUMNS = ["week_start", "sessions", "revenue_usd", "session_conversion_rate",
                        "revenue_week_over_week_change", "conversion_week_over_week_point_change",
                        "governed_orders", "zero_revenue_orders", "zero_revenue_order_rate"]


def weekly_trend(weekly: DataFrame, orders: DataFrame) -> DataFrame:
    """Weekly KPIs with zero-revenue order counts; the first week is dropped after the lag."""
    by_week = orders.groupBy(week_start(F.col("order_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("governed_orders"),
        count_where(F.coalesce("order_revenue_usd", F.lit(0.0)) == 0).alias("zero_revenue_orders"))
    out = weekly.where(F.col("previous_week_revenue_usd").isNotNull()) \
        .join(by_week, "week_start", "left") \
        .withColumn("zero_revenue_order_rate", safe_rate("zero_revenue_orders", "governed_orders"))
    return out.select(*WEEKLY_TREND_COLUMNS).orderBy("week_start")


def weighted_kpi_rollup(daily: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Re-aggregate the daily mart to Monday week and channel as ratios of sums."""
    by = by or ["acquisition_channel"]
    out = daily.groupBy(week_start(F.col("session_date")).alias("week_start"), *by).agg(
        _bsum("sessions").alias("sessions"),
        _bsum("purchase_sessions").alias("purchase_sessions"),
        _bsum("transactions").alias("transactions"),
        F.coalesce(F.sum("revenue_usd"), F.lit(0.0)).alias("revenue_usd"))
    return out.withColumns({
        "session_conversion_rate": safe_rate("purchase_sessions", "sessions"),
        "average_order_value_usd": safe_rate("revenue_usd", "transactions"),
        "revenue_per_session_usd": safe_rate("revenue_usd", "sessions"),
    })


DEFAULT_KPI_FILTERS = {
    "start": dt.date(2024, 1, 1),
    "end": dt.date(2024, 1, 31),
    "channels": ["Organic Search", "Direct"],
    "devices": ["mobile", "desktop"],
    "countries": None,
    "user_types": None,
}


def filtered_kpis(sessions: DataFrame, start: dt.date = DEFAULT_KPI_FILTERS["start"],
                  end: dt.date = DEFAULT_KPI_FILTERS["end"],
                  channels: list[str] | None = DEFAULT_KPI_FILTERS["channels"],
                  devices: list[str] | None = DEFAULT_KPI_FILTERS["devices"],
                  countries: list[str] | None = None,
                  user_types: list[str] | None = None) -> DataFrame:
    """KPI cards under filters, with exact distinct users and the change on the prior week.

    A ``None`` list means no filter on that field. The filters are pushed into the scan.
    """
    cond = F.col("session_date").between(F.lit(start), F.lit(end))
    for column, values in (("acquisition_channel", channels), ("device_category", devices),
                           ("country", countries), ("user_type", user_types)):
        if values is not None:
            cond = cond & F.col(column).isin(*values)
    last_start = end - dt.timedelta(days=6)
    prior_start, prior_end = end - dt.timedelta(days=13), end - dt.timedelta(days=7)
    d = F.col("session_date")
    out = sessions.where(cond).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_pseudo_id").alias("users"),
        _bsum("has_purchase").alias("purchase_sessions"),
        _bsum("transaction_count").alias("transactions"),
        _revenue().alias("revenue_usd"),
        F.coalesce(F.sum(F.when(d.between(F.lit(last_start), F.lit(end)),
                                F.col("session_revenue_usd"))), F.lit(0.0))
        .alias("last_week_revenue_usd"),
        F.coalesce(F.sum(F.when(d.between(F.lit(prior_start), F.lit(prior_end)),
                                F.col("session_revenue_usd"))), F.lit(0.0))
        .alias("prior_week_revenue_usd"))
    return out.withColumns({
        "session_conversion_rate": safe_rate("purchase_sessions", "sessions"),
        "average_order_value_usd": safe_rate("revenue_usd", "transactions"),
        "revenue_week_over_week_change": relative_change("last_week_revenue_usd",
                                                         "prior_week_revenue_usd"),
    }).select("sessions", "users", "purchase_sessions", "transactions", "revenue_usd",
              "session_conversion_rate", "average_order_value_usd", "last_week_revenue_usd",
              "prior_week_revenue_usd", "revenue_week_over_week_change")


def daily_trend(daily: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue and conversion with moving values over the last ``days`` calendar days."""
    out = daily.groupBy("session_date").agg(
        _bsum("sessions").alias("sessions"),
        _bsum("purchase_sessions").alias("purchase_sessions"),
        F.coalesce(F.sum("revenue_usd"), F.lit(0.0)).alias("revenue_usd")) \
        .withColumn("session_conversion_rate", safe_rate("purchase_sessions", "sessions")) \
        .withColumn("day_number", F.unix_date("session_date"))
    # A calendar range frame over the per-date rows (one row per day, so a small window).
    w = Window.orderBy("day_number").rangeBetween(-(days - 1), 0)
    return out.withColumns({
        "revenue_7day_moving_average": F.avg("revenue_usd").over(w),
        "conversion_7day_rate": safe_rate(F.sum("purchase_sessions").over(w),
                                          F.sum("sessions").over(w)),
    }).select("session_date", "sessions", "purchase_sessions", "revenue_usd",
              "session_conversion_rate", "revenue_7day_moving_average", "conversion_7day_rate")


def segment_share(sessions: DataFrame, by: str = "user_type") -> DataFrame:
    """Each segment's share of sessions and of revenue, with conversion and order value."""
    out = sessions.groupBy(by).agg(
        F.count(F.lit(1)).alias("sessions"),
        _bsum("has_purchase").alias("purchase_sessions"),
        _bsum("transaction_count").alias("transactions"),
        _revenue().alias("revenue_usd"))
    # The share denominators are a window over the few segment rows.
    whole = Window.partitionBy()
    return out.withColumns({
        "session_share": safe_rate(F.col("sessions"), F.sum("sessions").over(whole)),
        "revenue_share": safe_rate(F.col("revenue_usd"), F.sum("revenue_usd").over(whole)),
        "session_conversion_rate": safe_rate("purchase_sessions", "sessions"),
        "average_order_value_usd": safe_rate("revenue_usd", "transactions"),
    })


def channel_weekly_trend(sessions: DataFrame) -> DataFrame:
    """Weekly measures per channel with change on the channel's previous week row."""
    out = sessions.groupBy("acquisition_channel",
                           week_start(F.col("session_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("sessions"),
        _bsum("has_purchase").alias("purchase_sessions"),
        _bsum("transaction_count").alias("transactions"),
        _revenue().alias("revenue_usd")) \
        .withColumn("session_conversion_rate", safe_rate("purchase_sessions", "sessions"))
    w = Window.partitionBy("acquisition_channel").orderBy("week_start")
    return out.withColumn("previous_week_revenue_usd", F.lag("revenue_usd").over(w)) \
        .withColumn("revenue_week_over_week_change",
                    relative_change("revenue_usd", "previous_week_revenue_usd"))


def new_customer_acquisition(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """New purchasers per first-order month and channel, with how many ordered again."""
    first = orders.where(F.col("order_number_observed") == 1) \
        .select("user_pseudo_id", "order_date", "acquisition_channel", "order_revenue_usd")
    joined = first.join(customers.select("user_pseudo_id", "transaction_count"),
                        "user_pseudo_id", "inner")
    out = joined.groupBy(F.trunc("order_date", "month").alias("first_order_month"),
                         "acquisition_channel").agg(
        F.count(F.lit(1)).alias("new_purchasers"),
        F.coalesce(F.sum(F.coalesce("order_revenue_usd", F.lit(0.0))), F.lit(0.0))
        .alias("first_order_revenue_usd"),
        count_where(F.col("transaction_count") >= 2).alias("repeat_purchasers"))
    return out.withColumn("repeat_rate", safe_rate("repeat_purchasers", "new_purchasers"))


def order_refunds(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Refund events matched to governed orders by user-scoped transaction key."""
    refunds = events.where((F.col("event_name") == "refund") & F.col("transaction_id").isNotNull()
                           & F.col("user_pseudo_id").isNotNull()) \
        .withColumn("order_key", F.concat("user_pseudo_id", F.lit("|tx|"), "transaction_id"))
    per_order = refunds.groupBy("order_key").agg(
        F.count(F.lit(1)).alias("refund_events"),
        F.coalesce(F.sum(F.coalesce("refund_value_usd", F.lit(0.0))), F.lit(0.0))
        .alias("refund_value_usd"),
        F.min("event_ts").alias("first_refund_ts"))
    known = orders.select("order_key", "order_revenue_usd", F.lit(True).alias("matched"))
    return per_order.join(known, "order_key", "left").select(
        "order_key", "refund_events", "refund_value_usd",
        F.coalesce("matched", F.lit(False)).alias("matched"), "order_revenue_usd",
        "first_refund_ts")
