"""How browsers behave over time: checkout steps, engagement, activity, lags and revenue drivers.

Quantiles here are values that occur: the smallest one that at least the given share of rows do not
exceed. Rows are first counted per value, so a group is sorted by its distinct values only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.rates import safe_rate
from eventlens.functions.text import not_set
from eventlens.operators.funnel import funnel_session_paths, ordered_funnel

CHECKOUT_EVENTS = ("begin_checkout", "add_shipping_info", "add_payment_info", "purchase")
PERCENTS = (25, 50, 75, 90)
ACTIVE_SPANS = (1, 7, 28)


def checkout_step_funnel(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Sessions that reach each checkout step in order, per device of the session's first event."""
    steps = [(i, name, name) for i, name in enumerate(CHECKOUT_EVENTS, 1)]
    paths = funnel_session_paths(events, steps) \
        .join(sessions.select("session_key", "device_category"), "session_key")
    return ordered_funnel(paths, steps, ["device_category"]) \
        .withColumnsRenamed({"stage_order": "step_order", "stage": "event_name"})


def occurring_quantiles(df: DataFrame, keys: Sequence[str], measures: dict[str, str]) -> DataFrame:
    """Per key, the quantiles of each measure (column: output prefix) as DOUBLE columns."""
    values = df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(c).cast("double").alias("value"))
        for c, name in measures.items()])).alias("m")).select(*keys, "m.*")
    group = Window.partitionBy(*keys, "measure")
    counted = values.groupBy(*keys, "measure", "value").agg(F.count(F.lit(1)).alias("n")) \
        .withColumns({"upto": F.sum("n").over(group.orderBy("value")),
                      "total": F.sum("n").over(group)})

    def quantile(name: str, percent: int) -> Column:
        reached = (F.col("measure") == name) & (F.col("upto") * 100 >= F.col("total") * percent)
        return F.min(F.when(reached, F.col("value"))).alias(f"{name}_q{percent}")

    return counted.groupBy(*keys).agg(
        F.sum(F.when(F.col("measure") == next(iter(measures.values())), F.col("n"))).alias("rows"),
        *[quantile(name, p) for name in measures.values() for p in PERCENTS])


def session_engagement_distribution(sessions: DataFrame) -> DataFrame:
    """Quantiles of engagement seconds and of events per session, by channel and user type."""
    keys = ["acquisition_channel", "user_type"]
    q = occurring_quantiles(sessions, keys, {"engagement_time_seconds": "engagement_seconds",
                                             "event_count": "events"})
    return q.select(*keys, F.col("rows").alias("sessions"),
                    *[f"engagement_seconds_q{p}" for p in PERCENTS],
                    *[F.col(f"events_q{p}").cast("bigint").alias(f"events_q{p}") for p in PERCENTS])


def rolling_active_users(sessions: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Exact distinct browsers with a session in the 1, 7 and 28 days up to each date.

    An active day keeps its browser in the count until the span ends or the browser's next active
    day takes over. Each day thus adds one and later takes one away, and running sums over the
    calendar give the exact counts without repeating a browser for every day of a span.
    """
    days = sessions.select("user_pseudo_id", F.col("session_date").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("user_pseudo_id").orderBy("day"))

    def change(day: Column, by: dict[int, int]) -> Column:
        return F.struct(day.alias("activity_date"),
                        *[F.lit(by.get(n, 0)).alias(f"users_{n}day") for n in ACTIVE_SPANS])

    changes = days.withColumn("following", following).select(F.inline(F.array(
        change(F.col("day"), dict.fromkeys(ACTIVE_SPANS, 1)),
        *[change(F.least(F.date_add("day", n), "following"), {n: -1}) for n in ACTIVE_SPANS])))
    calendar = sessions.sparkSession.range(1).select(F.explode(F.sequence(
        F.lit(start), F.lit(end))).alias("day")).select(F.inline(F.array(change(F.col("day"), {}))))
    users = [f"users_{n}day" for n in ACTIVE_SPANS]
    # One row per calendar day is left here.
    daily = changes.unionByName(calendar).groupBy("activity_date") \
        .agg(*[F.sum(c).alias(c) for c in users])
    upto = Window.orderBy("activity_date")
    return daily.select("activity_date", *[F.sum(c).over(upto).alias(c) for c in users]) \
        .where(F.col("activity_date").between(F.lit(start), F.lit(end))) \
        .withColumn("stickiness", safe_rate("users_1day", "users_28day"))


def product_view_to_purchase_lag(items: DataFrame, purchase_lines: DataFrame) -> DataFrame:
    """Hours from a browser's first view of a category to its next purchase in it, per category."""
    keys = ["user_pseudo_id", "item_category"]

    def keyed(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("session_key").isNotNull()) \
            .select("user_pseudo_id", not_set(F.col("item_category")).alias("item_category"),
                    F.unix_micros("event_ts").alias("at"))

    views = keyed(items.where(F.col("event_name") == "view_item")) \
        .groupBy(*keys).agg(F.min("at").alias("viewed"))
    lags = keyed(purchase_lines).distinct().join(views, keys).where(F.col("at") >= F.col("viewed")) \
        .groupBy(*keys).agg((F.min(F.col("at") - F.col("viewed")) / F.lit(3.6e9)).alias("hours"))
    q = occurring_quantiles(lags, ["item_category"], {"hours": "hours"})
    return q.withColumnRenamed("rows", "purchasing_users")


def second_purchase_curve(customers: DataFrame, end: dt.date) -> DataFrame:
    """Share of purchasers with a second order by each day after the first (Kaplan-Meier).

    Purchasers without one are at risk until observation ends on ``end``.
    """
    second = F.col("days_to_second_observed_purchase")
    days = F.coalesce(second, F.datediff(F.lit(end), "first_observed_purchase_date")).cast("bigint")
    # One row per day of the window is left after this aggregate.
    by_day = customers.groupBy(days.alias("days_since_first_purchase")) \
        .agg(F.count(F.lit(1)).alias("ending"), F.count(second).alias("second_purchases"))
    later = Window.orderBy(F.desc("days_since_first_purchase"))
    upto = Window.orderBy("days_since_first_purchase")
    waiting = F.lit(1.0) - F.col("second_purchases") / F.col("at_risk")
    return by_day.withColumn("at_risk", F.sum("ending").over(later)) \
        .where(F.col("second_purchases") > 0) \
        .select("days_since_first_purchase", "at_risk", "second_purchases",
                (F.lit(1.0) - F.product(waiting).over(upto)).alias("repurchased_share"))


def weekly_revenue_drivers(sessions: DataFrame) -> DataFrame:
    """Each weekly revenue change by channel and device, split into traffic, order rate and value."""
    keys = ["week_start", "acquisition_channel", "device_category"]
    weekly = sessions.groupBy(
        F.date_trunc("week", "session_date").cast("date").alias("week_start"), *keys[1:]).agg(
        F.count(F.lit(1)).alias("s"), F.sum("transaction_count").alias("t"),
        F.sum("session_revenue_usd").alias("r"))
    none = {"s": F.lit(0).cast("bigint"), "t": F.lit(0).cast("bigint"), "r": F.lit(0.0)}

    def row(week: Column, now: bool) -> Column:
        """The week's measures as its own, or as those before the following week."""
        return F.struct(week.alias("week_start"),
                        *[(F.col(c) if now else zero).alias(c) for c, zero in none.items()],
                        *[(zero if now else F.col(c)).alias(f"{c}0") for c, zero in none.items()])

    both = weekly.select(*keys[1:], F.inline(F.array(
        row(F.col("week_start"), True), row(F.date_add("week_start", 7), False))))
    sums = both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("s", "t", "r", "s0", "t0", "r0")])
    # A row per week, channel and device is left, few enough for one window over all of them.
    everything, seen = Window.partitionBy(), F.when(F.col("s") > 0, F.col("week_start"))
    weeks = sums.withColumns({"first": F.min(seen).over(everything),
                              "last": F.max(seen).over(everything)}) \
        .where((F.col("week_start") > F.col("first")) & (F.col("week_start") <= F.col("last")))
    traffic, orders = safe_rate("s", "s0"), safe_rate("t", "t0")
    r, r0 = F.col("r"), F.col("r0")
    return weeks.select(
        *keys, F.col("s").alias("sessions"), F.col("t").alias("transactions"),
        r.alias("revenue_usd"), (r - r0).alias("revenue_change_usd"),
        F.when(F.col("t0") > 0, r0 * (traffic - 1)).alias("traffic_effect_usd"),
        (r0 * (orders - traffic)).alias("order_rate_effect_usd"),
        (r - r0 * orders).alias("order_value_effect_usd"))
