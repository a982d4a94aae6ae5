"""Alerts for days on which a daily figure leaves its usual range, such as a tracking outage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FUNNEL_EVENTS = ("view_item", "add_to_cart", "begin_checkout", "purchase")
METRICS = (*[f"{name}_events" for name in FUNNEL_EVENTS], "sessions", "revenue_usd", "zero_revenue_orders")
BASELINE_DAYS = 28
FEWEST_BASELINE_DAYS = 7
DEVIATIONS = 3
#: Share of a value by which sums of doubles may differ without meaning anything.
ROUNDING = 1e-9


def daily_metrics(events: DataFrame, sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """``metric_date``, ``metric`` and ``value`` of each figure on the dates that have rows."""
    revenue = F.coalesce("order_revenue_usd", F.lit(0.0))
    counts = events.where(F.col("event_name").isin(*FUNNEL_EVENTS)).groupBy("event_date", "event_name").agg(F.count(F.lit(1)).cast("double")) \
        .toDF("metric_date", "name", "value").select("metric_date", F.concat("name", F.lit("_events")).alias("metric"), "value")
    visits = sessions.groupBy("session_date").agg(F.count(F.lit(1)).cast("double")).toDF("metric_date", "value") \
        .select("metric_date", F.lit("sessions").alias("metric"), "value")
    sales = orders.groupBy(F.col("order_date").alias("metric_date")).agg(F.sum(revenue).alias("revenue_usd"), F.count_if(revenue == 0).cast("double").alias("zero_revenue_orders")) \
        .unpivot("metric_date", ["revenue_usd", "zero_revenue_orders"], "metric", "value")
    return counts.union(visits).union(sales)


def daily_metric_alerts(events: DataFrame, sessions: DataFrame, orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Each figure on each date, with the mean and spread of the four weeks before it.

    The calendar is complete, so a day without rows stands at 0 and raises an alert. A date is judged
    by earlier ones only, and not at all while there are fewer than seven.
    """
    calendar = events.sparkSession.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("metric_date")) \
        .select("metric_date", F.explode(F.array(*map(F.lit, METRICS))).alias("metric"))
    values = calendar.join(daily_metrics(events, sessions, orders), ["metric_date", "metric"], "left").withColumn("value", F.coalesce("value", F.lit(0.0)))
    before = Window.partitionBy("metric").orderBy("metric_date").rowsBetween(-BASELINE_DAYS, -1)
    enough = F.count("value").over(before) >= FEWEST_BASELINE_DAYS
    mean, spread = F.col("baseline_mean"), F.col("baseline_stddev")
    slack = ROUNDING * F.greatest(F.abs("value"), F.abs(mean))
    return values.withColumns({"baseline_mean": F.when(enough, F.avg("value").over(before)), "baseline_stddev": F.when(enough, F.stddev_pop("value").over(before))}) \
        .withColumn("is_alert", F.coalesce(F.abs(F.col("value") - mean) > DEVIATIONS * spread + slack, F.lit(False))) \
        .select("metric_date", "metric", "value", "baseline_mean", "baseline_stddev", "is_alert")
