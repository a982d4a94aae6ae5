"""Distinct browsers for questions that daily counts cannot be summed to answer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.rates import safe_rate
from eventlens.sources.tables import overwrite_partitions

#: log2 of a summary's size: 16 KiB, and a standard error of 0.8 %.
SKETCH_BITS = 14
CUBE_DIMENSIONS = ("month_start", "acquisition_channel", "device_category", "country", "user_type")


def store_daily_users(sessions: DataFrame, path: str) -> None:
    """Keep a sketch of each date's browsers at ``path``; only the dates in ``sessions`` are replaced.

    A sketch has the same size however many browsers it stands for, and two of them merge into that of
    both dates together.
    """
    daily = sessions.groupBy("session_date").agg(F.hll_sketch_agg("user_pseudo_id", SKETCH_BITS).alias("users"))
    overwrite_partitions(daily, path, ["session_date"])


def distinct_users_any_range(daily: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Estimated distinct browsers for every range of dates from ``start`` to ``end``, from the sketches.

    The ranges with one first date form a window, in which each date's sketch is merged into the one before.
    """
    calendar = daily.sparkSession.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("end_date"))
    ranges = calendar.join(daily.withColumnRenamed("session_date", "end_date"), "end_date", "left") \
        .select("end_date", "users", F.explode(F.sequence(F.lit(start), "end_date")).alias("start_date"))
    so_far = Window.partitionBy("start_date").orderBy("end_date").rowsBetween(Window.unboundedPreceding, 0)
    users = F.hll_sketch_estimate(F.hll_union_agg("users").over(so_far))
    return ranges.select("start_date", "end_date", F.coalesce(users, F.lit(0)).cast("double").alias("approx_users"))


def kpi_cube(sessions: DataFrame) -> DataFrame:
    """Dashboard figures for every combination of the five dimensions, each kept or merged (NULL).

    Sessions are first summed for each browser and full combination, and these few rows are brought
    together by browser. There a browser gives one row to each of the 32 levels and combinations that it
    belongs to, so counting rows counts distinct browsers, without another shuffle of them.
    """
    full = sessions.withColumn("month_start", F.trunc("session_date", "month")).groupBy("user_pseudo_id", *CUBE_DIMENSIONS).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum(F.col("has_purchase").cast("long")).alias("purchase_sessions"),
        F.sum("transaction_count").alias("transactions"), F.sum("session_revenue_usd").alias("revenue_usd"))
    sums = ["sessions", "purchase_sessions", "transactions", "revenue_usd"]
    levels = full.repartition("user_pseudo_id").withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(CUBE_DIMENSIONS) - 1))))
    kept = [F.when(F.col("level").bitwiseAND(1 << i) == 0, F.col(c)).alias(c) for i, c in enumerate(CUBE_DIMENSIONS)]
    browsers = levels.select("user_pseudo_id", "level", *kept, *sums).groupBy("user_pseudo_id", "level", *CUBE_DIMENSIONS).agg(*[F.sum(c).alias(c) for c in sums])
    cube = browsers.groupBy("level", *CUBE_DIMENSIONS).agg(F.count("user_pseudo_id").alias("users"), *[F.sum(c).alias(c) for c in sums])
    return cube.select(
        *CUBE_DIMENSIONS, "sessions", "users", "purchase_sessions", "transactions", "revenue_usd",
        safe_rate("purchase_sessions", "sessions").alias("session_conversion_rate"),
        safe_rate("revenue_usd", "transactions").alias("average_order_value_usd"), safe_rate("revenue_usd", "sessions").alias("revenue_per_session_usd"))
