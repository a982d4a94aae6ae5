"""Confidence intervals of order value and revenue per session, resampled by browser.

One browser has many sessions and orders, so whole browsers are drawn: a resample counts each one a
Poisson-distributed number of times with mean 1. That number follows from a hash of browser and
resample, so a repeated task draws the same. Row ``ESTIMATE`` counts every browser once.

Ratios need one pass that adds up weighted totals per channel and resample. Medians would need every
resample's order values sorted. Instead, a value is at or above a resample's median if the orders up
to it weigh at least half; the bounds are found by narrowing down the values at which enough resamples
say so. Each pass divides the orders in question by ``GRID``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.rates import safe_rate

RESAMPLES = 1000
ESTIMATE = -1
#: Order values tried at once in the search for medians.
GRID = 16
#: The share of resamples whose metric is at or below each bound.
LEVELS = {"lower_95_ci": 0.025, "upper_95_ci": 0.975}


def times_drawn(browser: Column, resample: Column) -> Column:
    """How often a resample counts a browser: Poisson with mean 1, by inversion of a uniform hash."""
    uniform = F.shiftrightunsigned(F.xxhash64(resample, browser), 11) / F.lit(2.0 ** 53)
    below, out = 0.0, F.when(resample == ESTIMATE, 1)
    for k in range(18):
        below += math.exp(-1) / math.factorial(k)
        out = out.when(uniform < below, k)
    return out.otherwise(18)


def _resampled(per_browser: DataFrame, resamples: Column) -> DataFrame:
    """One row per browser and resample that counts it, with ``times``."""
    rows = per_browser.withColumn("resample", F.explode(resamples))
    return rows.withColumn("times", times_drawn(F.col("user_pseudo_id"), F.col("resample"))).where("times > 0")


def ratio_intervals(sessions: DataFrame, orders: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """Intervals of mean order value and revenue per session for every channel of the sessions."""
    def totals(df: DataFrame, revenue: str, kind: str) -> DataFrame:
        return df.select("acquisition_channel", "user_pseudo_id", *(
            x.alias(f"{k}_{c}") for k in ("session", "order")
            for c, x in (("rows", F.lit(int(k == kind))), ("revenue", F.coalesce(revenue, F.lit(0.0)) if k == kind else F.lit(0.0)))))

    sums = ["session_rows", "session_revenue", "order_rows", "order_revenue"]
    both = totals(sessions, "session_revenue_usd", "session").unionByName(totals(orders, "order_revenue_usd", "order"))
    per_browser = both.groupBy("acquisition_channel", "user_pseudo_id").agg(*(F.sum(c).alias(c) for c in sums))
    drawn = _resampled(per_browser, F.sequence(F.lit(ESTIMATE), F.lit(resamples - 1))) \
        .groupBy("acquisition_channel", "resample").agg(*(F.sum(F.col(c) * F.col("times")).alias(c) for c in sums))
    metrics = F.array(F.struct(F.lit("average_order_value_usd").alias("metric"), safe_rate("order_revenue", "order_rows").alias("value")),
                      F.struct(F.lit("revenue_per_session_usd").alias("metric"), safe_rate("session_revenue", "session_rows").alias("value")))
    bounds = F.percentile(F.when(F.col("resample") != ESTIMATE, F.col("value")), F.array(*map(F.lit, LEVELS.values())))
    return drawn.select("acquisition_channel", "resample", F.inline(metrics)).groupBy("acquisition_channel", "metric").agg(
        F.max(F.when(F.col("resample") == ESTIMATE, F.col("value"))).alias("estimate"), bounds.alias("b")) \
        .select("acquisition_channel", "metric", "estimate", *(F.col("b")[i].alias(name) for i, name in enumerate(LEVELS)))


def median_intervals(orders: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """The median order value of every channel with orders, and its interval.

    The driver holds three ranges of values per channel, and the channels are those of the rule table.
    """
    spark = orders.sparkSession
    orders = orders.select("acquisition_channel", "user_pseudo_id", F.coalesce("order_revenue_usd", F.lit(0.0)).alias("value"))
    levels = {"estimate": 1.0, **LEVELS}
    channels = [r[0] for r in orders.select("acquisition_channel").distinct().collect()]
    ranges = {(c, bound): (-math.inf, math.inf) for c in channels for bound in levels}
    columns = "acquisition_channel string, bound string, level double"
    tried = [F.col("grid")[i] for i in range(GRID)]
    reached = [f"reached_{i}" for i in range(GRID)]
    searched = dict(ranges)
    while searched:
        rows = spark.createDataFrame([(*key, levels[key[1]], *ends) for key, ends in searched.items()], f"{columns}, above double, below double")
        matched = orders.join(F.broadcast(rows), orders["acquisition_channel"].eqNullSafe(rows["acquisition_channel"])).drop(rows["acquisition_channel"])
        grids = matched.where("value > above and value < below").groupBy("acquisition_channel", "bound", "level").agg(
            F.percentile_approx("value", [(i + 1) / GRID for i in range(GRID)]).alias("grid")).collect()
        if not grids:
            break
        grid = spark.createDataFrame(grids, f"{columns}, grid array<double>")
        per_browser = orders.join(F.broadcast(grid), orders["acquisition_channel"].eqNullSafe(grid["acquisition_channel"])).drop(grid["acquisition_channel"]) \
            .groupBy("acquisition_channel", "user_pseudo_id", "bound", "level").agg(
                F.count(F.lit(1)).alias("n"), *(F.count_if(F.col("value") <= x).alias(c) for x, c in zip(tried, reached, strict=True)))
        wanted = F.when(F.col("bound") == "estimate", F.array(F.lit(ESTIMATE))).otherwise(F.sequence(F.lit(0), F.lit(resamples - 1)))
        drawn = _resampled(per_browser, wanted).groupBy("acquisition_channel", "bound", "level", "resample").agg(
            *(F.sum(F.col(c) * F.col("times")).alias(c) for c in ("n", *reached)))
        enough = F.array(*(F.count_if(2 * F.col(c) >= F.col("n")) >= F.col("level") * F.count(F.lit(1)) for c in reached))
        answers = {(r[0], r[1]): r["enough"] for r in drawn.groupBy("acquisition_channel", "bound", "level").agg(enough.alias("enough")).collect()}
        searched = {}
        for r in grids:
            key = (r["acquisition_channel"], r["bound"])
            if key in answers:
                above, below = ranges[key]
                ranges[key] = searched[key] = (max([above, *(x for x, ok in zip(r["grid"], answers[key], strict=True) if not ok)]),
                                               min([below, *(x for x, ok in zip(r["grid"], answers[key], strict=True) if ok)]))
    found = [(c, "median_order_revenue_usd", *(x if math.isfinite(x := ranges[c, bound][1]) else None for bound in levels)) for c in channels]
    return spark.createDataFrame(found, "acquisition_channel string, metric string, estimate double, lower_95_ci double, upper_95_ci double")


def channel_value_intervals(sessions: DataFrame, orders: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """``estimate``, ``lower_95_ci`` and ``upper_95_ci`` per channel of the sessions and metric; NULL without orders.

    Missing revenue is 0, and rows without a browser count as one browser. Both tables are read several times.
    """
    medians = median_intervals(orders, resamples)
    channels = sessions.select("acquisition_channel").distinct()
    same = channels["acquisition_channel"].eqNullSafe(medians["acquisition_channel"])
    with_median = channels.join(F.broadcast(medians), same, "left").select(
        channels["acquisition_channel"], F.lit("median_order_revenue_usd").alias("metric"), "estimate", *LEVELS)
    return ratio_intervals(sessions, orders, resamples).unionByName(with_median)
