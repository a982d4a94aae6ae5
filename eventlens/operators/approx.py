"""Sketch-based estimates for dashboards where exact answers cost too much.

Distinct counts use mergeable HLL sketches (``hll_sketch_agg``), quantiles use the mergeable
quantile summary behind ``percentile_approx``; both aggregate partially before the shuffle and
keep a fixed-size state per group, however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.text import page_path

# log2 of the HLL register count: 2^14 registers give a relative standard error near 0.8%.
HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: str, lg_k: int = HLL_LG_K) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k)).cast("bigint")


def approx_daily_distinct_users(sessions: DataFrame) -> DataFrame:
    """Exact sessions and estimated distinct browsers and sessions per date and channel."""
    return sessions.groupBy("session_date", "acquisition_channel").agg(
        F.count(F.lit(1)).alias("sessions"),
        approx_distinct("user_pseudo_id").alias("approx_users"),
        approx_distinct("session_key").alias("approx_sessions"))


def approx_order_value_quantiles(orders: DataFrame,
                                 fractions: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9)
                                 ) -> DataFrame:
    """Order-revenue quartiles and 90th percentile per channel; each is an actual order value."""
    q = F.percentile_approx("order_revenue_usd", list(fractions), QUANTILE_ACCURACY)
    out = orders.where(F.col("order_revenue_usd").isNotNull()) \
        .groupBy("acquisition_channel").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    names = [f"q{int(round(f * 100))}" for f in fractions]
    return out.select("acquisition_channel", "orders",
                      *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def approx_top_pages(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most viewed pages by page-view events.

    Counts are combined map-side, so each task ships one partial count per page it saw; the
    counts are therefore exact, well inside the heavy-hitter tolerance, and the cut is a top-k.
    """
    views = events.where((F.col("event_name") == "page_view") & F.col("page_location").isNotNull())
    counts = views.groupBy(page_path(F.col("page_location")).alias("page")) \
        .agg(F.count(F.lit(1)).alias("approx_views"))
    top = counts.orderBy(F.desc("approx_views"), "page").limit(n)
    w = Window.orderBy(F.desc("approx_views"), "page")
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), "page", "approx_views")
