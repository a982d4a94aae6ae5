"""Reporting marts over the session and order facts.

Every mart is a grouped aggregate with partial aggregation; rates are ratios of the group's sums,
NULL on a zero denominator. Windows run only over already aggregated rows (weeks, months).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.rates import count_where, relative_change, safe_rate

DAILY_DIMENSIONS = ["session_date", "acquisition_channel", "acquisition_source",
                    "acquisition_medium", "acquisition_campaign", "device_category", "country",
                    "user_type"]


def _bsum(c: str | F.Column) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def session_measures() -> dict[str, F.Column]:
    """The additive session measures shared by the daily and weekly marts."""
    cart, purchase, checkout = F.col("has_add_to_cart"), F.col("has_purchase"), \
        F.col("has_begin_checkout")
    return {
        "sessions": F.count(F.lit(1)),
        "users": F.count_distinct("user_pseudo_id"),
        "engaged_sessions": _bsum("is_engaged_session"),
        "product_view_sessions": _bsum("has_product_view"),
        "add_to_cart_sessions": _bsum("has_add_to_cart"),
        "checkout_sessions": _bsum("has_begin_checkout"),
        "purchase_sessions": _bsum("has_purchase"),
        "abandoned_cart_sessions": count_where((cart == 1) & (purchase == 0)),
        "cart_and_purchase_sessions": count_where((cart == 1) & (purchase == 1)),
        "checkout_and_purchase_sessions": count_where((checkout == 1) & (purchase == 1)),
        "transactions": _bsum("transaction_count"),
        "revenue_usd": F.coalesce(F.sum("session_revenue_usd"), F.lit(0.0)),
        "events": _bsum("event_count"),
        "page_views": _bsum("page_view_count"),
        "engagement_time_seconds": F.coalesce(F.sum("engagement_time_seconds"), F.lit(0.0)),
    }


def mart_daily_performance(sessions: DataFrame) -> DataFrame:
    """Fifteen measures and nine rates by date and seven dimensions."""
    m = session_measures()
    out = sessions.groupBy(*DAILY_DIMENSIONS).agg(*[v.alias(k) for k, v in m.items()])
    return out.withColumns({
        "engagement_rate": safe_rate("engaged_sessions", "sessions"),
        "product_view_rate": safe_rate("product_view_sessions", "sessions"),
        "add_to_cart_rate": safe_rate("add_to_cart_sessions", "product_view_sessions"),
        "cart_abandonment_rate": safe_rate("abandoned_cart_sessions", "add_to_cart_sessions"),
        "checkout_completion_rate": safe_rate("checkout_and_purchase_sessions",
                                              "checkout_sessions"),
        "session_conversion_rate": safe_rate("purchase_sessions", "sessions"),
        "average_order_value_usd": safe_rate("revenue_usd", "transactions"),
        "revenue_per_session_usd": safe_rate("revenue_usd", "sessions"),
        "avg_engagement_seconds_per_session": safe_rate("engagement_time_seconds", "sessions"),
    })


def week_start(d: F.Column) -> F.Column:
    """The Monday on or before a date."""
    return F.trunc(d, "week")


def period_over_period(df: DataFrame, period: str, partition_by: list[str] | None = None
                       ) -> DataFrame:
    """Previous row's sessions, revenue and conversion, by row order rather than calendar."""
    w = Window.partitionBy(*partition_by).orderBy(period) if partition_by \
        else Window.orderBy(period)
    return df.withColumns({
        "previous_week_sessions": F.lag("sessions").over(w),
        "previous_week_revenue_usd": F.lag("revenue_usd").over(w),
        "previous_week_conversion_rate": F.lag("session_conversion_rate").over(w),
    }).withColumns({
        "revenue_week_over_week_change": relative_change("revenue_usd",
                                                         "previous_week_revenue_usd"),
        "conversion_week_over_week_point_change":
            F.col("session_conversion_rate") - F.col("previous_week_conversion_rate"),
    })


def moving_average(df: DataFrame, period: str, measure: str, rows: int, name: str) -> DataFrame:
    """Trailing mean of ``measure`` over this row and up to ``rows - 1`` preceding rows."""
    w = Window.orderBy(period).rowsBetween(-(rows - 1), 0)
    return df.withColumn(name, F.avg(measure).over(w))


WEEKLY_COLUMNS = ["week_start", "sessions", "users", "product_view_sessions",
                  "add_to_cart_sessions", "checkout_sessions", "purchase_sessions", "transactions",
                  "revenue_usd", "session_conversion_rate", "average_order_value_usd",
                  "previous_week_sessions", "previous_week_revenue_usd",
                  "previous_week_conversion_rate", "revenue_week_over_week_change",
                  "conversion_week_over_week_point_change", "revenue_four_week_moving_average"]


def mart_weekly_executive(sessions: DataFrame) -> DataFrame:
    """Weekly KPIs per Monday week, with previous-row comparisons and a four-row average."""
    m = session_measures()
    keep = ["sessions", "users", "product_view_sessions", "add_to_cart_sessions",
            "checkout_sessions", "purchase_sessions", "transactions", "revenue_usd"]
    weekly = sessions.groupBy(week_start(F.col("session_date")).alias("week_start")) \
        .agg(*[m[k].alias(k) for k in keep]) \
        .withColumns({"session_conversion_rate": safe_rate("purchase_sessions", "sessions"),
                      "average_order_value_usd": safe_rate("revenue_usd", "transactions")})
    weekly = period_over_period(weekly, "week_start")
    weekly = moving_average(weekly, "week_start", "revenue_usd", 4,
                            "revenue_four_week_moving_average")
    return weekly.select(*WEEKLY_COLUMNS)


SEGMENT_BANDS = (
    (1, 1, "One-time Purchaser"),
    (2, 3, "Repeat Purchaser (2-3)"),
    (4, None, "Loyal Purchaser (4+)"),
)


def segment_customers(orders: F.Column, bands=SEGMENT_BANDS) -> F.Column:
    """A purchase-count band label; bands are (low, high or None, label)."""
    expr = None
    for low, high, label in bands:
        cond = orders >= low if high is None else orders.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


CUSTOMER_COLUMNS = ["user_pseudo_id", "first_observed_purchase_date",
                    "last_observed_purchase_date", "transaction_count", "observed_revenue_usd",
                    "average_order_value_usd", "second_observed_purchase_date",
                    "active_purchase_months", "is_repeat_purchaser",
                    "days_to_second_observed_purchase", "observed_customer_span_days",
                    "customer_segment"]


def mart_customer_summary(orders: DataFrame, bands=SEGMENT_BANDS) -> DataFrame:
    """One row per purchasing browser from its sequenced orders."""
    agg = orders.groupBy("user_pseudo_id").agg(
        F.min("order_date").alias("first_observed_purchase_date"),
        F.max("order_date").alias("last_observed_purchase_date"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(F.coalesce("order_revenue_usd", F.lit(0.0))).alias("observed_revenue_usd"),
        F.avg("order_revenue_usd").alias("average_order_value_usd"),
        F.min(F.when(F.col("order_number_observed") == 2, F.col("order_date")))
        .alias("second_observed_purchase_date"),
        F.count_distinct(F.trunc("order_date", "month")).alias("active_purchase_months"),
    )
    return agg.withColumns({
        "is_repeat_purchaser": F.col("transaction_count") >= 2,
        "days_to_second_observed_purchase": F.datediff("second_observed_purchase_date",
                                                       "first_observed_purchase_date")
        .cast("bigint"),
        "observed_customer_span_days": F.datediff("last_observed_purchase_date",
                                                  "first_observed_purchase_date").cast("bigint"),
        "customer_segment": segment_customers(F.col("transaction_count"), bands),
    }).select(*CUSTOMER_COLUMNS)


COHORT_COLUMNS = ["cohort_month", "purchase_month", "months_since_first_purchase",
                  "active_purchasers", "transactions", "revenue_usd", "cohort_purchasers",
                  "observed_purchaser_retention_rate", "revenue_per_active_purchaser_usd"]


def month_difference(later: F.Column, earlier: F.Column) -> F.Column:
    """Month boundaries crossed between two dates (difference of their month starts)."""
    return F.months_between(F.trunc(later, "month"), F.trunc(earlier, "month")).cast("bigint")


def mart_purchase_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Retention by first-order month; cells without orders are absent."""
    cohort = customers.select("user_pseudo_id",
                              F.trunc("first_observed_purchase_date", "month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_purchasers"))
    cells = orders.join(cohort, "user_pseudo_id", "inner") \
        .withColumn("purchase_month", F.trunc("order_date", "month")) \
        .groupBy("cohort_month", "purchase_month").agg(
            F.count_distinct("user_pseudo_id").alias("active_purchasers"),
            F.count_distinct("order_key").alias("transactions"),
            F.sum(F.coalesce("order_revenue_usd", F.lit(0.0))).alias("revenue_usd"))
    # One row per cohort month: small by construction (months in the window).
    return cells.join(F.broadcast(sizes), "cohort_month", "inner").withColumns({
        "months_since_first_purchase": month_difference(F.col("purchase_month"),
                                                        F.col("cohort_month")),
        "observed_purchaser_retention_rate": safe_rate("active_purchasers", "cohort_purchasers"),
        "revenue_per_active_purchaser_usd": safe_rate("revenue_usd", "active_purchasers"),
    }).select(*COHORT_COLUMNS)


def element_median(c: F.Column | str) -> F.Column:
    """A median that is an actual element (the lower middle), from a mergeable sketch.

    ``percentile_approx`` aggregates partially before the shuffle and its rank error is at most
    1/10000 of the count, well inside one percent.
    """
    return F.percentile_approx(c, 0.5, 10000)


SCORECARD_COLUMNS = ["min_session_date", "max_session_date", "sessions", "users",
                     "product_view_sessions", "add_to_cart_sessions", "checkout_sessions",
                     "purchase_sessions", "abandoned_cart_sessions",
                     "checkout_and_purchase_sessions", "transactions", "revenue_usd",
                     "purchasers", "repeat_purchasers", "median_days_to_second_observed_purchase",
                     "product_view_rate", "add_to_cart_rate", "cart_abandonment_rate",
                     "checkout_completion_rate", "session_conversion_rate",
                     "average_order_value_usd", "observed_repeat_purchase_rate"]


def mart_executive_scorecard(sessions: DataFrame, customers: DataFrame) -> DataFrame:
    """One row of totals, purchasers, the median gap to a second purchase and seven rates."""
    m = session_measures()
    keep = ["sessions", "users", "product_view_sessions", "add_to_cart_sessions",
            "checkout_sessions", "purchase_sessions", "abandoned_cart_sessions",
            "checkout_and_purchase_sessions", "transactions", "revenue_usd"]
    s = sessions.agg(F.min("session_date").alias("min_session_date"),
                     F.max("session_date").alias("max_session_date"),
                     *[m[k].alias(k) for k in keep])
    c = customers.agg(
        F.count(F.lit(1)).alias("purchasers"),
        count_where(F.col("is_repeat_purchaser")).alias("repeat_purchasers"),
        element_median(F.when(F.col("is_repeat_purchaser"),
                              F.col("days_to_second_observed_purchase")))
        .cast("bigint").alias("median_days_to_second_observed_purchase"))
    # Both sides are single-row global aggregates.
    return s.crossJoin(c).withColumns({
        "product_view_rate": safe_rate("product_view_sessions", "sessions"),
        "add_to_cart_rate": safe_rate("add_to_cart_sessions", "product_view_sessions"),
        "cart_abandonment_rate": safe_rate("abandoned_cart_sessions", "add_to_cart_sessions"),
        "checkout_completion_rate": safe_rate("checkout_and_purchase_sessions",
                                              "checkout_sessions"),
        "session_conversion_rate": safe_rate("purchase_sessions", "sessions"),
        "average_order_value_usd": safe_rate("revenue_usd", "transactions"),
        "observed_repeat_purchase_rate": safe_rate("repeat_purchasers", "purchasers"),
    }).select(*SCORECARD_COLUMNS)
