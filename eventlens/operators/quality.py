"""Data-quality checks and the publication gate.

Checks share scans: each input table is read by one aggregate that computes every measure the
checks need from it, the single-row results are combined, and ``stack`` unpivots them into one
row per check. ERROR checks block publication, WARN checks do not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.keys import order_key
from eventlens.functions.rates import count_where

REVENUE_TOLERANCE = 0.01

# (check name, severity, expectation) in audit order.
CHECKS = (
    ("source_to_stage_event_count", "ERROR",
     "Staging keeps every source event of the window."),
    ("session_primary_key_unique", "ERROR",
     "Each session key occurs once in the session fact and is never NULL."),
    ("order_primary_key_unique", "ERROR",
     "Each order key occurs once in the order fact and is never NULL."),
    ("session_dates_in_expected_range", "ERROR",
     "Every session date lies inside the reporting window."),
    ("nonnegative_order_revenue", "ERROR", "No governed order has negative revenue."),
    ("orders_reconcile_to_governed_order_keys", "ERROR",
     "The order fact has one row per distinct order key of keyed purchase events."),
    ("daily_mart_sessions_reconcile", "ERROR",
     "Daily mart sessions add up to the session fact's rows."),
    ("daily_mart_revenue_reconciles_to_orders", "ERROR",
     "Daily mart revenue equals governed order revenue within one cent."),
    ("daily_mart_transactions_reconcile_to_orders", "ERROR",
     "Daily mart transactions add up to the order fact's rows."),
    ("cohort_retention_not_above_one", "ERROR",
     "No cohort cell has retention above one."),
    ("events_missing_session_id", "WARN",
     "Events without a session key are counted; they stay out of both facts."),
    ("purchase_events_missing_transaction_id", "WARN",
     "Purchases without a usable transaction id fall back to one order per session."),
    ("duplicate_purchase_event_rows", "WARN",
     "Repeated purchase rows are collapsed into governed orders."),
    ("governed_orders_zero_revenue", "WARN", "Orders with zero or missing revenue are counted."),
    ("aggregate_funnel_ordering", "WARN",
     "Cart, checkout and purchase session totals never exceed the stage before."),
)


def check_measures(raw: DataFrame, events: DataFrame, sessions: DataFrame, orders: DataFrame,
                   daily: DataFrame, cohorts: DataFrame, start: dt.date, end: dt.date
                   ) -> DataFrame:
    """One row holding every check's failure count, from one aggregate per input table."""
    keyed_purchase = (F.col("event_name") == "purchase") & F.col("session_key").isNotNull()
    ev = events.agg(
        F.count(F.lit(1)).alias("stage_rows"),
        count_where(F.col("session_key").isNull()).alias("missing_session"),
        count_where((F.col("event_name") == "purchase") & F.col("transaction_id").isNull())
        .alias("missing_tx"),
        count_where(keyed_purchase).alias("keyed_purchases"),
        F.count_distinct(F.when(keyed_purchase, order_key(F.col("user_pseudo_id"),
                                                          F.col("transaction_id"),
                                                          F.col("session_key"))))
        .alias("purchase_keys"))
    src = raw.agg(F.count(F.lit(1)).alias("source_rows"))
    ses = sessions.agg(
        F.count(F.lit(1)).alias("session_rows"),
        F.count_distinct("session_key").alias("session_keys"),
        count_where(~F.col("session_date").between(F.lit(start), F.lit(end)))
        .alias("out_of_range"),
        F.sum("has_product_view").alias("views"), F.sum("has_add_to_cart").alias("carts"),
        F.sum("has_begin_checkout").alias("checkouts"), F.sum("has_purchase").alias("purchases"))
    od = orders.agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count_distinct("order_key").alias("order_keys"),
        count_where(F.col("order_revenue_usd") < 0).alias("negative_revenue"),
        F.sum(F.coalesce("order_revenue_usd", F.lit(0.0))).alias("order_revenue"),
        count_where(F.coalesce("order_revenue_usd", F.lit(0.0)) == 0).alias("zero_revenue"))
    dm = daily.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in (
        ("sessions", "mart_sessions"), ("revenue_usd", "mart_revenue"),
        ("transactions", "mart_transactions"))])
    co = cohorts.agg(count_where(F.col("observed_purchaser_retention_rate") > 1)
                     .alias("retention_above_one"))
    # Six single-row aggregates: the cross joins combine one row each.
    one = src.crossJoin(ev).crossJoin(ses).crossJoin(od).crossJoin(dm).crossJoin(co)
    c = F.col
    funnel_broken = (c("carts") > c("views")) | (c("checkouts") > c("carts")) \
        | (c("purchases") > c("checkouts"))
    counts = {
        "source_to_stage_event_count": F.abs(c("source_rows") - c("stage_rows")),
        "session_primary_key_unique": c("session_rows") - c("session_keys"),
        "order_primary_key_unique": c("order_rows") - c("order_keys"),
        "session_dates_in_expected_range": c("out_of_range"),
        "nonnegative_order_revenue": c("negative_revenue"),
        "orders_reconcile_to_governed_order_keys": F.abs(c("order_rows") - c("purchase_keys")),
        "daily_mart_sessions_reconcile": F.abs(c("mart_sessions") - c("session_rows")),
        "daily_mart_revenue_reconciles_to_orders":
            F.when(F.abs(c("mart_revenue") - c("order_revenue")) > REVENUE_TOLERANCE, 1)
            .otherwise(0),
        "daily_mart_transactions_reconcile_to_orders":
            F.abs(c("mart_transactions") - c("order_rows")),
        "cohort_retention_not_above_one": c("retention_above_one"),
        "events_missing_session_id": c("missing_session"),
        "purchase_events_missing_transaction_id": c("missing_tx"),
        "duplicate_purchase_event_rows": c("keyed_purchases") - c("purchase_keys"),
        "governed_orders_zero_revenue": c("zero_revenue"),
        "aggregate_funnel_ordering": F.when(funnel_broken, 1).otherwise(0),
    }
    return one.select(*[v.cast("bigint").alias(k) for k, v in counts.items()])


def dq_results(measures: DataFrame) -> DataFrame:
    """The audit: one row per check with run time, severity, failure count, status, expectation."""
    entries = F.array(*[F.struct(F.lit(name).alias("check_name"), F.lit(sev).alias("severity"),
                                 F.col(name).alias("failure_count"),
                                 F.lit(text).alias("expectation"))
                        for name, sev, text in CHECKS])
    audit = measures.select(F.inline(entries))
    status = F.when(F.col("failure_count") == 0, "PASS") \
        .when(F.col("severity") == "WARN", "WARN").otherwise("FAIL")
    return audit.select(F.current_timestamp().alias("tested_at"), "check_name", "severity",
                        "failure_count", status.alias("status"), "expectation")


class PublishBlocked(RuntimeError):
    """An ERROR check failed, so nothing downstream may be published."""


def audit_order(dq: DataFrame) -> DataFrame:
    """FAIL first, then WARN, then PASS, and by check name within each."""
    rank = F.when(F.col("status") == "FAIL", 1).when(F.col("status") == "WARN", 2).otherwise(3)
    return dq.orderBy(rank, "check_name")


def publish_gate(dq: DataFrame, audit_name: str = "dq_results") -> DataFrame:
    """Raise if any ERROR check did not pass; otherwise return the sorted audit.

    Only one count reaches the driver.
    """
    blocked = dq.where((F.col("severity") == "ERROR") & ~F.coalesce(F.col("status") == "PASS",
                                                                   F.lit(False))).count()
    if blocked:
        raise PublishBlocked(f"publish validation failed: {blocked} blocking check(s) did not "
                             f"pass; inspect {audit_name}")
    return audit_order(dq)
