"""The session fact: one row per browser-scoped tracker session.

The rollup is one grouped aggregate keyed by ``session_key`` alone (the browser is implied by the
key), so its output is already hash-partitioned on the key that the order credit joins on. The
first-touch record is taken whole from one earliest event with ``min_by`` over a struct, which
keeps that row's NULLs and aggregates partially before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.channels import DEFAULT_CHANNEL_RULES, channel_expr
from eventlens.functions.rates import flag
from eventlens.functions.text import not_set
from eventlens.operators.orders import orders_by_session

FIRST_TOUCH = ["acquisition_source", "acquisition_medium", "acquisition_campaign",
               "device_category", "operating_system", "browser", "country", "region"]

# (output column, event name) for each presence flag.
EVENT_FLAGS = [
    ("has_session_start", "session_start"),
    ("has_product_view", "view_item"),
    ("has_add_to_cart", "add_to_cart"),
    ("has_view_cart", "view_cart"),
    ("has_begin_checkout", "begin_checkout"),
    ("has_add_shipping_info", "add_shipping_info"),
    ("has_add_payment_info", "add_payment_info"),
    ("has_purchase", "purchase"),
]

EVENT_COUNTS = [
    ("page_view_count", "page_view"),
    ("product_view_event_count", "view_item"),
    ("add_to_cart_event_count", "add_to_cart"),
]

FCT_SESSION_COLUMNS = [
    "session_key", "user_pseudo_id", "session_date", "session_start_ts", "session_end_ts",
    "session_number", "event_count", "engagement_time_seconds", "is_engaged_session",
    *[c for c, _ in EVENT_FLAGS], *[c for c, _ in EVENT_COUNTS], "transaction_count",
    "session_revenue_usd", "user_type", *FIRST_TOUCH, "acquisition_channel",
]


def session_rollup(events: DataFrame) -> DataFrame:
    """Bounds, number, counts, engagement, flags and the first-touch record per session."""
    name = F.col("event_name")
    # Ties on the earliest time are broken on the values themselves (NULL and '' alike, as both
    # become '(not set)'), so the record is deterministic.
    first_touch = F.min_by(F.struct(*FIRST_TOUCH),
                           F.struct("event_ts", *[F.coalesce(c, F.lit("")) for c in FIRST_TOUCH]))
    aggs = [
        F.any_value("user_pseudo_id").alias("user_pseudo_id"),
        F.min("event_date").alias("session_date"),
        F.min("event_ts").alias("session_start_ts"),
        F.max("event_ts").alias("session_end_ts"),
        F.max("ga_session_number").alias("session_number"),
        first_touch.alias("first_touch"),
        F.count(F.lit(1)).alias("event_count"),
        (F.sum(F.coalesce("engagement_time_msec", F.lit(0))) / F.lit(1000.0))
        .alias("engagement_time_seconds"),
        F.max(flag(F.col("session_engaged") == 1)).alias("is_engaged_session"),
        *[F.max(flag(name == e)).alias(c) for c, e in EVENT_FLAGS],
        *[F.count_if(F.coalesce(name == e, F.lit(False))).alias(c) for c, e in EVENT_COUNTS],
    ]
    return events.where(F.col("session_key").isNotNull()).groupBy("session_key").agg(*aggs)


def user_type(session_number: F.Column) -> F.Column:
    """Session 1 is new, above 1 returning, anything else (NULL) unknown."""
    return F.when(session_number == 1, F.lit("New Session")) \
        .when(session_number > 1, F.lit("Returning Session")) \
        .otherwise(F.lit("Unknown Session"))


def label_sessions(rollup: DataFrame, channel_rules: Iterable[tuple] = DEFAULT_CHANNEL_RULES
                   ) -> DataFrame:
    """User type, '(not set)'-filled first-touch values and channel from the ordered rules."""
    labelled = rollup.withColumns({c: not_set(F.col(f"first_touch.{c}")) for c in FIRST_TOUCH}) \
        .withColumn("user_type", user_type(F.col("session_number")))
    return labelled.withColumn(
        "acquisition_channel",
        channel_expr(F.col("acquisition_source"), F.col("acquisition_medium"), channel_rules))


def fct_sessions(events: DataFrame, orders: DataFrame,
                 channel_rules: Iterable[tuple] = DEFAULT_CHANNEL_RULES) -> DataFrame:
    """The session fact. ``orders`` are the deduplicated orders of the same events.

    Orders are reduced to one row per session before the join, and sessions without orders get 0.
    """
    credit = orders.select("session_key", "order_revenue_usd")
    joined = session_rollup(events).join(orders_by_session(credit), "session_key", "left")
    joined = joined.withColumns({
        "transaction_count": F.coalesce("transaction_count", F.lit(0)).cast("bigint"),
        "session_revenue_usd": F.coalesce("session_revenue_usd", F.lit(0.0)).cast("double"),
    })
    return label_sessions(joined, channel_rules).select(*FCT_SESSION_COLUMNS)
