"""Mergeable partial aggregates of sessions and orders.

Each staged event becomes a one-row partial; ``combine_*`` merges any bag of partials of the same
key (from one event, one shard, one micro-batch or many) into one, and is associative and
commutative. That is what lets shards and stream batches be merged in any order, and a repeated
batch be replaced instead of added: the state is the set of per-batch partials, and the current
value of a key is the combination of its partials.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.channels import DEFAULT_CHANNEL_RULES
from eventlens.functions.rates import flag
from eventlens.operators.orders import with_order_key
from eventlens.operators.sessions import EVENT_COUNTS, EVENT_FLAGS, FIRST_TOUCH, label_sessions

# Hash buckets of the browser id that partition order state; raise it with the data volume.
USER_BUCKETS = 8


def session_day(session_key: Column) -> Column:
    """The UTC day of the session start encoded in the key's trailing session id (epoch seconds).

    It never changes for a key, so a session's rows always live in one day partition.
    """
    sid = F.regexp_extract(session_key, r"\.(-?[0-9]+)$", 1).try_cast("bigint")
    return F.date_from_unix_date(F.floor(sid / F.lit(86_400)).cast("int"))


def user_bucket(user: Column, buckets: int = USER_BUCKETS) -> Column:
    """A stable hash bucket of a browser id."""
    return F.pmod(F.xxhash64(user), F.lit(buckets)).cast("int")


# -- sessions ----------------------------------------------------------------------------------
def session_event_partials(events: DataFrame, *by: str) -> DataFrame:
    """One partial per keyed staged event, with the columns ``by``."""
    name = F.col("event_name")
    ev = events.where(F.col("session_key").isNotNull())
    return ev.select(
        *by, "session_key", "user_pseudo_id",
        F.col("event_date").alias("session_date"),
        F.col("event_ts").alias("session_start_ts"),
        F.col("event_ts").alias("session_end_ts"),
        F.col("ga_session_number").alias("session_number"),
        F.struct(*FIRST_TOUCH).alias("first_touch"),
        F.struct("event_ts", *[F.coalesce(c, F.lit("")).alias(c) for c in FIRST_TOUCH])
        .alias("first_touch_order"),
        F.lit(1).cast("bigint").alias("event_count"),
        F.coalesce("engagement_time_msec", F.lit(0)).cast("bigint").alias("engagement_msec"),
        flag(F.col("session_engaged") == 1).alias("is_engaged_session"),
        *[flag(name == e).alias(c) for c, e in EVENT_FLAGS],
        *[flag(name == e).alias(c) for c, e in EVENT_COUNTS],
    )


def combine_sessions(partials: DataFrame, *by: str) -> DataFrame:
    """Merge partials per session key and the columns ``by``."""
    return partials.where("session_key is not null").groupBy("session_key", *by).agg(
        F.any_value("user_pseudo_id").alias("user_pseudo_id"),
        F.min("session_date").alias("session_date"),
        F.min("session_start_ts").alias("session_start_ts"),
        F.max("session_end_ts").alias("session_end_ts"),
        F.max("session_number").alias("session_number"),
        F.min_by("first_touch", "first_touch_order").alias("first_touch"),
        F.min("first_touch_order").alias("first_touch_order"),
        F.sum("event_count").alias("event_count"),
        F.sum("engagement_msec").alias("engagement_msec"),
        F.max("is_engaged_session").alias("is_engaged_session"),
        *[F.max(c).alias(c) for c, _ in EVENT_FLAGS],
        *[F.sum(c).alias(c) for c, _ in EVENT_COUNTS],
    )


# -- orders ------------------------------------------------------------------------------------
def order_event_partials(events: DataFrame, *by: str) -> DataFrame:
    """One partial per keyed purchase event, with the columns ``by``."""
    p = with_order_key(events.where((F.col("event_name") == "purchase")
                                    & F.col("session_key").isNotNull()))
    return p.select(
        *by, "order_key", "order_key_source",
        F.struct(F.col("transaction_id"), F.col("event_ts").alias("order_ts"),
                 F.col("event_date").alias("order_date"), F.col("user_pseudo_id"),
                 F.col("session_key")).alias("context"),
        F.struct("event_ts", "user_pseudo_id", "session_key", "event_date", "transaction_id")
        .alias("context_order"),
        F.col("purchase_revenue_usd").alias("order_revenue_usd"),
        F.col("total_item_quantity").alias("item_quantity"),
        F.col("unique_items"),
    )


def combine_orders(partials: DataFrame, *by: str) -> DataFrame:
    """Merge partials per order key and the columns ``by``."""
    return partials.where("order_key is not null").groupBy("order_key", *by).agg(
        F.any_value("order_key_source").alias("order_key_source"),
        F.min_by("context", "context_order").alias("context"),
        F.min("context_order").alias("context_order"),
        F.max("order_revenue_usd").alias("order_revenue_usd"),
        F.max("item_quantity").alias("item_quantity"),
        F.max("unique_items").alias("unique_items"),
    )


def flat_orders(orders_state: DataFrame) -> DataFrame:
    """Combined order partials as deduplicated order rows."""
    return orders_state.select(
        "order_key", "order_key_source",
        *[F.col(f"context.{c}").alias(c) for c in ["transaction_id", "order_ts", "order_date",
                                                   "user_pseudo_id", "session_key"]],
        "order_revenue_usd", "item_quantity", "unique_items")


def session_credit(orders: DataFrame) -> DataFrame:
    """Orders and revenue per credited session from deduplicated order rows."""
    return orders.groupBy("session_key").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(F.coalesce("order_revenue_usd", F.lit(0.0))).alias("session_revenue_usd"))


def finalize_sessions(state: DataFrame, credit: DataFrame,
                      rules: Iterable[tuple] = DEFAULT_CHANNEL_RULES) -> DataFrame:
    """Combined session partials and their order credit as session-fact rows."""
    joined = state.join(credit, "session_key", "left").withColumns({
        "transaction_count": F.coalesce("transaction_count", F.lit(0)).cast("bigint"),
        "session_revenue_usd": F.coalesce("session_revenue_usd", F.lit(0.0)).cast("double"),
        "engagement_time_seconds": F.col("engagement_msec") / F.lit(1000.0),
    })
    return label_sessions(joined, rules)


def sequence_user_orders(orders: DataFrame) -> DataFrame:
    """Order number within each browser by (order_ts, order_key)."""
    w = Window.partitionBy("user_pseudo_id").orderBy("order_ts", "order_key")
    return orders.withColumn("order_number_observed", F.row_number().over(w).cast("bigint"))
