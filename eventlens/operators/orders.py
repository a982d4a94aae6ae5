"""Governed orders: purchase events deduplicated to one row per order key, then sequenced.

Deduplication is one grouped aggregate with partial (map-side) aggregation, so a key that fires
many times is combined before the shuffle. Context comes from the key's first row as a whole
record (``min_by`` of a struct), while the measures are each the largest over the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.keys import order_key, order_key_source

ORDER_CONTEXT = ["transaction_id", "order_ts", "order_date", "user_pseudo_id", "session_key"]


def with_order_key(df: DataFrame) -> DataFrame:
    """Adds ``order_key`` and ``order_key_source`` from user, transaction id and session key."""
    tx = F.col("transaction_id")
    return df.withColumns({
        "order_key": order_key(F.col("user_pseudo_id"), tx, F.col("session_key")),
        "order_key_source": order_key_source(tx),
    })


def purchase_events(events: DataFrame) -> DataFrame:
    """Purchases that belong to a session, keyed by order."""
    return with_order_key(events.where((F.col("event_name") == "purchase")
                                       & F.col("session_key").isNotNull()))


def dedup_orders(events: DataFrame) -> DataFrame:
    """One row per order key: first-row context by (event_ts, user, session), largest measures.

    Further ties are broken on the remaining context values so the result is deterministic.
    """
    p = purchase_events(events)
    first = F.min_by(
        F.struct(F.col("transaction_id"), F.col("event_ts").alias("order_ts"),
                 F.col("event_date").alias("order_date"), F.col("user_pseudo_id"),
                 F.col("session_key")),
        F.struct("event_ts", "user_pseudo_id", "session_key", "event_date", "transaction_id"),
    )
    return (p.groupBy("order_key")
            .agg(F.first("order_key_source").alias("order_key_source"),
                 first.alias("first"),
                 F.max("purchase_revenue_usd").alias("order_revenue_usd"),
                 F.max("total_item_quantity").alias("item_quantity"),
                 F.max("unique_items").alias("unique_items"))
            .select("order_key", "order_key_source", *[F.col(f"first.{c}").alias(c)
                                                       for c in ORDER_CONTEXT],
                    "order_revenue_usd", "item_quantity", "unique_items"))


def sequence_orders(orders: DataFrame) -> DataFrame:
    """Per browser: order number, previous order date and days since it, by (order_ts, key)."""
    w = Window.partitionBy("user_pseudo_id").orderBy("order_ts", "order_key")
    prev = F.lag("order_date").over(w)
    return orders.withColumns({
        "order_number_observed": F.row_number().over(w).cast("bigint"),
        "previous_order_date": prev,
    }).withColumn("days_since_previous_order",
                  F.datediff("order_date", "previous_order_date").cast("bigint"))


def orders_by_session(orders: DataFrame) -> DataFrame:
    """Orders and revenue credited to each session (the session of each order's first row)."""
    return orders.groupBy("session_key").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(F.coalesce("order_revenue_usd", F.lit(0.0))).alias("session_revenue_usd"))


ORDER_SESSION_COLUMNS = ["acquisition_channel", "acquisition_source", "acquisition_medium",
                         "acquisition_campaign", "device_category", "operating_system", "browser",
                         "country", "region", "user_type"]

FCT_ORDER_COLUMNS = ["order_key", "order_key_source", "transaction_id", "order_ts", "order_date",
                     "user_pseudo_id", "session_key", "order_revenue_usd", "item_quantity",
                     "unique_items", "order_number_observed", "previous_order_date",
                     "days_since_previous_order", *ORDER_SESSION_COLUMNS]


def fct_orders(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """The order fact: deduplicated, sequenced orders with their session's dimensions.

    Every order's session exists (both come from the same keyed events), so a left join keeps all
    orders. The join is planned as a shuffle join; adaptive execution turns it into a broadcast
    at run time when the order side is measured small.
    """
    dims = sessions.select("session_key", *ORDER_SESSION_COLUMNS)
    return sequence_orders(orders).join(dims, "session_key", "left").select(*FCT_ORDER_COLUMNS)
