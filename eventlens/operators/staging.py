"""Staging: flatten the nested export into typed, one-row-per-event and one-row-per-item tables.

Both operators are a single projection over the scan (plus ``posexplode`` for items), so they run
map-side with no shuffle, and the declared schema lets Parquet read only the nested fields used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.keys import session_key, usable_transaction_id
from eventlens.functions.params import int_or_string_param, param_value
from eventlens.sources.schema import ITEM_FIELDS

STG_EVENT_COLUMNS = [
    "event_date", "event_ts", "event_name", "event_previous_timestamp",
    "event_bundle_sequence_id", "user_pseudo_id", "ga_session_id", "session_key",
    "ga_session_number", "session_engaged", "engagement_time_msec", "page_location",
    "page_referrer", "platform", "device_category", "operating_system", "browser", "country",
    "region", "acquisition_source", "acquisition_medium", "acquisition_campaign",
    "transaction_id", "purchase_revenue_usd", "refund_value_usd", "total_item_quantity",
    "unique_items", "items_in_event",
]


def event_core_columns(raw: DataFrame) -> dict:
    """Typed date, instant, session id and key, and transaction id of each raw row."""
    session_id = param_value("event_params", "ga_session_id", "int_value")
    return {
        "event_date": F.to_date(F.col("event_date"), "yyyyMMdd"),
        "event_ts": F.timestamp_micros(F.col("event_timestamp")),
        "ga_session_id": session_id,
        "session_key": session_key(F.col("user_pseudo_id"), session_id),
        "transaction_id": usable_transaction_id(F.col("ecommerce.transaction_id")),
    }


def stg_events(raw: DataFrame) -> DataFrame:
    """One typed row per raw event; every row is kept, repeats included."""
    core = event_core_columns(raw)
    cols = {
        **core,
        "event_name": F.col("event_name"),
        "event_previous_timestamp": F.col("event_previous_timestamp"),
        "event_bundle_sequence_id": F.col("event_bundle_sequence_id"),
        "user_pseudo_id": F.col("user_pseudo_id"),
        "ga_session_number": param_value("event_params", "ga_session_number"),
        "session_engaged": int_or_string_param("event_params", "session_engaged"),
        "engagement_time_msec": param_value("event_params", "engagement_time_msec"),
        "page_location": param_value("event_params", "page_location", "string_value"),
        "page_referrer": param_value("event_params", "page_referrer", "string_value"),
        "platform": F.col("platform"),
        "device_category": F.col("device.category"),
        "operating_system": F.col("device.operating_system"),
        "browser": F.col("device.web_info.browser"),
        "country": F.col("geo.country"),
        "region": F.col("geo.region"),
        "acquisition_source": F.col("traffic_source.source"),
        "acquisition_medium": F.col("traffic_source.medium"),
        "acquisition_campaign": F.col("traffic_source.name"),
        "purchase_revenue_usd": F.col("ecommerce.purchase_revenue_in_usd"),
        "refund_value_usd": F.col("ecommerce.refund_value_in_usd"),
        "total_item_quantity": F.col("ecommerce.total_item_quantity"),
        "unique_items": F.col("ecommerce.unique_items"),
        "items_in_event": F.size(F.col("items")).cast("bigint"),
    }
    # size() is -1 for a NULL array under legacy settings; pin NULL explicitly.
    cols["items_in_event"] = F.when(F.col("items").isNotNull(), cols["items_in_event"])
    return raw.select(*[cols[c].alias(c) for c in STG_EVENT_COLUMNS])


STG_ITEM_COLUMNS = ["event_date", "event_ts", "event_name", "user_pseudo_id", "session_key",
                    "transaction_id", "item_offset", *ITEM_FIELDS]


def stg_item_events(raw: DataFrame) -> DataFrame:
    """One row per element of ``items``; events with NULL or empty ``items`` give no row.

    The 0-based position is part of an item row's identity. A NULL quantity becomes 1.
    """
    core = event_core_columns(raw)
    exploded = raw.select(
        core["event_date"].alias("event_date"),
        core["event_ts"].alias("event_ts"),
        F.col("event_name"),
        F.col("user_pseudo_id"),
        core["session_key"].alias("session_key"),
        core["transaction_id"].alias("transaction_id"),
        F.posexplode(F.col("items")).alias("item_offset", "item"),
    )
    item_cols = [F.col(f"item.{f}").alias(f) for f in ITEM_FIELDS]
    item_cols[ITEM_FIELDS.index("quantity")] = \
        F.coalesce(F.col("item.quantity"), F.lit(1).cast("bigint")).alias("quantity")
    return exploded.select("event_date", "event_ts", "event_name", "user_pseudo_id",
                           "session_key", "transaction_id",
                           F.col("item_offset").cast("bigint").alias("item_offset"), *item_cols)
