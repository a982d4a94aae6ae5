"""Builders of small raw event tables for hand-computed tests.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventlens.sources.schema import RAW_EVENT

UTC = dt.timezone.utc


def micros(text: str) -> int:
    """'2020-11-01 10:00[:ss]' (UTC) as epoch microseconds."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return int(dt.datetime.strptime(text, fmt).replace(tzinfo=UTC).timestamp() * 1_000_000)


def param(key: str, int_value=None, string_value=None) -> dict:
    return {"key": key, "value": {"string_value": string_value, "int_value": int_value,
                                  "float_value": None, "double_value": None}}


def event(user, session_id, number, time, name, transaction=None, revenue=None, *,
          shard=None, params=None, items=(), source="google", medium="organic",
          campaign="(organic)", device="desktop", country="France", engaged=None,
          engagement_msec=None, page=None, collected=None, refund=None) -> dict:
    """One raw event row; ``params`` are appended after the standard session parameters."""
    ts = micros(time)
    bag = []
    if session_id is not None:
        bag.append(param("ga_session_id", int_value=session_id))
    if number is not None:
        bag.append(param("ga_session_number", int_value=number))
    if engaged is not None:
        bag.append(param("session_engaged", **({"int_value": engaged}
                                               if isinstance(engaged, int)
                                               else {"string_value": engaged})))
    if engagement_msec is not None:
        bag.append(param("engagement_time_msec", int_value=engagement_msec))
    if page is not None:
        bag.append(param("page_location", string_value=page))
    bag.extend(params or [])
    commerce = None
    if transaction is not None or revenue is not None or name in ("purchase", "refund"):
        commerce = {"total_item_quantity": None, "purchase_revenue_in_usd": revenue,
                    "purchase_revenue": revenue, "refund_value_in_usd": refund,
                    "refund_value": refund, "shipping_value_in_usd": None,
                    "tax_value_in_usd": None, "unique_items": None,
                    "transaction_id": transaction}
    return {
        "event_date": shard or dt.datetime.fromtimestamp(ts / 1e6, UTC).strftime("%Y%m%d"),
        "event_timestamp": ts, "event_name": name, "event_params": bag,
        "event_previous_timestamp": None, "event_value_in_usd": None,
        "event_bundle_sequence_id": 1, "event_server_timestamp_offset": None, "user_id": None,
        "user_pseudo_id": user, "user_first_touch_timestamp": None,
        "device": {"category": device, "mobile_brand_name": None, "operating_system": "Linux",
                   "language": "en", "web_info": {"browser": "Firefox", "browser_version": "1",
                                                  "hostname": "shop.test"}},
        "geo": {"continent": "Europe", "country": country, "region": None, "city": None},
        "stream_id": "1", "platform": "WEB",
        "traffic_source": {"name": campaign, "medium": medium, "source": source},
        "collected_traffic_source": collected,
        "ecommerce": commerce,
        "items": list(items) if items is not None else None,
    }


def item(item_id, name="Mug", quantity=1, revenue=None, category="Drinkware", price=10.0):
    return {"item_id": item_id, "item_name": name, "item_brand": "Acme", "item_variant": None,
            "item_category": category, "item_category2": None, "item_category3": None,
            "item_category4": None, "item_category5": None, "price_in_usd": price,
            "price": price, "quantity": quantity, "item_revenue_in_usd": revenue,
            "item_revenue": revenue, "coupon": None, "item_list_name": None,
            "item_list_index": None}


def raw_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_EVENT)


def write_source(spark: SparkSession, folder: str, rows: list[dict], rules_dir: str) -> str:
    """Write ``rows`` as site_events and copy the rule tables into ``folder``."""
    raw_frame(spark, rows).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/site_events.parquet")
    for name in ("channel_rules", "funnel_steps", "comparison_pairs"):
        spark.read.parquet(f"{rules_dir}/{name}.parquet").write.mode("overwrite") \
            .parquet(f"{folder}/{name}.parquet")
    raw_frame(spark, []).write.mode("overwrite").parquet(f"{folder}/intraday_events.parquet")
    return folder


# The thirteen-event case: (user, session id, session number, time, event, transaction, revenue).
HAND_CASE = [
    ("u1", 100, 1, "2020-11-01 10:00", "view_item", None, None),
    ("u1", 100, 1, "2020-11-01 10:00", "add_to_cart", None, None),
    ("u1", 100, 1, "2020-11-01 10:05", "begin_checkout", None, None),
    ("u1", 100, 1, "2020-11-01 10:10", "purchase", "T1", None),
    ("u1", 200, 2, "2020-11-02 09:00", "purchase", "T1", 50.0),
    ("u1", 300, 3, "2020-12-01 09:00", "purchase", "(not set)", 20.0),
    ("u1", 300, 3, "2020-12-01 09:01", "purchase", "", 30.0),
    ("u2", 100, 1, "2020-11-30 23:58", "add_to_cart", None, None),
    ("u2", 100, 1, "2020-11-30 23:59", "view_item", None, None),
    ("u2", 100, 1, "2020-12-01 00:01", "purchase", "T1", None),
    ("u3", 100, None, "2020-11-02 12:00", "view_item", None, None),
    ("u3", 100, None, "2020-11-02 12:01", "add_to_cart", None, None),
    ("u3", None, None, "2020-11-02 12:02", "purchase", "T9", 99.0),
]

HAND_WINDOW = (dt.date(2020, 11, 1), dt.date(2020, 12, 31))


def hand_case_rows() -> list[dict]:
    return [event(*r) for r in HAND_CASE]
