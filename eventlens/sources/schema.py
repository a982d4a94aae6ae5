"""Declared schemas for the nested event export and its rule tables.

Reading with a declared schema (instead of inferring) keeps every shard on one layout and lets
Parquet prune nested fields: only the struct fields listed here are read from disk.
"""

from __future__ import annotations

from pyspark.sql import types as T

PARAM_VALUE = T.StructType([
    T.StructField("string_value", T.StringType()),
    T.StructField("int_value", T.LongType()),
    T.StructField("float_value", T.DoubleType()),
    T.StructField("double_value", T.DoubleType()),
])

ITEM = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("item_brand", T.StringType()),
    T.StructField("item_variant", T.StringType()),
    T.StructField("item_category", T.StringType()),
    T.StructField("item_category2", T.StringType()),
    T.StructField("item_category3", T.StringType()),
    T.StructField("item_category4", T.StringType()),
    T.StructField("item_category5", T.StringType()),
    T.StructField("price_in_usd", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("item_revenue_in_usd", T.DoubleType()),
    T.StructField("item_revenue", T.DoubleType()),
    T.StructField("coupon", T.StringType()),
    T.StructField("item_list_name", T.StringType()),
    T.StructField("item_list_index", T.LongType()),
])

# The item fields that staging carries, in output order.
ITEM_FIELDS = [f.name for f in ITEM.fields][:14]

RAW_EVENT = T.StructType([
    T.StructField("event_date", T.StringType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_params", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", PARAM_VALUE),
    ]))),
    T.StructField("event_previous_timestamp", T.LongType()),
    T.StructField("event_value_in_usd", T.DoubleType()),
    T.StructField("event_bundle_sequence_id", T.LongType()),
    T.StructField("event_server_timestamp_offset", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("user_first_touch_timestamp", T.LongType()),
    T.StructField("device", T.StructType([
        T.StructField("category", T.StringType()),
        T.StructField("mobile_brand_name", T.StringType()),
        T.StructField("operating_system", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("web_info", T.StructType([
            T.StructField("browser", T.StringType()),
            T.StructField("browser_version", T.StringType()),
            T.StructField("hostname", T.StringType()),
        ])),
    ])),
    T.StructField("geo", T.StructType([
        T.StructField("continent", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("city", T.StringType()),
    ])),
    T.StructField("stream_id", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("traffic_source", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("source", T.StringType()),
    ])),
    T.StructField("collected_traffic_source", T.StructType([
        T.StructField("manual_campaign_name", T.StringType()),
        T.StructField("manual_source", T.StringType()),
        T.StructField("manual_medium", T.StringType()),
        T.StructField("gclid", T.StringType()),
    ])),
    T.StructField("ecommerce", T.StructType([
        T.StructField("total_item_quantity", T.LongType()),
        T.StructField("purchase_revenue_in_usd", T.DoubleType()),
        T.StructField("purchase_revenue", T.DoubleType()),
        T.StructField("refund_value_in_usd", T.DoubleType()),
        T.StructField("refund_value", T.DoubleType()),
        T.StructField("shipping_value_in_usd", T.DoubleType()),
        T.StructField("tax_value_in_usd", T.DoubleType()),
        T.StructField("unique_items", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
    ])),
    T.StructField("items", T.ArrayType(ITEM)),
])

CHANNEL_RULES = T.StructType([
    T.StructField("rule_order", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("match_field", T.StringType()),
    T.StructField("match_type", T.StringType()),
    T.StructField("pattern", T.StringType()),
])

FUNNEL_STEPS = T.StructType([
    T.StructField("step_order", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("stage", T.StringType()),
])

COMPARISON_PAIRS = T.StructType([
    T.StructField("comparison_name", T.StringType()),
    T.StructField("dimension", T.StringType()),
    T.StructField("population_a", T.StringType()),
    T.StructField("population_b", T.StringType()),
    T.StructField("unit_of_analysis", T.StringType()),
    T.StructField("interpretation_scope", T.StringType()),
])
