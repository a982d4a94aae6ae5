"""Source profiling: coverage, taxonomy, parameter inventory, completeness and telemetry.

Each profile is one aggregate over the windowed raw scan; the parameter inventory explodes only
the ``key`` field of the bag, so the scan reads no parameter values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.keys import order_key, session_key, usable_transaction_id
from eventlens.functions.params import param_value
from eventlens.functions.rates import count_where


def _raw_session_key() -> F.Column:
    return session_key(F.col("user_pseudo_id"), param_value("event_params", "ga_session_id"))


def _blank(c: str) -> F.Column:
    return F.col(c).isNull() | (F.col(c) == "")


def profile_coverage(raw: DataFrame) -> DataFrame:
    """First and last date, events, distinct browsers, sessions and days."""
    d = F.to_date("event_date", "yyyyMMdd")
    return raw.agg(F.min(d).alias("min_event_date"), F.max(d).alias("max_event_date"),
                   F.count(F.lit(1)).alias("event_count"),
                   F.count_distinct("user_pseudo_id").alias("pseudonymous_users"),
                   F.count_distinct(_raw_session_key()).alias("sessions_with_id"),
                   F.count_distinct("event_date").alias("distinct_days"))


def profile_event_taxonomy(raw: DataFrame) -> DataFrame:
    """Events and distinct browsers per event name (NULL is its own row), largest first."""
    return raw.groupBy("event_name").agg(F.count(F.lit(1)).alias("event_count"),
                                         F.count_distinct("user_pseudo_id").alias("users")) \
        .orderBy(F.desc("event_count"), F.asc_nulls_first("event_name"))


def profile_param_inventory(raw: DataFrame) -> DataFrame:
    """Occurrences and distinct event names per parameter key."""
    keys = raw.select("event_name", F.explode(F.col("event_params.key")).alias("parameter_name"))
    return keys.groupBy("parameter_name").agg(
        F.count(F.lit(1)).alias("parameter_occurrences"),
        F.count_distinct("event_name").alias("event_names_using_parameter")) \
        .orderBy(F.desc("parameter_occurrences"), "parameter_name")


def profile_completeness(raw: DataFrame) -> DataFrame:
    """Events missing identity, acquisition, device or geography values."""
    return raw.agg(
        F.count(F.lit(1)).alias("event_count"),
        count_where(F.col("user_pseudo_id").isNull()).alias("events_missing_user_pseudo_id"),
        count_where(param_value("event_params", "ga_session_id").isNull())
        .alias("events_missing_ga_session_id"),
        count_where(_blank("traffic_source.source")).alias("events_missing_acquisition_source"),
        count_where(_blank("traffic_source.medium")).alias("events_missing_acquisition_medium"),
        count_where(_blank("device.category")).alias("events_missing_device_category"),
        count_where(_blank("geo.country")).alias("events_missing_country"))


def profile_purchase_telemetry(raw: DataFrame) -> DataFrame:
    """Purchase rows, unusable ids, distinct transactions and order keys, revenue, duplicates."""
    tx = usable_transaction_id(F.col("ecommerce.transaction_id"))
    user = F.col("user_pseudo_id")
    p = raw.where(F.col("event_name") == "purchase").select(
        tx.alias("tx"), user.alias("user"), _raw_session_key().alias("sk"),
        F.col("ecommerce.purchase_revenue_in_usd").alias("revenue"))
    okey = order_key(F.col("user"), F.col("tx"), F.col("sk"))
    out = p.agg(
        F.count(F.lit(1)).alias("purchase_event_count"),
        count_where(F.col("tx").isNull()).alias("purchases_without_usable_transaction_id"),
        F.count_distinct(F.concat("user", F.lit("|tx|"), "tx"))
        .alias("distinct_customer_transaction_ids"),
        F.count_distinct(okey).alias("governed_order_keys"),
        F.coalesce(F.sum(F.coalesce("revenue", F.lit(0.0))), F.lit(0.0))
        .alias("purchase_event_revenue_usd"),
        count_where(F.col("revenue").isNull()).alias("purchases_missing_revenue"),
        count_where(F.col("revenue") < 0).alias("purchases_with_negative_revenue"))
    return out.withColumn("duplicate_purchase_event_rows",
                          F.col("purchase_event_count") - F.col("governed_order_keys"))


def profile_daily_funnel_coverage(raw: DataFrame) -> DataFrame:
    """Daily counts of the four funnel events per shard date, in date order."""
    name = F.col("event_name")
    return raw.groupBy(F.to_date("event_date", "yyyyMMdd").alias("event_date")).agg(
        count_where(name == "view_item").alias("view_item_events"),
        count_where(name == "add_to_cart").alias("add_to_cart_events"),
        count_where(name == "begin_checkout").alias("begin_checkout_events"),
        count_where(name == "purchase").alias("purchase_events")).orderBy("event_date")


REPORTING_OFFSET_HOURS = -8
MICROS_PER_DAY = 86_400_000_000


def reporting_day(ts_micros: F.Column, offset_hours: int = REPORTING_OFFSET_HOURS) -> F.Column:
    """The calendar day of an epoch-microsecond instant in a fixed-offset reporting zone.

    Integer arithmetic, so the result does not depend on the session time zone.
    """
    shifted = ts_micros + F.lit(offset_hours * 3_600_000_000)
    return F.date_from_unix_date(F.floor(shifted / F.lit(MICROS_PER_DAY)).cast("int"))


def shard_freshness(daily: DataFrame, intraday: DataFrame) -> DataFrame:
    """Rows, latest event time, late and early rows per (source, shard date)."""
    def per_shard(df: DataFrame, source: str) -> DataFrame:
        shard = F.to_date("event_date", "yyyyMMdd")
        day = reporting_day(F.col("event_timestamp"))
        return df.groupBy(shard.alias("event_date")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.timestamp_micros(F.max("event_timestamp")).alias("max_event_ts"),
            count_where(day < shard).alias("late_rows"),
            count_where(day > shard).alias("early_rows")).withColumn("source", F.lit(source))

    d = per_shard(daily, "daily")
    i = per_shard(intraday, "intraday")
    daily_dates = d.select("event_date", F.lit(True).alias("has_daily"))
    i = i.join(daily_dates, "event_date", "left") \
        .withColumn("superseded", F.coalesce("has_daily", F.lit(False))).drop("has_daily")
    d = d.withColumn("superseded", F.lit(False))
    cols = ["source", "event_date", "rows", "max_event_ts", "late_rows", "early_rows", "superseded"]
    return d.select(*cols).unionByName(i.select(*cols))
