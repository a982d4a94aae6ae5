"""Merging the provisional intraday feed with the final daily shards.

For each shard date the daily rows win whenever the daily export has that date; otherwise the
intraday rows stand in. The choice is a left anti join against the set of daily dates (one row
per calendar day), and the merged table is date-partitioned and written by replacing exactly the
dates present, so a rerun after new daily shards arrive swaps those dates in place and the table
stays readable between runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import staging
from eventlens.sources import shards
from eventlens.sources.tables import overwrite_partitions

INTRADAY_WINDOW = (dt.date(2023, 11, 1), dt.date(2024, 2, 4))

MERGED_COLUMNS = ["event_date", "event_ts", "event_name", "user_pseudo_id", "session_key",
                  "transaction_id", "purchase_revenue_usd", "items_in_event", "source"]


def merged_events(daily_raw: DataFrame, intraday_raw: DataFrame) -> DataFrame:
    """Staged rows of both feeds with ``source``; no date has rows of both."""
    daily = staging.stg_events(daily_raw).withColumn("source", F.lit("daily"))
    daily_dates = daily.select("event_date").distinct()
    # One row per calendar day: small by construction.
    intraday = staging.stg_events(intraday_raw) \
        .join(F.broadcast(daily_dates), "event_date", "left_anti") \
        .withColumn("source", F.lit("intraday"))
    return daily.unionByName(intraday)


def merge_intraday_events(spark: SparkSession, daily_path: str, intraday_path: str, table: str,
                          start: dt.date = INTRADAY_WINDOW[0], end: dt.date = INTRADAY_WINDOW[1]
                          ) -> DataFrame:
    """Upsert the merged feed by shard date into ``table`` and return the table's rows."""
    merged = merged_events(shards.scan_event_shards(spark, daily_path, start, end),
                           shards.scan_event_shards(spark, intraday_path, start, end))
    overwrite_partitions(merged.withColumn("shard", F.col("event_date")), table, ["shard"])
    return spark.read.parquet(table).select(*MERGED_COLUMNS)
