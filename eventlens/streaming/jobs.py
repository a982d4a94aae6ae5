"""Structured Streaming jobs over the event export.

The source is a file stream with the declared schema, so files may arrive in any order and a
restart resumes from the checkpoint's committed offsets. Sinks are exactly-once: the staged
events go to Spark's file sink, whose commit log makes a replayed batch invisible; keyed results
are upserted from ``foreachBatch`` by idempotent merges (a replayed batch rewrites the same
partitions with the same rows). No watermark is set where late rows of any age must count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.channels import DEFAULT_CHANNEL_RULES
from eventlens.operators import staging
from eventlens.plans.incremental import (KeyedStore, merge_order_batch, merge_session_batch,
                                         read_orders, read_sessions)
from eventlens.sources import shards
from eventlens.sources.schema import RAW_EVENT
from eventlens.sources.tables import overwrite_partitions, read_parquet_if_any, upsert_by_key

# Input files of one micro-batch: a stop loses at most this much progress.
FILES_PER_BATCH = 500

STAGED_STREAM_COLUMNS = ["event_date", "event_ts", "event_name", "user_pseudo_id", "session_key",
                         "transaction_id", "purchase_revenue_usd", "items_in_event"]


def event_stream(spark: SparkSession, source: str,
                 max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Raw events arriving as Parquet files at the path or path pattern ``source``."""
    return spark.readStream.format("parquet").schema(RAW_EVENT) \
        .option("maxFilesPerTrigger", max_files_per_trigger).load(source)


def staged_stream(spark: SparkSession, source: str,
                  start: dt.date = shards.DEFAULT_WINDOW[0], end: dt.date = shards.DEFAULT_WINDOW[1],
                  max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    raw = shards.in_window(event_stream(spark, source, max_files_per_trigger),
                           start, end)
    return staging.stg_events(raw)


def drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_stage_events(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int = FILES_PER_BATCH
                        ) -> DataFrame:
    """Stage every windowed event into a Parquet table, exactly once; return the table."""
    q = staged_stream(spark, source, max_files_per_trigger=max_files_per_trigger) \
        .writeStream.format("parquet").option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start(sink)
    drain(q)
    return spark.read.parquet(sink).select(*STAGED_STREAM_COLUMNS)


def stream_session_rollup(spark: SparkSession, source: str, store_root: str, checkpoint: str,
                          rules: Iterable[tuple] = DEFAULT_CHANNEL_RULES,
                          max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Keep the session table current from the event stream; return it after draining."""
    store = KeyedStore(store_root)
    rules = list(rules)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_session_batch(batch.sparkSession, store, batch, f"s{batch_id:012d}", rules)

    q = staged_stream(spark, source, max_files_per_trigger=max_files_per_trigger) \
        .writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    drain(q)
    return read_sessions(spark, store)


def stream_order_dedup(spark: SparkSession, source: str, store_root: str, checkpoint: str,
                       max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Deduplicate the purchase stream into the order table; return it after draining."""
    store = KeyedStore(store_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_order_batch(batch.sparkSession, store, batch, f"s{batch_id:012d}")

    staged = staged_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    q = staged.where((F.col("event_name") == "purchase") & F.col("session_key").isNotNull()) \
        .writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    drain(q)
    return read_orders(spark, store)


DAILY_KPI_COLUMNS = ["event_date", "events", "users", "sessions", "purchase_events",
                     "purchase_revenue_usd"]


def merge_daily_kpi_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: str
                          ) -> None:
    """Write a batch's per-date totals and distinct members, then refresh the touched dates."""
    totals = batch.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == "purchase").alias("purchase_events"),
        F.sum(F.coalesce("purchase_revenue_usd", F.lit(0.0))).alias("revenue"))
    members = batch.select("event_date", F.lit("user").alias("kind"),
                           F.col("user_pseudo_id").alias("member")) \
        .unionByName(batch.select("event_date", F.lit("session").alias("kind"),
                                  F.col("session_key").alias("member"))) \
        .where(F.col("member").isNotNull()).distinct()
    overwrite_partitions(totals.withColumn("batch", F.lit(batch_id)), f"{root}/daily_totals",
                         ["event_date", "batch"])
    overwrite_partitions(members.withColumn("batch", F.lit(batch_id)), f"{root}/daily_members",
                         ["event_date", "batch"])
    dates = totals.select("event_date").distinct()
    all_totals = read_parquet_if_any(spark, f"{root}/daily_totals")
    if all_totals is None:
        return
    t = all_totals.join(dates, "event_date", "left_semi").groupBy("event_date").agg(
        F.sum("events").alias("events"), F.sum("purchase_events").alias("purchase_events"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("purchase_revenue_usd"))
    all_members = read_parquet_if_any(spark, f"{root}/daily_members")
    if all_members is None:
        m = dates.select("event_date", F.lit(0).cast("bigint").alias("users"),
                         F.lit(0).cast("bigint").alias("sessions"))
    else:
        m = all_members.join(dates, "event_date", "left_semi").groupBy("event_date").agg(
            F.count_distinct(F.when(F.col("kind") == "user", F.col("member"))).alias("users"),
            F.count_distinct(F.when(F.col("kind") == "session", F.col("member")))
            .alias("sessions"))
    rows = t.join(m, "event_date", "left").select(
        "event_date", F.col("events").cast("bigint"), F.coalesce("users", F.lit(0)).cast("bigint")
        .alias("users"), F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.col("purchase_events").cast("bigint"), "purchase_revenue_usd") \
        .withColumn("day", F.col("event_date"))
    upsert_by_key(rows, f"{root}/daily_kpis", "event_date", "day")


def stream_daily_kpis(spark: SparkSession, source: str, root: str, checkpoint: str, max_files_per_trigger: int = FILES_PER_BATCH
                      ) -> DataFrame:
    """Running daily counts per shard date, corrected as late rows arrive."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_daily_kpi_batch(batch.sparkSession, root, batch, f"s{batch_id:012d}")

    q = staged_stream(spark, source, max_files_per_trigger=max_files_per_trigger) \
        .writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    drain(q)
    return spark.read.parquet(f"{root}/daily_kpis").select(*DAILY_KPI_COLUMNS)


def stream_hourly_event_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                               max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Event counts per UTC hour and event name, from a one-hour event-time window aggregate.

    The aggregation state lives in the checkpoint's state store; in update mode each batch emits
    the hours it changed, which are upserted into the keyed table (partitioned by day).
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col("window.start").alias("hour_start"), "event_name",
                            F.col("events")).withColumn(
            "day", F.date_from_unix_date(F.floor(F.unix_seconds("hour_start") / 86_400)
                                         .cast("int")))
        if not rows.isEmpty():
            upsert_by_key(rows, table, ["hour_start", "event_name"], "day")

    counts = staged_stream(spark, source, max_files_per_trigger=max_files_per_trigger) \
        .groupBy(F.window("event_ts", "1 hour"), "event_name") \
        .agg(F.count(F.lit(1)).alias("events"))
    q = counts.writeStream.outputMode("update").foreachBatch(upsert) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    drain(q)
    return spark.read.parquet(table).select("hour_start", "event_name", "events")
