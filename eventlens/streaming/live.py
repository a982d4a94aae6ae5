"""Live reports: carts left behind, and purchases with the product views that led to them.

Both keep the rows that later ones can still concern in a table of their own and forget the rest. The
export arrives shard by shard, and a row counts when its event lies within two days of its shard date;
so once a shard has arrived, no event older than two days before it can come. Rows may arrive in any
order within that rule. All files found at a start form one batch, as a backlog may mix its dates.

Every batch reads what the one before it kept and writes its results under its own number. A batch
that is repeated after a stop thus replaces its results instead of reporting twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import not_set
from eventlens.operators.journeys import INACTIVITY_GAP_MICROS
from eventlens.operators.sequences import time_bucket, with_previous, with_running_sum
from eventlens.operators.staging import event_core_columns
from eventlens.sources import shards
from eventlens.sources.publications import newest_complete
from eventlens.sources.tables import ensure_checkpoint_dir
from eventlens.streaming.jobs import drain, event_stream

COUNTED_DAYS = 2
MATCHED_HOURS = 24
ALL_FILES = 2**31 - 1
#: From what was kept (None at first), new rows and the oldest instant still to come: reports, and what to keep.
Step = Callable[[DataFrame | None, DataFrame, dt.datetime], tuple[DataFrame, DataFrame]]


def counted_events(raw: DataFrame) -> DataFrame:
    """Raw events of known browsers with ``event_ts`` and ``day``, within two days of their shard date."""
    core = event_core_columns(raw)
    rows = raw.where(F.col("user_pseudo_id").isNotNull()).withColumns({"event_ts": core["event_ts"], "day": core["event_date"]})
    midnight = F.unix_micros(F.to_timestamp(F.concat("event_date", F.lit("+00:00")), "yyyyMMddXXX"))
    return rows.where(F.abs(F.unix_micros("event_ts") - midnight) <= COUNTED_DAYS * 86_400_000_000)


def follow(spark: SparkSession, source: str, root: str, checkpoint: str, prepare: Callable[[DataFrame], DataFrame], step: Step,
           start: dt.date, end: dt.date) -> tuple[DataFrame | None, DataFrame | None]:
    """Process every new file of the export; return all reports so far and the rows that are kept."""

    def settle(batch: DataFrame, number: int) -> None:
        days = batch.agg(F.max(F.to_date("event_date", "yyyyMMdd"))).first()[0]
        if days is None:
            return
        oldest = dt.datetime.combine(days, dt.time(), dt.UTC) - dt.timedelta(days=COUNTED_DAYS)
        before = newest_complete(batch.sparkSession, f"{root}/kept/before-{number:012d}")
        kept = batch.sparkSession.read.parquet(before) if before else None
        reports, keep = step(kept, prepare(counted_events(batch)), oldest)
        reports.write.mode("overwrite").parquet(f"{root}/reports/batch={number}")
        keep.write.mode("overwrite").parquet(f"{root}/kept/before-{number + 1:012d}")

    ensure_checkpoint_dir(spark)
    stream = shards.in_window(event_stream(spark, source, ALL_FILES), start, end)
    drain(stream.writeStream.foreachBatch(settle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    kept = newest_complete(spark, f"{root}/kept/before-*")
    return (spark.read.parquet(f"{root}/reports").drop("batch"), spark.read.parquet(kept)) if kept else (None, None)


# -- carts left behind -----------------------------------------------------------------------
def cart_moments(events: DataFrame) -> DataFrame:
    """One row a browser and instant: whether it bought, whether it filled a cart, and with which products."""
    cart = F.coalesce(F.col("event_name") == "add_to_cart", F.lit(False))
    ids = F.filter(F.coalesce("items.item_id", F.array()), lambda i: i.isNotNull() & ~i.isin("", "(not set)"))
    rows = events.select("user_pseudo_id", "event_ts", cart.alias("cart"), F.coalesce(F.col("event_name") == "purchase", F.lit(False)).alias("bought"),
                         F.when(cart, ids).otherwise(F.array().cast("array<string>")).alias("item_ids"))
    return _merged(rows)


def _merged(moments: DataFrame) -> DataFrame:
    return moments.groupBy("user_pseudo_id", "event_ts").agg(
        F.max("cart").alias("cart"), F.max("bought").alias("bought"), F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"))


def with_visits(moments: DataFrame) -> DataFrame:
    """``moments`` with the number of the browser's visit that each belongs to."""
    bucket, user = time_bucket(F.col("event_ts")), ["user_pseudo_id"]
    rows = with_previous(moments, user, ["event_ts"], "event_ts", bucket, "previous_ts")
    gap = F.unix_micros("event_ts") - F.unix_micros("previous_ts")
    starts = F.when(F.col("previous_ts").isNull() | (gap > INACTIVITY_GAP_MICROS), 1).otherwise(0)
    return with_running_sum(rows.withColumn("_starts", starts), user, ["event_ts"], "_starts", bucket, "visit").drop("previous_ts", "_starts")


def abandoned(moments: DataFrame) -> DataFrame:
    """Visits with a filled cart and no purchase."""
    visits = moments.groupBy("user_pseudo_id", "visit").agg(
        F.min("event_ts").alias("visit_start_ts"), F.max("event_ts").alias("visit_end_ts"), F.max(F.when(F.col("cart"), F.col("event_ts"))).alias("last_cart_ts"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"), F.max("bought").alias("bought"))
    return visits.where(F.col("last_cart_ts").isNotNull() & ~F.col("bought")).drop("visit", "bought")


def settle_carts(kept: DataFrame | None, fresh: DataFrame, oldest: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Visits that no event from ``oldest`` on can extend are reported and forgotten; the others stay."""
    moments = with_visits(_merged(kept.union(fresh)) if kept is not None else fresh)
    ends = moments.groupBy("user_pseudo_id", "visit").agg(F.max("event_ts").alias("_end"))
    over = F.unix_micros("_end") + INACTIVITY_GAP_MICROS < F.unix_micros(F.lit(oldest))
    moments = moments.join(ends.select("user_pseudo_id", "visit", over.alias("_over")), ["user_pseudo_id", "visit"]).checkpoint()
    return abandoned(moments.where("_over")), moments.where("not _over").select(*fresh.columns)


def live_abandoned_carts(spark: SparkSession, source: str, root: str, checkpoint: str, start: dt.date = shards.DEFAULT_WINDOW[0],
                         end: dt.date = shards.DEFAULT_WINDOW[1]) -> DataFrame:
    """Every visit that left a cart so far; visits still open count as if they ended now."""
    reports, kept = follow(spark, source, root, checkpoint, cart_moments, settle_carts, start, end)
    if kept is None:
        return abandoned(with_visits(cart_moments(counted_events(shards.no_events(spark)))))
    return reports.union(abandoned(with_visits(kept)).select(*reports.columns))


# -- purchases and the views before them -----------------------------------------------------
def views_and_purchases(events: DataFrame) -> DataFrame:
    """Distinct instants at which a browser saw or bought something of a category."""
    wanted = events.where(F.col("event_name").isin("view_item", "purchase"))
    return wanted.select("user_pseudo_id", "event_ts", (F.col("event_name") == "purchase").alias("bought"), F.explode("items.item_category").alias("category")) \
        .select("user_pseudo_id", not_set(F.col("category")).alias("item_category"), "event_ts", "bought").distinct()


def matches(rows: DataFrame) -> DataFrame:
    """Purchases with the views of the 24 hours up to them. Both meet by day, so that no browser's history is paired whole."""
    day: Column = F.floor(F.unix_micros("event_ts") / (MATCHED_HOURS * 3_600_000_000))
    keys = ["user_pseudo_id", "item_category"]
    views = rows.where("not bought").select(*keys, F.col("event_ts").alias("view_ts"), F.col("fresh").alias("fresh_view"), day.alias("_day"))
    bought = rows.where("bought").select(*keys, F.col("event_ts").alias("purchase_ts"), "fresh", F.explode(F.array(day, day - 1)).alias("_day"))
    apart = F.unix_micros("purchase_ts") - F.unix_micros("view_ts")
    return bought.join(views, [*keys, "_day"]).where(apart.between(0, MATCHED_HOURS * 3_600_000_000) & (F.col("fresh") | F.col("fresh_view"))) \
        .select(*keys, "purchase_ts", "view_ts", (apart / 3_600_000_000).alias("hours_before_purchase"))


def match_purchases(kept: DataFrame | None, fresh: DataFrame, oldest: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Matches that involve a new row are reported at once; rows that nothing to come can match are forgotten."""
    rows = fresh.withColumn("fresh", F.lit(True))
    if kept is not None:
        rows = rows.join(kept, fresh.columns, "left_anti").union(kept.withColumn("fresh", F.lit(False)))
    rows = rows.checkpoint()
    last_use = F.unix_micros("event_ts") + F.when(F.col("bought"), 0).otherwise(MATCHED_HOURS * 3_600_000_000)
    return matches(rows), rows.where(last_use >= F.unix_micros(F.lit(oldest))).drop("fresh")


def live_view_purchase_matches(spark: SparkSession, source: str, root: str, checkpoint: str, start: dt.date = shards.DEFAULT_WINDOW[0],
                               end: dt.date = shards.DEFAULT_WINDOW[1]) -> DataFrame:
    """Every purchase so far with each view of its category in the day before it."""
    reports, _ = follow(spark, source, root, checkpoint, views_and_purchases, match_purchases, start, end)
    if reports is None:
        return matches(views_and_purchases(counted_events(shards.no_events(spark))).withColumn("fresh", F.lit(True)))
    return reports
