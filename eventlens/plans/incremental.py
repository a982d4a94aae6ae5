"""Incremental maintenance of the staged events, session fact and order fact.

Loads replace whole shard-date partitions, so a rerun of a date is idempotent. Session and order
merges keep a log of per-batch partial aggregates: a batch (a shard date or a stream micro-batch)
writes its partials into partitions named after it, so repeating a batch replaces them, and since
partials combine in any order the merge order does not matter. After each batch only the keys it
touched are recombined and upserted into the keyed tables, whose partitions (session start day,
browser hash bucket) never change for a key.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.channels import DEFAULT_CHANNEL_RULES
from eventlens.operators import rollups, staging
from eventlens.sources import shards
from eventlens.sources.tables import (ensure_checkpoint_dir, overwrite_partitions, path_exists,
                                      read_parquet_if_any, read_partitions, remove_own_folder,
                                      upsert_partitions)

SESSION_COLUMNS = ["session_key", "user_pseudo_id", "session_date", "session_start_ts",
                   "session_end_ts", "session_number", "event_count", "has_purchase",
                   "transaction_count", "session_revenue_usd", "user_type", "acquisition_channel"]

ORDER_COLUMNS = ["order_key", "order_key_source", "transaction_id", "order_ts", "order_date",
                 "user_pseudo_id", "session_key", "order_revenue_usd", "order_number_observed"]


@dataclass(frozen=True)
class KeyedStore:
    """The folders of one incrementally maintained set of tables."""

    root: str

    @property
    def session_partials(self) -> str:
        return f"{self.root}/session_partials"

    @property
    def order_partials(self) -> str:
        return f"{self.root}/order_partials"

    @property
    def sessions(self) -> str:
        return f"{self.root}/sessions"

    @property
    def orders(self) -> str:
        return f"{self.root}/orders"

    @property
    def loaded_shards(self) -> str:
        return f"{self.root}/loaded_shards"


# -- shard-date loads --------------------------------------------------------------------------
#: Files over which a large date is spread when it arrives.
DATE_FILES = 16


def load_shard(spark: SparkSession, arrived_path: str, day: dt.date, table_path: str) -> None:
    """Replace exactly one date's partition of the staged table by the date's rows that arrived."""
    overwrite_partitions(read_partitions(spark, arrived_path, "event_date", [day]), table_path, ["event_date"])


def load_shards(spark: SparkSession, events_path: str, days: Sequence[dt.date], table_path: str,
                arrived_path: str) -> None:
    """Load shard dates one by one into the staged table, each replacing its own partition.

    An export need not be sorted by date, so looking for one date can mean reading all of it. It is
    read once: the dates due are staged into a new folder, ``arrived_path``, divided by date, and
    each load opens only its own date there. A large date lies in several files, which its load reads
    side by side. The folder is removed afterwards.
    """
    if path_exists(spark, arrived_path):
        raise FileExistsError(arrived_path)
    staged = staging.stg_events(_scan_dates(spark, events_path, days))
    try:
        staged.repartition("event_date", F.pmod(F.xxhash64("event_ts"), F.lit(DATE_FILES))) \
            .write.partitionBy("event_date").parquet(arrived_path)
        for day in days:
            load_shard(spark, arrived_path, day, table_path)
    finally:
        remove_own_folder(spark, arrived_path)


def _scan_dates(spark: SparkSession, events_path: str, days: Sequence[dt.date]) -> DataFrame:
    """The raw events of some shard dates, in one pass."""
    raw = shards.scan_event_shards(spark, events_path, min(days), max(days))
    return raw.where(F.col("event_date").isin([shards.shard_suffix(day) for day in days]))


def shard_dates(spark: SparkSession, events_path: str, start: dt.date, end: dt.date
                ) -> list[dt.date]:
    """The shard dates present in the window (one small row per calendar day)."""
    raw = shards.scan_event_shards(spark, events_path, start, end)
    days = raw.select(F.to_date("event_date", "yyyyMMdd").alias("d")).distinct().collect()
    return sorted(r.d for r in days)


# -- partial logs --------------------------------------------------------------------------------
def _values(df: DataFrame, column: str) -> list:
    """The distinct values of a partition column in a batch: a few days or buckets."""
    return [r[0] for r in df.select(column).distinct().collect() if r[0] is not None]


def _batch_partials(spark: SparkSession, path: str, batches: Sequence[str]) -> DataFrame | None:
    """The partials that some batches wrote, read back from their own partition folders."""
    try:
        return spark.read.option("basePath", path) \
            .parquet(f"{path}/*/batch={{{','.join(batches)}}}")
    except AnalysisException:
        return None


def _replace_partials(spark: SparkSession, path: str, parts: DataFrame, partition: str, key: str,
                      batches: Sequence[str], context: list[str]) -> DataFrame | None:
    """Replace all partials of ``batches`` by ``parts``; return old and new ones' ``context``.

    A partition that a batch no longer fills gets a row without key, so nothing old remains in it.
    """
    old = _batch_partials(spark, path, batches)
    if old is not None:
        ensure_checkpoint_dir(spark)
        old = old.select(partition, "batch", *context).distinct().checkpoint(eager=True)
        parts = parts.unionByName(old.select(partition, "batch").distinct(),
                                  allowMissingColumns=True)
    overwrite_partitions(parts, path, [partition, "batch"])
    new = _batch_partials(spark, path, batches)
    if new is None:
        return None
    new = new.select(partition, "batch", *context)
    return (new if old is None else new.unionByName(old)).where(F.col(key).isNotNull())


def write_session_partials(spark: SparkSession, store: KeyedStore, staged: DataFrame,
                           batches: Sequence[str]) -> DataFrame | None:
    parts = rollups.combine_sessions(rollups.session_event_partials(staged, "batch"), "batch") \
        .withColumn("session_day", rollups.session_day(F.col("session_key")))
    return _replace_partials(spark, store.session_partials, parts, "session_day", "session_key",
                             batches, ["session_key"])


def write_order_partials(spark: SparkSession, store: KeyedStore, staged: DataFrame,
                         batches: Sequence[str]) -> DataFrame | None:
    parts = rollups.combine_orders(rollups.order_event_partials(staged, "batch"), "batch") \
        .withColumn("user_bucket", rollups.user_bucket(F.col("context.user_pseudo_id")))
    return _replace_partials(spark, store.order_partials, parts, "user_bucket", "order_key",
                             batches, ["order_key", "context"])


def _in_batches(staged: DataFrame, batch: str | Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Staged events with their ``batch``: one name for all, or a column that has the names given."""
    if isinstance(batch, str):
        return staged.withColumn("batch", F.lit(batch)), [batch]
    return staged, list(batch)


def _order_log(spark: SparkSession, store: KeyedStore, buckets: list) -> DataFrame | None:
    return read_partitions(spark, store.order_partials, "user_bucket", buckets) if buckets \
        else None


def _flat_order_state(log: DataFrame) -> DataFrame:
    return rollups.flat_orders(rollups.combine_orders(log.drop("user_bucket", "batch")))


def merge_order_batch(spark: SparkSession, store: KeyedStore, staged: DataFrame,
                      batch: str | Sequence[str]) -> None:
    """Merge one or more batches of staged events into the order table.

    Every order of a browser with an order in the batch is re-sequenced, since a new or moved
    order can shift the numbers of that browser's later orders.
    """
    mine = write_order_partials(spark, store, *_in_batches(staged, batch))
    if mine is None:
        return
    buckets = _values(mine, "user_bucket")
    log = _order_log(spark, store, buckets)
    if log is None:
        return
    users = mine.select(F.col("context.user_pseudo_id").alias("user_pseudo_id")).distinct()
    orders = _flat_order_state(log).join(users, "user_pseudo_id", "left_semi")
    rows = rollups.sequence_user_orders(orders) \
        .withColumn("user_bucket", rollups.user_bucket(F.col("user_pseudo_id")))
    upsert_partitions(rows.select(*ORDER_COLUMNS, "user_bucket"), store.orders, "order_key",
                      "user_bucket", buckets, mine.select("order_key"))


def merge_session_batch(spark: SparkSession, store: KeyedStore, staged: DataFrame,
                        batch: str | Sequence[str],
                        rules: Iterable[tuple] = DEFAULT_CHANNEL_RULES) -> None:
    """Merge one or more batches of staged events into the session table (with order credit).

    Affected sessions are those with events in the batch plus those whose order credit may have
    moved: the first-row sessions of the batch's orders before and after the batch.
    """
    staged, batches = _in_batches(staged, batch)
    sessions_in = write_session_partials(spark, store, staged, batches)
    orders_in = write_order_partials(spark, store, staged, batches)
    if sessions_in is None:
        return
    affected = sessions_in.select("session_key")
    order_buckets = _values(orders_in, "user_bucket") if orders_in is not None else []
    log = _order_log(spark, store, order_buckets)
    if log is not None:
        touched = log.join(orders_in.select("order_key"), "order_key", "left_semi")
        before = _flat_order_state(touched.where(~F.col("batch").isin(batches)))
        after = _flat_order_state(touched)
        affected = affected.unionByName(orders_in.select("context.session_key")) \
            .unionByName(before.select("session_key")) \
            .unionByName(after.select("session_key"))
    affected = affected.distinct().withColumns({
        "session_day": rollups.session_day(F.col("session_key")),
        "user_bucket": rollups.user_bucket(F.regexp_extract("session_key", r"^(.*)\.[^.]*$", 1)),
    })
    # One small collect gives both the day partitions and the browser buckets involved.
    spots = affected.select("session_day", "user_bucket").distinct().collect()
    days = sorted({r.session_day for r in spots if r.session_day is not None})
    credit_buckets = sorted({r.user_bucket for r in spots})
    slog = read_partitions(spark, store.session_partials, "session_day", days)
    if slog is None:
        return
    keys = affected.select("session_key")
    state = rollups.combine_sessions(slog.join(keys, "session_key", "left_semi")
                                     .drop("session_day", "batch"))
    credit_log = _order_log(spark, store, credit_buckets)
    if credit_log is None:
        credit = spark.createDataFrame([], "session_key string, transaction_count bigint, "
                                           "session_revenue_usd double")
    else:
        credit = rollups.session_credit(_flat_order_state(credit_log)
                                        .join(keys, "session_key", "left_semi"))
    rows = rollups.finalize_sessions(state, credit, rules) \
        .withColumn("session_day", rollups.session_day(F.col("session_key")))
    upsert_partitions(rows.select(*SESSION_COLUMNS, "session_day"), store.sessions,
                      "session_key", "session_day", days, keys)


SESSION_SCHEMA = ("session_key string, user_pseudo_id string, session_date date, "
                  "session_start_ts timestamp, session_end_ts timestamp, session_number bigint, "
                  "event_count bigint, has_purchase bigint, transaction_count bigint, "
                  "session_revenue_usd double, user_type string, acquisition_channel string")
ORDER_SCHEMA = ("order_key string, order_key_source string, transaction_id string, "
                "order_ts timestamp, order_date date, user_pseudo_id string, session_key string, "
                "order_revenue_usd double, order_number_observed bigint")


def _read_or_empty(spark: SparkSession, path: str, columns: list[str], schema: str) -> DataFrame:
    """The table at ``path``, or no rows of its schema when no batch has written it yet."""
    table = read_parquet_if_any(spark, path)
    if table is None:
        return spark.createDataFrame([], schema)
    return table.select(*columns).where(F.col(columns[0]).isNotNull())


def read_sessions(spark: SparkSession, store: KeyedStore) -> DataFrame:
    return _read_or_empty(spark, store.sessions, SESSION_COLUMNS, SESSION_SCHEMA)


def read_orders(spark: SparkSession, store: KeyedStore) -> DataFrame:
    return _read_or_empty(spark, store.orders, ORDER_COLUMNS, ORDER_SCHEMA)


def apply_shards(spark: SparkSession, events_path: str, store: KeyedStore,
                 days: Sequence[dt.date], merge, **kwargs) -> None:
    """Run ``merge`` for each shard date, each date as its own batch."""
    for day in days:
        staged = staging.stg_events(shards.scan_event_shards(spark, events_path, day, day))
        merge(spark, store, staged, day.strftime("%Y%m%d"), **kwargs)


def shard_fingerprints(spark: SparkSession, events_path: str, start: dt.date, end: dt.date
                       ) -> dict[dt.date, tuple[int, int]]:
    """Rows and an order-free content checksum of every shard date in the window.

    One aggregate pass over the window; the result has one row per calendar day. The checksum is
    the sum of each row's 64-bit hash, so it changes when a shard gains, loses or alters rows
    (repeated rows included) but not when its files are reordered.
    """
    raw = shards.scan_event_shards(spark, events_path, start, end)
    rows = raw.groupBy(F.to_date("event_date", "yyyyMMdd").alias("shard_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.xxhash64(*[x for c in raw.columns for x in (F.col(c).isNull(), F.col(c))]).cast("decimal(38,0)")).alias("checksum")).collect()
    return {r.shard_date: (int(r.rows), int(r.checksum)) for r in rows}


def pending_shards(spark: SparkSession, events_path: str, log_path: str, start: dt.date,
                   end: dt.date) -> dict[dt.date, tuple[int, int]]:
    """Shard dates in the window that are new or changed since the log at ``log_path``."""
    current = shard_fingerprints(spark, events_path, start, end)
    log = read_parquet_if_any(spark, log_path)
    done = {} if log is None else {
        r.shard_date: (int(r.rows), int(r.checksum))
        for r in log.select("shard_date", "rows", "checksum").collect()}
    return {d: fp for d, fp in sorted(current.items()) if done.get(d) != fp}


def log_shards(spark: SparkSession, log_path: str,
               applied: dict[dt.date, tuple[int, int]]) -> None:
    """Record the dates applied with their fingerprints, replacing only those dates' entries."""
    if not applied:
        return
    entries = spark.createDataFrame(
        [(day, rows, Decimal(checksum)) for day, (rows, checksum) in applied.items()],
        "shard_date date, rows bigint, checksum decimal(38,0)")
    overwrite_partitions(entries.withColumn("day", F.col("shard_date")), log_path, ["day"])


def apply_new_shards(spark: SparkSession, events_path: str, store: KeyedStore, start: dt.date,
                     end: dt.date, merge, **kwargs) -> list[dt.date]:
    """Merge every shard date that is new or changed since it was last merged; return them.

    Each date is a batch of its own, which a later delivery replaces; the dates that are due are
    merged in one pass over the export. They are logged when it is done: a stop before that only
    means that they merge again on the next run, which is idempotent.
    """
    pending = pending_shards(spark, events_path, store.loaded_shards, start, end)
    if pending:
        days = list(pending)
        names = [day.strftime("%Y%m%d") for day in days]
        staged = staging.stg_events(_scan_dates(spark, events_path, days)) \
            .withColumn("batch", F.date_format("event_date", "yyyyMMdd"))
        merge(spark, store, staged, names, **kwargs)
        log_shards(spark, store.loaded_shards, pending)
    return list(pending)
