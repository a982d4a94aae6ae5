"""Incremental merges, streams and extract manifests against their batch or exact counterparts."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import oracle
from eventlens.operators import staging
from eventlens.operators import orders as dedup
from eventlens.operators import sessions as facts
from eventlens.plans import incremental
from eventlens.plans.build import Build
from eventlens.sources import shards
from eventlens.streaming import jobs as streaming

# A week of shards that holds orders.
START, END = dt.date(2023, 11, 10), dt.date(2023, 11, 16)


def _rows(df, columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_daily_merges_in_any_order_equal_the_batch_facts(spark, data_dir, scratch_dir):
    source = f"{data_dir}/sf0.001"
    b = Build(spark, source, START, END)
    events = b.source_path("site_events")
    days = incremental.shard_dates(spark, events, START, END)
    assert len(days) >= 4
    # Dates arrive out of order and one date is replayed: late rows and repeats must not matter.
    arrival = days[::-1][:2] + days[:-2] + [days[0]]
    sessions_store = incremental.KeyedStore(f"{scratch_dir}/sessions")
    orders_store = incremental.KeyedStore(f"{scratch_dir}/orders")
    incremental.apply_shards(spark, events, sessions_store, arrival,
                             incremental.merge_session_batch, rules=b.channel_rules)
    incremental.apply_shards(spark, events, orders_store, arrival, incremental.merge_order_batch)

    got = _rows(incremental.read_sessions(spark, sessions_store), incremental.SESSION_COLUMNS)
    want = _rows(b.fct_sessions, incremental.SESSION_COLUMNS)
    assert len(got) == len(want) > 0
    assert not oracle.diff(got, want, digits=6)
    got = _rows(incremental.read_orders(spark, orders_store), incremental.ORDER_COLUMNS)
    want = _rows(b.fct_orders, incremental.ORDER_COLUMNS)
    assert len(got) == len(want) > 0
    assert not oracle.diff(got, want, digits=6)


def test_streams_end_equal_to_the_batch_facts(spark, data_dir, scratch_dir):
    source = f"{data_dir}/sf0.001"
    b = Build(spark, source)
    # An export in part files: the stream must read the folder's files, whatever their names.
    spark.read.parquet(f"{source}/site_events.parquet").repartition(3) \
        .write.parquet(f"{scratch_dir}/site_events.parquet")
    folder = f"{scratch_dir}/site_events*.parquet"
    sessions = streaming.stream_session_rollup(
        spark, folder, f"{scratch_dir}/s", f"{scratch_dir}/s_ck", b.channel_rules)
    assert not oracle.diff(_rows(sessions, incremental.SESSION_COLUMNS),
                           _rows(b.fct_sessions, incremental.SESSION_COLUMNS), digits=6)
    orders = streaming.stream_order_dedup(spark, folder, f"{scratch_dir}/o", f"{scratch_dir}/o_ck")
    assert not oracle.diff(_rows(orders, incremental.ORDER_COLUMNS),
                           _rows(b.fct_orders, incremental.ORDER_COLUMNS), digits=6)
    # A restart with nothing new changes nothing.
    again = streaming.stream_order_dedup(spark, folder, f"{scratch_dir}/o", f"{scratch_dir}/o_ck")
    assert again.count() == orders.count()


def test_dates_load_one_by_one_from_one_pass_over_the_export(spark, data_dir, scratch_dir, monkeypatch):
    events, table = f"{data_dir}/sf0.001/site_events.parquet", f"{scratch_dir}/stg_events"
    days = incremental.shard_dates(spark, events, START, END)
    scans, scan = [], shards.scan_event_shards
    monkeypatch.setattr(shards, "scan_event_shards", lambda *args: scans.append(args) or scan(*args))
    # The dates arrive out of order, and some of them again.
    for delivery, due in enumerate((days[::-1], days[1:3])):
        incremental.load_shards(spark, events, due, table, f"{scratch_dir}/arrived/{delivery}")
    assert len(scans) == 2
    want = staging.stg_events(scan(spark, events, START, END))
    got = spark.read.parquet(table).select(*want.columns)
    assert got.schema == want.schema and got.count() == want.count() > 0
    assert got.exceptAll(want).isEmpty()
    assert os.listdir(f"{scratch_dir}/arrived") == []


def test_reruns_merge_only_new_or_changed_shards(spark, data_dir, scratch_dir):
    source = f"{data_dir}/sf0.001"
    b = Build(spark, source, START, END)
    events = b.source_path("site_events")
    store = incremental.KeyedStore(f"{scratch_dir}/orders")
    first = incremental.apply_new_shards(spark, events, store, START, END,
                                         incremental.merge_order_batch)
    assert first == incremental.shard_dates(spark, events, START, END)
    assert incremental.apply_new_shards(spark, events, store, START, END,
                                        incremental.merge_order_batch) == []

    # A copy of the export where one shard gains a repeated row: only that date is pending.
    raw = spark.read.parquet(events)
    day = first[2]
    repeated = raw.where(raw.event_date == day.strftime("%Y%m%d")).limit(1)
    copy = f"{scratch_dir}/site_events.parquet"
    raw.unionByName(repeated).write.parquet(copy)
    assert list(incremental.pending_shards(spark, copy, store.loaded_shards, START, END)) == [day]


def test_a_redelivered_shard_that_lost_rows_equals_the_batch_facts(spark, data_dir, scratch_dir):
    b = Build(spark, f"{data_dir}/sf0.001", START, END)
    raw = spark.read.parquet(b.source_path("site_events"))
    raw = raw.where(raw.event_date.between("20231110", "20231116"))
    first, second = f"{scratch_dir}/first.parquet", f"{scratch_dir}/second.parquet"
    raw.write.parquet(first)
    buyer = raw.where("event_name = 'purchase' and user_pseudo_id is not null").first()
    raw.where(~((raw.event_date == buyer.event_date) &
                raw.user_pseudo_id.eqNullSafe(buyer.user_pseudo_id))).write.parquet(second)
    sessions = incremental.KeyedStore(f"{scratch_dir}/sessions")
    orders = incremental.KeyedStore(f"{scratch_dir}/orders")
    for source in (first, second):
        incremental.apply_new_shards(spark, source, sessions, START, END,
                                     incremental.merge_session_batch, rules=b.channel_rules)
        incremental.apply_new_shards(spark, source, orders, START, END,
                                     incremental.merge_order_batch)
    staged = staging.stg_events(spark.read.parquet(second))
    want_orders = dedup.dedup_orders(staged)
    got = incremental.read_orders(spark, orders)
    assert sorted(r.order_key for r in got.collect()) == \
        sorted(r.order_key for r in want_orders.collect())
    want = facts.fct_sessions(staged, want_orders, b.channel_rules)
    assert not oracle.diff(_rows(incremental.read_sessions(spark, sessions),
                                 incremental.SESSION_COLUMNS),
                           _rows(want, incremental.SESSION_COLUMNS), digits=6)
