"""Results do not depend on row order or partitioning; replays never add orders."""

from __future__ import annotations

from pyspark.sql import functions as F

import oracle
from eventlens.operators import orders, sessions, staging


def test_partitioning_does_not_change_facts(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/site_events.parquet")
    results = []
    for n in (1, 7):
        shuffled = raw.repartition(n, F.rand(seed=n))
        ev = staging.stg_events(shuffled)
        od = orders.dedup_orders(ev)
        results.append([tuple(r) for r in sessions.fct_sessions(ev, od).collect()])
    assert not oracle.diff(results[0], results[1], digits=12)


def test_replaying_purchases_never_adds_orders(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/site_events.parquet")
    ev = staging.stg_events(raw)
    purchases = ev.where(F.col("event_name") == "purchase")
    replayed = ev.unionByName(purchases)
    base = orders.dedup_orders(ev)
    again = orders.dedup_orders(replayed)
    assert base.count() == again.count()
    assert base.agg(F.sum("order_revenue_usd")).first()[0] == \
        again.agg(F.sum("order_revenue_usd")).first()[0]


def test_empty_input_does_not_raise(spark):
    from events import raw_frame
    ev = staging.stg_events(raw_frame(spark, []))
    od = orders.dedup_orders(ev)
    assert sessions.fct_sessions(ev, od).count() == 0
