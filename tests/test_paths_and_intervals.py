"""Frequent paths and resampled intervals against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventlens.operators import intervals, paths

DAY = dt.datetime(2024, 1, 1)
EVENT = "session_key string, user_pseudo_id string, event_name string, event_ts timestamp, page_location string"


def holds(visit: list[tuple], path: tuple) -> bool:
    done = dt.datetime.min
    for page in path:
        done = min((t for t, p in visit if p == page and t > done), default=None)
        if done is None:
            return False
    return True


@pytest.mark.parametrize("long_visit", [30, 5])
def test_frequent_paths_equal_trying_every_path(spark, long_visit):
    r, rows = random.Random(5), []
    for s in range(80):
        n = 40 if s < 3 else r.randint(1, 7)  # three long visits, two of them by one browser
        for _ in range(n):
            rows.append((f"s{s}", f"u{max(1, s) % 45}", "page_view", DAY + dt.timedelta(seconds=r.randint(0, 2 * n)), r.choice("AABBCD") + r.choice(["", "?q=1", "#top"])))
    odd = [(None, "x", "page_view", DAY, "A"), ("s1", "u1", "page_view", DAY, None), ("s1", "u1", "scroll", DAY, "Z")]
    visits, browser = defaultdict(list), {}
    for key, user, _, ts, page in rows:
        visits[key].append((ts, page[0]))
        browser[key] = user
    want, level = {}, [(p,) for p in "ABCD"]
    while level:
        level = [(*path, p) for path in level for p in "ABCD"]
        held = {path: [k for k, v in visits.items() if holds(v, path)] for path in level}
        level = [path for path, keys in held.items() if len({browser[k] for k in keys}) >= 6]
        want |= {" > ".join(p): (len(p), len({browser[k] for k in held[p]}), len(held[p])) for p in level}
    events = spark.createDataFrame(rows + rows[:50] + odd, EVENT)
    got = {x.path: (x.pages, x.users, x.sessions) for x in paths.frequent_page_paths(events, 6, long_visit=long_visit).collect()}
    assert got == want and max(n for n, _, _ in want.values()) >= 3
    assert paths.frequent_page_paths(events.limit(0)).count() == 0


def test_paths_are_shuffled_before_the_pages_after_them_are_tried(spark):
    """Each path held meets its visit as one row; what could follow it is many times more."""
    ts = F.timestamp_seconds(F.col("id"))
    held = spark.range(9).select(F.col("id").alias("visit"), F.lit(0).cast("long").alias("path"), ts.alias("done_ts"))
    visit_pages = F.array(*[F.struct(F.lit(p).cast("long").alias("page"), F.array(ts, F.timestamp_seconds(F.col("id") + p)).alias("times")) for p in range(3)])
    visits = spark.range(9).select(F.col("id").alias("visit"), F.col("id").alias("browser"), F.lit(False).alias("is_busy"), visit_pages.alias("pages"))
    steps = spark.range(3).select(F.lit(0).cast("long").alias("path"), F.col("id").alias("next_page"), (F.col("id") + 10).alias("longer"))
    # Hints keep the visits from being sent to every task, as large ones are not.
    longer = paths._extended(held, visits.hint("shuffle_hash"), F.col("longer"), F.broadcast(steps))
    assert sorted((x.visit, x.path) for x in longer.collect()) == [(v, p) for v in range(9) for p in (11, 12)]
    plan = longer._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange hashpartitioning")  # the last step stands first


def test_intervals_equal_sorting_every_resample(spark):
    r, n = random.Random(6), 200
    sessions = [(r.choice("AB"), f"u{r.randrange(40)}", r.choice([None, 0.0, 12.5])) for _ in range(300)] + [("no orders", "u1", None)]
    orders = [(c, f"u{r.randrange(40)}", r.choice([None, 5.0, round(r.uniform(1, 90), 2)])) for c in "AB" for _ in range(150)] + [("one order", "u3", 7.0)]
    sessions.append(("one order", "u3", 7.0))
    users = spark.range(40).select(F.concat(F.lit("u"), "id").alias("u")).withColumn("r", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    times = {(x.u, x.r): x.t for x in users.select("u", "r", intervals.times_drawn(F.col("u"), F.col("r")).alias("t")).collect()}

    def median(rows: list[tuple]) -> float:
        total, run = sum(w for _, w in rows), 0
        return next(v for v, w in sorted(rows) if 2 * (run := run + w) >= total)

    def mean(rows: list[tuple]) -> float:
        return sum(v * w for v, w in rows) / sum(w for _, w in rows)

    frames = (spark.createDataFrame(sessions, "acquisition_channel string, user_pseudo_id string, session_revenue_usd double"),
              spark.createDataFrame(orders, "acquisition_channel string, user_pseudo_id string, order_revenue_usd double"))
    got = {(x.acquisition_channel, x.metric): tuple(x)[2:] for x in intervals.channel_value_intervals(*frames, n).collect()}
    assert len(got) == 4 * 3
    for (channel, metric), (estimate, lower, upper) in got.items():
        of, measure = {"average_order_value_usd": (orders, mean), "median_order_revenue_usd": (orders, median), "revenue_per_session_usd": (sessions, mean)}[metric]
        rows = [(u, v or 0.0) for c, u, v in of if c == channel]
        if not rows:
            assert (estimate, lower, upper) == (None, None, None)
            continue
        assert estimate == pytest.approx(measure([(v, 1) for _, v in rows]))
        drawn = [[(v, times[u, k]) for u, v in rows if times[u, k]] for k in range(n)]
        values = sorted(measure(x) for x in drawn if x)
        for bound, level in ((lower, 0.025), (upper, 0.975)):
            at = level * (len(values) - 1)
            if measure is median:
                assert bound == values[math.ceil(level * len(values)) - 1]
            else:
                assert values[math.floor(at)] - 1e-9 <= bound <= values[math.ceil(at)] + 1e-9


def test_browsers_are_drawn_once_on_average(spark):
    drawn = spark.range(200_000).select(intervals.times_drawn(F.concat(F.lit("u"), F.col("id") % 2000), (F.col("id") / 2000).cast("int")).alias("t"))
    mean, variance, none = drawn.agg(F.avg("t"), F.variance("t"), F.avg((F.col("t") == 0).cast("int"))).first()
    assert (mean, variance, none) == (pytest.approx(1, abs=0.02), pytest.approx(1, abs=0.03), pytest.approx(math.exp(-1), abs=0.01))
