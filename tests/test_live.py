"""Live reports over shards that arrive one by one, against plain Python over all rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from events import event, item, raw_frame

from eventlens.streaming import live

FIRST = dt.datetime(2023, 11, 1)
HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def days():
    """Eight made-up shards with late, repeated and far too late rows."""
    r, shards = random.Random(4), [[] for _ in range(8)]
    for day in range(8):
        for _ in range(60):
            at = FIRST + dt.timedelta(days=day, minutes=r.choice([0, 30, 31, 200, 230, 260, 1435]), seconds=r.choice([0, 0, 1]))
            name = r.choice(["page_view", "view_item", "add_to_cart", "purchase", None])
            goods = [item(r.choice(["p1", "p2", "", None]), category=r.choice(["Mugs", "Bags", "", None])) for _ in range(r.randrange(3))]
            shard = day + r.choice([0, 0, 0, 1, 3])
            if shard < 8:
                row = event(r.choice(["u1", "u2", "u3", None]), 1, 1, f"{at:%Y-%m-%d %H:%M:%S}", name, items=goods, shard=f"{FIRST + dt.timedelta(days=shard):%Y%m%d}")
                shards[shard] += [row] * r.choice([1, 1, 2])
    return shards


def run(spark, job, days, folder, per_run):
    """Results after the shards came in runs of ``per_run``."""
    for at in range(0, len(days), per_run):
        raw_frame(spark, [row for day in days[at:at + per_run] for row in day]).coalesce(1).write.parquet(f"{folder}/in/site_events-{at}.parquet")
        found = job(spark, f"{folder}/in/site_events*.parquet", f"{folder}/state", f"{folder}/offsets").collect()
    return found


def counted(days):
    for row in (row for day in days for row in day):
        at = dt.datetime.fromtimestamp(row["event_timestamp"] / 1e6, dt.UTC).replace(tzinfo=None)
        if row["user_pseudo_id"] and abs(at - dt.datetime.strptime(row["event_date"], "%Y%m%d")) <= 48 * HOUR:
            yield row["user_pseudo_id"], at, row["event_name"], row["items"]


@pytest.mark.parametrize("per_run", [1, 8])
def test_carts_left_behind(spark, days, scratch_dir, per_run):
    visits = {}
    for user, at, name, items in sorted(counted(days), key=lambda x: x[:2]):
        mine = visits.setdefault(user, [])
        if not mine or at - mine[-1][-1][0] > HOUR / 2:
            mine.append([])
        mine[-1].append((at, name, items))
    want = []
    for user, mine in visits.items():
        for visit in mine:
            carts = [x for x in visit if x[1] == "add_to_cart"]
            if carts and all(x[1] != "purchase" for x in visit):
                want.append((user, visit[0][0], visit[-1][0], carts[-1][0], sorted({i["item_id"] for x in carts for i in x[2]} - {None, ""})))
    got = run(spark, live.live_abandoned_carts, days, scratch_dir, per_run)
    assert len(want) > 10 and sorted(tuple(r) for r in got) == sorted(want)


@pytest.mark.parametrize("per_run", [1, 8])
def test_purchases_meet_the_views_of_the_day_before(spark, days, scratch_dir, per_run):
    seen = {(user, i["item_category"] or "(not set)", at, name) for user, at, name, items in counted(days) for i in items}
    want = {(u, c, t, v, (t - v) / HOUR) for u, c, t, n in seen if n == "purchase" for w, d, v, m in seen
            if m == "view_item" and (u, c) == (w, d) and 0 * HOUR <= t - v <= 24 * HOUR}
    got = run(spark, live.live_view_purchase_matches, days, scratch_dir, per_run)
    assert len(got) == len(want) > 10 and {tuple(r) for r in got} == want
