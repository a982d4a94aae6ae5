"""Ordered per-browser and per-session work against pandas brute force.

Small time buckets force many bucket edges, where the stitched windows must agree with a plain
sort of each browser's or session's rows.
"""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventlens.functions.text import page_path
from eventlens.operators import journeys, staging

GAP = pd.Timedelta(minutes=30)


@pytest.fixture(scope="module")
def events(spark, data_dir):
    return staging.stg_events(spark.read.parquet(f"{data_dir}/odd/site_events.parquet"))


@pytest.mark.parametrize("bucket_minutes", [10, 60])
def test_inactivity_sessions_match_brute_force(events, bucket_minutes):
    got = journeys.inactivity_sessions(events, bucket_micros=bucket_minutes * 60 * 1_000_000) \
        .toPandas()
    ev = events.where(F.col("user_pseudo_id").isNotNull()) \
        .select("user_pseudo_id", "event_ts", "session_key").toPandas()
    stamps = ev[["user_pseudo_id", "event_ts"]].drop_duplicates() \
        .sort_values(["user_pseudo_id", "event_ts"])
    gap = stamps.groupby("user_pseudo_id").event_ts.diff()
    stamps["gap_session_index"] = (gap.isna() | (gap > GAP)).astype(int) \
        .groupby(stamps.user_pseudo_id).cumsum()
    full = ev.merge(stamps, on=["user_pseudo_id", "event_ts"])
    want = full.groupby(["user_pseudo_id", "gap_session_index"]).agg(
        start_ts=("event_ts", "min"), end_ts=("event_ts", "max"), events=("event_ts", "size"),
        tracker_sessions=("session_key", "nunique"),
        events_without_session_key=("session_key", lambda s: int(s.isna().sum()))).reset_index()
    key = ["user_pseudo_id", "gap_session_index"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    assert len(got) == len(want)
    for c in ["gap_session_index", "events", "tracker_sessions", "events_without_session_key"]:
        assert got[c].astype(int).tolist() == want[c].astype(int).tolist(), c
    assert (pd.to_datetime(got.start_ts) == pd.to_datetime(want.start_ts)).all()


@pytest.mark.parametrize("bucket_minutes", [1, 60])
def test_next_page_transitions_match_brute_force(events, bucket_minutes):
    got = journeys.next_page_transitions(events, bucket_micros=bucket_minutes * 60 * 1_000_000) \
        .toPandas()
    views = events.where((F.col("event_name") == "page_view") & F.col("session_key").isNotNull()
                         & F.col("page_location").isNotNull()) \
        .select("session_key", "event_ts", page_path(F.col("page_location")).alias("page")) \
        .toPandas().sort_values(["session_key", "event_ts", "page"])
    views["from_page"] = views.groupby("session_key").page.shift()
    pairs = views.dropna(subset=["from_page"]).groupby(["from_page", "page"]).size() \
        .rename("transitions").reset_index().rename(columns={"page": "to_page"})
    key = ["from_page", "to_page"]
    got = got.sort_values(key).reset_index(drop=True)
    want = pairs.sort_values(key).reset_index(drop=True)
    assert got[key].values.tolist() == want[key].values.tolist()
    assert got.transitions.astype(int).tolist() == want.transitions.astype(int).tolist()
    shares = got.groupby("from_page").share.sum()
    assert shares.to_numpy() == pytest.approx([1.0] * len(shares))
