"""RFM groups, purchase propensity and the weekly forecast against brute force and held-out data.

Every row here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.operators import models

D = dt.date


def test_rfm_measures_and_planted_groups(spark):
    as_of = D(2024, 1, 31)
    rows = []
    # Three well separated groups: recent big spenders, lapsed one-timers, mid repeaters.
    for i in range(6):
        rows.append((f"big{i}", D(2024, 1, 30), 6, 900.0 + i))
    for i in range(6):
        rows.append((f"lapsed{i}", D(2023, 11, 2), 1, 10.0 + i))
    for i in range(5):
        rows.append((f"mid{i}", D(2023, 12, 20), 3, 150.0 + i))
    rows.append(("null_revenue", D(2023, 11, 3), 1, None))  # odd row: revenue unknown
    customers = spark.createDataFrame(
        rows, "user_pseudo_id string, last_observed_purchase_date date, transaction_count bigint, "
              "observed_revenue_usd double")
    out = models.rfm_customer_clusters(customers, as_of, k=3).toPandas()

    assert sorted(out.user_pseudo_id) == sorted(r[0] for r in rows)
    by_user = out.set_index("user_pseudo_id")
    for user, last, orders, revenue in rows:
        assert by_user.loc[user, "recency_days"] == (as_of - last).days
        assert by_user.loc[user, "frequency_orders"] == orders
        assert by_user.loc[user, "monetary_usd"] == (revenue or 0.0)
    # Planted groups come back whole, numbered by descending mean revenue.
    for prefix in ("big", "lapsed", "mid"):
        assert out[out.user_pseudo_id.str.startswith(prefix)].cluster.nunique() == 1
    assert by_user.loc["big0", "cluster"] == 1
    assert by_user.loc["mid0", "cluster"] == 2
    assert by_user.loc["null_revenue", "cluster"] == by_user.loc["lapsed0", "cluster"] == 3
    # Group statistics equal a recomputation from the assigned rows.
    stats = out.groupby("cluster").agg(n=("user_pseudo_id", "size"), m=("monetary_usd", "mean"),
                                       r=("recency_days", "mean"))
    for c, s in stats.iterrows():
        g = out[out.cluster == c].iloc[0]
        assert g.cluster_browsers == s.n
        assert g.cluster_mean_monetary_usd == pytest.approx(s.m)
        assert g.cluster_mean_recency_days == pytest.approx(s.r)


def _weekly_sessions(spark, weeks):
    """Sessions giving each Monday week ``(monday, days, revenue, sessions, purchases)``."""
    rows = []
    for monday, days, revenue, sessions, purchases in weeks:
        for s in range(sessions):
            day = monday + dt.timedelta(days=s % days)
            rows.append((day, revenue / sessions, 1 if s < purchases else 0))
    return spark.createDataFrame(
        rows, "session_date date, session_revenue_usd double, has_purchase int")


def test_weekly_forecast_matches_least_squares(spark):
    first = D(2024, 1, 1)
    revenue = [100.0, 130.0, 150.0, 185.0, 210.0, 260.0, 240.0]
    purchases = [2, 3, 3, 4, 5, 5, 6]
    weeks = [(first + dt.timedelta(weeks=i), 7, r, 50, p)
             for i, (r, p) in enumerate(zip(revenue, purchases))]
    weeks.append((first + dt.timedelta(weeks=7), 2, 999.0, 10, 9))  # odd row: a partial week
    out = models.weekly_revenue_forecast(_weekly_sessions(spark, weeks), D(2024, 2, 20),
                                         horizon_weeks=2, holdout_weeks=2).toPandas()

    assert list(out.period) == ["train"] * 5 + ["holdout"] * 2 + ["partial", "forecast",
                                                                    "forecast"]
    x = np.arange(7, dtype=float)
    conv = np.array(purchases) / 50.0
    b_tr, a_tr = np.polyfit(x[:5], revenue[:5], 1)
    b_all, a_all = np.polyfit(x, revenue, 1)
    cb_all, ca_all = np.polyfit(x, conv, 1)
    fitted = out[out.period.isin(["train", "holdout"])]
    assert fitted.predicted_revenue_usd.tolist() == pytest.approx(list(a_tr + b_tr * x))
    held = fitted[fitted.period == "holdout"]
    mape = np.mean(np.abs(held.predicted_revenue_usd - held.revenue_usd) / held.revenue_usd)
    assert out.holdout_revenue_mape.iloc[0] == pytest.approx(mape)
    future = out[out.period == "forecast"]
    assert future.week_start.tolist() == [D(2024, 2, 26), D(2024, 3, 4)]
    fx = np.array([8.0, 9.0])
    assert future.predicted_revenue_usd.tolist() == pytest.approx(list(a_all + b_all * fx))
    assert future.predicted_session_conversion_rate.tolist() == pytest.approx(
        list(np.clip(ca_all + cb_all * fx, 0, 1)))


def test_propensity_holdout_separates_buyers(spark):
    start = dt.datetime(2024, 1, 1, 9, 0)
    sessions, events = [], []
    for i in range(240):
        day = D(2024, 1, 1) + dt.timedelta(days=i % 30)
        t0 = dt.datetime.combine(day, start.time()) + dt.timedelta(minutes=i)
        key = f"u{i}.{i}"
        carts = i % 3 == 0          # early cart adds: the signal
        bought = carts and i % 9 != 0 or i % 31 == 0
        device = None if i % 50 == 0 else ("mobile" if i % 2 else "desktop")  # odd: NULL device
        sessions.append((key, day, device, "Organic Search", "New Session", "Android", 1, t0,
                         1 if bought else 0))
        events.append((key, t0, "page_view", 1000))
        if carts:
            events.append((key, t0 + dt.timedelta(seconds=20), "add_to_cart", 500))
        if bought:
            events.append((key, t0 + dt.timedelta(seconds=400), "purchase", None))
        # Late behaviour (after the early window) never feeds a feature.
        events.append((key, t0 + dt.timedelta(seconds=300), "view_item", 100))
    sessions_df = spark.createDataFrame(
        sessions, "session_key string, session_date date, device_category string, "
                  "acquisition_channel string, user_type string, operating_system string, "
                  "session_number bigint, session_start_ts timestamp, has_purchase int")
    events_df = spark.createDataFrame(
        events, "session_key string, event_ts timestamp, event_name string, "
                "engagement_time_msec bigint")

    feats = models.early_session_features(events_df, sessions_df).toPandas().set_index(
        "session_key")
    assert feats.loc["u3.3", "early_add_to_carts"] == 1
    assert feats.loc["u3.3", "early_product_views"] == 0
    assert feats.loc["u1.1", "early_events"] == 1

    out = models.purchase_propensity(events_df, sessions_df, holdout_from=D(2024, 1, 22)) \
        .toPandas()
    assert len(out) == 240 and out.session_key.is_unique
    assert set(out.split) == {"train", "holdout"}
    assert (out.split == "holdout").sum() == sum(1 for s in sessions if s[1] >= D(2024, 1, 22))
    assert out.purchase_probability.between(0, 1).all()
    holdout = out[out.split == "holdout"]
    # Held-out ranking: brute-force AUC over all buyer / non-buyer pairs.
    pos = holdout[holdout.purchased == 1].purchase_probability.to_numpy()
    neg = holdout[holdout.purchased == 0].purchase_probability.to_numpy()
    auc = np.mean([(p > n) + 0.5 * (p == n) for p in pos for n in neg])
    assert auc > 0.85
    assert holdout.split_auc_roc.iloc[0] == pytest.approx(auc, abs=1e-6)
    assert holdout.split_sessions.iloc[0] == len(holdout)


def test_propensity_reads_events_and_sessions_once(spark):
    read = {name: spark.sparkContext.accumulator(0) for name in ("events", "sessions")}

    def counted(df, rows):
        def count(batches):
            for batch in batches:
                rows.add(batch.num_rows)
                yield batch
        return df.mapInArrow(count, df.schema)

    ids = spark.range(60).select(
        F.concat(F.lit("s"), "id").alias("session_key"), F.date_add(F.lit(D(2024, 1, 1)), (F.col("id") % 30).cast("int")).alias("session_date"),
        *[F.lit("x").alias(c) for c in models.CONTEXT_CATEGORIES], F.lit(1).cast("bigint").alias("session_number"),
        F.timestamp_seconds(F.col("id")).alias("session_start_ts"), (F.col("id") % 4 == 0).cast("int").alias("has_purchase"))
    events = ids.select("session_key", F.col("session_start_ts").alias("event_ts"), F.lit("page_view").alias("event_name"),
                        F.lit(5).cast("bigint").alias("engagement_time_msec"))
    out = models.purchase_propensity(counted(events, read["events"]), counted(ids, read["sessions"]), holdout_from=D(2024, 1, 22))
    assert out.count() == 60
    assert {name: rows.value for name, rows in read.items()} == {"events": 60, "sessions": 60}
