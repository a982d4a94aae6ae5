"""Navigation and journey analyses: inactivity sessions, page transitions, landing pages and
Markov-chain channel attribution.

Every per-browser or per-session ordering goes through ``sequences``, which spreads a busy key
over time buckets, so a crawler-like browser never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.channels import DEFAULT_CHANNEL_RULES, channel_expr
from eventlens.functions.rates import count_where, safe_rate
from eventlens.functions.text import NOT_SET, not_set, page_path
from eventlens.operators.sequences import HOUR_MICROS, time_bucket, with_previous, \
    with_running_sum

INACTIVITY_GAP_MICROS = 30 * 60 * 1_000_000


def inactivity_sessions(events: DataFrame, gap_micros: int = INACTIVITY_GAP_MICROS,
                        bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Sessions rebuilt from inactivity gaps per browser, compared with the tracker's ids.

    Gaps are found on the browser's distinct timestamps (ties never split a session); a gap longer
    than ``gap_micros`` starts a new session, and the running count of starts numbers them.
    """
    ev = events.where(F.col("user_pseudo_id").isNotNull()) \
        .select("user_pseudo_id", "event_ts", "session_key",
                F.unix_micros("event_ts").alias("ts_us"))
    stamps = ev.groupBy("user_pseudo_id", "ts_us").agg(F.min("event_ts").alias("event_ts"))
    bucket = time_bucket(F.col("event_ts"), bucket_micros)
    stamps = with_previous(stamps, ["user_pseudo_id"], ["ts_us"], "ts_us", bucket, "prev_us")
    stamps = stamps.withColumn(
        "is_start", F.when(F.col("prev_us").isNull()
                           | (F.col("ts_us") - F.col("prev_us") > gap_micros), 1).otherwise(0))
    stamps = with_running_sum(stamps, ["user_pseudo_id"], ["ts_us"], "is_start", bucket,
                              "gap_session_index")
    indexed = ev.join(stamps.select("user_pseudo_id", "ts_us", "gap_session_index"),
                      ["user_pseudo_id", "ts_us"], "inner")
    return indexed.groupBy("user_pseudo_id", "gap_session_index").agg(
        F.min("event_ts").alias("start_ts"), F.max("event_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_key").alias("tracker_sessions"),
        count_where(F.col("session_key").isNull()).alias("events_without_session_key")) \
        .withColumn("gap_session_index", F.col("gap_session_index").cast("bigint"))


def _page_views(events: DataFrame) -> DataFrame:
    return events.where((F.col("event_name") == "page_view") & F.col("session_key").isNotNull()
                        & F.col("page_location").isNotNull()) \
        .select("session_key", "event_ts", page_path(F.col("page_location")).alias("page"))


def next_page_transitions(events: DataFrame, bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """How often each page view is followed by each next page view within a session."""
    views = _page_views(events)
    with_prev = with_previous(views, ["session_key"], ["event_ts", "page"], "page",
                              time_bucket(F.col("event_ts"), bucket_micros), "from_page")
    pairs = with_prev.where(F.col("from_page").isNotNull()) \
        .groupBy("from_page", F.col("page").alias("to_page")) \
        .agg(F.count(F.lit(1)).alias("transitions"))
    totals = pairs.groupBy("from_page").agg(F.sum("transitions").alias("leaving"))
    return pairs.join(totals, "from_page").select(
        "from_page", "to_page", "transitions", safe_rate("transitions", "leaving").alias("share"))


def landing_page_performance(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Sessions, engagement, conversion and revenue by the page of the first page view."""
    views = _page_views(events)
    landing = views.groupBy("session_key").agg(
        F.min_by(F.col("page"), F.struct("event_ts", "page")).alias("landing_page"))
    joined = sessions.join(landing, "session_key", "left") \
        .withColumn("landing_page", F.coalesce("landing_page", F.lit(NOT_SET)))
    return joined.groupBy("landing_page").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("is_engaged_session"), F.lit(0)).cast("bigint").alias("engaged_sessions"),
        F.coalesce(F.sum("has_purchase"), F.lit(0)).cast("bigint").alias("purchase_sessions"),
        F.coalesce(F.sum("session_revenue_usd"), F.lit(0.0)).alias("revenue_usd")) \
        .withColumn("session_conversion_rate", safe_rate("purchase_sessions", "sessions"))


def session_scoped_attribution(raw_sessions: DataFrame, sessions: DataFrame,
                               rules: Iterable[tuple] = DEFAULT_CHANNEL_RULES) -> DataFrame:
    """Conversion by the session's own collected source, else its first-user channel.

    ``raw_sessions`` has (session_key, event_ts, collected_traffic_source) per windowed event.
    """
    rec = F.col("collected_traffic_source")
    records = raw_sessions.where(F.col("session_key").isNotNull() & rec.isNotNull()) \
        .groupBy("session_key").agg(F.min_by(rec, F.struct(
            "event_ts", F.coalesce(rec["manual_source"], F.lit("")),
            F.coalesce(rec["manual_medium"], F.lit("")),
            F.coalesce(rec["manual_campaign_name"], F.lit("")),
            F.coalesce(rec["gclid"], F.lit("")))).alias("record"))
    records = records.select("session_key", channel_expr(
        not_set(F.col("record.manual_source")), not_set(F.col("record.manual_medium")), rules)
        .alias("record_channel"))
    joined = sessions.join(records, "session_key", "left")
    return joined.groupBy(F.coalesce("record_channel", "acquisition_channel")
                          .alias("session_channel")).agg(
        F.count(F.lit(1)).alias("sessions"),
        count_where(F.col("record_channel").isNotNull()).alias("sessions_with_record"),
        F.coalesce(F.sum("has_purchase"), F.lit(0)).cast("bigint").alias("purchase_sessions"),
        F.coalesce(F.sum("transaction_count"), F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce(F.sum("session_revenue_usd"), F.lit(0.0)).alias("revenue_usd")) \
        .withColumn("session_conversion_rate", safe_rate("purchase_sessions", "sessions"))


START, CONVERSION, NULL_STATE = "(start)", "(conversion)", "(null)"


def journey_transitions(sessions: DataFrame, bucket_micros: int = 24 * HOUR_MICROS
                        ) -> tuple[DataFrame, DataFrame]:
    """Transition counts between journey states, and journeys touching each channel.

    Per browser, sessions in (session_start_ts, session_key) order form journeys that end after
    each converting session; the rest form one non-converting journey.
    """
    s = sessions.select("user_pseudo_id", "session_key", "session_start_ts",
                        "acquisition_channel", F.col("has_purchase").cast("int").alias("conv"))
    bucket = time_bucket(F.col("session_start_ts"), bucket_micros)
    order = ["session_start_ts", "session_key"]
    s = with_previous(s, ["user_pseudo_id"], order, "conv", bucket, "prev_conv")
    s = with_previous(s, ["user_pseudo_id"], order, "acquisition_channel", bucket, "prev_channel")
    s = with_running_sum(s, ["user_pseudo_id"], order, "conv", bucket, "journey", inclusive=False)
    entering = s.select(
        F.when(F.col("prev_conv").isNull() | (F.col("prev_conv") == 1), F.lit(START))
        .otherwise(F.col("prev_channel")).alias("from_state"),
        F.col("acquisition_channel").alias("to_state"))
    converting = s.where(F.col("conv") == 1).select(
        F.col("acquisition_channel").alias("from_state"), F.lit(CONVERSION).alias("to_state"))
    last = s.groupBy("user_pseudo_id").agg(
        F.max_by(F.struct("conv", "acquisition_channel"), F.struct(*order)).alias("last"))
    dropping = last.where(F.col("last.conv") == 0).select(
        F.col("last.acquisition_channel").alias("from_state"), F.lit(NULL_STATE).alias("to_state"))
    counts = entering.unionByName(converting).unionByName(dropping) \
        .groupBy("from_state", "to_state").agg(F.count(F.lit(1)).alias("n"))
    touching = s.select("user_pseudo_id", "journey", "acquisition_channel").distinct() \
        .groupBy("acquisition_channel").agg(F.count(F.lit(1)).alias("journeys_touching"))
    return counts, touching


def _absorption(states: list[str], probs: dict[tuple[str, str], float],
                removed: str | None = None) -> float:
    """Probability of reaching the conversion state from the start state."""
    transient = [START] + [c for c in states if c not in (START, CONVERSION, NULL_STATE)]
    index = {name: i for i, name in enumerate(transient)}
    q = np.zeros((len(transient), len(transient)))
    r = np.zeros(len(transient))
    for (a, b), p in probs.items():
        if a not in index or a == removed:
            continue
        if b == removed or b == NULL_STATE:
            continue
        if b == CONVERSION:
            r[index[a]] += p
        elif b in index:
            q[index[a], index[b]] += p
    solve = np.linalg.lstsq(np.eye(len(transient)) - q, r, rcond=None)[0]
    return float(solve[index[START]])


def markov_channel_attribution(sessions: DataFrame) -> DataFrame:
    """Conversions credited to channels by their removal effect in a first-order chain.

    The transition counts are aggregated in Spark; only the small state-by-state matrix (a few
    channels plus start, conversion and null) is solved on the driver.
    """
    counts, touching = journey_transitions(sessions)
    # Transition counts and journeys per channel come back in one job: both are bounded by the
    # number of states (a few channels), and the shared session windows are computed once.
    both = counts.select(F.lit("transition").alias("kind"), "from_state", "to_state", "n") \
        .unionByName(touching.select(F.lit("touching").alias("kind"),
                                     F.col("acquisition_channel").alias("from_state"),
                                     F.lit(None).cast("string").alias("to_state"),
                                     F.col("journeys_touching").alias("n")))
    collected = both.collect()
    rows = [r for r in collected if r.kind == "transition"]
    journeys = {r.from_state: r.n for r in collected if r.kind == "touching"}
    totals: dict[str, int] = {}
    for r in rows:
        totals[r.from_state] = totals.get(r.from_state, 0) + r.n
    probs = {(r.from_state, r.to_state): r.n / totals[r.from_state] for r in rows}
    conversions = sum(r.n for r in rows if r.to_state == CONVERSION)
    channels = sorted(({r.to_state for r in rows} | {r.from_state for r in rows})
                      - {START, CONVERSION, NULL_STATE})
    base = _absorption(channels, probs) if rows else 0.0
    effects = {c: ((base - _absorption(channels, probs, removed=c)) / base) if base > 0 else 0.0
               for c in channels}
    total_effect = sum(effects.values())
    result = [(c, int(journeys[c]), float(effects[c]),
               float(conversions * effects[c] / total_effect) if total_effect > 0 else 0.0)
              for c in channels if c in journeys]
    spark: SparkSession = sessions.sparkSession
    return spark.createDataFrame(
        result, "acquisition_channel string, journeys_touching bigint, removal_effect double, "
                "attributed_conversions double")
