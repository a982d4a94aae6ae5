"""Runnable jobs: each takes a session and the folder holding the source tables.

Jobs that produce one of the published tables replace that table in the warehouse and return a
DataFrame over the written files; report jobs return their result lazily.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import alerts, audiences, behaviour, intervals, paths, quality, recommendations
from eventlens.plans import incremental, intraday, pipeline
from eventlens.plans.build import Build
from eventlens.sources.tables import read_parquet_if_any, table_path
from eventlens.streaming import jobs as streaming
from eventlens.streaming import live


def _build(spark: SparkSession, source_dir: str) -> Build:
    return Build(spark, source_dir)


def _written(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    b = _build(spark, source_dir)
    return b.write(name, getattr(b, name))


# -- staging and facts -----------------------------------------------------------------------
def stg_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every windowed raw event as one typed row; replaces table stg_events."""
    return _written(spark, source_dir, "stg_events")


def stg_item_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per item position of each windowed event; replaces table stg_item_events."""
    return _written(spark, source_dir, "stg_item_events")


def fct_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The session fact; replaces table fct_sessions."""
    return _written(spark, source_dir, "fct_sessions")


def fct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The governed order fact; replaces table fct_orders."""
    return _written(spark, source_dir, "fct_orders")


def purchase_item_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchased item lines deduplicated per order and position."""
    return _build(spark, source_dir).purchase_item_lines


# -- funnel ----------------------------------------------------------------------------------
def funnel_session_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per session, the earliest time of each ordered funnel step."""
    return _build(spark, source_dir).funnel_session_paths


def ordered_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions per funnel stage with drop-off and step conversion."""
    return _build(spark, source_dir).ordered_funnel


# -- marts -----------------------------------------------------------------------------------
def mart_daily_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, source_dir, "mart_daily_performance")


def mart_weekly_executive(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, source_dir, "mart_weekly_executive")


def mart_product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, source_dir, "mart_product_performance")


def mart_customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, source_dir, "mart_customer_summary")


def mart_purchase_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, source_dir, "mart_purchase_cohorts")


def mart_executive_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return _written(spark, source_dir, "mart_executive_scorecard")


def conversion_comparisons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pair comparisons; replaces table mart_conversion_comparisons."""
    return _written(spark, source_dir, "mart_conversion_comparisons")


# -- analyses --------------------------------------------------------------------------------
def channel_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).channel_performance


def device_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).device_performance


def user_type_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).user_type_performance


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).customer_segments


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).top_products


def weekly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).weekly_trend


# -- checks ----------------------------------------------------------------------------------
def dq_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifteen checks; replaces table dq_results."""
    return _written(spark, source_dir, "dq_results")


def publish_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sorted audit, or an error when a blocking check fails."""
    b = _build(spark, source_dir)
    return quality.publish_gate(b.write("dq_results", b.dq_results))


def ordered_funnel_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ordered funnel split by first-user acquisition channel."""
    return _build(spark, source_dir).ordered_funnel_by_channel


def weighted_kpi_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily mart rolled up to week and channel as ratios of sums."""
    return _build(spark, source_dir).weighted_kpi_rollup


def filtered_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPI cards under the default dashboard filters."""
    return _build(spark, source_dir).filtered_kpis


def daily_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue and conversion with seven-day moving values."""
    return _build(spark, source_dir).daily_trend


def segment_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user type's share of sessions and revenue."""
    return _build(spark, source_dir).segment_share


def product_user_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct viewing, carting and purchasing browsers per category."""
    return _build(spark, source_dir).product_user_rates


def channel_weekly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly measures per channel with change on its previous week."""
    return _build(spark, source_dir).channel_weekly_trend


def new_customer_acquisition(spark: SparkSession, source_dir: str) -> DataFrame:
    """New purchasers per first-order month and channel."""
    return _build(spark, source_dir).new_customer_acquisition


def cart_abandonment_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items added to cart in sessions that never purchased."""
    return _build(spark, source_dir).cart_abandonment_products


def order_refunds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refund events matched to governed orders."""
    return _build(spark, source_dir).order_refunds


def product_affinity_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items bought together, with support, confidence and lift."""
    return _build(spark, source_dir).product_affinity_pairs


def cluster_robust_conversion_ci(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pair comparisons with browser-clustered standard errors."""
    return _build(spark, source_dir).cluster_robust_conversion_ci


def inactivity_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions rebuilt from 30-minute inactivity gaps per browser."""
    return _build(spark, source_dir).inactivity_sessions


def next_page_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page-to-page navigation counts within sessions."""
    return _build(spark, source_dir).next_page_transitions


def landing_page_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Session outcomes by landing page."""
    return _build(spark, source_dir).landing_page_performance


def session_scoped_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversion by the session's own collected traffic source."""
    return _build(spark, source_dir).session_scoped_attribution


def markov_channel_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel credit by removal effect in a Markov chain."""
    return _build(spark, source_dir).markov_channel_attribution


def approx_daily_distinct_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch estimates of distinct browsers and sessions per day."""
    return _build(spark, source_dir).approx_daily_distinct_users


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate order-revenue quantiles per channel."""
    return _build(spark, source_dir).approx_order_value_quantiles


def approx_top_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty most viewed pages."""
    return _build(spark, source_dir).approx_top_pages


def profile_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source coverage of the window."""
    return _build(spark, source_dir).profile_coverage


def profile_event_taxonomy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events and browsers per event name."""
    return _build(spark, source_dir).profile_event_taxonomy


def profile_param_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occurrences of each parameter key."""
    return _build(spark, source_dir).profile_param_inventory


def profile_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing identity, acquisition, device and geography values."""
    return _build(spark, source_dir).profile_completeness


def profile_purchase_telemetry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase rows, ids, order keys, revenue and duplicates."""
    return _build(spark, source_dir).profile_purchase_telemetry


def profile_daily_funnel_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily counts of the four funnel events."""
    return _build(spark, source_dir).profile_daily_funnel_coverage


def shard_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, latest time and lateness per source and shard date."""
    return _build(spark, source_dir).shard_freshness


# -- models --------------------------------------------------------------------------------
def rfm_customer_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchasing browsers grouped by recency, frequency and monetary value."""
    return _build(spark, source_dir).rfm_customer_clusters


def purchase_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-session purchase probability with train and holdout evaluation."""
    return _build(spark, source_dir).purchase_propensity_model


def weekly_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly revenue and conversion with a trend forecast and holdout errors."""
    return _build(spark, source_dir).weekly_revenue_forecast


# -- publication -----------------------------------------------------------------------------
def nightly_full_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild every table, gate on the checks, publish, and return the sorted audit."""
    return pipeline.nightly_full_build(spark, source_dir)


def publish_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the summary and table extracts and return their manifest."""
    return pipeline.publish_extracts(spark, source_dir)


def verify_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verify the newest published extracts against their manifest."""
    return pipeline.verify_published_manifest(spark, source_dir)


def check_extract_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the newest published extracts for required columns and rows."""
    return pipeline.check_published_extracts(spark, source_dir)


# -- incremental and streaming ---------------------------------------------------------------
def _state_root(spark: SparkSession, source_dir: str, job: str) -> str:
    """A folder for one job's maintained tables, stable for a given source folder."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
    return table_path(spark, f"{job}-{tag}", "analytics_incremental")


def _checkpoint(spark: SparkSession, source_dir: str, job: str) -> str:
    """The stream checkpoint of one job, kept inside the folder of the tables it maintains.

    A checkpoint records which input files its sink has absorbed, so it must live and die with
    that sink's tables: if the tables are removed, the checkpoint goes with them and the next
    run absorbs every file again instead of trusting offsets of tables that no longer exist.
    """
    return f"{_state_root(spark, source_dir, job)}/_checkpoint"


INCREMENTAL_COLUMNS = ["event_date", "event_ts", "event_name", "user_pseudo_id", "session_key",
                       "transaction_id", "purchase_revenue_usd", "items_in_event"]
INCREMENTAL_SCHEMA = ("event_date date, event_ts timestamp, event_name string, "
                      "user_pseudo_id string, session_key string, transaction_id string, "
                      "purchase_revenue_usd double, items_in_event bigint")


def merge_intraday_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily shards merged with the provisional intraday feed, daily winning per date."""
    b = _build(spark, source_dir)
    table = f"{_state_root(spark, source_dir, 'intraday_merge')}/events"
    return intraday.merge_intraday_events(
        spark, b.source_path(b.events_table), b.source_path("intraday_events"), table)


def upsert_sessions_late_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The session table kept current by one merge per new or changed shard date."""
    b = _build(spark, source_dir)
    events = b.source_path(b.events_table)
    store = incremental.KeyedStore(_state_root(spark, source_dir, "session_upsert"))
    incremental.apply_new_shards(spark, events, store, b.start, b.end,
                                 incremental.merge_session_batch, rules=b.channel_rules)
    return incremental.read_sessions(spark, store)


def upsert_orders_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order table kept current by one merge per new or changed shard date."""
    b = _build(spark, source_dir)
    events = b.source_path(b.events_table)
    store = incremental.KeyedStore(_state_root(spark, source_dir, "order_upsert"))
    incremental.apply_new_shards(spark, events, store, b.start, b.end,
                                 incremental.merge_order_batch)
    return incremental.read_orders(spark, store)


def _stream_source(source_dir: str) -> str:
    """The event export as a path pattern, which fits a single file and a folder of part files."""
    return f"{source_dir.rstrip('/')}/site_events*.parquet"


def stream_stage_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the event stream into a table through an exactly-once file sink."""
    source = _stream_source(source_dir)
    root = _state_root(spark, source_dir, "stream_stage")
    return streaming.stream_stage_events(spark, source, f"{root}/stg_events",
                                         _checkpoint(spark, source_dir, "stream_stage"))


def stream_session_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Session rollups maintained from the event stream."""
    source = _stream_source(source_dir)
    rules = _build(spark, source_dir).channel_rules
    return streaming.stream_session_rollup(
        spark, source, _state_root(spark, source_dir, "stream_sessions"),
        _checkpoint(spark, source_dir, "stream_sessions"), rules)


def stream_order_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated orders maintained from the purchase stream."""
    source = _stream_source(source_dir)
    return streaming.stream_order_dedup(
        spark, source, _state_root(spark, source_dir, "stream_orders"),
        _checkpoint(spark, source_dir, "stream_orders"))


def stream_daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running daily counts per shard date from the event stream."""
    source = _stream_source(source_dir)
    return streaming.stream_daily_kpis(
        spark, source, _state_root(spark, source_dir, "stream_daily"),
        _checkpoint(spark, source_dir, "stream_daily"))


def stream_hourly_event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event counts per UTC hour and event name from the event stream."""
    source = _stream_source(source_dir)
    root = _state_root(spark, source_dir, "stream_hourly")
    return streaming.stream_hourly_event_counts(
        spark, source, f"{root}/hourly", _checkpoint(spark, source_dir, "stream_hourly"))


# -- behaviour over time ---------------------------------------------------------------------
def checkout_step_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ordered checkout steps per device, to find the one that loses sessions."""
    b = _build(spark, source_dir)
    return behaviour.checkout_step_funnel(b.stg_events, b.fct_sessions)


def session_engagement_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantiles of engagement and events per session, to set engagement thresholds."""
    return behaviour.session_engagement_distribution(_build(spark, source_dir).fct_sessions)


def rolling_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct browsers over the trailing 1, 7 and 28 days of each date."""
    b = _build(spark, source_dir)
    return behaviour.rolling_active_users(b.fct_sessions, b.start, b.end)


def product_view_to_purchase_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long browsers take from first viewing a category to buying from it."""
    b = _build(spark, source_dir)
    return behaviour.product_view_to_purchase_lag(b.stg_item_events, b.purchase_item_lines)


def second_purchase_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of purchasers who bought again by each day after their first order."""
    b = _build(spark, source_dir)
    return behaviour.second_purchase_curve(b.mart_customer_summary, b.end)


def weekly_revenue_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly revenue changes split into traffic, order rate and order value."""
    return behaviour.weekly_revenue_drivers(_build(spark, source_dir).fct_sessions)


# -- alerts, audiences and recommendations -----------------------------------------------------
def daily_metric_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which traffic, funnel events or revenue break from the weeks before."""
    b = _build(spark, source_dir)
    return alerts.daily_metric_alerts(b.stg_events, b.fct_sessions, b.fct_orders, b.start, b.end)


def distinct_users_any_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct browsers for any range of dates, from one stored summary a date."""
    b = _build(spark, source_dir)
    path = f"{_state_root(spark, source_dir, 'daily_users')}/users"
    audiences.store_daily_users(b.fct_sessions, path)
    return audiences.distinct_users_any_range(spark.read.parquet(path), b.start, b.end)


def kpi_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard figures at every combination of month, channel, device, country and user type."""
    return audiences.kpi_cube(_build(spark, source_dir).fct_sessions)


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products for every browser. Table recommendation_quality tells how often later purchases are among
    them, and among plain bestsellers, when the last three weeks are held out."""
    b = _build(spark, source_dir)
    interest = b.write("product_interest", recommendations.product_interest(b.stg_item_events))
    b.write("recommendation_quality", recommendations.recommendation_quality(interest, b.end - dt.timedelta(days=20)))
    return recommendations.product_recommendations(interest)


def frequent_page_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paths of any length that many browsers take within a visit."""
    return paths.frequent_page_paths(_build(spark, source_dir).stg_events)


def channel_value_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """95% intervals of order value and revenue per session by channel. The few columns needed are written
    first, as they are read several times."""
    b = _build(spark, source_dir)
    sessions = b.write("session_values", b.fct_sessions.select("acquisition_channel", "user_pseudo_id", "session_revenue_usd"))
    orders = b.write("order_values", b.fct_orders.select("acquisition_channel", "user_pseudo_id", "order_revenue_usd"))
    return intervals.channel_value_intervals(sessions, orders)


def publish_partitioned_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the large tables divided by date, and count the rows of each."""
    return pipeline.publish_partitioned_tables(spark, source_dir)


# -- live reports ----------------------------------------------------------------------------
def live_abandoned_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carts left without a purchase, reported once the visit is over."""
    root = _state_root(spark, source_dir, "live_carts")
    return live.live_abandoned_carts(spark, _stream_source(source_dir), root, _checkpoint(spark, source_dir, "live_carts"))


def live_view_purchase_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases with the product views of the day before, as they arrive."""
    root = _state_root(spark, source_dir, "live_matches")
    return live.live_view_purchase_matches(spark, _stream_source(source_dir), root, _checkpoint(spark, source_dir, "live_matches"))
