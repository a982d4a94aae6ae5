"""One build of the analytics tables over an event export.

``Build`` holds the inputs (event shards in a window and the three rule tables) and derives each
table lazily, once. With ``persist=True`` every derived table is written to the warehouse as soon
as it is first needed and later tables read the written files: each table is computed once, the
lineage is cut at every table, and a lost executor only re-runs the current stage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession

from eventlens.functions.channels import collect_rules
from eventlens.operators import (analysis, approx, funnel, journeys, marts, models, orders,
                                 products, profiling, quality, sessions, staging, statistics)
from eventlens.sources import shards
from eventlens.sources.tables import DEFAULT_NAMESPACE, materialize_table


#: The large tables, and the date column by which a build can divide them.
DATE_COLUMNS = {"stg_events": "event_date", "stg_item_events": "event_date", "mart_product_performance": "event_date",
                "fct_sessions": "session_date", "mart_daily_performance": "session_date", "fct_orders": "order_date"}


class Build:
    """Lazily derived tables over the export in ``source_dir`` for one reporting window."""

    def __init__(self, spark: SparkSession, source_dir: str,
                 start: dt.date | str = shards.DEFAULT_WINDOW[0],
                 end: dt.date | str = shards.DEFAULT_WINDOW[1], *, persist: bool = False,
                 namespace: str = DEFAULT_NAMESPACE, root: str | None = None,
                 events_table: str = "site_events", by_date: bool = False) -> None:
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.start = dt.date.fromisoformat(start) if isinstance(start, str) else start
        self.end = dt.date.fromisoformat(end) if isinstance(end, str) else end
        self.persist = persist
        self.namespace = namespace
        self.root = root
        self.events_table = events_table
        self.by_date = by_date
        self.written: list[str] = []
        self.rows: dict[str, Observation] = {}

    # -- inputs ------------------------------------------------------------------------------
    def source_path(self, name: str) -> str:
        return f"{self.source_dir}/{name}.parquet"

    @cached_property
    def raw(self) -> DataFrame:
        """Raw events of the window's shards."""
        return shards.scan_event_shards(self.spark, self.source_path(self.events_table),
                                        self.start, self.end)

    @cached_property
    def channel_rules(self) -> list[tuple]:
        return collect_rules(shards.read_channel_rules(self.spark, self.source_path("channel_rules")))

    @cached_property
    def funnel_steps(self) -> list[tuple]:
        return funnel.collect_steps(shards.read_funnel_steps(self.spark,
                                                             self.source_path("funnel_steps")))

    @cached_property
    def comparison_pairs(self) -> DataFrame:
        return shards.read_comparison_pairs(self.spark, self.source_path("comparison_pairs"))

    # -- tables ------------------------------------------------------------------------------
    def table(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """``make()``, written to the warehouse first when this build persists its tables."""
        df = make()
        if self.persist:
            column = DATE_COLUMNS.get(name) if self.by_date else None
            if column:  # counted as they are written, to be compared with what can be read by date
                self.rows[name] = Observation()
            df = materialize_table(df, name, self.namespace, self.root, [column] if column else None, self.rows.get(name))
            self.written.append(name)
        return df

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as table ``name`` whatever the build mode, and read it back."""
        out = materialize_table(df, name, self.namespace, self.root)
        self.written.append(name)
        return out

    @cached_property
    def stg_events(self) -> DataFrame:
        return self.table("stg_events", lambda: staging.stg_events(self.raw))

    @cached_property
    def stg_item_events(self) -> DataFrame:
        return self.table("stg_item_events", lambda: staging.stg_item_events(self.raw))

    @cached_property
    def governed_orders(self) -> DataFrame:
        """Deduplicated orders before sequencing; feeds both facts."""
        return orders.dedup_orders(self.stg_events)

    @cached_property
    def fct_sessions(self) -> DataFrame:
        return self.table("fct_sessions", lambda: sessions.fct_sessions(
            self.stg_events, self.governed_orders, self.channel_rules))

    @cached_property
    def fct_orders(self) -> DataFrame:
        return self.table("fct_orders", lambda: orders.fct_orders(self.governed_orders,
                                                                  self.fct_sessions))

    @cached_property
    def funnel_session_paths(self) -> DataFrame:
        return funnel.funnel_session_paths(self.stg_events, self.funnel_steps)

    @cached_property
    def ordered_funnel(self) -> DataFrame:
        return funnel.ordered_funnel(self.funnel_session_paths, self.funnel_steps)

    # -- marts -------------------------------------------------------------------------------
    @cached_property
    def mart_daily_performance(self) -> DataFrame:
        return self.table("mart_daily_performance",
                          lambda: marts.mart_daily_performance(self.fct_sessions))

    @cached_property
    def mart_weekly_executive(self) -> DataFrame:
        return self.table("mart_weekly_executive",
                          lambda: marts.mart_weekly_executive(self.fct_sessions))

    @cached_property
    def purchase_item_lines(self) -> DataFrame:
        return products.purchase_item_lines(self.stg_item_events)

    @cached_property
    def mart_product_performance(self) -> DataFrame:
        return self.table("mart_product_performance",
                          lambda: products.mart_product_performance(self.stg_item_events))

    @cached_property
    def mart_customer_summary(self) -> DataFrame:
        return self.table("mart_customer_summary",
                          lambda: marts.mart_customer_summary(self.fct_orders))

    @cached_property
    def mart_purchase_cohorts(self) -> DataFrame:
        return self.table("mart_purchase_cohorts", lambda: marts.mart_purchase_cohorts(
            self.fct_orders, self.mart_customer_summary))

    @cached_property
    def mart_executive_scorecard(self) -> DataFrame:
        return self.table("mart_executive_scorecard", lambda: marts.mart_executive_scorecard(
            self.fct_sessions, self.mart_customer_summary))

    @cached_property
    def mart_conversion_comparisons(self) -> DataFrame:
        return self.table("mart_conversion_comparisons", lambda: statistics.conversion_comparisons(
            self.fct_sessions, self.comparison_pairs))

    # -- checks ------------------------------------------------------------------------------
    @cached_property
    def dq_results(self) -> DataFrame:
        measures = quality.check_measures(self.raw, self.stg_events, self.fct_sessions,
                                          self.fct_orders, self.mart_daily_performance,
                                          self.mart_purchase_cohorts, self.start, self.end)
        return self.table("dq_results", lambda: quality.dq_results(measures))

    def publish_gate(self) -> DataFrame:
        return quality.publish_gate(self.dq_results)

    # -- analyses ----------------------------------------------------------------------------
    @cached_property
    def channel_performance(self) -> DataFrame:
        return analysis.channel_performance(self.fct_sessions)

    @cached_property
    def device_performance(self) -> DataFrame:
        return analysis.device_performance(self.fct_sessions)

    @cached_property
    def user_type_performance(self) -> DataFrame:
        return analysis.user_type_performance(self.fct_sessions)

    @cached_property
    def customer_segments(self) -> DataFrame:
        return analysis.customer_segments(self.mart_customer_summary)

    @cached_property
    def top_products(self) -> DataFrame:
        return products.top_products(self.mart_product_performance)

    @cached_property
    def weekly_trend(self) -> DataFrame:
        return analysis.weekly_trend(self.mart_weekly_executive, self.fct_orders)

    @cached_property
    def ordered_funnel_by_channel(self) -> DataFrame:
        paths = self.funnel_session_paths.join(
            self.fct_sessions.select("session_key", "acquisition_channel"), "session_key", "inner")
        return funnel.ordered_funnel(paths, self.funnel_steps, group_by=["acquisition_channel"])

    @cached_property
    def weighted_kpi_rollup(self) -> DataFrame:
        return analysis.weighted_kpi_rollup(self.mart_daily_performance)

    @cached_property
    def filtered_kpis(self) -> DataFrame:
        return analysis.filtered_kpis(self.fct_sessions)

    @cached_property
    def daily_trend(self) -> DataFrame:
        return analysis.daily_trend(self.mart_daily_performance)

    @cached_property
    def segment_share(self) -> DataFrame:
        return analysis.segment_share(self.fct_sessions)

    @cached_property
    def product_user_rates(self) -> DataFrame:
        return products.product_user_rates(self.stg_item_events)

    @cached_property
    def channel_weekly_trend(self) -> DataFrame:
        return analysis.channel_weekly_trend(self.fct_sessions)

    @cached_property
    def new_customer_acquisition(self) -> DataFrame:
        return analysis.new_customer_acquisition(self.fct_orders, self.mart_customer_summary)

    @cached_property
    def cart_abandonment_products(self) -> DataFrame:
        return products.cart_abandonment_products(self.stg_item_events, self.fct_sessions)

    @cached_property
    def order_refunds(self) -> DataFrame:
        return analysis.order_refunds(self.stg_events, self.fct_orders)

    @cached_property
    def product_affinity_pairs(self) -> DataFrame:
        return products.product_affinity_pairs(self.purchase_item_lines)

    @cached_property
    def cluster_robust_conversion_ci(self) -> DataFrame:
        return statistics.cluster_robust_conversion_ci(self.fct_sessions, self.comparison_pairs)

    @cached_property
    def inactivity_sessions(self) -> DataFrame:
        return journeys.inactivity_sessions(self.stg_events)

    @cached_property
    def next_page_transitions(self) -> DataFrame:
        return journeys.next_page_transitions(self.stg_events)

    @cached_property
    def landing_page_performance(self) -> DataFrame:
        return journeys.landing_page_performance(self.stg_events, self.fct_sessions)

    @cached_property
    def session_scoped_attribution(self) -> DataFrame:
        core = staging.event_core_columns(self.raw)
        raw_sessions = self.raw.select(core["session_key"].alias("session_key"),
                                       core["event_ts"].alias("event_ts"),
                                       "collected_traffic_source")
        return journeys.session_scoped_attribution(raw_sessions, self.fct_sessions,
                                                   self.channel_rules)

    @cached_property
    def markov_channel_attribution(self) -> DataFrame:
        return journeys.markov_channel_attribution(self.fct_sessions)

    @cached_property
    def approx_daily_distinct_users(self) -> DataFrame:
        return approx.approx_daily_distinct_users(self.fct_sessions)

    @cached_property
    def approx_order_value_quantiles(self) -> DataFrame:
        return approx.approx_order_value_quantiles(self.fct_orders)

    @cached_property
    def approx_top_pages(self) -> DataFrame:
        return approx.approx_top_pages(self.stg_events)

    # -- models ----------------------------------------------------------------------------
    @cached_property
    def rfm_customer_clusters(self) -> DataFrame:
        return models.rfm_customer_clusters(self.mart_customer_summary, as_of=self.end)

    @cached_property
    def purchase_propensity_model(self) -> DataFrame:
        """Sessions of the window's last three weeks are the holdout."""
        return models.purchase_propensity(self.stg_events, self.fct_sessions,
                                          holdout_from=self.end - dt.timedelta(days=20))

    @cached_property
    def weekly_revenue_forecast(self) -> DataFrame:
        return models.weekly_revenue_forecast(self.fct_sessions, window_end=self.end)

    # -- profiling ---------------------------------------------------------------------------
    @cached_property
    def profile_coverage(self) -> DataFrame:
        return profiling.profile_coverage(self.raw)

    @cached_property
    def profile_event_taxonomy(self) -> DataFrame:
        return profiling.profile_event_taxonomy(self.raw)

    @cached_property
    def profile_param_inventory(self) -> DataFrame:
        return profiling.profile_param_inventory(self.raw)

    @cached_property
    def profile_completeness(self) -> DataFrame:
        return profiling.profile_completeness(self.raw)

    @cached_property
    def profile_purchase_telemetry(self) -> DataFrame:
        return profiling.profile_purchase_telemetry(self.raw)

    @cached_property
    def profile_daily_funnel_coverage(self) -> DataFrame:
        return profiling.profile_daily_funnel_coverage(self.raw)

    @cached_property
    def shard_freshness(self) -> DataFrame:
        daily = shards.read_events(self.spark, self.source_path(self.events_table))
        intraday = shards.read_events(self.spark, self.source_path("intraday_events"))
        return profiling.shard_freshness(daily, intraday)
