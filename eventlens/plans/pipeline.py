"""The nightly rebuild and the extract publication.

The rebuild writes every table once, into a fresh run folder and the large ones divided by date. It
runs the checks on them, and only when none blocks makes that folder the published one. A failed
gate therefore publishes nothing, and a rerun after a stop starts from a new run folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import analysis, changes, extracts, marts, products, quality, statistics
from eventlens.plans.build import DATE_COLUMNS, Build
from eventlens.sources import shards
from eventlens.sources.publications import Published, adopt, newest_complete, read_published, run_name
from eventlens.sources.tables import DEFAULT_NAMESPACE, materialize_table, remove_own_folder, table_path

# The tables a nightly build publishes, in build order.
NIGHTLY_TABLES = ("stg_events", "stg_item_events", "fct_sessions", "fct_orders",
                  "mart_daily_performance", "mart_weekly_executive", "mart_product_performance",
                  "mart_customer_summary", "mart_purchase_cohorts", "mart_executive_scorecard",
                  "mart_conversion_comparisons", "dq_results")


class RowsLost(RuntimeError):
    """A table divided by date does not hold the rows of the undivided one."""


def publication_base(spark: SparkSession, namespace: str = DEFAULT_NAMESPACE, root: str | None = None) -> str:
    return table_path(spark, "published", namespace, root)


def publish(spark: SparkSession, source_dir: str, names: Iterable[str], start: dt.date, end: dt.date, namespace: str, root: str | None,
             check: Callable[[Build], object] = lambda build: None) -> DataFrame:
    """Build tables into a folder of their own, check them, and put them in force together.

    Returns the rows of each table and date as they are read back. When a check fails, the new folder
    goes and the earlier tables stay in force.
    """
    base = publication_base(spark, namespace, root)
    run = run_name()
    b = Build(spark, source_dir, start, end, persist=True, namespace=f"{namespace}/published/{run}", root=root, by_date=True)
    try:
        tables = {name: getattr(b, name) for name in names}
        check(b)
        by_date = [tables[name].groupBy(F.col(column).alias("partition_date")).agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(name).alias("table_name"), "partition_date", "rows") for name, column in DATE_COLUMNS.items() if name in tables]
        counts = materialize_table(reduce(DataFrame.union, by_date), "rows_by_date", b.namespace, root)
        found = {r.table_name: r.n for r in counts.groupBy("table_name").agg(F.sum("rows").alias("n")).collect()}
        for name in tables.keys() & DATE_COLUMNS.keys():
            made = b.rows[name].get["rows"]
            if found.get(name, 0) != made:
                raise RowsLost(f"{name}: {made} rows made, {found.get(name, 0)} found by date")
        adopt(spark, base, {name: Published(f"{base}/{run}/{name}", df.schema) for name, df in tables.items()})
    except BaseException:
        remove_own_folder(spark, f"{base}/{run}")
        raise
    return counts


def publish_partitioned_tables(spark: SparkSession, source_dir: str, start: dt.date = shards.DEFAULT_WINDOW[0], end: dt.date = shards.DEFAULT_WINDOW[1],
                               namespace: str = DEFAULT_NAMESPACE, root: str | None = None) -> DataFrame:
    """Publish the large tables divided by date; return the rows of each table and date."""
    return publish(spark, source_dir, DATE_COLUMNS, start, end, namespace, root)


#: Date and key of the facts that two publications are compared by.
COMPARED_TABLES = {"fct_sessions": ("session_date", "session_key"), "fct_orders": ("order_date", "order_key")}


def publication_diff(spark: SparkSession, earlier_base: str, later_base: str, namespace: str = DEFAULT_NAMESPACE, root: str | None = None) -> DataFrame:
    """What changed per table and date between the facts published under two folders.

    Only dates whose content differs are compared row by row; those rows become table publication_changes.
    """
    counts, rows = [], []
    for name, (date, key) in COMPARED_TABLES.items():
        earlier, later = (read_published(spark, base, name) for base in (earlier_base, later_base))
        dates = materialize_table(changes.differing_dates(earlier, later, date), f"changed_dates_{name}", namespace, root)
        changed = changes.row_changes(earlier, later, dates.where("differs").select("partition_date"), date, key)
        rows.append(changed.select(F.lit(name).alias("table_name"), "*"))
        counts.append(dates)
    found = materialize_table(reduce(DataFrame.union, rows), "publication_changes", namespace, root)
    return reduce(DataFrame.union, [changes.change_counts(d, found.where(F.col("table_name") == name)).select(F.lit(name).alias("table_name"), "*")
                                    for name, d in zip(COMPARED_TABLES, counts, strict=True)])


def nightly_full_build(spark: SparkSession, source_dir: str,
                       start: dt.date = shards.DEFAULT_WINDOW[0],
                       end: dt.date = shards.DEFAULT_WINDOW[1],
                       namespace: str = DEFAULT_NAMESPACE, root: str | None = None) -> DataFrame:
    """Rebuild staging, facts, marts, comparisons and checks; gate; publish; return the audit."""
    publish(spark, source_dir, NIGHTLY_TABLES, start, end, namespace, root, lambda b: quality.publish_gate(b.dq_results))
    return quality.audit_order(read_published(spark, publication_base(spark, namespace, root), "dq_results"))


# Summary extracts: logical file name -> producing job.
SUMMARY_EXTRACTS = {
    "channel_performance.csv": "channel_performance",
    "conversion_comparisons.csv": "conversion_comparisons",
    "customer_segments.csv": "customer_segments",
    "data_quality.csv": "publish_gate",
    "device_performance.csv": "device_performance",
    "executive_scorecard.csv": "mart_executive_scorecard",
    "funnel.csv": "ordered_funnel",
    "purchase_cohorts.csv": "mart_purchase_cohorts",
    "top_products.csv": "top_products",
    "user_type_performance.csv": "user_type_performance",
    "weekly_trend.csv": "weekly_trend",
}

# Table exports: folder name -> (table, sort order).
TABLE_EXPORTS = {
    "table_mart_daily_performance": ("mart_daily_performance",
                                     ["session_date", "acquisition_channel", "device_category"]),
    "table_fct_sessions": ("fct_sessions", ["session_date", "session_start_ts"]),
    "table_mart_weekly_executive": ("mart_weekly_executive", ["week_start"]),
    "table_mart_product_performance": ("mart_product_performance", ["event_date",
                                                                    "item_revenue_usd"]),
    "table_mart_customer_summary": ("mart_customer_summary", ["observed_revenue_usd"]),
    "table_mart_purchase_cohorts": ("mart_purchase_cohorts", ["cohort_month",
                                                              "months_since_first_purchase"]),
    "table_mart_conversion_comparisons": ("mart_conversion_comparisons", ["comparison_name"]),
}

DESCENDING = {("mart_product_performance", "item_revenue_usd"),
              ("mart_customer_summary", "observed_revenue_usd")}

TOP_PRODUCTS_IN_EXTRACT = 10


def extract_folder(spark: SparkSession, source_dir: str, namespace: str = DEFAULT_NAMESPACE,
                   root: str | None = None) -> str:
    """Where the publications of one source are kept, each in a run folder of its own."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
    return table_path(spark, f"extracts-{tag}", namespace, root)


def latest_publication(spark: SparkSession, base: str) -> str | None:
    """The newest complete run folder under ``base``. The manifest is written last, so a run that
    has one is complete; runs at the same time never touch each other's files."""
    newest = newest_complete(spark, f"{base}/run-*/{extracts.MANIFEST_NAME}")
    return newest and newest.rpartition("/")[0]


def summary_frames(b: Build) -> dict[str, DataFrame]:
    """The eleven summary results, as their extracts present them."""
    return {
        "channel_performance.csv": b.channel_performance,
        "conversion_comparisons.csv": b.mart_conversion_comparisons,
        "customer_segments.csv": b.customer_segments,
        "data_quality.csv": quality.audit_order(b.dq_results),
        "device_performance.csv": b.device_performance,
        "executive_scorecard.csv": b.mart_executive_scorecard,
        "funnel.csv": b.ordered_funnel.orderBy("stage_order"),
        "purchase_cohorts.csv": b.mart_purchase_cohorts.orderBy("cohort_month",
                                                                "months_since_first_purchase"),
        "top_products.csv": b.top_products.where(f"rank <= {TOP_PRODUCTS_IN_EXTRACT}")
        .orderBy("rank"),
        "user_type_performance.csv": b.user_type_performance,
        "weekly_trend.csv": b.weekly_trend,
    }


def publish_extracts(spark: SparkSession, source_dir: str, folder: str | None = None,
                     namespace: str = DEFAULT_NAMESPACE, root: str | None = None) -> DataFrame:
    """Gate, then write the summary and table extracts and their manifest; return the manifest.

    The build is persisted into a fresh run folder first, so every extract reads written tables.
    """
    run_namespace = f"_staging/{namespace}-extracts-{uuid.uuid4().hex[:12]}"
    b = Build(spark, source_dir, persist=True, namespace=run_namespace, root=root)
    if folder is None:
        folder = f"{extract_folder(spark, source_dir, namespace, root)}/{run_name()}"
    try:
        quality.publish_gate(b.dq_results)
        for name, df in summary_frames(b).items():
            extracts.export_csv(df, f"{folder}/{name}", single_part=True)
        for name, (table, order) in TABLE_EXPORTS.items():
            cols = [F.desc(c) if (table, c) in DESCENDING else F.col(c) for c in order]
            extracts.export_csv(getattr(b, table), f"{folder}/{extracts.TABLE_FOLDER}/{name}",
                                order_by=cols)
        manifest = extracts.extract_manifest(spark, folder, SUMMARY_EXTRACTS)
        manifest_path = f"{folder}/{extracts.MANIFEST_NAME}"
        extracts.export_csv(manifest, manifest_path, order_by=["file"], single_part=True)
    finally:
        remove_own_folder(spark, table_path(spark, "", run_namespace, root).rstrip("/"))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return extracts.read_extract(spark, f"{folder}/{extracts.MANIFEST_NAME}",
                                 "file string, rows bigint, sha256 string, source_query string")


# Required header columns of each summary extract: the producing job's output columns.
REQUIRED_COLUMNS = {
    "channel_performance.csv": ["acquisition_channel", "sessions", "users", "purchase_sessions",
                                "transactions", "revenue_usd", "session_conversion_rate",
                                "average_order_value_usd", "revenue_per_session_usd"],
    "conversion_comparisons.csv": list(statistics.COMPARISON_COLUMNS),
    "customer_segments.csv": ["customer_segment", "purchasers", "transactions",
                              "observed_revenue_usd",
                              "unweighted_customer_average_order_value_usd",
                              "median_days_to_second_observed_purchase"],
    "data_quality.csv": ["tested_at", "check_name", "severity", "failure_count", "status",
                         "expectation"],
    "device_performance.csv": ["device_category", "sessions", "users", "product_view_sessions",
                               "add_to_cart_sessions", "purchase_sessions", "revenue_usd",
                               "add_to_cart_rate", "session_conversion_rate",
                               "revenue_per_session_usd"],
    "executive_scorecard.csv": list(marts.SCORECARD_COLUMNS),
    "funnel.csv": ["stage_order", "stage", "sessions", "step_dropoff_sessions",
                   "step_conversion_rate", "step_dropoff_rate"],
    "purchase_cohorts.csv": list(marts.COHORT_COLUMNS),
    "top_products.csv": list(products.TOP_PRODUCT_COLUMNS),
    "user_type_performance.csv": ["user_type", "sessions", "users", "purchase_sessions",
                                  "transactions", "revenue_usd", "session_conversion_rate",
                                  "average_order_value_usd"],
    "weekly_trend.csv": list(analysis.WEEKLY_TREND_COLUMNS),
}


def _published(spark: SparkSession, source_dir: str, namespace: str, root: str | None) -> str:
    """The newest publication of the source as it stands; the first one is made when there is none."""
    base = extract_folder(spark, source_dir, namespace, root)
    if latest_publication(spark, base) is None:
        publish_extracts(spark, source_dir, None, namespace, root)
    return latest_publication(spark, base)


def verify_published_manifest(spark: SparkSession, source_dir: str,
                              namespace: str = DEFAULT_NAMESPACE,
                              root: str | None = None) -> DataFrame:
    """Compare the newest published extracts, as they are now, with their manifest."""
    folder = _published(spark, source_dir, namespace, root)
    return extracts.verify_manifest(read_manifest(spark, folder), spark, folder)


def check_published_extracts(spark: SparkSession, source_dir: str,
                             namespace: str = DEFAULT_NAMESPACE,
                             root: str | None = None) -> DataFrame:
    """Check each newest published extract's header and row count."""
    folder = _published(spark, source_dir, namespace, root)
    return extracts.check_extract_contract(spark, folder, REQUIRED_COLUMNS)
