"""Product reporting over item rows: purchase line dedup, the daily product mart and reports.

Purchase item rows are deduplicated per (order key, item position) with one grouped aggregate;
only purchase rows (and the rare rows without an event name) go through that shuffle, while view
and cart rows pass straight through. The mart's six distinct counts are computed per
(grain, event kind), which needs two distinct columns instead of six, and the kinds are then
folded into columns over the much smaller per-kind rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.keys import order_key
from eventlens.functions.rates import safe_rate
from eventlens.functions.text import normalize_whitespace, not_set

PRODUCT_FIELDS = ["item_id", "item_name", "item_brand", "item_category", "item_category2"]

PURCHASE_LINE_COLUMNS = ["order_key", "item_offset", "event_date", "event_ts", "user_pseudo_id",
                         "session_key", *PRODUCT_FIELDS, "quantity", "item_revenue_in_usd"]


def _first_row_lines(rows: DataFrame) -> DataFrame:
    """Per (order_key, item_offset): first row's context by (ts, user, session), largest measures."""
    context = F.struct(F.col("event_date"), F.col("event_ts"), F.col("user_pseudo_id"),
                       F.col("session_key"), *[F.col(c) for c in PRODUCT_FIELDS])
    order = F.struct(F.col("event_ts"), F.coalesce("user_pseudo_id", F.lit("")),
                     F.coalesce("session_key", F.lit("")), F.col("event_date"),
                     *[F.coalesce(c, F.lit("")) for c in PRODUCT_FIELDS])
    return (rows.withColumn("order_key", order_key(F.col("user_pseudo_id"), F.col("transaction_id"),
                                                   F.col("session_key")))
            .groupBy("order_key", "item_offset")
            .agg(F.min_by(context, order).alias("first"),
                 F.max("quantity").alias("quantity"),
                 F.max("item_revenue_in_usd").alias("item_revenue_in_usd"))
            .select("order_key", "item_offset",
                    *[F.col(f"first.{c}").alias(c) for c in ["event_date", "event_ts",
                                                             "user_pseudo_id", "session_key",
                                                             *PRODUCT_FIELDS]],
                    "quantity", "item_revenue_in_usd"))


def purchase_item_lines(items: DataFrame) -> DataFrame:
    """One purchased line per (order key, item position); NULL order keys form one group."""
    return _first_row_lines(items.where(F.col("event_name") == "purchase"))


def dedup_purchase_items(items: DataFrame) -> DataFrame:
    """Item rows with purchases deduplicated; rows without an event name keep their first.

    Returns (event_date, event_name, session_key, user_pseudo_id, the five product fields,
    quantity, item_revenue_in_usd).
    """
    cols = ["event_date", "event_name", "session_key", "user_pseudo_id", *PRODUCT_FIELDS,
            "quantity", "item_revenue_in_usd"]
    passing = items.where(F.col("event_name").isNotNull() & (F.col("event_name") != "purchase")) \
        .select(*cols)
    purchases = purchase_item_lines(items).withColumn("event_name", F.lit("purchase")).select(*cols)
    unnamed = _first_row_lines(items.where(F.col("event_name").isNull())) \
        .withColumn("event_name", F.lit(None).cast("string")).select(*cols)
    return passing.unionByName(purchases).unionByName(unnamed)


PRODUCT_MART_COLUMNS = ["event_date", *PRODUCT_FIELDS, "product_view_events",
                        "add_to_cart_events", "purchase_item_events", "product_view_sessions",
                        "add_to_cart_sessions", "purchase_sessions", "product_view_users",
                        "add_to_cart_users", "purchasing_users", "units_purchased",
                        "item_revenue_usd", "view_to_cart_rate", "view_to_purchase_rate",
                        "cart_to_purchase_rate", "revenue_per_purchasing_session_usd"]

# (event name, prefix of the event, session and user columns).
PRODUCT_KINDS = (("view_item", "product_view", "product_view", "product_view"),
                 ("add_to_cart", "add_to_cart", "add_to_cart", "add_to_cart"),
                 ("purchase", "purchase_item", "purchase", "purchasing"))


def product_rows(items: DataFrame) -> DataFrame:
    """The rows the product mart aggregates, with product fields '(not set)'-filled."""
    rows = dedup_purchase_items(items)
    return rows.withColumns({c: not_set(F.col(c)) for c in PRODUCT_FIELDS})


def mart_product_performance(items: DataFrame) -> DataFrame:
    """Daily engagement and purchase measures by item and category."""
    grain = ["event_date", *PRODUCT_FIELDS]
    rows = product_rows(items)
    kind = F.when(F.col("event_name").isin(*[k[0] for k in PRODUCT_KINDS]), F.col("event_name")) \
        .otherwise(F.lit("other"))
    per_kind = rows.withColumn("kind", kind).groupBy(*grain, "kind").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("session_key").alias("n_sessions"),
        F.count_distinct("user_pseudo_id").alias("n_users"),
        F.sum("quantity").alias("n_units"),
        F.sum(F.coalesce("item_revenue_in_usd", F.lit(0.0))).alias("n_revenue"))
    aggs = []
    for name, ev, ses, usr in PRODUCT_KINDS:
        is_kind = F.col("kind") == name
        aggs += [F.coalesce(F.sum(F.when(is_kind, F.col("n_events"))), F.lit(0)).alias(f"{ev}_events"),
                 F.coalesce(F.sum(F.when(is_kind, F.col("n_sessions"))), F.lit(0))
                 .alias(f"{ses}_sessions"),
                 F.coalesce(F.sum(F.when(is_kind, F.col("n_users"))), F.lit(0)).alias(f"{usr}_users")]
    is_purchase = F.col("kind") == "purchase"
    aggs += [F.coalesce(F.sum(F.when(is_purchase, F.col("n_units"))), F.lit(0))
             .alias("units_purchased"),
             F.coalesce(F.sum(F.when(is_purchase, F.col("n_revenue"))), F.lit(0.0))
             .alias("item_revenue_usd")]
    mart = per_kind.groupBy(*grain).agg(*aggs)
    mart = mart.withColumns({
        "view_to_cart_rate": safe_rate("add_to_cart_sessions", "product_view_sessions"),
        "view_to_purchase_rate": safe_rate("purchase_sessions", "product_view_sessions"),
        "cart_to_purchase_rate": safe_rate("purchase_sessions", "add_to_cart_sessions"),
        "revenue_per_purchasing_session_usd": safe_rate("item_revenue_usd", "purchase_sessions"),
    })
    casts = {c: F.col(c).cast("bigint") for c in PRODUCT_MART_COLUMNS
             if c.endswith(("_events", "_sessions", "_users")) or c == "units_purchased"}
    return mart.withColumns(casts).select(*PRODUCT_MART_COLUMNS)


TOP_PRODUCT_COLUMNS = ["rank", "item_name", "item_category", "purchase_sessions",
                       "units_purchased", "item_revenue_usd"]


def top_products(product_mart: DataFrame, n: int | None = 25) -> DataFrame:
    """Top products by revenue under whitespace-normalised names, with the latest category.

    ``n`` is the report length; the ordering and cut run as one top-k, not a full sort.
    """
    named = product_mart.withColumns({"name": normalize_whitespace(F.col("item_name")),
                                      "category": normalize_whitespace(F.col("item_category"))}) \
        .where(F.col("name") != "")
    latest = F.max_by(F.col("category"), F.struct(F.col("event_date"), F.col("category")))
    by_name = named.groupBy("name").agg(
        F.sum("purchase_sessions").cast("bigint").alias("purchase_sessions"),
        F.sum("units_purchased").cast("bigint").alias("units_purchased"),
        F.sum("item_revenue_usd").alias("item_revenue_usd"),
        latest.alias("item_category")).where(F.col("item_revenue_usd") > 0)
    ranked = by_name.orderBy(F.desc("item_revenue_usd"), F.asc("name"))
    if n is not None:
        ranked = ranked.limit(n)
    w = Window.orderBy(F.desc("item_revenue_usd"), F.asc("name"))
    return ranked.withColumn("rank", F.row_number().over(w).cast("bigint")) \
        .select("rank", F.col("name").alias("item_name"), "item_category", "purchase_sessions",
                "units_purchased", "item_revenue_usd")


def product_user_rates(items: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Per category, distinct viewing, carting and purchasing browsers over the whole window."""
    rows = product_rows(items)
    if categories is not None:
        rows = rows.where(F.col("item_category").isin(*categories))
    rows = rows.where(F.col("event_name").isin("view_item", "add_to_cart", "purchase")
                      & F.col("user_pseudo_id").isNotNull())
    # Distinct (category, kind, user) first: two-stage, no Expand, skew-tolerant.
    distinct_users = rows.select("item_category", "event_name", "user_pseudo_id").distinct()
    out = distinct_users.groupBy("item_category").agg(
        F.count_if(F.col("event_name") == "view_item").alias("product_view_users"),
        F.count_if(F.col("event_name") == "add_to_cart").alias("add_to_cart_users"),
        F.count_if(F.col("event_name") == "purchase").alias("purchasing_users"))
    return out.withColumns({
        "view_to_cart_user_rate": safe_rate("add_to_cart_users", "product_view_users"),
        "view_to_purchase_user_rate": safe_rate("purchasing_users", "product_view_users"),
    })


def cart_abandonment_products(items: DataFrame, sessions: DataFrame) -> DataFrame:
    """Items added to cart in sessions that never purchased."""
    abandoned = sessions.where(F.col("has_purchase") == 0).select("session_key")
    carts = items.where((F.col("event_name") == "add_to_cart") & F.col("session_key").isNotNull())
    rows = carts.join(abandoned, "session_key", "left_semi") \
        .withColumn("item_id", not_set(F.col("item_id")))
    return rows.groupBy("item_id").agg(
        F.count_distinct("session_key").alias("abandoned_sessions"),
        F.count_distinct("user_pseudo_id").alias("abandoned_users"),
        F.sum("quantity").cast("bigint").alias("abandoned_units"),
        F.sum(F.coalesce("price_in_usd", F.lit(0.0)) * F.col("quantity"))
        .alias("abandoned_value_usd"))


def product_affinity_pairs(lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of items bought together in at least ``min_orders`` governed orders.

    Support counting is pruned before any pairing: an item in fewer than ``min_orders`` orders can
    be in no qualifying pair, so only frequent items are paired, and each order contributes the
    pairs of its own frequent items (bounded by the catalog, not by the order's row count).
    """
    bad = F.col("item_id").isNull() | F.col("item_id").isin("", "(not set)")
    baskets = lines.where(F.col("order_key").isNotNull() & ~bad) \
        .select("order_key", "item_id").distinct()
    n_orders = lines.where(F.col("order_key").isNotNull() & ~bad) \
        .agg(F.count_distinct("order_key").alias("n_orders"))
    item_orders = baskets.groupBy("item_id").agg(F.count(F.lit(1)).alias("orders"))
    frequent = item_orders.where(F.col("orders") >= min_orders).select("item_id")
    kept = baskets.join(frequent, "item_id", "left_semi")
    a = kept.select("order_key", F.col("item_id").alias("item_a"))
    b = kept.select("order_key", F.col("item_id").alias("item_b"))
    together = a.join(b, "order_key").where(F.col("item_a") < F.col("item_b")) \
        .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders_together")) \
        .where(F.col("orders_together") >= min_orders)
    oa = item_orders.select(F.col("item_id").alias("item_a"), F.col("orders").alias("orders_a"))
    ob = item_orders.select(F.col("item_id").alias("item_b"), F.col("orders").alias("orders_b"))
    # n_orders is a single-row aggregate.
    out = together.join(oa, "item_a").join(ob, "item_b").crossJoin(n_orders)
    return out.select(
        "item_a", "item_b", "orders_together", "orders_a", "orders_b",
        safe_rate("orders_together", "n_orders").alias("support"),
        safe_rate("orders_together", "orders_a").alias("confidence_a_to_b"),
        safe_rate("orders_together", "orders_b").alias("confidence_b_to_a"),
        safe_rate(F.col("orders_together") * F.col("n_orders"),
                  F.col("orders_a") * F.col("orders_b")).alias("lift"))
