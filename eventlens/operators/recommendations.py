"""Product recommendations from implicit feedback: views, carts and purchases.

Alternating least squares learns a few factors for every browser and product from who showed interest
in what. A browser's ten are the products it has not bought whose factors fit its own best. The
catalogue is sent to the tasks in blocks of bounded size and browsers never leave their rows, so
neither side is multiplied out and nothing is shuffled for the ranking.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.rates import safe_rate
from eventlens.sources.tables import ensure_checkpoint_dir

#: What one more event of each kind adds to a browser's interest; repeats add less and less.
INTEREST = {"view_item": 1.0, "add_to_cart": 3.0, "purchase": 5.0}
TOP = 10
#: Products whose factors a task holds at once, and scores that it computes at once.
CATALOGUE_BLOCK = 100_000
SCORES_AT_ONCE = 4_000_000
FOUND = "array<struct<score: double, item_id: string>>"
QUALITY_COLUMNS = ["method", "held_out_purchases", "hits", "hit_rate_at_ten"]


def product_interest(items: DataFrame) -> DataFrame:
    """Distinct events that show a browser's interest in a product with a usable id."""
    usable = F.col("user_pseudo_id").isNotNull() & ~F.col("item_id").isin("", "(not set)")
    return items.where(F.col("event_name").isin(*INTEREST) & usable) \
        .select("user_pseudo_id", "item_id", "event_name", "event_ts").distinct()


def numbered(df: DataFrame, column: str, number: str) -> DataFrame:
    """The distinct values of ``column`` with numbers from 0 without gaps, as a saved table."""
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.select(column).distinct().withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    task, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(task.alias("_task")).count() \
        .withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0)))  # one row a task
    return rows.withColumn("_task", task).join(F.broadcast(sizes), "_task") \
        .select(column, (F.col("_before") + place).cast("int").alias(number))


def top_products_per_browser(browsers: DataFrame, products: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` best products for each browser, in ``best``, among those it has not ``bought``.

    ``browsers`` has ``user_pseudo_id``, ``factors`` and ``bought`` (product numbers); ``products`` has
    ``item``, a number from 0 without gaps, ``item_id`` and ``factors``. A score is the sum of products.
    """
    best = browsers.withColumn("best", F.array().cast(FOUND))
    for low in range(0, products.count(), CATALOGUE_BLOCK):
        rows = products.where(F.col("item").between(low, low + CATALOGUE_BLOCK - 1)).orderBy("item").collect()
        names, factors = pa.array([r.item_id for r in rows], pa.string()), np.array([r.factors for r in rows], dtype=np.float64)
        best = best.mapInArrow(_ranker(low, names, factors, k), f"user_pseudo_id string, factors array<float>, bought array<int>, best {FOUND}, found {FOUND}") \
            .withColumn("best", F.slice(F.sort_array(F.concat("best", "found"), asc=False), 1, k)).drop("found")
    return best.select("user_pseudo_id", "best")


def _ranker(low: int, names: pa.Array, factors: np.ndarray, k: int):
    """Adds to each browser the ``k`` best products of one block of the catalogue, as ``found``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(1, SCORES_AT_ONCE // len(factors))
        for whole in batches:
            for at in range(0, whole.num_rows, size):
                batch = whole.slice(at, size)
                scores = np.array(batch.column("factors").to_pylist(), dtype=np.float64) @ factors.T
                bought = batch.column("bought")
                row = np.repeat(np.arange(batch.num_rows), bought.value_lengths().to_numpy())
                item = bought.flatten().to_numpy() - low
                here = (item >= 0) & (item < len(factors))
                scores[row[here], item[here]] = -np.inf
                top = np.argpartition(-scores, min(k, len(factors)) - 1, axis=1)[:, :k]
                score = np.take_along_axis(scores, top, axis=1)
                left = np.isfinite(score)
                found = pa.StructArray.from_arrays([pa.array(score[left]), names.take(pa.array(top[left]))], ["score", "item_id"])
                ends = np.concatenate([[0], np.cumsum(left.sum(axis=1))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, found)], [*batch.schema.names, "found"])

    return run


def _bought(interest: DataFrame, products: DataFrame) -> DataFrame:
    """Product numbers that each browser has bought; the catalogue bounds their count."""
    return interest.where(F.col("event_name") == "purchase").join(products, "item_id") \
        .groupBy("user_pseudo_id").agg(F.collect_set("item").alias("bought"))


def recommend(interest: DataFrame, rank: int = 16, alpha: float = 1.0, reg: float = 0.1, rounds: int = 12, popularity: float = 0.4, seed: int = 7) -> DataFrame:
    """``user_pseudo_id`` and ``best``, the products recommended to every browser with any interest.

    A product's fit counts together with the demand for it: up to ``popularity`` for the one that most
    browsers bought, where a perfect fit is about 1.
    """
    browsers, products = numbered(interest, "user_pseudo_id", "browser"), numbered(interest, "item_id", "item")
    weight = F.coalesce(*[F.when(F.col("event_name") == name, w) for name, w in INTEREST.items()])
    strength = interest.groupBy("user_pseudo_id", "item_id", "event_name").agg((weight * F.log1p(F.count(F.lit(1)))).alias("s")) \
        .groupBy("user_pseudo_id", "item_id").agg(F.sum("s").cast("float").alias("strength"))
    known = strength.join(browsers, "user_pseudo_id").join(products, "item_id").select("browser", "item", "strength").checkpoint()
    model = ALS(userCol="browser", itemCol="item", ratingCol="strength", implicitPrefs=True, rank=rank, alpha=alpha, regParam=reg, maxIter=rounds,
                seed=seed).fit(known)
    users = browsers.join(model.userFactors.withColumnRenamed("id", "browser"), "browser").join(_bought(interest, products), "user_pseudo_id", "left") \
        .select("user_pseudo_id", F.concat("features", F.array(F.lit(1.0).cast("float"))).alias("factors"), F.coalesce("bought", F.array().cast("array<int>")).alias("bought"))
    buyers = _buyers(interest)
    most = buyers.agg(F.max("buyers")).first()[0] or 1
    demand = F.coalesce("buyers", F.lit(0)) / F.lit(most)
    items = products.join(model.itemFactors.withColumnRenamed("id", "item"), "item").join(buyers, "item_id", "left") \
        .select("item", "item_id", F.concat("features", F.array((F.lit(popularity) * F.sqrt(demand)).cast("float"))).alias("factors"))
    return top_products_per_browser(users, items)


def _buyers(interest: DataFrame) -> DataFrame:
    return interest.where(F.col("event_name") == "purchase").groupBy("item_id").agg(F.count_distinct("user_pseudo_id").alias("buyers"))


def bestsellers(interest: DataFrame) -> DataFrame:
    """The products that most browsers bought, for every browser without those it bought itself."""
    products = numbered(interest, "item_id", "item")
    items = products.join(_buyers(interest), "item_id", "left").select("item", "item_id", F.array(F.coalesce("buyers", F.lit(0)).cast("float")).alias("factors"))
    users = interest.select("user_pseudo_id").distinct().join(_bought(interest, products), "user_pseudo_id", "left") \
        .select("user_pseudo_id", F.array(F.lit(1.0).cast("float")).alias("factors"), F.coalesce("bought", F.array().cast("array<int>")).alias("bought"))
    return top_products_per_browser(users, items)


def recommendation_quality(interest: DataFrame, holdout_from: dt.date) -> DataFrame:
    """How often held-out purchases are among a browser's ten, for recommendations and for bestsellers.

    Only events before ``holdout_from`` are learned from. Held out are the later purchases of browsers
    known by then, of products they had not bought before.
    """
    ensure_checkpoint_dir(interest.sparkSession)
    later: Column = F.col("event_ts") >= F.lit(holdout_from).cast("timestamp")
    learned = interest.where(~later).checkpoint()
    bought = F.col("event_name") == "purchase"
    pair = ["user_pseudo_id", "item_id"]
    held_out = interest.where(later & bought).select(*pair).distinct().join(learned.where(bought).select(*pair), pair, "left_anti")
    rows = None
    for method, best in (("recommendations", recommend(learned)), ("bestsellers", bestsellers(learned))):
        judged = held_out.join(best, "user_pseudo_id").agg(F.count(F.lit(1)).alias("held_out_purchases"), F.count_if(F.array_contains("best.item_id", F.col("item_id"))).alias("hits")) \
            .select(F.lit(method).alias("method"), "held_out_purchases", "hits", safe_rate("hits", "held_out_purchases").alias("hit_rate_at_ten"))
        rows = judged if rows is None else rows.union(judged)
    return rows


def product_recommendations(interest: DataFrame) -> DataFrame:
    """Ten products for every browser with any interest, best first; fewer when fewer are left."""
    return recommend(interest).select("user_pseudo_id", F.posexplode("best").alias("at", "x")) \
        .select("user_pseudo_id", (F.col("at") + 1).cast("bigint").alias("rank"), "x.item_id", "x.score")
