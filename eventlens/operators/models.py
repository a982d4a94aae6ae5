"""Models over the facts: RFM customer groups, session purchase propensity, weekly forecasts.

Training runs on Spark ML estimators (k-means, logistic regression), whose passes over the data are
distributed; only fitted parameters (a few centres or coefficients) reach the driver. The weekly
forecast is a least-squares trend fitted with grouped aggregates: its input is one row per week, so
its size is bounded by the calendar, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.rates import safe_rate
from eventlens.operators.marts import week_start
from eventlens.sources.tables import ensure_checkpoint_dir

# -- RFM clusters ----------------------------------------------------------------------------
RFM_COLUMNS = ["user_pseudo_id", "recency_days", "frequency_orders", "monetary_usd", "cluster",
               "cluster_browsers", "cluster_mean_recency_days", "cluster_mean_frequency_orders",
               "cluster_mean_monetary_usd"]


def rfm_customer_clusters(customers: DataFrame, as_of: dt.date, k: int = 4,
                          seed: int = 7) -> DataFrame:
    """Each purchasing browser's recency, frequency and monetary value, and its k-means group.

    Features are ``log1p`` of days since the last order (at ``as_of``), order count and revenue,
    standardised so no measure dominates by scale. Groups are numbered 1..k by descending mean
    revenue, so the labels do not depend on the random start of k-means. A browser with NULL revenue
    counts 0.
    """
    rfm = customers.select(
        "user_pseudo_id",
        F.date_diff(F.lit(as_of), F.col("last_observed_purchase_date")).cast("bigint")
        .alias("recency_days"),
        F.col("transaction_count").cast("bigint").alias("frequency_orders"),
        F.coalesce(F.col("observed_revenue_usd"), F.lit(0.0)).cast("double").alias("monetary_usd"))
    logs = rfm.withColumns({
        "_r": F.log1p(F.greatest(F.col("recency_days"), F.lit(0)).cast("double")),
        "_f": F.log1p(F.col("frequency_orders").cast("double")),
        "_m": F.log1p(F.greatest(F.col("monetary_usd"), F.lit(0.0))),
    })
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="_cluster", maxIter=40),
    ])
    assigned = pipeline.fit(logs).transform(logs).drop("_raw", "_features", "_r", "_f", "_m")
    # One row per fitted group (at most k): a bounded table, broadcast back to the browsers.
    groups = assigned.groupBy("_cluster").agg(
        F.count(F.lit(1)).alias("cluster_browsers"),
        F.avg("recency_days").alias("cluster_mean_recency_days"),
        F.avg("frequency_orders").alias("cluster_mean_frequency_orders"),
        F.avg("monetary_usd").alias("cluster_mean_monetary_usd"))
    groups = groups.withColumn("cluster", F.row_number().over(
        Window.orderBy(F.desc("cluster_mean_monetary_usd"), F.desc("cluster_mean_frequency_orders"),
                       "cluster_mean_recency_days", "_cluster")).cast("int"))
    return assigned.join(F.broadcast(groups), "_cluster", "inner").select(*RFM_COLUMNS)


# -- purchase propensity ---------------------------------------------------------------------
EARLY_EVENT_COUNTS = (("early_page_views", "page_view"), ("early_product_views", "view_item"),
                      ("early_add_to_carts", "add_to_cart"), ("early_view_carts", "view_cart"),
                      ("early_checkouts", "begin_checkout"))
CONTEXT_CATEGORIES = ("device_category", "acquisition_channel", "user_type", "operating_system")
PROPENSITY_COLUMNS = ["session_key", "session_date", "split", "purchased", "purchase_probability",
                      "split_sessions", "split_purchase_rate", "split_auc_roc", "split_auc_pr",
                      "split_log_loss"]


def early_session_features(events: DataFrame, sessions: DataFrame,
                           early_seconds: int = 120) -> DataFrame:
    """Behaviour in each session's first ``early_seconds``, before any purchase event.

    Both inputs are keyed by ``session_key``, so the join and the aggregate share one exchange.
    Purchase events themselves never feed a feature.
    """
    starts = sessions.select("session_key", "session_start_ts")
    early = events.where(F.col("session_key").isNotNull()
                         & (F.col("event_name") != F.lit("purchase"))) \
        .select("session_key", "event_ts", "event_name", "engagement_time_msec") \
        .join(starts, "session_key", "inner") \
        .where(F.col("event_ts") < F.col("session_start_ts")
               + F.make_dt_interval(secs=F.lit(early_seconds)))
    name = F.col("event_name")
    return early.groupBy("session_key").agg(
        F.count(F.lit(1)).alias("early_events"),
        (F.coalesce(F.sum("engagement_time_msec"), F.lit(0)) / F.lit(1000.0))
        .alias("early_engagement_seconds"),
        *[F.count_if(name == e).alias(c) for c, e in EARLY_EVENT_COUNTS])


def _log_loss(p: F.Column, y: F.Column) -> F.Column:
    q = F.least(F.greatest(p, F.lit(1e-15)), F.lit(1 - 1e-15))
    return -(y * F.log(q) + (F.lit(1) - y) * F.log(F.lit(1) - q))


def purchase_propensity(events: DataFrame, sessions: DataFrame, holdout_from: dt.date,
                        early_seconds: int = 120, reg_param: float = 0.01) -> DataFrame:
    """Per session, the held-out-evaluated probability that it ends in a purchase.

    Sessions dated before ``holdout_from`` train a logistic regression on early behaviour (the
    first ``early_seconds``) and context (device, channel, user type, operating system, session
    number, hour and weekday); later sessions are the holdout, so evaluation never sees a day the
    model was fitted on. Every session is scored; per split the result carries its session count,
    purchase rate, areas under the ROC and precision-recall curves, and mean log loss.
    """
    # Fitting, scoring and the early features each read their input again, so the sessions and the
    # finished features are checkpointed: the events are read once, however often the model passes.
    ensure_checkpoint_dir(events.sparkSession)
    sessions = sessions.select("session_key", "session_date", "session_start_ts", "session_number",
                               "has_purchase", *CONTEXT_CATEGORIES).checkpoint()
    feats = early_session_features(events, sessions, early_seconds)
    base = sessions.select(
        "session_key", "session_date", *CONTEXT_CATEGORIES,
        F.log1p(F.coalesce(F.col("session_number"), F.lit(0)).cast("double"))
        .alias("log_session_number"),
        F.hour("session_start_ts").cast("double").alias("start_hour"),
        F.dayofweek("session_start_ts").isin(1, 7).cast("double").alias("weekend"),
        F.col("has_purchase").cast("double").alias("purchased"))
    numeric = ["early_events", "early_engagement_seconds", *[c for c, _ in EARLY_EVENT_COUNTS]]
    data = base.join(feats, "session_key", "left").fillna(0, subset=numeric).withColumns({
        **{c: F.log1p(F.col(c).cast("double")) for c in numeric},
        "hour_sin": F.sin(F.col("start_hour") * F.lit(2 * 3.141592653589793 / 24)),
        "hour_cos": F.cos(F.col("start_hour") * F.lit(2 * 3.141592653589793 / 24)),
        "split": F.when(F.col("session_date") < F.lit(holdout_from), F.lit("train"))
        .otherwise(F.lit("holdout")),
    }).checkpoint()
    indexed = [f"_{c}_idx" for c in CONTEXT_CATEGORIES]
    onehot = [f"_{c}_vec" for c in CONTEXT_CATEGORIES]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=list(CONTEXT_CATEGORIES), outputCols=indexed,
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"),
        VectorAssembler(inputCols=[*numeric, "log_session_number", "hour_sin", "hour_cos",
                                   "weekend", *onehot], outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="purchased", regParam=reg_param,
                           elasticNetParam=0.0, maxIter=100, probabilityCol="_probability",
                           rawPredictionCol="_raw", predictionCol="_predicted"),
    ])
    model = pipeline.fit(data.where(F.col("split") == "train"))
    # Scores are read once per split and per metric, so they are checkpointed once: later jobs
    # read the saved scores instead of recomputing the features and the join.
    scored = model.transform(data).select(
        "session_key", "session_date", "split", "purchased",
        vector_to_array(F.col("_probability"))[1].alias("purchase_probability")) \
        .checkpoint(eager=True)
    evaluator = BinaryClassificationEvaluator(labelCol="purchased",
                                              rawPredictionCol="purchase_probability")
    rows = []
    for split in ("train", "holdout"):
        part = scored.where(F.col("split") == split)
        stats = part.agg(F.count(F.lit(1)).alias("n"), F.avg("purchased").alias("rate"),
                         F.avg(_log_loss(F.col("purchase_probability"), F.col("purchased")))
                         .alias("loss"), F.count_distinct("purchased").alias("classes")).first()
        # Areas under the curves exist only when the split holds both outcomes.
        both = stats["classes"] == 2
        rows.append((split, int(stats["n"]), stats["rate"],
                     evaluator.evaluate(part, {evaluator.metricName: "areaUnderROC"})
                     if both else None,
                     evaluator.evaluate(part, {evaluator.metricName: "areaUnderPR"})
                     if both else None, stats["loss"]))
    metrics = events.sparkSession.createDataFrame(
        rows, "split string, split_sessions bigint, split_purchase_rate double, "
              "split_auc_roc double, split_auc_pr double, split_log_loss double")
    return scored.join(F.broadcast(metrics), "split", "inner") \
        .withColumn("purchased", F.col("purchased").cast("int")).select(*PROPENSITY_COLUMNS)


# -- weekly forecast -------------------------------------------------------------------------
# A Monday from which week numbers are counted.
EPOCH_MONDAY = dt.date(1970, 1, 5)
FORECAST_COLUMNS = ["week_start", "period", "days_observed", "sessions", "revenue_usd",
                    "session_conversion_rate", "predicted_revenue_usd",
                    "predicted_session_conversion_rate", "holdout_revenue_mape",
                    "holdout_conversion_mae"]


def weekly_revenue_forecast(sessions: DataFrame, window_end: dt.date, horizon_weeks: int = 4,
                            holdout_weeks: int = 3) -> DataFrame:
    """Weekly revenue and conversion with a linear-trend forecast beyond the window.

    Only complete weeks (seven observed session days) are fitted. The last ``holdout_weeks`` of
    them are held out: a trend fitted on the earlier weeks predicts them, and the mean absolute
    percentage error on revenue and mean absolute error on conversion are reported. A trend refitted
    on every complete week then predicts ``horizon_weeks`` Monday weeks after ``window_end``'s week.
    Revenue predictions are floored at 0 and conversion kept in [0, 1].
    """
    weekly = sessions.groupBy(week_start(F.col("session_date")).alias("week_start")).agg(
        F.count_distinct("session_date").alias("days_observed"),
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("session_revenue_usd"), F.lit(0.0)).alias("revenue_usd"),
        F.sum(F.col("has_purchase").cast("bigint")).alias("purchases")) \
        .withColumn("session_conversion_rate", safe_rate("purchases", "sessions")) \
        .withColumn("x", F.floor(F.date_diff("week_start", F.lit(EPOCH_MONDAY)) / 7)
                    .cast("double"))
    # The weekly frame has one row per calendar week, so whole-frame windows stay small.
    whole = Window.partitionBy()
    complete = F.col("days_observed") == 7
    weekly = weekly.withColumn("_rank", F.when(complete, F.row_number().over(
        Window.partitionBy(complete).orderBy(F.desc("week_start")))))
    period = F.when(~complete, F.lit("partial")) \
        .when(F.col("_rank") <= holdout_weeks, F.lit("holdout")).otherwise(F.lit("train"))
    weekly = weekly.withColumn("period", period)
    train = F.col("period") == "train"
    fitted = F.col("period").isin("train", "holdout")
    fits = {}
    for name, y in (("rev", "revenue_usd"), ("conv", "session_conversion_rate")):
        for scope, cond in (("train", train), ("all", fitted)):
            xs = F.when(cond, F.col("x"))
            ys = F.when(cond, F.col(y))
            slope = F.try_divide(F.covar_samp(xs, ys).over(whole), F.var_samp(xs).over(whole))
            fits[f"{name}_{scope}"] = (slope, F.avg(ys).over(whole) - slope * F.avg(xs).over(whole))
    weekly = weekly.withColumns({f"_{k}_{p}": v[i] for k, v in fits.items()
                                 for i, p in enumerate(("b", "a"))})
    fit_columns = [c for c in weekly.columns if c.startswith(("_rev_", "_conv_"))]
    # The fitted parameters are equal on every weekly row; one row of them spans the horizon.
    future = weekly.select(*fit_columns).limit(1) \
        .select(F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks))).alias("_h"), *fit_columns) \
        .select(F.date_add(week_start(F.lit(window_end)), F.col("_h") * 7).alias("week_start"),
                F.lit("forecast").alias("period"), *fit_columns) \
        .withColumn("x", F.floor(F.date_diff("week_start", F.lit(EPOCH_MONDAY)) / 7)
                    .cast("double"))
    rows = weekly.unionByName(future, allowMissingColumns=True)
    scope = F.when(F.col("period") == "forecast", F.lit("all")).otherwise(F.lit("train"))

    def predict(name: str) -> F.Column:
        return F.when(scope == "all", F.col(f"_{name}_all_a") + F.col(f"_{name}_all_b") * F.col("x")) \
            .otherwise(F.col(f"_{name}_train_a") + F.col(f"_{name}_train_b") * F.col("x"))

    rows = rows.withColumns({
        "predicted_revenue_usd": F.greatest(predict("rev"), F.lit(0.0)),
        "predicted_session_conversion_rate": F.least(F.greatest(predict("conv"), F.lit(0.0)),
                                                     F.lit(1.0)),
    })
    held = F.col("period") == "holdout"
    return rows.withColumns({
        "holdout_revenue_mape": F.avg(F.when(held, F.try_divide(
            F.abs(F.col("predicted_revenue_usd") - F.col("revenue_usd")),
            F.col("revenue_usd")))).over(whole),
        "holdout_conversion_mae": F.avg(F.when(held, F.abs(
            F.col("predicted_session_conversion_rate") - F.col("session_conversion_rate"))))
        .over(whole),
    }).select(*FORECAST_COLUMNS).orderBy("week_start")
