"""Gradient-boosted trees with isotonic calibration, fitted on a bounded table of labelled rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TREES, DEPTH = 12, 4


@dataclass
class CalibratedTrees:
    """Without a model, where only one label was seen, every row scores ``share``."""

    features: list[str]
    share: float
    trees: object = None
    curve: object = None

    def _raw(self, rows: DataFrame) -> DataFrame:
        rows = VectorAssembler(inputCols=self.features, outputCol="_features", handleInvalid="keep").transform(rows)
        return self.trees.transform(rows).withColumn("_raw", vector_to_array("probability")[1]).drop("_features", "rawPrediction", "probability", "prediction")

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``score`` in place of the features: the probability of label 1."""
        if self.trees is None:
            return rows.withColumn("score", F.lit(self.share)).drop(*self.features)
        rows = self._raw(rows)
        if self.curve is not None:
            rows = self.curve.transform(rows).withColumn("_raw", F.least(F.greatest("_score", F.lit(0.0)), F.lit(1.0))).drop("_score")
        return rows.withColumnRenamed("_raw", "score").drop(*self.features)


def fit(rows: DataFrame, features: list[str], calibrate: DataFrame | None = None) -> CalibratedTrees:
    """Trees on ``rows``, which have a 0/1 ``label``; the isotonic curve on rows kept apart from them."""
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    model = CalibratedTrees(features, counts.get(1, 0) / max(1, sum(counts.values())))
    if len(counts) < 2:
        return model
    vectors = VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="keep").transform(rows).select("label", "_features").coalesce(2)
    model.trees = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=7).fit(vectors)
    if calibrate is not None and calibrate.select("label").distinct().count() == 2:
        model.curve = IsotonicRegression(featuresCol="_raw", labelCol="label", predictionCol="_score").fit(model._raw(calibrate).coalesce(2))
    return model
