"""Reading-level boosted trees and the top-k stack built on them.

The reading scorer gives every reading a danger probability from 21
calibrated signals, each reading carrying its trip's label. The top-k stack
takes each trip's five highest reading scores and fits an L2 logistic
regression on them. The scorer is plain gradient boosting of fixed depth,
rate, bins and leaf size, without DART, leaf cap or L1 leaf penalty.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import asdict

import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.models.boosting import Trees, fit_boosted
from tripscope.models.features import assemble, class1_probability, model_value, training_frame
from tripscope.models.store import ModelKindError, write_meta
from tripscope.operators.sensors import enrich
from tripscope.operators.sequences import top_scores
from tripscope.schema import KEY, READING21
from tripscope.session import ship_package, stored

TOP_K = 5
VAL_COLUMNS = [f"val_{i}" for i in range(1, TOP_K + 1)]


def _probability_udf(trees_bc):
    @F.pandas_udf("double")
    def probability(columns: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for values in columns:
            yield pd.Series(trees_bc.value.probability([c.to_numpy() for c in values]))

    return probability


class ReadingScorer:
    """Gradient-boosted trees over the 21 per-reading signals."""

    kind = "reading_gbt"

    def __init__(self, trees: Trees, features=READING21):
        if trees is None:
            raise ValueError("the reading scorer is not fitted")
        self.trees = trees
        self.features = list(features)

    @classmethod
    def fit(cls, labelled_enriched: DataFrame, rounds: int = 100, depth: int = 6, rate: float = 0.1,
            bins: int = 100, min_leaf: int = 150) -> ReadingScorer:
        """Fit on enriched readings that carry ``label``; the input is stored first."""
        data = labelled_enriched.select(KEY, "sequence", *[model_value(c).alias(c) for c in READING21], "label")
        return cls(fit_boosted(data, READING21, [KEY, "sequence"], rounds, depth, rate, bins, min_leaf))

    def score_enriched(self, enriched: DataFrame, keep=(KEY, "sequence")) -> DataFrame:
        spark = enriched.sparkSession
        ship_package(spark)
        probability = _probability_udf(spark.sparkContext.broadcast(self.trees))
        return enriched.select(*keep, probability(*[model_value(c) for c in self.features]).alias("prediction"))

    def predict(self, readings: DataFrame) -> DataFrame:
        """One row per reading: ``bookingID, sequence, prediction``."""
        return self.score_enriched(enrich(readings))

    def save(self, path: str) -> None:
        write_meta(SparkSession.getActiveSession(), path, {"kind": self.kind, **self.meta()})

    def meta(self) -> dict:
        return {"features": self.features, "trees": asdict(self.trees)}

    @classmethod
    def load(cls, spark: SparkSession, path: str, meta: dict) -> ReadingScorer:
        if "trees" not in meta:
            raise ModelKindError(f"the reading scorer under {path} has another format; fit it again")
        return cls(Trees(**meta["trees"]), meta["features"])


def fit_top_k_logistic(top: DataFrame, c: float = 0.1, features=VAL_COLUMNS) -> LogisticRegressionModel:
    """L2 logistic regression with inverse strength ``c`` and an unpenalised intercept.

    The summed log-loss plus ||w||^2 / (2c) has the same optimum as MLlib's
    mean log-loss plus (regParam / 2) ||w||^2 with regParam = 1 / (c * n).
    """
    data = training_frame(assemble(top, features).withColumn("label", F.col("label").cast("double")), [KEY])
    counts = data.groupBy("label").count().collect()
    if len(counts) < 2:
        raise ValueError("logistic regression needs both classes")
    n = sum(r["count"] for r in counts)
    lr = LogisticRegression(regParam=1.0 / (c * n), elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=1000, tol=1e-12, family="binomial")
    return lr.fit(data)


class TopKStack:
    """Reading scorer, each trip's five highest scores, then logistic regression."""

    kind = "top_k_stack"

    def __init__(self, scorer: ReadingScorer, lr: LogisticRegressionModel):
        if scorer is None or lr is None:
            raise ValueError("the top-k stack is not fitted")
        self.scorer, self.lr = scorer, lr

    @classmethod
    def fit(cls, enriched: DataFrame, resolved_labels: DataFrame, key: str = KEY, **kw) -> TopKStack:
        """Fit both stages on enriched readings of labelled trips (second stage in-sample)."""
        return cls.fit_and_score(enriched, resolved_labels, key, **kw)[0]

    @classmethod
    def fit_and_score(cls, enriched: DataFrame, resolved_labels: DataFrame, key: str = KEY, **kw) -> tuple[TopKStack, DataFrame]:
        """:meth:`fit`, and the scores of all trips of ``enriched``.

        The second stage and the scores need the same reading scores, so every reading is scored only once.
        """
        labels = stored(resolved_labels.where(F.col("label").isNotNull()).select(key, "label"), "labels")
        scorer = ReadingScorer.fit(enriched.join(labels, key), **kw)
        top = stored(cls._top(scorer, enriched, key), "top-scores")
        model = cls(scorer, fit_top_k_logistic(top.join(labels, key)))
        return model, model._score_top(top, key)

    @staticmethod
    def _top(scorer: ReadingScorer, enriched: DataFrame, key: str) -> DataFrame:
        return top_scores(scorer.score_enriched(enriched), "prediction", TOP_K, trips=enriched.select(key))

    def score_enriched(self, enriched: DataFrame, key: str = KEY) -> DataFrame:
        return self._score_top(self._top(self.scorer, enriched, key), key)

    def _score_top(self, top: DataFrame, key: str) -> DataFrame:
        scored = self.lr.transform(assemble(top, VAL_COLUMNS))
        return scored.select(key, class1_probability(scored).alias("prediction"))

    def predict(self, readings: DataFrame) -> DataFrame:
        return self.score_enriched(enrich(readings))

    def save(self, path: str) -> None:
        self.lr.write().overwrite().save(os.path.join(path, "logistic"))
        write_meta(SparkSession.getActiveSession(), path,
                   {"kind": self.kind, **self.scorer.meta(), "top_features": VAL_COLUMNS})

    @classmethod
    def load(cls, spark: SparkSession, path: str, meta: dict) -> TopKStack:
        return cls(ReadingScorer.load(spark, path, meta), LogisticRegressionModel.load(os.path.join(path, "logistic")))
