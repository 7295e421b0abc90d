"""Exact ROC AUC and ROC curves over any number of scored rows.

AUC is the Mann-Whitney statistic: over all (positive, negative) pairs, the
share where the positive scores higher, a tie counting one half. Rows are
first aggregated per distinct score; the count of negatives below each score
is a running sum computed bucket-wise (see ``ranking``), so no step sorts the
whole table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.operators.labels import resolve_labels, resolve_predictions
from tripscope.operators.ranking import running_totals
from tripscope.schema import KEY


class EvaluationError(ValueError):
    """Scores cannot be evaluated: an unlabelled score, a missing score or one class only."""


def _class_counts(pairs: DataFrame, score: str, label: str) -> DataFrame:
    return pairs.groupBy(score).agg(
        F.count(F.when(F.col(label) == 1, True)).cast("long").alias("pos"),
        F.count(F.when(F.col(label) == 0, True)).cast("long").alias("neg"),
    )


def auc_of(pairs: DataFrame, score: str = "prediction", label: str = "label") -> DataFrame:
    """One row ``positives, negatives, auc`` over rows of (score, label in {0, 1}).

    Raises :class:`EvaluationError` if either class is empty.
    """
    per = _class_counts(pairs, score, label)
    cum = running_totals(per, score, ["neg"], inclusive=False)
    row = cum.agg(
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        F.sum(F.col("pos") * (F.col("cum_neg") + F.col("neg") / F.lit(2.0))).alias("U"),
    ).collect()[0]
    p, n, u = int(row["P"] or 0), int(row["N"] or 0), float(row["U"] or 0.0)
    if p == 0 or n == 0:
        raise EvaluationError(f"AUC needs both classes; got {p} positive and {n} negative rows")
    spark = pairs.sparkSession
    return spark.createDataFrame([(p, n, u / (p * n))], "positives bigint, negatives bigint, auc double")


def auc_per(pairs: DataFrame, by: Sequence[str], score: str = "prediction", label: str = "label") -> DataFrame:
    """The exact AUC of each group of rows, NULL if one of its classes is empty."""
    per = pairs.groupBy(*by, score).agg(
        F.count(F.when(F.col(label) == 1, True)).alias("pos"),
        F.count(F.when(F.col(label) == 0, True)).alias("neg"),
    )
    cum = running_totals(per, score, ["neg"], inclusive=False, by=by)
    wins = F.sum(F.col("pos") * (F.col("cum_neg") + F.col("neg") / F.lit(2.0)))
    return cum.groupBy(*by).agg(F.try_divide(wins, (F.sum("pos") * F.sum("neg")).cast("double")).alias("auc"))


def paired_trips(scores: DataFrame, labels: DataFrame, key: str = KEY) -> DataFrame:
    """Resolved predictions with resolved labels; fails on an unlabelled or unscored trip."""
    pairs = resolve_predictions(scores, key).join(resolve_labels(labels, key), key, "left")
    bad = pairs.where(F.col("label").isNull() | F.col("prediction").isNull()).limit(5).collect()
    if bad:
        raise EvaluationError(f"scored trips without a label or score, e.g. {[r[key] for r in bad]}")
    return pairs


def trip_auc(scores: DataFrame, labels: DataFrame, key: str = KEY) -> DataFrame:
    """Exact AUC of trip predictions, both sides resolved per trip by maximum."""
    return auc_of(paired_trips(scores, labels, key))


def roc_curve(scores: DataFrame, labels: DataFrame, key: str = KEY) -> DataFrame:
    """ROC points: one per distinct score, descending, plus the origin (point 0).

    For threshold t, tpr and fpr are the shares of positives and negatives
    scoring at least t. The trapezoid area under the points equals the AUC.
    """
    pairs = paired_trips(scores, labels, key)
    per = _class_counts(pairs, "prediction", "label")
    totals = per.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.max("prediction").alias("top")).collect()[0]
    p, n = int(totals["P"] or 0), int(totals["N"] or 0)
    if p == 0 or n == 0:
        raise EvaluationError(f"ROC needs both classes; got {p} positive and {n} negative trips")
    cum = running_totals(per, "prediction", ["pos", "neg"], descending=True)
    ranked = running_totals(cum.withColumn("_one", F.lit(1)), "prediction", ["_one"], descending=True)
    points = ranked.select(
        F.col("cum__one").cast("int").alias("point"),
        F.col("prediction").alias("threshold"),
        (F.col("cum_neg") / F.lit(float(n))).alias("fpr"),
        (F.col("cum_pos") / F.lit(float(p))).alias("tpr"),
    )
    origin = pairs.sparkSession.createDataFrame(
        [(0, float(totals["top"]) + 1.0, 0.0, 0.0)], "point int, threshold double, fpr double, tpr double"
    )
    return origin.unionByName(points)


def reading_auc(scored_readings: DataFrame, score: str = "score") -> DataFrame:
    """AUC over individual labelled readings; readings with a NULL score are skipped."""
    return auc_of(scored_readings.where(F.col(score).isNotNull()), score, "label")
