"""Model workflows: train, save, load, score and compare trip models.

Every trainer recomputes its features from raw readings, holds out whole
trips (never readings) and saves the fitted model with its kind tag and
feature order, so ``score_trips`` can load any of them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.expr import norm3
from tripscope.models.boosted import VAL_COLUMNS, ReadingScorer, TopKStack, fit_top_k_logistic
from tripscope.models.cnn import CnnModel
from tripscope.models.explain import explain_scores
from tripscope.models.features import enriched_for_models, sequence_table, trip_feature_table, with_labels
from tripscope.models.forest import ForestModel
from tripscope.models.stack import StackModel
from tripscope.models.store import load_model, load_trip_model
from tripscope.operators import labels as L
from tripscope.operators import sampling as S
from tripscope.operators.metrics import EvaluationError, trip_auc
from tripscope.operators.sensors import enrich
from tripscope.operators.sequences import top_scores
from tripscope.plans.common import all_readings, labels, output_path, readings
from tripscope.schema import KEY
from tripscope.session import ensure_checkpoint_dir, stored
from tripscope.sources.sinks import read_predictions, write_predictions

log = logging.getLogger(__name__)

RESULT_SCHEMA = (
    "model_type string, sampled_trips bigint, train_trips bigint, holdout_trips bigint, "
    "labelled_train_trips bigint, holdout_auc double"
)


def _fit(kind: str, enriched: DataFrame, resolved: DataFrame, min_leaf: int = 75, seed: int = 0):
    """Fit a trip model of ``kind`` on enriched readings; only labelled trips are used, and a repeated one is an error."""
    known = resolved.where(F.col("label").isNotNull()).select(KEY, "label")
    if kind == "rf":
        table = L.join_one_to_one(stored(trip_feature_table(enriched=enriched), "trip-features"), known)
        return ForestModel.fit(table, trees=100, min_leaf=min_leaf, seed=seed)
    if kind == "cnn":
        seqs = L.join_one_to_one(stored(sequence_table(enriched=enriched), "trip-sequences"), known)
        return CnnModel.fit(seqs, seed=seed)
    if kind == "cnn-rf-stack":
        return StackModel.fit(enriched, resolved, trees=200, min_leaf=min_leaf, seed=seed)
    raise ValueError(f"unknown model kind {kind!r}; use rf, cnn or cnn-rf-stack")


def _holdout_auc(model, hold_readings: DataFrame, resolved: DataFrame):
    """AUC over the labelled hold-out trips (unlabelled ones are scored but not evaluated)."""
    labelled = L.labelled(resolved)
    scored = model.score_enriched(stored(enriched_for_models(hold_readings), "enriched"))
    scored = stored(scored.join(labelled.select(KEY), KEY, "left_semi"), "holdout-scores")
    try:
        return trip_auc(scored, labelled.join(scored.select(KEY), KEY, "left_semi")).collect()[0]["auc"]
    except EvaluationError as exc:
        log.warning("hold-out AUC undefined: %s", exc)
        return None


def train_and_validate(
    spark: SparkSession,
    data_dir: str,
    kind: str,
    model_path: str | None = None,
    sample_size: int | None = None,
    val_ratio: float | None = 0.3,
    seed: int = 0,
    min_leaf: int = 75,
) -> DataFrame:
    """Load R and labels, sample and split trips, fit, save, and score the hold-out.

    Returns one row: model_type, sampled_trips, train_trips, holdout_trips,
    labelled_train_trips and holdout_auc (NULL without a hold-out).
    """
    return train_on(all_readings(spark, data_dir), labels(spark, data_dir), kind, model_path, sample_size, val_ratio, seed, min_leaf)


def train_on(
    r: DataFrame,
    label_rows: DataFrame,
    kind: str,
    model_path: str | None = None,
    sample_size: int | None = None,
    val_ratio: float | None = 0.3,
    seed: int = 0,
    min_leaf: int = 75,
) -> DataFrame:
    """:func:`train_and_validate` on readings and label rows from any source."""
    spark = r.sparkSession
    resolved = L.resolve_labels(label_rows)
    ensure_checkpoint_dir(spark)
    sampled = S.choose_trips(r, sample_size, seed).checkpoint()
    n_sampled = sampled.count()
    if val_ratio:
        parts = S.split_trips(sampled, val_ratio, seed).checkpoint()
        train_keys = parts.where(F.col("part") == "train").select(KEY)
        hold_keys = parts.where(F.col("part") == "holdout").select(KEY)
    else:
        train_keys, hold_keys = sampled, None
    n_hold = hold_keys.count() if hold_keys is not None else 0
    train_r = L.keep_trips(r, train_keys)
    labelled_train = L.labelled(resolved).join(train_keys, KEY, "left_semi").count()
    model = _fit(kind, enriched_for_models(train_r), resolved, min_leaf, seed)
    model.save(model_path or output_path(spark, f"model-{kind}"))
    auc = _holdout_auc(model, L.keep_trips(r, hold_keys), resolved) if hold_keys is not None and n_hold else None
    return spark.createDataFrame(
        [(kind, n_sampled, n_sampled - n_hold, n_hold, labelled_train, auc)], RESULT_SCHEMA
    )


def train_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the trip-feature forest on 70% of trips; report hold-out AUC."""
    return train_and_validate(spark, data_dir, "rf")


def train_cnn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the convolutional network on 70% of trips; report hold-out AUC."""
    return train_and_validate(spark, data_dir, "cnn")


def train_stack_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the network-plus-forest stack on 70% of trips; report hold-out AUC."""
    return train_and_validate(spark, data_dir, "cnn-rf-stack")


def score_dataset(spark: SparkSession, model_path: str, readings_df: DataFrame, out_path: str | None = None) -> DataFrame:
    """Load any trip model by its tag, score every trip, write headed CSV, read it back."""
    model = load_trip_model(spark, model_path)
    preds = model.predict(readings_df)
    if out_path is None:
        return preds
    write_predictions(preds, out_path)
    return read_predictions(spark, out_path)


def _fitted_forest_path(spark: SparkSession, r: DataFrame, lab: DataFrame, min_leaf: int = 75) -> str:
    path = output_path(spark, "model-rf")
    _fit("rf", enriched_for_models(L.keep_trips(r, lab)), L.resolve_labels(lab), min_leaf).save(path)
    return path


def score_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a forest, then load it by tag and score every trip of R to CSV."""
    r = all_readings(spark, data_dir)
    path = _fitted_forest_path(spark, r, labels(spark, data_dir))
    return score_dataset(spark, path, r, output_path(spark, "predictions"))


def score_unlabelled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, with a saved model, only the trips of R that have no label row at all."""
    r, lab = all_readings(spark, data_dir), labels(spark, data_dir)
    path = _fitted_forest_path(spark, r, lab)
    return score_dataset(spark, path, L.drop_trips(r, lab), output_path(spark, "unlabelled-predictions"))


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of a fitted forest and of the same forest saved and loaded back by tag."""
    r, lab = readings(spark, data_dir), labels(spark, data_dir)
    enriched = enriched_for_models(r)
    model = _fit("rf", enriched, L.resolve_labels(lab))
    path = output_path(spark, "model-rf")
    model.save(path)
    loaded = load_model(spark, path, expected="rf")
    feats = trip_feature_table(enriched=enriched)
    a = model.score_features(feats).withColumnRenamed("prediction", "prediction_saved")
    b = loaded.score_features(feats).withColumnRenamed("prediction", "prediction_loaded")
    return a.join(b, KEY)


def _all_labelled_fit(spark: SparkSession, data_dir: str, kind: str):
    """Enrich every trip once, fit on the labelled ones; features are trip-local."""
    r, lab = readings(spark, data_dir), labels(spark, data_dir)
    enriched = stored(enriched_for_models(r), "enriched")
    return enriched, _fit(kind, enriched, L.resolve_labels(lab))


def score_with_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip's probability of danger from a forest fitted on all labelled trips."""
    enriched, model = _all_labelled_fit(spark, data_dir, "rf")
    return model.score_enriched(enriched)


def explain_trip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each trip feature raised or lowered a trip's danger score, so that a warning can name its reasons."""
    table = stored(trip_feature_table(enriched=enriched_for_models(all_readings(spark, data_dir))), "trip-features")
    known = L.join_one_to_one(table, L.labelled(labels(spark, data_dir)))
    return explain_scores(ForestModel.fit(known), table)


def score_with_cnn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip's probability of danger from the network fitted on all labelled trips."""
    enriched, model = _all_labelled_fit(spark, data_dir, "cnn")
    return model.score_enriched(enriched)


def score_with_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip's probability of danger from the stack fitted on all labelled trips."""
    enriched, model = _all_labelled_fit(spark, data_dir, "cnn-rf-stack")
    return model.score_enriched(enriched)


def trip_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16-value embedding of every trip from the network trained on labelled trips."""
    enriched, model = _all_labelled_fit(spark, data_dir, "cnn")
    return model.embed_sequences(sequence_table(enriched=enriched, maxlen=model.maxlen))


def top_reading_scores(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each trip's k largest raw acceleration norms, descending, zero-filled."""
    r = readings(spark, data_dir)
    scored = r.select(KEY, norm3("acceleration_x", "acceleration_y", "acceleration_z").alias("score"))
    return top_scores(scored, "score", k)


def _enriched_all(spark: SparkSession, data_dir: str):
    """All trips enriched once (with spreads), the resolved labels, and the labelled rows."""
    r, lab = readings(spark, data_dir), labels(spark, data_dir)
    resolved = L.resolve_labels(lab)
    enriched = stored(enrich(r), "enriched")
    return enriched, resolved, with_labels(enriched, resolved)


def train_reading_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save boosted trees that score single readings of labelled trips."""
    _, _, data = _enriched_all(spark, data_dir)
    scorer = ReadingScorer.fit(data)
    scorer.save(output_path(spark, "model-reading-gbt"))
    counts = data.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(KEY).alias("t")).collect()[0]
    return spark.createDataFrame(
        [("reading_gbt", int(counts["n"]), int(counts["t"]))], "model_type string, training_readings bigint, training_trips bigint"
    )


def score_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A danger probability for every reading, from the scorer fitted on labelled trips."""
    enriched, _, data = _enriched_all(spark, data_dir)
    return ReadingScorer.fit(data).score_enriched(enriched)


def train_top_k_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the reading scorer plus the logistic regression on top-5 scores."""
    enriched, resolved, data = _enriched_all(spark, data_dir)
    model = TopKStack.fit(enriched, resolved)
    model.save(output_path(spark, "model-top-k"))
    trips = data.select(KEY).distinct().count()
    return spark.createDataFrame([("top_k_stack", trips)], "model_type string, training_trips bigint")


def score_top_k_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip's probability of danger from the top-k stack."""
    enriched, resolved, _ = _enriched_all(spark, data_dir)
    return TopKStack.fit_and_score(enriched, resolved)[1]


def top_k_logistic_fit(spark: SparkSession, data_dir: str, c: float = 0.1) -> DataFrame:
    """Coefficients of the L2 logistic regression on each labelled trip's top-5 norms."""
    r, lab = readings(spark, data_dir), labels(spark, data_dir)
    scored = r.select(KEY, norm3("acceleration_x", "acceleration_y", "acceleration_z").alias("score"))
    top = top_scores(scored, "score", 5).join(L.labelled(lab), KEY)
    lr = fit_top_k_logistic(top, c)
    rows = [("intercept", float(lr.intercept))] + [(n, float(w)) for n, w in zip(VAL_COLUMNS, lr.coefficients)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def compare_models_holdout(spark: SparkSession, data_dir: str, seed: int = 0, min_leaf: int = 75) -> DataFrame:
    """Every model kind and the random baseline on one 70/30 split of labelled trips."""
    r, lab = all_readings(spark, data_dir), labels(spark, data_dir)
    resolved = L.resolve_labels(lab)
    trips = L.labelled(resolved).join(r.select(KEY).distinct(), KEY, "left_semi").select(KEY)
    total = trips.count()
    n_train = 7 * total // 10
    parts = S.split_trips(trips, 0.0, seed, holdout=total - n_train)
    ensure_checkpoint_dir(spark)
    parts = parts.checkpoint()
    train_keys = parts.where(F.col("part") == "train").select(KEY)
    hold_keys = parts.where(F.col("part") == "holdout").select(KEY)
    train_r, hold_r = L.keep_trips(r, train_keys), L.keep_trips(r, hold_keys)
    hold_labels = L.labelled(resolved).join(hold_keys, KEY, "left_semi")
    results = []

    def auc_of(scored):
        try:
            return trip_auc(scored.join(hold_keys, KEY, "left_semi"), hold_labels).collect()[0]["auc"]
        except EvaluationError as exc:
            log.warning("hold-out AUC undefined: %s", exc)
            return None

    train_e, hold_e = (stored(enrich(x), "enriched") for x in (train_r, hold_r))
    results.append(("random_baseline", auc_of(S.random_scores(hold_r, seed))))
    results.append(("forest", auc_of(_fit("rf", train_e, resolved, min_leaf, seed).score_enriched(hold_e))))
    results.append(("top_k_stack", auc_of(TopKStack.fit(train_e, resolved).score_enriched(hold_e))))
    results.append(("cnn", auc_of(_fit("cnn", train_e, resolved, min_leaf, seed).score_enriched(hold_e))))
    stack = _fit("cnn-rf-stack", train_e, resolved, min_leaf, seed)
    results.append(("cnn_rf_stack", auc_of(stack.score_enriched(hold_e))))
    rows = [(m, n_train, total - n_train, a) for m, a in results]
    return spark.createDataFrame(rows, "model string, train_trips bigint, holdout_trips bigint, auc double")
