"""Judging the forest on every labelled trip, with models that never saw the trip they score."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.functions.expr import finite, seeded_unit_hash
from tripscope.models.features import enriched_for_models, trip_feature_table
from tripscope.models.forest import ForestModel, forest_scores
from tripscope.operators import labels as L
from tripscope.operators.metrics import EvaluationError, auc_of, auc_per
from tripscope.operators.ranking import running_totals
from tripscope.operators.sensors import enrich
from tripscope.operators.summary import trip_features
from tripscope.plans.common import all_readings, labels, output_path
from tripscope.schema import KEY, READING_COLUMNS, TRIP18
from tripscope.session import stored

log = logging.getLogger(__name__)

HORIZONS = (1, 2, 5, 10, 20)
FOLDS_AT_ONCE = 5
#: Numbers of trees and fewest trips per leaf that are tried for the forest.
SETTINGS = ((100, 10), (100, 25), (100, 75), (100, 150))
#: Trip features that a forest may use when it is asked how much it owes to a trip's length.
FEATURE_SETS = {
    "all": TRIP18,
    "without_duration": [c for c in TRIP18 if c not in ("second_max", "sequence_max", "second_sequence_ratio")],
    "duration_only": ["second_max"],
}


def folds(trips: DataFrame, k: int = 5, seed: int = 0, key: str = KEY) -> DataFrame:
    """Every trip's ``fold`` from 1 to k by its place in a seeded order; fold sizes differ by at most one."""
    placed = trips.select(key, seeded_unit_hash(f"fold:{seed}", key).alias("_h"), F.lit(1).alias("_one"))
    return running_totals(placed, "_h", ["_one"]).select(key, ((F.col("cum__one") - 1) % k + 1).cast("int").alias("fold"))


def fold_models(table: DataFrame, k: int, seed: int, features: Sequence[str] = TRIP18, trees: int = 100, min_leaf: int = 75) -> list[ForestModel]:
    """One forest per fold, fitted on the trips of all others; ``table`` has trip features, label and fold.

    The folds are fitted at the same time, as the trips of one keep only a few tasks busy.
    """

    def fit(i: int) -> ForestModel:
        return ForestModel.fit(table.where(F.col("fold") != i), trees=trees, min_leaf=min_leaf, seed=seed, features=features)

    with ThreadPoolExecutor(min(k, FOLDS_AT_ONCE)) as pool:
        return list(pool.map(fit, range(1, k + 1)))


def score_folds(models: list[ForestModel], features: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Each row of trip features scored by its fold's forest."""
    scored = None
    for i, model in enumerate(models, 1):
        own = features.where(F.col("fold") == i).withColumn("_row", F.struct(KEY, *keep))
        part = forest_scores(model.forest, own, model.features, "_row").select("_row.*", "prediction")
        scored = part if scored is None else scored.unionByName(part)
    return scored


def shuffled_partners(trips: DataFrame, group: str, repeats: int, seed: int, key: str = KEY) -> DataFrame:
    """``repeats`` random permutations of the trips of each group: every trip's ``partner`` in each ``repeat``.

    A trip's place in one seeded order is matched with the same place in another. Places are counted in slices of
    an order, so that no task sorts a whole group.
    """
    placed = trips.select(key, group, F.explode(F.sequence(F.lit(0), F.lit(repeats))).alias("repeat"))
    placed = placed.withColumn("_h", seeded_unit_hash(f"shuffle:{seed}", F.concat_ws(":", "repeat", key))).withColumn("_slice", F.floor(F.col("_h") * 4096))
    before = Window.partitionBy("repeat", group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("repeat", group, "_slice").agg(F.count("*").alias("_n"))
    starts = sizes.select("repeat", group, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("repeat", group, "_slice").orderBy("_h", key))
    placed = stored(placed.join(starts, ["repeat", group, "_slice"]).select(key, group, "repeat", (F.col("_start") + inside).alias("place")), "shuffled-trips")
    partners = placed.where("repeat = 0").select(group, "place", F.col(key).alias("partner"))
    return placed.where("repeat > 0").join(partners, [group, "place"]).select(key, "repeat", "partner")


def feature_importance(models: list[ForestModel], table: DataFrame, repeats: int = 5, seed: int = 0) -> DataFrame:
    """What each trip feature adds to the AUC of ``models``, one forest per fold, on trips they never saw.

    A feature's values are shuffled among the trips of a fold while all others stay. One row per feature:
    ``feature``, ``auc`` (nothing shuffled), ``permuted_auc`` (mean over ``repeats``) and ``auc_drop``; NULL AUCs
    if only one class occurs.
    """
    lent = table.select(F.col(KEY).alias("partner"), F.struct(*TRIP18).alias("lent"))
    mixed = table.join(shuffled_partners(table, "fold", repeats, seed), KEY).join(lent, "partner")
    mixed = mixed.withColumn("feature", F.explode(F.array(*map(F.lit, TRIP18))))
    mixed = mixed.withColumns({c: F.when(F.col("feature") == c, F.col("lent")[c]).otherwise(F.col(c)) for c in TRIP18})
    whole = table.withColumns({"feature": F.lit(""), "repeat": F.lit(0)})
    rows = mixed.select(whole.columns).unionByName(whole)
    found = stored(auc_per(stored(score_folds(models, rows, ["feature", "repeat", "label"]), "shuffled-scores"), ["feature", "repeat"]), "shuffled-aucs")
    base = found.where("repeat = 0").select(F.col("auc").alias("base"))
    drops = found.where("repeat > 0").join(base).groupBy("feature").agg(F.first("base").alias("auc"), F.avg(F.col("base") - F.col("auc")).alias("auc_drop"))  # base is one row
    return drops.select("feature", "auc", (F.col("auc") - F.col("auc_drop")).alias("permuted_auc"), "auc_drop")


def _labelled_trips(spark: SparkSession, data_dir: str, k: int, seed: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Readings, and for each labelled trip with readings its label and fold, and those with its features."""
    r = all_readings(spark, data_dir)
    known = L.keep_trips(L.labelled(labels(spark, data_dir)), r)
    trips = stored(L.join_one_to_one(known, folds(known, k, seed)), "folds")
    table = L.join_one_to_one(stored(trip_feature_table(enriched=enriched_for_models(r)), "trip-features"), trips)
    return r, trips, stored(table, "labelled-features")


def out_of_fold_scores(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Every labelled trip scored by a forest that never saw it, to judge the model and find doubtful labels."""
    _, _, table = _labelled_trips(spark, data_dir, k, seed)
    return score_folds(fold_models(table, k, seed), table, ["fold", "label"]).select(KEY, "fold", "label", "prediction")


def forest_feature_importance(spark: SparkSession, data_dir: str, repeats: int = 5, k: int = 5, seed: int = 0) -> DataFrame:
    """Which trip features drive the danger score: the AUC lost on unseen trips when a feature's values are shuffled."""
    _, _, table = _labelled_trips(spark, data_dir, k, seed)
    return feature_importance(fold_models(table, k, seed), table, repeats, seed)


def duration_bias(table: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """How well forests with and without duration features judge unseen trips, and trips of equal length.

    ``table`` has trip features, label and fold. Trips are of equal length if they end in the same two minutes; a
    pair is a dangerous and a safe one of them, and ``same_duration_auc`` the share of pairs in the right order.
    """
    scored = None
    for name, features in FEATURE_SETS.items():
        part = score_folds(fold_models(table, k, seed, features), table.withColumn("set", F.lit(name)), ["set", "label", "second_max"])
        scored = part if scored is None else scored.unionByName(part)
    scored = stored(scored, "scores-per-feature-set")
    equal = scored.where(finite("second_max")).withColumn("length", F.ceil(F.col("second_max") / 120))
    pairs = equal.groupBy("set", "length").agg((F.count_if(F.col("label") == 1) * F.count_if(F.col("label") == 0)).alias("pairs"))
    within = pairs.join(auc_per(equal, ["set", "length"]), ["set", "length"]).groupBy("set").agg(
        F.sum("pairs").alias("pairs"), F.try_divide(F.sum(F.col("pairs") * F.col("auc")), F.sum("pairs")).alias("same_duration_auc")
    )
    found = scored.groupBy("set").agg(F.count("*").alias("trips")).join(auc_per(scored, ["set"]), "set").join(within, "set", "left")
    return found.select(F.col("set").alias("features"), "trips", "auc", F.coalesce("pairs", F.lit(0)).alias("pairs"), "same_duration_auc")


def duration_bias_check(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Whether the forest recognises dangerous driving or only long trips."""
    _, _, table = _labelled_trips(spark, data_dir, k, seed)
    return duration_bias(table, k, seed)


def tune_forest(table: DataFrame, settings: Sequence[tuple[int, int]] = SETTINGS, k: int = 5, seed: int = 0) -> tuple[ForestModel, DataFrame]:
    """The forest with the settings that judge unseen trips best, fitted on all of ``table``, and each setting's AUC.

    ``table`` has trip features, label and fold. Of equal settings, larger leaves win, then fewer trees. Fails if
    only one class occurs.
    """
    found = []
    for trees, min_leaf in settings:
        scores = score_folds(fold_models(table, k, seed, trees=trees, min_leaf=min_leaf), table, ["label"])
        found.append((trees, min_leaf, auc_of(stored(scores, "tuning-scores")).first()["auc"]))
    best = max(found, key=lambda r: (r[2], r[1], -r[0]))
    rows = table.sparkSession.createDataFrame([(*r, r == best) for r in found], "trees int, min_leaf int, auc double, chosen boolean")
    return ForestModel.fit(table, trees=best[0], min_leaf=best[1], seed=seed), rows


def tune_forest_model(spark: SparkSession, data_dir: str, settings: Sequence[tuple[int, int]] = SETTINGS, k: int = 5, seed: int = 0, path: str | None = None) -> DataFrame:
    """Find the forest settings that judge unseen trips best, and save a forest with them at ``path``."""
    _, _, table = _labelled_trips(spark, data_dir, k, seed)
    model, found = tune_forest(table, settings, k, seed)
    model.save(path or output_path(spark, "tuned-forest"))
    return found


def early_warning_auc(spark: SparkSession, data_dir: str, horizons: Sequence[int] = HORIZONS, k: int = 5, seed: int = 0) -> DataFrame:
    """AUC when only a trip's first minutes are known, per horizon; NULL minutes stand for the whole trip.

    A reading is copied once for each horizon that includes it, and all horizons are enriched together.
    """
    r, trips, table = _labelled_trips(spark, data_dir, k, seed)
    models = fold_models(table, k, seed)
    within = F.filter(F.array(*map(F.lit, sorted(horizons))), lambda m: F.col("second") <= 60 * m)
    known = L.keep_trips(r, trips).select(*READING_COLUMNS, F.explode(F.coalesce(within, F.array().cast("array<int>"))).alias("minutes"))
    part = F.concat_ws("/", F.col("minutes").cast("string"), F.col(KEY).cast("string"))
    early = trip_features(enrich(known.withColumn("trip_part", part), spreads=False, key="trip_part", keep=["trip_part"]), "trip_part")
    early = early.withColumns({"minutes": F.substring_index("trip_part", "/", 1).cast("int"), KEY: F.substring_index("trip_part", "/", -1).cast("long")})
    whole = table.withColumn("minutes", F.lit(None).cast("int"))
    rows = early.drop("trip_part").join(trips, KEY).unionByName(whole)
    scored = stored(score_folds(models, rows, ["minutes", "label"]), "early-scores")
    found = []
    for minutes in [*sorted(horizons), None]:
        own = scored.where(F.col("minutes").eqNullSafe(F.lit(minutes).cast("int")))
        counts = own.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
        try:
            auc = auc_of(own).first()["auc"]
        except EvaluationError as reason:
            log.warning("AUC undefined for %s minutes: %s", minutes, reason)
            auc = None
        found.append((minutes, counts[0], int(counts[1]), auc))
    return spark.createDataFrame(found, "minutes int, trips bigint, dangerous_trips bigint, auc double")
