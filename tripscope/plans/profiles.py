"""Jobs behind the exploratory profiling views of trips and readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators import labels as L
from tripscope.operators import profile as P
from tripscope.operators.sensors import enrich
from tripscope.functions.expr import nan_to_null
from tripscope.operators.summary import centred_mean, trip_durations, trip_features, trip_profile
from tripscope.plans.common import labels, readings, scores
from tripscope.schema import KEY, PROFILE18, SENSOR_COLUMNS, TRIP17
from tripscope.session import stored

STATS = ("mean", "max", "std")


def approx_trip_count(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and estimated distinct trips per delivered file and overall (NULL file).

    HyperLogLog++ sketches merge map-side; ``rsd`` 0.01 keeps the estimate
    well inside 5% of the exact count.
    """
    r = readings(spark, data_dir, source=True)
    out = r.rollup("source_file").agg(
        F.count(F.lit(1)).alias("reading_rows"), F.approx_count_distinct(KEY, rsd).alias("approx_trips")
    )
    return out.select("source_file", "reading_rows", F.least("approx_trips", "reading_rows").cast("long").alias("approx_trips"))


def approx_signal_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of each raw sensor signal (rank error at most n / accuracy)."""
    r = readings(spark, data_dir)
    aggs = []
    for c in SENSOR_COLUMNS:
        aggs += [F.count(c).alias(f"n_{c}"), F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy).alias(f"q_{c}")]
    row = r.agg(*aggs)
    per_signal = F.array(*[
        F.struct(F.lit(c).alias("signal"), F.col(f"n_{c}").alias("n"), F.col(f"q_{c}")[0].alias("q25"),
                 F.col(f"q_{c}")[1].alias("q50"), F.col(f"q_{c}")[2].alias("q75"))
        for c in SENSOR_COLUMNS
    ])
    return row.select(F.explode(per_signal).alias("_s")).select("_s.*")


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich(readings(spark, data_dir), spreads=False)


def trip_profile_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-trip mean of the 18 profile signals."""
    return trip_profile(_enriched(spark, data_dir), "mean")


def trip_profile_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-trip signed maximum of the 18 profile signals."""
    return trip_profile(_enriched(spark, data_dir), "max")


def trip_profile_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-trip sample standard deviation of the 18 profile signals."""
    return trip_profile(_enriched(spark, data_dir), "std")


def profile_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of profile signals and the label, per statistic.

    The three per-trip statistics come from one aggregate; each labelled trip
    then fans out into one row per statistic.
    """
    enriched = _enriched(spark, data_dir)
    lab = L.labelled(labels(spark, data_dir))
    wide = all_trip_profiles(enriched).join(lab, KEY)
    variables = PROFILE18 + ["label"]
    per_stat = F.array(*[
        F.struct(F.lit(stat).alias("stat"), *[F.col(f"{stat}__{c}").alias(c) for c in PROFILE18], F.col("label"))
        for stat in STATS
    ])
    stacked = wide.select(F.explode(per_stat).alias("_s")).select("_s.*")
    return P.correlation_matrix(stacked, variables, by="stat").select("stat", "a", "b", "r")


def all_trip_profiles(enriched: DataFrame) -> DataFrame:
    """Mean, max and sample std of the 18 profile signals per trip, in one aggregate."""
    fns = {"mean": centred_mean, "max": F.max, "std": F.stddev_samp}
    aggs = [fns[s](c).alias(f"{s}__{c}") for s in STATS for c in PROFILE18]
    out = enriched.groupBy(KEY).agg(*aggs)
    return out.select(KEY, *[nan_to_null(f"{s}__{c}").alias(f"{s}__{c}") for s in STATS for c in PROFILE18])


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile signal's correlation with the label, per statistic."""
    m = profile_correlation_matrix(spark, data_dir)
    return m.where((F.col("b") == "label") & (F.col("a") != "label")).select("stat", F.col("a").alias("feature"), "r")


def _labelled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = trip_features(_enriched(spark, data_dir))
    return L.label_rows(feats, labels(spark, data_dir))


def labelled_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration, timed readings and mean step of labelled trips, with the label."""
    return L.label_rows(trip_durations(readings(spark, data_dir)), labels(spark, data_dir))


def duration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips under 40 minutes with their right-closed two-minute bin."""
    return P.duration_bins(trip_durations(readings(spark, data_dir)))


def label_share_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safe and dangerous trip counts and shares per two-minute duration bin."""
    return P.label_share_by_duration(labelled_durations(spark, data_dir))


def reading_signal_histogram(spark: SparkSession, data_dir: str, column: str = "gyro_x", trip: int | None = None) -> DataFrame:
    """Freedman-Diaconis density histogram of one raw signal, for one trip or all."""
    r = readings(spark, data_dir)
    if trip is not None:
        r = r.where(F.col(KEY) == F.lit(trip))
    return P.histogram(r, column)


def _log_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = labelled_durations(spark, data_dir)
    t = t.where((F.col("second_max") > 0) & (F.col("second_max") < 7200))
    return t.select(KEY, "label", F.log2("second_max").alias("log2_duration"))


def trip_duration_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of log2 trip duration per label (trips under two hours)."""
    d = P.kernel_density(_log_durations(spark, data_dir), "log2_duration", "label")
    return d.select(F.col("label").cast("int"), "point", "x", "density")


def duration_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-label density histogram of log2 trip duration (trips under two hours)."""
    return P.histogram(_log_durations(spark, data_dir), "log2_duration", by="label")


def interval_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-label density histogram of the mean reading interval, where under 40 s."""
    t = labelled_durations(spark, data_dir).where(F.col("second_sequence_ratio") < 40)
    return P.histogram(t, "second_sequence_ratio", by="label")


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density histogram of resolved submitted scores."""
    return P.histogram(L.resolve_predictions(scores(spark, data_dir)), "prediction")


def sequence_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density histogram of timed readings per trip."""
    t = trip_durations(readings(spark, data_dir)).select(F.col("sequence_max").cast("double").alias("sequence_max"))
    return P.histogram(t, "sequence_max")


def standardize_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scored 17 max and std trip features of labelled trips (population std)."""
    return P.standardize(stored(_labelled_trips(spark, data_dir), "labelled-trips"), TRIP17)


def trip_pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled trips on the first two principal components of their standardised features."""
    t = stored(_labelled_trips(spark, data_dir), "labelled-trips")
    z = P.standardize(t, TRIP17)
    comps = P.principal_components(z, TRIP17, 2)
    return P.project(z, TRIP17, comps).join(t.select(KEY, "label"), KEY).select(KEY, "pc1", "pc2", "label")


def reading_histogram_per_label(spark: SparkSession, data_dir: str, column: str = "gyro_filtered_magnitude") -> DataFrame:
    """Per-label density histogram of one enriched signal over the readings of labelled trips.

    Compares how safe and dangerous trips distribute a calibrated signal;
    bins follow the same Freedman-Diaconis rule, per label.
    """
    enriched = enrich(readings(spark, data_dir), spreads=False)
    labelled = L.label_rows(enriched.select(KEY, column), labels(spark, data_dir))
    return P.histogram(labelled, column, by="label")
