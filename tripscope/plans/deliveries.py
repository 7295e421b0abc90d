"""Jobs over deliveries of several exporters: repair, device-calibrated readings and drift between dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.functions.expr import INF, nan_to_null
from tripscope.operators.repair import repair
from tripscope.operators.sensors import enrich, enriched_columns
from tripscope.operators.summary import trip_features
from tripscope.plans.common import all_readings, output_path
from tripscope.schema import KEY, READING_COLUMNS, READINGS_WITH_SOURCE_SCHEMA, TRIP18
from tripscope.sources.readers import clean_readings, read_delivery, table_path

DEVICE_COLUMNS = ["gyro_x_filtered", "gyro_y_filtered", "gyro_z_filtered"]
DEVICE_SCHEMA = T.StructType(READINGS_WITH_SOURCE_SCHEMA.fields + [T.StructField(c, T.DoubleType()) for c in DEVICE_COLUMNS])


def device_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of the exporter that calibrates the gyroscope itself, NaN as NULL."""
    found = clean_readings(read_delivery(spark, table_path(data_dir, "daily_readings"), DEVICE_SCHEMA))
    return found.withColumns({c: nan_to_null(c) for c in DEVICE_COLUMNS})


def repair_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered readings, each counted once, with GPS loss blanked and one unit of acceleration; stored."""
    path = output_path(spark, "repaired-readings")
    repair(all_readings(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def enrich_device_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calibrated signals of readings whose gyroscope axes the handset has calibrated; those axes are kept."""
    return enriched_columns(enrich(device_readings(spark, data_dir)))


def trip_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery date, the mean of each trip feature, to notice changes of sensors or handsets.

    Each date is summarised from its own readings alone, so a trip delivered on two dates counts on both.
    """
    text = F.regexp_extract("source_file", "delivery_date=(.{10})", 1)
    date = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))))
    rows = all_readings(spark, data_dir, source=True).unionByName(device_readings(spark, data_dir).select(*READING_COLUMNS, "source_file"))
    dated = rows.withColumn("delivery_date", date)
    part = F.concat_ws("/", F.coalesce(F.col("delivery_date").cast("string"), F.lit("")), F.col(KEY).cast("string"))
    trips = trip_features(enrich(dated.withColumn("trip_part", part), spreads=False, key="trip_part", keep=["trip_part"]), "trip_part")
    long = trips.select("trip_part", *(F.col(c).cast("double").alias(c) for c in TRIP18)).unpivot("trip_part", TRIP18, "feature", "value")
    usable = F.when(F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != INF), F.col("value"))
    day = F.expr("cast(nullif(substring_index(trip_part, '/', 1), '') as date)")
    return long.groupBy(day.alias("delivery_date"), "feature").agg(
        F.count("*").alias("trips"), F.count(usable).alias("usable_trips"), F.avg(usable).alias("mean")
    )
