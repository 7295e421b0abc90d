"""Column names, fixed schemas and the ordered column sets the models use."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "bookingID"
TIME = "second"

# The eleven raw reading columns, in the order the delivered files use.
READING_COLUMNS = [
    "bookingID", "Accuracy", "Bearing",
    "acceleration_x", "acceleration_y", "acceleration_z",
    "gyro_x", "gyro_y", "gyro_z",
    "second", "Speed",
]
SENSOR_COLUMNS = READING_COLUMNS[1:]

# Columns that break ties between readings with the same second, in priority order.
TIEBREAK_COLUMNS = [
    "Accuracy", "Bearing",
    "acceleration_x", "acceleration_y", "acceleration_z",
    "gyro_x", "gyro_y", "gyro_z",
    "Speed",
]

READINGS_SCHEMA = T.StructType(
    [T.StructField("bookingID", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in SENSOR_COLUMNS]
)
READINGS_WITH_SOURCE_SCHEMA = T.StructType(
    READINGS_SCHEMA.fields + [T.StructField("source_file", T.StringType())]
)
LABELS_SCHEMA = T.StructType([
    T.StructField("bookingID", T.LongType()),
    T.StructField("label", T.IntegerType()),
])
PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("bookingID", T.LongType()),
    T.StructField("prediction", T.DoubleType()),
])

GYRO_COLUMNS = [
    "gyro_x_stable", "gyro_y_stable", "gyro_z_stable",
    "gyro_x_filtered", "gyro_y_filtered", "gyro_z_filtered",
    "gyro_filtered_magnitude", "gyro_filtered_std",
]
ACCEL_COLUMNS = [
    "acceleration_x_gravity", "acceleration_y_gravity", "acceleration_z_gravity",
    "acceleration_magnitude",
    "acceleration_x_gravity_diff", "acceleration_y_gravity_diff", "acceleration_z_gravity_diff",
    "acceleration_gravity_diff_magnitude",
    "acceleration_std", "acceleration_gravity_diff_std",
    "orientation_theta", "orientation_psi", "orientation_phi",
]
STEP_COLUMNS = [
    "second_diff", "Bearing_diff", "Speed_diff", "Bearing_dps", "Speed_dps", "Accuracy_sum",
]
# 28 derived per-reading signals, after the 11 raw columns: 39 columns in all.
ENRICHED_COLUMNS = READING_COLUMNS + ["sequence"] + GYRO_COLUMNS + ACCEL_COLUMNS + STEP_COLUMNS

# Trip features fed to the forest: 15 signed maxima, 2 spreads and the mean step.
TRIP_MAX_SOURCES = [
    "gyro_filtered_magnitude", "acceleration_magnitude", "Speed", "Bearing_dps", "Speed_dps",
    "Accuracy_sum", "second", "sequence",
    "acceleration_x_gravity_diff", "acceleration_y_gravity_diff", "acceleration_z_gravity_diff",
    "acceleration_gravity_diff_magnitude",
    "gyro_x_filtered", "gyro_y_filtered", "gyro_z_filtered",
]
TRIP_STD_SOURCES = ["gyro_filtered_magnitude", "acceleration_gravity_diff_magnitude"]
TRIP18 = (
    [f"{c}_max" for c in TRIP_MAX_SOURCES]
    + [f"{c}_std" for c in TRIP_STD_SOURCES]
    + ["second_sequence_ratio"]
)
TRIP17 = TRIP18[:-1]

# Network input channels and the constant each is divided by (1 = unscaled).
SEQ16 = [
    ("acceleration_x", 10.0), ("acceleration_y", 10.0), ("acceleration_z", 10.0),
    ("acceleration_gravity_diff_magnitude", 1.0),
    ("Bearing", 360.0),
    ("gyro_x_filtered", 1.0), ("gyro_y_filtered", 1.0), ("gyro_z_filtered", 1.0),
    ("gyro_filtered_magnitude", 1.0),
    ("Speed", 35.0), ("Accuracy", 15.0), ("second", 1750.0), ("second_diff", 30.0),
    ("orientation_theta", 180.0), ("orientation_psi", 180.0), ("orientation_phi", 180.0),
]

# Per-reading features of the boosted reading scorer, in model order.
READING21 = [
    "Accuracy", "gyro_x_filtered", "gyro_y_filtered", "gyro_z_filtered", "Speed",
    "gyro_filtered_magnitude", "acceleration_magnitude", "Bearing_dps", "Speed_dps",
    "Accuracy_sum",
    "acceleration_x_gravity_diff", "acceleration_y_gravity_diff", "acceleration_z_gravity_diff",
    "acceleration_gravity_diff_magnitude",
    "orientation_theta", "orientation_psi", "orientation_phi", "second",
    "acceleration_gravity_diff_std", "acceleration_std", "gyro_filtered_std",
]

# Signals profiled per trip against the label.
PROFILE18 = [
    "gyro_filtered_magnitude", "acceleration_magnitude", "Speed", "Bearing_dps", "Speed_dps",
    "second_diff", "second", "Accuracy_sum",
    "acceleration_x", "acceleration_y", "acceleration_z",
    "acceleration_x_gravity_diff", "acceleration_y_gravity_diff", "acceleration_z_gravity_diff",
    "acceleration_gravity_diff_magnitude",
    "gyro_x_filtered", "gyro_y_filtered", "gyro_z_filtered",
]
