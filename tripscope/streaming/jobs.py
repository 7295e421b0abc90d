"""Streaming jobs over landing folders of delivered reading and label files.

Files are read as they land (Structured Streaming file sources with fixed
schemas, unioned by column name). Each micro-batch, in ``foreachBatch``:

1. stores its raw rows as one version of the reading store,
2. finds the trips it touches,
3. recomputes those trips from all their stored readings, and
4. writes the new trip rows as one version of the output table.

Whole-trip features (gyro bias, spreads, look-ahead smoothing) are final
only when a trip stops receiving readings, so a trip is simply recomputed
whenever it is touched; no event-time cut-off drops late rows. Versions are
named by batch id and replaced on retry, and the stream's checkpoint lives
in the shared folder, so a restart resumes without losing or double-counting
a file. The final state equals the batch computation over all files.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tripscope.operators import ordering
from tripscope.operators.sensors import enrich, enriched_columns
from tripscope.operators.summary import trip_features
from tripscope.schema import KEY, LABELS_SCHEMA, READINGS_WITH_SOURCE_SCHEMA
from tripscope.sources.readers import clean_readings
from tripscope.streaming.tables import VersionedTable

# Rows in a bucket of the reading store: a batch reads only the buckets of trips it touches.
STORE_BUCKET_ROWS = 1_000_000


def _file_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None) -> DataFrame:
    reader: DataStreamReader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def reading_stream(
    spark: SparkSession, folders: list[str], files_per_batch: int | None = 1
) -> DataFrame:
    """Readings landing in ``folders``, aligned by name (a delivery may lack Accuracy)."""
    streams = []
    for folder in folders:
        present = {f.name for f in spark.read.parquet(folder).schema.fields}
        schema = READINGS_WITH_SOURCE_SCHEMA.__class__([f for f in READINGS_WITH_SOURCE_SCHEMA.fields if f.name in present])
        streams.append(_file_stream(spark, folder, schema, files_per_batch))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    cols = [F.col(f.name).cast(f.dataType) if f.name in out.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in READINGS_WITH_SOURCE_SCHEMA.fields]
    return clean_readings(out.select(*cols))


def _run(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class TripRecompute:
    """Per batch: store readings, recompute touched trips, write them as a version."""

    def __init__(self, spark: SparkSession, root: str, compute: Callable[[DataFrame], DataFrame]):
        self.store = VersionedTable(spark, os.path.join(root, "readings"), bucket_rows=STORE_BUCKET_ROWS)
        self.output = VersionedTable(spark, os.path.join(root, "output"))
        self.compute = compute

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        mark = len(ordering.STORED)
        self.store.merge_versions(batch_id)
        self.output.merge_versions(batch_id, newest=True)
        self.store.write_version(batch, batch_id)
        touched = batch.select(KEY).distinct()
        self.output.write_version(self.compute(self.store.rows_of(touched, batch_id)), batch_id)
        ordering.release_stored(batch.sparkSession, mark)


def stream_trip_features(
    spark: SparkSession, folders: list[str], root: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Keep one trip-feature row per trip while reading files land; returns the table."""
    job = TripRecompute(spark, root, lambda r: trip_features(enrich(r, spreads=False)))
    _run(reading_stream(spark, folders, files_per_batch), job, os.path.join(root, "checkpoint"))
    return job.output.latest()


def stream_score_trips(
    spark: SparkSession, folders: list[str], model_path: str, root: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Score trips as files land with one saved model (loaded once); revise on new readings."""
    from tripscope.models.store import load_trip_model

    model = load_trip_model(spark, model_path)
    job = TripRecompute(spark, root, model.predict)
    _run(reading_stream(spark, folders, files_per_batch), job, os.path.join(root, "checkpoint"))
    return job.output.latest()


def stream_enrich_readings(
    spark: SparkSession, folders: list[str], root: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Enriched readings, a trip's rows replaced whenever it gains readings."""
    job = TripRecompute(spark, root, lambda r: enriched_columns(enrich(r)))
    _run(reading_stream(spark, folders, files_per_batch), job, os.path.join(root, "checkpoint"))
    return job.output.latest()


def stream_resolved_labels(
    spark: SparkSession, folder: str, root: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Merge label deliveries into one label per trip; 1 always wins, conflicts flagged.

    Each batch writes its per-trip partial (max label, saw 0, saw 1) as a
    version; the resolved table combines them, so delivery order and
    repeated deliveries do not change it.
    """
    table = VersionedTable(spark, os.path.join(root, "labels"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(KEY).agg(
            F.max("label").alias("label"),
            F.max(F.when(F.col("label") == 0, 1).otherwise(0)).alias("saw0"),
            F.max(F.when(F.col("label") == 1, 1).otherwise(0)).alias("saw1"),
        )
        table.write_version(partial, batch_id)

    _run(_file_stream(spark, folder, LABELS_SCHEMA, files_per_batch), handle, os.path.join(root, "checkpoint"))
    return table.combine([
        F.max("label").cast("int").alias("label"),
        ((F.max("saw0") == 1) & (F.max("saw1") == 1)).alias("conflicting"),
    ])
