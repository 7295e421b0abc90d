"""Merging a late delivery of readings into an existing trip-feature table.

The table keeps three versioned parts under one folder: the stored readings,
the trip-feature rows, and a ledger of applied ``source_file`` values. A
merge applies only files the ledger has not seen, recomputes just the trips
those rows touch from all their stored readings, and writes the new rows as
the next version. The version number comes from the ledger and the ledger is
written last, so a merge interrupted half-way is simply redone into the same
version, and merging the same delivery twice changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators import ordering
from tripscope.operators.sensors import enrich
from tripscope.operators.summary import trip_features
from tripscope.schema import KEY
from tripscope.sources.readers import clean_readings
from tripscope.streaming.jobs import STORE_BUCKET_ROWS
from tripscope.streaming.tables import VERSION, VersionedTable


class TripFeatureTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.readings = VersionedTable(spark, os.path.join(root, "readings"), bucket_rows=STORE_BUCKET_ROWS)
        self.features = VersionedTable(spark, os.path.join(root, "features"))
        self.ledger = VersionedTable(spark, os.path.join(root, "ledger"), key="source_file")

    def _next_version(self) -> int:
        applied = self.ledger.versions()
        if applied is None:
            return 0
        top = applied.agg(F.max(VERSION)).collect()[0][0]
        return 0 if top is None else int(top) + 1

    def merge(self, delivery: DataFrame) -> bool:
        """Apply a delivery (readings with ``source_file``); False if nothing was new.

        NaN sensor values become NULL on the way in, as everywhere else.
        """
        delivery = clean_readings(delivery)
        applied = self.ledger.versions()
        new = delivery if applied is None else delivery.join(applied.select("source_file").distinct(), "source_file", "left_anti")
        if new.limit(1).count() == 0:
            return False
        version = self._next_version()
        self.readings.merge_versions(version)
        self.features.merge_versions(version, newest=True)
        self.readings.write_version(new, version)
        touched = new.select(KEY).distinct()
        mark = len(ordering.STORED)
        rows = trip_features(enrich(self.readings.rows_of(touched, version), spreads=False))
        self.features.write_version(rows, version)
        ordering.release_stored(self.spark, mark)
        self.ledger.write_version(new.select("source_file").distinct(), version)
        return True

    def current(self) -> DataFrame:
        """One row per trip: its features from the newest version that touched it."""
        return self.features.latest()
