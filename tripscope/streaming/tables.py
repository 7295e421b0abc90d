"""Trip-keyed tables kept current by upserts, on plain Parquet.

A :class:`VersionedTable` is a folder of ``version=<n>`` sub-folders. An
upsert writes only the rows it changes into a new version, replacing that
version folder if it exists, so re-running a micro-batch after a failure
writes the same folder again and nothing is counted twice. Readers merge on
read: each key's rows come from the newest version holding that key
(``latest``), or every version's partial aggregate is combined (``combine``).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.schema import KEY
from tripscope.session import stored

VERSION = "version"
BUCKET = "bucket"
#: A version has at most 2 to this power of buckets.
MOST_BITS = 12


class VersionedTable:
    """Rows by ``key`` in versions.

    With ``bucket_rows``, each version is split by a hash of the key into so many buckets that one holds about that
    many rows, and readers that need a few keys read only their buckets. After every ``merged_at_once`` versions,
    :meth:`merge_versions` brings them together in a folder beside the table, and so on with merged ones, so that
    the number of folders to read grows with the logarithm of the number of versions.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = KEY, bucket_rows: int = 0, merged_at_once: int = 16):
        self.spark, self.path, self.key, self.bucket_rows, self.merged_at_once = spark, path, key, bucket_rows, merged_at_once

    def _version_path(self, version: int) -> str:
        return os.path.join(self.path, f"{VERSION}={int(version)}")

    def _merged_path(self, level: int, run: int) -> str:
        return os.path.join(f"{self.path}-merged", f"level={level}", f"run={run}")

    def _exists(self, path: str) -> bool:
        found = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(found)

    def _bucket(self, bits: int) -> Column:
        """The key's bucket in a version that has 2 to the power of ``bits`` of them."""
        return F.concat(F.lit(f"of{1 << bits}_"), F.pmod(F.xxhash64(self.key), F.lit(1 << bits)).cast("string"))

    def _write(self, rows: DataFrame, path: str) -> None:
        if self.bucket_rows:
            bits = min(MOST_BITS, max(0, -(-rows.count() // self.bucket_rows) - 1).bit_length())
            rows = rows.withColumn(BUCKET, self._bucket(bits)).hint("rebalance", BUCKET)  # splits the bucket of a long trip
            rows.write.mode("overwrite").partitionBy(BUCKET).parquet(path)
        else:
            rows.write.mode("overwrite").parquet(path)

    def write_version(self, rows: DataFrame, version: int) -> None:
        """Store ``rows`` as version ``version``, replacing an earlier attempt of it."""
        self._write(rows, self._version_path(version))

    def merge_versions(self, before: int, newest: bool = False) -> None:
        """Bring the last versions before ``before`` together if they complete a group; call it before that one is written.

        With ``newest``, only the rows that :meth:`latest` returns are kept. Merged versions are not read again and
        stay until their owner deletes them; the table needs its newest one.
        """
        level, span = 1, self.merged_at_once
        while before and before % span == 0:
            path = self._merged_path(level, before // span - 1)
            if not self._exists(os.path.join(path, "_SUCCESS")):
                rows = self.versions().where(F.col(VERSION).between(before - span, before - 1)).drop(BUCKET)
                self._write(self._newest(rows) if newest else rows, path)
            level, span = level + 1, span * self.merged_at_once

    def _merged(self) -> tuple[list[str], int]:
        """The largest complete merged runs, and the first version that is in none."""
        top = 1
        while self._exists(os.path.join(self._merged_path(top, 0), "_SUCCESS")):
            top += 1
        found, start = [], 0
        for level in range(top - 1, 0, -1):
            span = self.merged_at_once ** level
            while self._exists(os.path.join(path := self._merged_path(level, start // span), "_SUCCESS")):
                found.append(path)
                start += span
        return found, start

    def candidates(self, keys: DataFrame, up_to: int) -> DataFrame:
        """Stored rows (versions up to ``up_to``) in the buckets that may hold ``keys``.

        Only names of buckets reach Spark's driver, at most twice as many as the largest version can have.
        """
        rows = self.versions().where(F.col(VERSION) <= up_to)
        if self.bucket_rows:
            names = keys.select(F.explode(F.array(*map(self._bucket, range(MOST_BITS + 1)))).alias("name")).distinct()
            rows = rows.where(F.col(BUCKET).isin([r.name for r in names.collect()])).drop(BUCKET)
        return rows.drop(VERSION)

    def rows_of(self, keys: DataFrame, up_to: int) -> DataFrame:
        """Stored rows (versions up to ``up_to``) of the trips in ``keys``.

        The keys are stored first: while they are few, they go to the rows, which need no shuffle then.
        """
        keys = stored(keys.select(self.key).distinct(), "touched-keys")
        return self.candidates(keys, up_to).join(keys, self.key, "left_semi")

    def versions(self) -> DataFrame | None:
        """All stored rows with their ``version`` column, or None before the first write."""
        if not self._exists(self.path):
            return None
        rows = self.spark.read.parquet(self.path)
        merged, start = self._merged()
        if not merged:
            return rows
        old = self.spark.read.schema(rows.schema).option("basePath", f"{self.path}-merged").parquet(*merged)
        return rows.where(F.col(VERSION) >= start).unionByName(old.select(rows.columns))

    def _newest(self, rows: DataFrame) -> DataFrame:
        newest = stored(rows.groupBy(self.key).agg(F.max(VERSION).alias(VERSION)), "newest-versions")  # as in rows_of
        return rows.join(newest, [self.key, VERSION])

    def latest(self) -> DataFrame | None:
        """For each key, the rows of the newest version that holds it.

        The newest version per key is a small aggregate; rows are matched to
        it on (key, version), so a key's rows are never gathered in one task
        beyond what the join itself needs.
        """
        rows = self.versions()
        if rows is None:
            return None
        return self._newest(rows).drop(VERSION)

    def combine(self, aggs: Sequence[Column]) -> DataFrame | None:
        """Combine every version's rows per key with associative aggregates."""
        rows = self.versions()
        if rows is None:
            return None
        return rows.groupBy(self.key).agg(*aggs)
