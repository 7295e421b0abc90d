import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tripscope.operators.labels import resolve_labels
from tripscope.operators.sensors import enrich
from tripscope.operators.summary import trip_features
from tripscope.sources.readers import load_readings, read_delivery, table_path
from tripscope.streaming import jobs
from tripscope.streaming.tables import VersionedTable
from tripscope.streaming.upserts import TripFeatureTable


def rounded(df, key="bookingID"):
    cols = df.columns
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in (r[c] for c in cols)) for r in df.collect())


def land(spark, df, files):
    folder = os.path.join(tempfile.mkdtemp(prefix="landing-"), "in")
    df.repartition(files).write.parquet(folder)
    return folder


def test_stream_features_equal_batch(spark, sf001):
    r = spark.read.parquet(table_path(sf001, "readings"))
    late = spark.read.parquet(table_path(sf001, "late_readings"))
    folders = [land(spark, r, 3), land(spark, late, 2)]
    got = jobs.stream_trip_features(spark, folders, tempfile.mkdtemp(prefix="stream-"))
    want = trip_features(enrich(load_readings(spark, sf001, late=True), spreads=False))
    assert rounded(got.select(*want.columns)) == rounded(want)


def test_stream_restart_counts_nothing_twice(spark):
    root = tempfile.mkdtemp(prefix="stream-labels-")
    base = os.path.join(tempfile.mkdtemp(prefix="landing-"), "labels")
    spark.createDataFrame([(1, 0), (2, 1)], "bookingID long, label int").write.parquet(base)
    first = jobs.stream_resolved_labels(spark, base, root)
    spark.createDataFrame([(1, 1), (3, 0), (3, 0)], "bookingID long, label int").write.mode("append").parquet(base)
    second = jobs.stream_resolved_labels(spark, base, root)
    assert first.count() == 2
    got = sorted((r[0], r[1], r[2]) for r in second.collect())
    assert got == [(1, 1, True), (2, 1, False), (3, 0, False)]


def test_upsert_applies_a_delivery_once(spark, sf001):
    table = TripFeatureTable(spark, tempfile.mkdtemp(prefix="upsert-"))
    assert table.merge(read_delivery(spark, table_path(sf001, "readings")))
    late = read_delivery(spark, table_path(sf001, "late_readings"))
    assert table.merge(late)
    assert not table.merge(late)
    want = trip_features(enrich(load_readings(spark, sf001, late=True), spreads=False))
    assert rounded(table.current().select(*want.columns)) == rounded(want)


def test_stream_features_resume_after_restart(spark, sf001):
    r = spark.read.parquet(table_path(sf001, "readings"))
    late = spark.read.parquet(table_path(sf001, "late_readings"))
    root = tempfile.mkdtemp(prefix="stream-restart-")
    readings_in = os.path.join(tempfile.mkdtemp(prefix="landing-"), "readings")
    late_in = os.path.join(tempfile.mkdtemp(prefix="landing-"), "late")
    first, second = r.randomSplit([0.5, 0.5], seed=1)
    first.repartition(2).write.parquet(readings_in)
    late.limit(0).write.parquet(late_in)
    jobs.stream_trip_features(spark, [readings_in, late_in], root)
    second.repartition(2).write.mode("append").parquet(readings_in)
    late.repartition(1).write.mode("append").parquet(late_in)
    got = jobs.stream_trip_features(spark, [readings_in, late_in], root)
    want = trip_features(enrich(load_readings(spark, sf001, late=True), spreads=False))
    assert rounded(got.select(*want.columns)) == rounded(want)


def test_failing_read_is_not_an_empty_table(spark):
    root = tempfile.mkdtemp(prefix="table-")
    assert VersionedTable(spark, os.path.join(root, "new")).versions() is None
    os.makedirs(os.path.join(root, "bad", "version=0"))
    with open(os.path.join(root, "bad", "version=0", "part-0.parquet"), "w") as f:
        f.write("damaged on purpose for this test")
    with pytest.raises(Exception):
        VersionedTable(spark, os.path.join(root, "bad")).versions()


def test_few_keys_read_few_files(spark):
    table = VersionedTable(spark, os.path.join(tempfile.mkdtemp(prefix="table-"), "t"), bucket_rows=100)
    for version in (0, 1):
        table.write_version(spark.range(version, 6400, 1 + 99 * version).withColumnRenamed("id", "bookingID"), version)
    keys = spark.createDataFrame([(5,), (101,), (9999,)], "bookingID long")
    files = lambda rows: rows.select(F.input_file_name()).distinct().count()
    assert files(table.versions()) >= 65 and files(table.candidates(keys, 1)) <= 4
    assert sorted(r[0] for r in table.rows_of(keys, 1).collect()) == [5, 101, 101]
    assert sorted(r[0] for r in table.rows_of(keys, 0).collect()) == [5, 101]


@pytest.mark.parametrize("bucket_rows", [0, 2])
def test_merged_versions_leave_results_unchanged(spark, bucket_rows):
    root = tempfile.mkdtemp(prefix="table-")
    plain, merged = (VersionedTable(spark, os.path.join(root, name), bucket_rows=bucket_rows, merged_at_once=2) for name in ("plain", "merged"))
    newest = VersionedTable(spark, os.path.join(root, "newest"), merged_at_once=2)
    found = lambda rows: sorted(tuple(r[c] for c in ("bookingID", "v")) for r in rows.collect())
    for version in range(7):
        rows = spark.createDataFrame([(k, version) for k in range(7) if version != 2 and (k + version) % 3 == 0], "bookingID long, v int")
        merged.merge_versions(version)
        newest.merge_versions(version, newest=True)
        for table in (plain, merged, newest):
            table.write_version(rows, version)
        keys = rows.select("bookingID")
        assert found(merged.rows_of(keys, version)) == found(plain.rows_of(keys, version))
        assert found(merged.versions()) == found(plain.versions())
        assert found(newest.latest()) == found(merged.latest()) == found(plain.latest())
    assert [p.split("merged-merged/")[1] for p in merged._merged()[0]] == ["level=2/run=0", "level=1/run=2"]
    assert newest.versions().count() < plain.versions().count()


def test_few_keys_go_to_the_rows(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="table-"), bucket_rows=1000)
    for version in range(2):
        table.write_version(spark.range(5000).selectExpr("id as bookingID", "rand() as x"), version)
    for rows in (table.latest(), table.rows_of(spark.range(3000).selectExpr("id as bookingID"), 1)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
