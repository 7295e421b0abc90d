import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tripscope.operators.sampling import choose_trips, random_scores, sample_per_label, split_trips
from tripscope.schema import PREDICTIONS_SCHEMA, READINGS_SCHEMA
from tripscope.sources.readers import first_files, read_csv_folder
from tripscope.sources.sinks import read_predictions, write_predictions


def keys(spark, n):
    return spark.createDataFrame([(i * 7919 + 3,) for i in range(n)] * 2, "bookingID long")


def test_sample_is_exact_and_seeded(spark):
    df = keys(spark, 300)
    a = {r[0] for r in choose_trips(df, 40, seed=1).collect()}
    b = {r[0] for r in choose_trips(df.repartition(5), 40, seed=1).collect()}
    c = {r[0] for r in choose_trips(df, 40, seed=2).collect()}
    assert len(a) == 40 and a == b and a != c
    assert choose_trips(df, 1000, seed=1).count() == 300


def test_split_is_exact_disjoint_and_complete(spark):
    df = keys(spark, 101)
    parts = {r[0]: r[1] for r in split_trips(df, 0.3, seed=4).collect()}
    assert len(parts) == 101
    assert sum(p == "holdout" for p in parts.values()) == round(0.3 * 101)


def test_per_label_sample(spark):
    labels = spark.createDataFrame([(i, i % 3 == 0) for i in range(60)], "bookingID long, d boolean").select(
        "bookingID", F.col("d").cast("int").alias("label"))
    got = sample_per_label(labels, 5, seed=0).collect()
    assert sorted(r["label"] for r in got) == [0] * 5 + [1] * 5
    assert all((r["bookingID"] % 3 == 0) == (r["label"] == 1) for r in got)


def test_random_scores_depend_only_on_key(spark):
    df = keys(spark, 50)
    a = {r[0]: r[1] for r in random_scores(df, 9).collect()}
    b = {r[0]: r[1] for r in random_scores(df.repartition(3), 9).collect()}
    assert a == b and all(0 <= v < 1 for v in a.values())


def test_csv_files_align_by_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir=os.environ.get("TMPDIR", "/tmp"))
    # Two made-up delivery files that list the same columns in different orders.
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("bookingID,Speed\n1,2\n")
    with open(os.path.join(folder, "b.csv"), "w") as fh:
        fh.write("Speed,bookingID\n20,10\n")
    df = read_csv_folder(spark, folder, READINGS_SCHEMA)
    assert sorted((r["bookingID"], r["Speed"]) for r in df.collect()) == [(1, 2.0), (10, 20.0)]
    assert df.where(F.col("Accuracy").isNotNull()).count() == 0
    one = read_csv_folder(spark, folder, READINGS_SCHEMA, file_limit=1)
    assert [r["bookingID"] for r in one.collect()] == [1]
    with pytest.raises(FileNotFoundError):
        read_csv_folder(spark, os.path.join(folder, "none-*.csv"), READINGS_SCHEMA)


def test_first_files_by_byte_order(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "c"), (4, "a")], "bookingID long, source_file string")
    assert sorted(r[0] for r in first_files(df, 2).collect()) == [1, 2, 4]
    assert first_files(df, 10).count() == 4


def test_predictions_round_trip(spark):
    rows = [(1, 0.1), (1, 0.1), (2, None), (3, 1 / 3), (4, 1e-300)]
    df = spark.createDataFrame(rows, PREDICTIONS_SCHEMA)
    out = os.path.join(tempfile.mkdtemp(prefix="pred-"), "p")
    write_predictions(df, out)
    write_predictions(df, out)
    assert sorted(read_predictions(spark, out).collect(), key=str) == sorted(df.collect(), key=str)


def test_evaluate_files_and_csv_dataset(spark):
    from tripscope.plans.workflows import evaluate_files, load_csv_dataset

    root = tempfile.mkdtemp(prefix="dataset-")
    os.makedirs(os.path.join(root, "features"))
    os.makedirs(os.path.join(root, "labels"))
    # Made-up files for the test: two feature files with different column orders.
    with open(os.path.join(root, "features", "a.csv"), "w") as fh:
        fh.write("bookingID,second,Speed\n1,0,3\n1,1,4\n")
    with open(os.path.join(root, "features", "b.csv"), "w") as fh:
        fh.write("Speed,second,bookingID\n5,0,2\n")
    with open(os.path.join(root, "labels", "l.csv"), "w") as fh:
        fh.write("bookingID,label\n1,0\n1,1\n2,0\n3,1\n4,0\n")
    with open(os.path.join(root, "p.csv"), "w") as fh:
        fh.write("bookingID,prediction\n1,0.4\n2,0.1\n3,0.8\n4,0.4\n")
    readings, labels = load_csv_dataset(spark, root)
    assert sorted((r["bookingID"], r["second"], r["Speed"]) for r in readings.collect()) == [
        (1, 0.0, 3.0), (1, 1.0, 4.0), (2, 0.0, 5.0)]
    row = evaluate_files(spark, os.path.join(root, "p.csv"), os.path.join(root, "labels")).collect()[0]
    assert (row["prediction_rows"], row["label_rows"], row["auc"]) == (4, 5, 0.875)


def test_select_features_by_pattern(spark):
    from tripscope.operators.labels import select_features

    df = spark.createDataFrame([(1, 1.0, 2.0, 3.0, 4.0)], "bookingID long, a_max double, b_std double, acceleration_c double, d double")
    assert select_features(df, "max|std").columns == ["bookingID", "a_max", "b_std"]
