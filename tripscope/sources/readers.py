"""Reading the project's tables and delivered CSV folders with fixed schemas.

A data folder holds one Parquet dataset per table (``readings``,
``late_readings``, ``trip_labels``, ``submitted_scores``). Readers always pass
an explicit schema, so columns are matched by name and a column that a
delivery lacks (``Accuracy`` in late deliveries) comes back as NULL. NaN
sensor values become NULL on entry, which is how every operator treats
missing data.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripscope.functions.expr import nan_to_null
from tripscope.schema import (
    LABELS_SCHEMA,
    PREDICTIONS_SCHEMA,
    READING_COLUMNS,
    READINGS_WITH_SOURCE_SCHEMA,
    SENSOR_COLUMNS,
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to its types; absent ones are NULL."""
    have = set(df.columns)
    return df.select([
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def clean_readings(df: DataFrame) -> DataFrame:
    """NaN sensor values become NULL; all other values pass unchanged."""
    return df.withColumns({c: nan_to_null(c) for c in SENSOR_COLUMNS if c in df.columns})


def read_delivery(spark: SparkSession, path: str, schema: T.StructType = READINGS_WITH_SOURCE_SCHEMA) -> DataFrame:
    """One delivery in Parquet, read with ``schema`` and aligned by column name."""
    present = {f.name for f in spark.read.parquet(path).schema.fields}
    wanted = T.StructType([f for f in schema.fields if f.name in present])
    return conform(spark.read.schema(wanted).parquet(path), schema)


def union_deliveries(frames: Iterable[DataFrame]) -> DataFrame:
    """Union by column name, keeping repeats; a column a delivery lacks is NULL."""
    frames = list(frames)
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def load_readings(spark: SparkSession, data_dir: str, late: bool = False, source: bool = False) -> DataFrame:
    """Readings of a data folder, optionally stacked with the late delivery.

    NaN becomes NULL. ``source`` keeps the ``source_file`` column.
    """
    frames = [read_delivery(spark, table_path(data_dir, "readings"))]
    if late:
        frames.append(read_delivery(spark, table_path(data_dir, "late_readings")))
    df = clean_readings(union_deliveries(frames))
    cols = READING_COLUMNS + (["source_file"] if source else [])
    return df.select(cols)


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_delivery(spark, table_path(data_dir, "trip_labels"), LABELS_SCHEMA)


def load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_delivery(spark, table_path(data_dir, "submitted_scores"), PREDICTIONS_SCHEMA)
    return df.withColumn("prediction", nan_to_null("prediction"))


def count_deliveries(spark: SparkSession, pattern: str) -> int:
    """How many files or folders of part files match a pattern; each is one delivered file."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return len(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p) or [])


def csv_files(spark: SparkSession, pattern: str) -> list[str]:
    """The files that match a pattern, or lie in folders that do, in path order."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = p.getFileSystem(conf)
    found = fs.globStatus(p) or []
    out = []
    for st in found:
        if st.isDirectory():
            for child in fs.listStatus(st.getPath()):
                name = child.getPath().getName()
                if child.isFile() and not name.startswith((".", "_")):
                    out.append(child.getPath().toString())
        else:
            out.append(st.getPath().toString())
    return sorted(set(out))


def _header(spark: SparkSession, path: str) -> tuple[str, ...]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(conf).open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine() or ""
    finally:
        stream.close()
    return tuple(c.strip().strip('"').lstrip("﻿") for c in line.split(","))


def read_csv_folder(
    spark: SparkSession,
    pattern: str,
    schema: T.StructType,
    file_limit: int | None = None,
    source_column: str | None = None,
) -> DataFrame:
    """Headed CSV files matching ``pattern``, aligned by header name.

    Files are grouped by their header line; each group is read with its own
    column order and the groups are unioned by name, so two files that list
    the same columns in different orders never swap values. ``file_limit``
    keeps the first N files in ascending path order. No match is an error.
    Only one line per file is read on the driver; the rows are read by tasks.
    """
    files = csv_files(spark, pattern)
    if not files:
        raise FileNotFoundError(f"no file matches {pattern}")
    if file_limit is not None:
        files = files[:file_limit]
    types = {f.name: f.dataType for f in schema.fields}
    groups: dict[tuple[str, ...], list[str]] = {}
    for f in files:
        groups.setdefault(_header(spark, f), []).append(f)
    frames = []
    for header, paths in sorted(groups.items()):
        file_schema = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in header])
        df = (
            spark.read.schema(file_schema)
            .option("header", True)
            .option("enforceSchema", False)
            .csv(paths)
        )
        if source_column:
            df = df.withColumn(source_column, F.input_file_name())
        frames.append(df)
    full = T.StructType(schema.fields + ([T.StructField(source_column, T.StringType())] if source_column else []))
    return conform(union_deliveries(frames), full)


def first_files(df: DataFrame, n: int | None, column: str = "source_file") -> DataFrame:
    """Rows whose ``column`` is among the first ``n`` distinct values in byte order.

    The distinct file names are few (one per delivered file); the cut-off
    name is one value read on the driver and the rows are filtered against
    it. Spark's default string order compares UTF-8 bytes.
    """
    if n is None:
        return df
    if n <= 0:
        return df.limit(0)
    names = df.select(column).distinct()
    cut = names.orderBy(column).limit(n).agg(F.max(column)).collect()[0][0]
    if cut is None:
        return df.limit(0)
    return df.where(F.col(column) <= F.lit(cut))
