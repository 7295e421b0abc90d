"""Readings made up for tests."""

from tripscope.schema import READINGS_SCHEMA


def readings_df(spark, rows):
    return spark.createDataFrame([tuple([r[0]] + [None if v is None else float(v) for v in r[1:]]) for r in rows], READINGS_SCHEMA)
