"""Joins of readings to trip-level tables can split a trip that holds many readings."""

import os

import pytest

from tripscope.models.features import with_labels
from tripscope.operators import labels as L
from tripscope.operators.sensors import calibrate_gyro
from tripscope.sources.readers import load_labels, load_readings

JOBS = {
    "labels": L.label_rows,
    "resolved labels": lambda readings, labels: with_labels(readings, L.resolve_labels(labels)),
    "gyro statistics": lambda readings, labels: calibrate_gyro(readings),
}


@pytest.mark.parametrize("job", JOBS)
def test_join_of_a_hot_trip_is_split(spark, data_root, job):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", 
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "40",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        folder = os.path.join(data_root, "sf0.1")
        found = JOBS[job](load_readings(spark, folder).repartition(12), load_labels(spark, folder))
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
