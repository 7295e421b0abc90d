from tripscope.operators import resampling


def test_tasks_grow_with_readings(edge, monkeypatch):
    want = sorted(resampling.resample(edge).collect(), key=str)
    monkeypatch.setattr(resampling, "ROWS_PER_TASK", 1)
    spread = resampling.resample(edge)
    assert spread.rdd.getNumPartitions() == edge.count() > int(edge.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(spread.collect(), key=str) == want
