"""Session helpers: building a session and finding a shared scratch folder."""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid
import zipfile

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str = "local[*]", partitions: int = 8, app: str = "tripscope", driver_memory: str = "8g"
) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    join partitions at run time, which the trip-keyed joins rely on.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors can reach, for checkpoints and written tables.

    It is ``spark.checkpoint.dir`` when the cluster names one. A local-mode
    session without it gets a fresh private folder under the system temp
    directory, which is only acceptable because every task runs on this host.
    """
    conf = spark.sparkContext.getConf()
    found = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found
    if spark.sparkContext.master.startswith("local"):
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_DIRS:
            _LOCAL_DIRS[app] = tempfile.mkdtemp(prefix="tripscope-")
        return _LOCAL_DIRS[app]
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run's output."""
    return os.path.join(shared_dir(spark), "tripscope", f"{name}-{uuid.uuid4().hex[:12]}")


_TEMPORARY: list[str] = []


def temporary_path(spark: SparkSession, name: str) -> str:
    """A new path under the shared folder for a table that only this process needs; deleted when it ends."""
    if not _TEMPORARY:
        atexit.register(_delete_temporary, spark._jvm)
    _TEMPORARY.append(scratch_path(spark, name))
    return _TEMPORARY[-1]


def _delete_temporary(jvm) -> None:
    try:
        for path in map(jvm.org.apache.hadoop.fs.Path, _TEMPORARY):
            path.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(path, True)
    except (Py4JError, OSError):  # Spark ended first; the folder's owner has to clear it
        pass


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later plans read it instead of computing it again, know its size when they choose a join, and can split
    a skewed join with it, which they can't when one side is an aggregate on the join key.
    """
    path = temporary_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if it is not set yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(shared_dir(spark), "rdd"))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application)."""
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    pkg = os.path.join(root, "tripscope")
    # The archive is code, built on the driver; Spark's file server ships it to executors.
    fd, target = tempfile.mkstemp(prefix="tripscope-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(target, "w") as zf:
        for here, _, files in os.walk(pkg):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(here, f)
                    zf.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
