import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tripscope.schema import READINGS_SCHEMA


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tripscope-tests-")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("tripscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", scratch)
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


# Hand-made readings covering out-of-order rows, both bearing wraps, a 180 degree
# turn, a one-reading trip with zero gravity, a repeated second with gz = 0 and a
# trip with gz < 0 and zero duration.
EDGE_ROWS = [
    (1, 4, 350, 10, 0, 10, 3, 0, 0, 3, 10),
    (1, 3, 10, 0, 0, 10, 1, 0, 0, 0, 0),
    (1, 3, 190, 0, 0, 10, 5, 0, 0, 8, 2),
    (1, 5, 340, 5, 0, 10, 2, 0, 0, 1, 4),
    (1, 6, 10, 5, 0, 10, 4, 0, 0, 4, 2),
    (2, 8, 90, 0, 0, 0, 1, 1, 1, 7, 5),
    (3, 2, 20, 3, 4, 0, 0, 0, 0, 2, 1),
    (3, 2, 20, 3, 4, 0, 0, 0, 0, 2, 3),
    (4, 1, 0, 0, 10, -10, 0, 0, 0, 0, 0),
]


@pytest.fixture(scope="session")
def edge(spark):
    rows = [tuple([r[0]] + [float(v) for v in r[1:]]) for r in EDGE_ROWS]
    return spark.createDataFrame(rows, READINGS_SCHEMA)
