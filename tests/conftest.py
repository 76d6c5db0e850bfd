import os
import sys
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("millrace-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return f"{data_root}/odd"


def normalise(value):
    """Comparable form of a result cell: decimals and floats as rounded floats."""
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return None if value != value else round(value, 6)
    if isinstance(value, list):
        return tuple(normalise(v) for v in value)
    return value


def as_rows(rows):
    out = [tuple(normalise(v) for v in r) for r in rows]
    return sorted(out, key=repr)
