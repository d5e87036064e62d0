"""Shared Spark session and helpers for the tests.

Tests that read the bundled tables take their folder from the environment
variable TEST_DATA_DIR, which holds the sf0.001, sf0.01 and sf0.1 folders.
"""

from __future__ import annotations

import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    s = (
        SparkSession.builder.master("local[4]")
        .appName("ferret-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir() and not s.conf.get("spark.checkpoint.dir", None):
        import tempfile

        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ferret-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def out_dir(tmp_path):
    return str(tmp_path)
