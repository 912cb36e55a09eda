"""Shared fixtures: one local Spark session and the test-data folder.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark import SparkConf
    from pyspark.sql import SparkSession

    from meterlens.session import build_session

    if not SparkConf().get("spark.checkpoint.dir"):  # a running session no longer takes this setting
        SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config(
            "spark.checkpoint.dir", tempfile.mkdtemp(prefix="meterlens-ckpt-")).getOrCreate()
    spark = build_session("local[4]", app_name="meterlens-tests", shuffle_partitions=8)
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get("meterlens.output.dir", None):
        spark.conf.set("meterlens.output.dir", tempfile.mkdtemp(prefix="meterlens-out-"))
    yield spark
