import os

import pytest

from reelyard.operators import overlap, skew
from reelyard.schemas import INPUTS
from reelyard.session import build_session
from tests.helpers import write_inputs
from tests.odd_rows import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone far from UTC to expose time zone dependencies."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_inputs():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_inputs(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_inputs(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUTS, []))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-table code paths on small inputs: salted joins, no broadcasts and many range partitions."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 5)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(overlap, "SETS_PER_BLOCK", 3)
    monkeypatch.setattr(overlap, "MAX_SUBSET_HUBS", 4)
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield
    for key in spark_conf:
        spark.conf.unset(key)


@pytest.fixture(params=["sample", "odd"])
def inputs(request):
    """Provide the sample inputs with default settings, and the edge-case inputs with the large-table code paths."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_inputs")
