import os
from pathlib import Path

import pytest

from tallyrank import settings
from tallyrank.session import local_session
from tests import handmade
from tests.sessions import configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    session = local_session(
        4,
        "6g",
        {"spark.sql.warehouse.dir": warehouse_dir, "spark.sql.shuffle.partitions": "2"},
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def generated_tables():
    """Root directory of the generated tables for all scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(generated_tables):
    """Data directory with the generated tables at the smallest scale factor."""
    return str(generated_tables / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Data directory with small handwritten tables that cover edge cases."""
    return handmade.write_tables(
        tmp_path_factory.mktemp("odd"), **handmade.EDGE_CASE_TABLES
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Data directory in which every table exists but is empty."""
    return handmade.write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(handmade.EDGE_CASE_TABLES, [])
    )


@pytest.fixture
def as_if_huge(spark):
    """Lower the thresholds so small tables use the large-scale code paths: no broadcasts or single-task execution."""
    conf_overrides = {
        settings.BROADCAST_BYTES.key: -1,
        settings.HOT_KEY_ROWS.key: 5,
        settings.TASK_PATTERNS.key: 60,
        settings.BLOCK_PATTERNS.key: 20,
        "spark.sql.shuffle.partitions": 4,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, conf_overrides):
        yield


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    """Run a test twice: once with the default settings and once with `as_if_huge`."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
