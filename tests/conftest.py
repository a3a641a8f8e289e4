"""Shared Spark session and input data fixtures for the report tests."""

import os
import uuid

import pytest

from fleetgauge.session import build_session, session_settings
from tests import awkward_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m",
        # The default page size targets large tasks; allocating a page takes longer than running these tasks.
        "spark.buffer.pageSize": "2m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use an unusual time zone, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles exercise partition boundaries as large ones would."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def mounted(spark, tmp_path):
    """Yield a ViewFS URL for ``tmp_path`` that only Spark's Hadoop file system client can open."""
    mount_table = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./mounted", tmp_path.as_uri()
    )
    with session_settings(
        spark, {f"fs.viewfs.mounttable.{mount_table}.link./mounted": tmp_path.as_uri()}
    ):
        yield f"viewfs://{mount_table}/mounted"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.build(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(awkward_tables.BUILDERS, ())
    )


@pytest.fixture
def data_dir(request):
    """Return the directory of the requested dataset: shared tables, small edge-case tables or empty tables."""
    if request.param == "awkward":
        request.getfixturevalue("many_partitions")
    if request.param in ("awkward", "empty"):
        return request.getfixturevalue(f"{request.param}_dir")
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def pytest_addoption(parser):
    has_odd_dataset = os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    parser.addoption(
        "--tables",
        default="sf0.01,awkward,odd" if has_odd_dataset else "sf0.01,awkward",
        help="the tables to check the reports on: awkward, empty or folders under TEST_DATA_DIR, comma-separated",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("tables").split(","), indirect=True
        )
