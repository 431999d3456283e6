import os
from pathlib import Path

import pytest

from spendscope.schemas import TABLE_SCHEMAS
from spendscope.session import build_session
from tests import awkward_data
from tests.support import LARGE_DATA_SETTINGS, settings, write_parquet

# The tests run many small jobs that finish too quickly to benefit from the optimising JIT compiler.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST; results must not depend on the time zone."""
    session = build_session(
        "spendscope-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample data for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(params=["small-data plans", "large-data plans"])
def either_plan(request, spark):
    """Run a test with the default settings and again with settings that force large-data query plans."""
    with settings(
        spark, LARGE_DATA_SETTINGS if request.param == "large-data plans" else {}
    ):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_data.build(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for table_name in TABLE_SCHEMAS:
        write_parquet(output_dir / f"{table_name}.parquet", [], table_name)
    return str(output_dir)


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def folder(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
