from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from playtally.plans.ingest.merge import seed_stored_log
from playtally.session import build_session
from playtally.sources.scratch import new_scratch_path
from playtally.sources.tables import Tables, find_tables
from tests.odd_tables import make_edge_case_tables
from tests.support import cluster_planning, get_sample_folder, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "100",
        "spark.buffer.pageSize": "1m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # This time zone has a half-hour offset and a March DST change. Neither may affect results.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    with build_session("playtally tests", "local[8]", spark_conf) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    with cluster_planning(spark):
        yield


@pytest.fixture(scope="session")
def sample() -> Path:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def odd_by_date(spark: SparkSession, odd: Path) -> dict[str, str]:
    """Return the edge-case table paths, with the listening log partitioned by date."""
    log_path = new_scratch_path(spark)
    seed_stored_log(Tables(spark, odd).logs, log_path)
    return {**find_tables(spark, odd), "listening_logs": log_path}


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def any_tables(request: pytest.FixtureRequest) -> Path:
    return request.getfixturevalue(request.param)
