from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import write_edge_case_data
from tests.support import LandingZone
from tickwarden.session import build_session, configure

MAX_CONCURRENT_CASES = 5


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.log.level": "FATAL",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def spark_at_scale(spark) -> SparkSession:
    """Return a session that simulates large inputs: no broadcasts, all keys split, many Arrow batches per task."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.crossJoin.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def either_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(tmp_path / "landed")


@pytest.fixture
def places(tmp_path) -> tuple[str, str]:
    """Return the target and checkpoint paths for a streaming job."""
    return str(tmp_path / "target"), str(tmp_path / "checkpoint")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="class")
def run_ahead(request) -> Iterator[Callable[[Callable], dict[str, Future]]]:
    """Run a test class's selected cases concurrently, since a single small job leaves most cores idle."""
    case_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_CASES)
    yield lambda run_case: {
        name: pool.submit(run_case, name) for name in dict.fromkeys(case_names)
    }
    pool.shutdown(cancel_futures=True)
