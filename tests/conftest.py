import os
import pickle
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark import RDD
from pyspark.sql import SparkSession

from cardsieve.folders import Folder
from cardsieve.models.registry import ModelFolder
from cardsieve.session import build_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session with task retries and a DST time zone; neither should affect results."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so small shuffles span multiple tasks, like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def fetched(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the pickled size in bytes of each ``RDD.collect`` result returned to the driver."""
    sizes, original_collect = [], RDD.collect

    def collect_and_record_size(rdd: RDD) -> list:
        results = original_collect(rdd)
        sizes.append(len(pickle.dumps(results)))
        return results

    monkeypatch.setattr(RDD, "collect", collect_and_record_size)
    return sizes


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return get_sample_folder("sf0.1")


@pytest.fixture(scope="module")
def start_job(spark: SparkSession) -> Iterator[Callable[[Callable, str], Future]]:
    """Yield a function that submits a job and returns a future of its result as an Arrow table.

    Uses a thread pool because small jobs benefit from running concurrently.
    """
    pool = ThreadPoolExecutor(4)
    yield lambda job, data_dir: pool.submit(lambda: job(spark, data_dir).toArrow())
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def selected_jobs(request: pytest.FixtureRequest) -> list[Callable]:
    """Return the ``job`` parameter values of the tests selected in the requesting module."""
    tests = [item for item in request.session.items if item.module is request.module]
    return [test.callspec.params["job"] for test in tests if "job" in test.fixturenames]


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def models(folder: Folder) -> ModelFolder:
    """Return an empty model folder."""
    return ModelFolder(folder / "models")
