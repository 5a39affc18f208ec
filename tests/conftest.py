import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession

from platewatch.plans.datasets import prepare_model_data
from platewatch.session import build_session
from tests.invented import write_synthetic_tables

settings.register_profile(
    "spark",
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Tests run thousands of tiny jobs, which are fastest with a small heap and the C1 JIT compiler.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn400m"
            ),
            "spark.buffer.pageSize": "2m",
            "spark.broadcast.blockSize": "256k",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def finished_cases() -> dict[str, Future]:
    return {}


@pytest.fixture
def with_siblings(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    finished_cases: dict[str, Future],
) -> Callable:
    """Provide a runner that returns `func(session, **params)` for the current parametrized case.

    Planning dominates small queries, so the first case runs all selected cases concurrently,
    each in its own session. Every case still passes or fails independently.
    """

    def run(func: Callable) -> object:
        if request.node.nodeid not in finished_cases:
            with ThreadPoolExecutor(5) as pool:
                for case in request.session.items:
                    if case.function is request.function:
                        params = case.callspec.params
                        finished_cases[case.nodeid] = pool.submit(
                            func, spark.newSession(), **params
                        )
        return finished_cases.pop(request.node.nodeid).result()

    return run


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Data directory with about 20,000 inspection records."""
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Data directory with about 2,000 inspection records."""
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Data directory with many nulls, duplicate rows and duplicate keys. Skips if unavailable."""
    if not os.path.isdir(_get_test_data_path("odd")):
        pytest.skip("TEST_DATA_DIR has no folder odd")
    return _get_test_data_path("odd")


@pytest.fixture(scope="session")
def invented_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Data directory with about 2,000 synthetic records, including edge cases."""
    output_dir = str(tmp_path_factory.mktemp("invented"))
    write_synthetic_tables(spark, output_dir)
    return output_dir


@pytest.fixture(params=["data_dir", "invented_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the provided and synthetic datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The materialized model matrix for `data_dir`."""
    return prepare_model_data(spark, data_dir)
