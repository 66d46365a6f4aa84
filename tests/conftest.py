import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.labs import build_random_lab
from tests.sessions import simulate_large_input
from voltloom.session import build_local_session

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_local_session(8, settings={"spark.log.level": "ERROR"})


@pytest.fixture(scope="session")
def lab_dir() -> str:
    """Return the path to a lab dataset with about 100 units."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return build_random_lab(seed=1).write(tmp_path_factory.mktemp("messy"))


@pytest.fixture(params=["small", "huge"])
def either_scale(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with the default query plans and with those used for large inputs."""
    if request.param == "small":
        yield
    else:
        with simulate_large_input(spark):
            yield
