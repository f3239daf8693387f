import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import DataFolder
from tests.hostile_shop import build_fuzzed_dataset
from tests.support import TINY_SLICES_CONF
from tillwake.session import build_session, configured
from tillwake.sources.warehouse import Warehouse

# The suite runs thousands of tiny queries, so optimize for startup time over peak throughput.
FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            **FAST_STARTUP_CONF,
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that keys with only a few rows are sliced and salted."""
    with configured(spark, TINY_SLICES_CONF):
        yield


@pytest.fixture(params=["whole", "sliced"])
def whole_and_sliced(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with the default slice size and with ``tiny_slices``."""
    if request.param == "sliced":
        request.getfixturevalue("tiny_slices")


@pytest.fixture
def folder(tmp_path: Path) -> DataFolder:
    """Create a data directory with empty tables."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def opened_files(monkeypatch: pytest.MonkeyPatch) -> set[str]:
    """Record the ``inputFiles()`` of every warehouse table scan."""
    input_files = set()
    original_scan = Warehouse._scan

    def recording_scan(*args):
        df = original_scan(*args)
        input_files.update(df.inputFiles())
        return df

    monkeypatch.setattr(Warehouse, "_scan", recording_scan)
    return input_files


@pytest.fixture
def out_dir(tmp_path: Path) -> str:
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def hostile_shop(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return build_fuzzed_dataset(tmp_path_factory.mktemp("hostile"), seed=1).path


@pytest.fixture(scope="session")
def outcomes_by_test() -> dict:
    return {}


@pytest.fixture
def side_by_side(
    request: pytest.FixtureRequest, spark: SparkSession, outcomes_by_test: dict
):
    """Evaluate ``case_fn(session, name)`` concurrently for a test parametrized by ``name``.

    A tiny job uses only one core, so the first call runs all selected cases in parallel, each in
    its own session with the given config. Each test still gets its own result or exception.
    """

    def evaluate(case_fn: Callable, conf: dict | None = None):
        def run_in_new_session(name: str):
            session = spark.newSession()
            with configured(session, conf or {}):
                return case_fn(session, name)

        if request.function not in outcomes_by_test:
            tests = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            names = [test.callspec.params["name"] for test in tests]
            with ThreadPoolExecutor(min(6, os.cpu_count())) as pool:
                futures = {
                    name: pool.submit(run_in_new_session, name) for name in names
                }
            outcomes_by_test[request.function] = futures
        return outcomes_by_test[request.function][
            request.getfixturevalue("name")
        ].result()

    return evaluate
