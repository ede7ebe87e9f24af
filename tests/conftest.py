import pytest

from shelfwise.plans import inputs
from shelfwise.runtime import build_session
from shelfwise.sources.store import Store
from tests.odd_extracts import make_edge_case_tables
from tests.support import (
    LARGE_INPUT_SETTINGS,
    sample_dir,
    spark_settings,
    write_extracts,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # As on a cluster, the Python workers can't import the package from the working directory.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    session = build_session("shelfwise tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with spark_settings(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def stores(monkeypatch):
    """Capture the Store instances created by named queries during the test."""
    created_stores = []
    monkeypatch.setattr(
        inputs,
        "Store",
        lambda *args: created_stores.append(Store(*args)) or created_stores[-1],
    )
    return created_stores


@pytest.fixture(scope="session")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(make_edge_case_tables(), [])
    )
