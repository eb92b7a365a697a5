import pytest

from shopmood.plans import inputs
from shopmood.session import build_session
from tests import marketplace
from tests.job_runs import shared_features
from tests.support import (
    LARGE_SCALE_CONF,
    get_sample_folder,
    session_settings,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Large pages and the JVM's optimising compiler are not worth their overhead for thousands of tiny queries.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # This zone had DST gaps at midnight, which exposes unintended dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), marketplace.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def busy_dir(tmp_path_factory):
    """The edge-case marketplace dataset with enough customers for model training."""
    return write_tables(
        tmp_path_factory.mktemp("busy"), marketplace.make_edge_case_tables(orders=1500)
    )


@pytest.fixture(scope="session")
def busy_master(spark, busy_dir):
    return inputs.master(spark, busy_dir)


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def features_built_once(monkeypatch):
    monkeypatch.setattr(inputs, "stored_features", shared_features)
