"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager

import pytest

from tests import awkward_shop, shop
from tillbook.session import get_session
from tillbook.sources.files import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with a half-hour offset and DST to catch any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = get_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def in_several_partitions(setting):
    """Disable AQE partition coalescing so small shuffles keep multiple partitions, as large ones do."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def stopped_after(monkeypatch):
    """Return a context manager that allows a given number of commits and fails the job on the next one."""

    @contextmanager
    def fail_after(num_commits):
        create_text = Folder.create_text
        remaining_commits = iter(range(num_commits))

        def create_or_fail(folder, name, text):
            if next(remaining_commits, None) is None:
                raise RuntimeError("stopped by the test")
            create_text(folder, name, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "create_text", create_or_fail)
            yield

    return fail_after


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "store")


def _get_test_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def tiny_tables():
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_tables():
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return shop.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_shop.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return shop.write_tables(tmp_path_factory.mktemp("empty"))
