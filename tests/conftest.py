import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests import support
from tillbook.plans.warehouse import Warehouse
from tillbook.sources.folders import Folder


@pytest.fixture(scope="session")
def spark():
    return support.create_local_session()


@pytest.fixture(scope="session")
def datasets() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a context manager that interrupts a job after it has written its data but before it publishes."""

    def raise_interrupt(*_):
        raise InterruptedError("stopped for the test")

    @contextmanager
    def interrupt_publish():
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Folder, "create_text", raise_interrupt)
            yield

    return interrupt_publish
