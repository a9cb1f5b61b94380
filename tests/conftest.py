import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from firmline.operators.skew import HOT_KEY_SETTING
from firmline.plans.warehouse import Warehouse
from firmline.session import build_session
from firmline.sources.folder import DataFolder
from tests.registers import generate_adversarial_tables, write_register


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a time zone with daylight saving time, which must not affect any result.
        "spark.sql.session.timeZone": "Europe/Paris",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def configured(spark):
    """Return a context manager that temporarily overrides session settings."""

    @contextmanager
    def override_settings(settings):
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)

    return override_settings


@pytest.fixture(scope="session")
def large_scale():
    """Return settings that force large-input code paths: no automatic broadcasts and a 20-row hot key threshold."""
    return {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_SETTING: "20"}


@pytest.fixture
def as_if_large(configured, large_scale):
    with configured(large_scale):
        yield


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical(spark, data_root):
    return DataFolder(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="session")
def large(spark, data_root):
    return DataFolder(spark, str(data_root / "sf0.1"))


@pytest.fixture(scope="session")
def hostile(spark, tmp_path_factory):
    return DataFolder(
        spark,
        write_register(
            tmp_path_factory.mktemp("hostile"),
            parts=3,
            **generate_adversarial_tables(seed=7)
        ),
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return DataFolder(spark, write_register(tmp_path_factory.mktemp("empty")))


@pytest.fixture
def register(spark, tmp_path_factory):
    """Return a factory that writes the given tables to a `DataFolder`, leaving all other tables empty."""
    return lambda **tables: DataFolder(
        spark, write_register(tmp_path_factory.mktemp("register"), **tables)
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
