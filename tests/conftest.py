import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from loupe.runtime import BROADCAST_BYTES, ROWS_PER_TASK, build_session

pytest.register_assert_rewrite("tests.helpers")

# Each Hypothesis example runs a Spark job, so keep the example count low and skip shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    phases=[Phase.explicit, Phase.generate],
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# Force the large-data code paths on small tables: many partitions, no broadcasts, and salted joins.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
    BROADCAST_BYTES: "0",
    ROWS_PER_TASK: "3",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "loupe-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def configured(spark):
    """Return a context manager that temporarily overrides session settings (default: :data:`LARGE_DATA_SETTINGS`)."""

    @contextmanager
    def override_conf(overrides: dict = LARGE_DATA_SETTINGS):
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def as_if_large(configured):
    with configured():
        yield
