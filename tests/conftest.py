import os
from contextlib import chdir, contextmanager
from pathlib import Path

import pytest

from mulescope import files
from mulescope.plans.skew import HOT_KEY_ROWS_SETTING
from mulescope.session import get_local_session
from tests.tables import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.compare")

# Force large-data code paths on small tables: disable broadcasts and lower the hot key threshold.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "25",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Start in a temp directory so executors cannot import the package, as on a cluster without it.
    with chdir(tmp_path_factory.mktemp("session")):
        session = get_local_session()
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark configuration for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    for name, value in LARGE_DATA_CONF.items():
        configure(name, value)


@pytest.fixture
def uncoalesced(configure):
    """Disable AQE partition coalescing to keep all eight shuffle partitions."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Inject and expect a failure after a store version's data is written but before its commit."""
    original_publish = files.publish_json

    @contextmanager
    def inject_failure(store_dir: Path, version: int):
        def publish_or_fail(spark, path, content):
            if Path(path).parent.parent == store_dir and content["version"] == version:
                raise InterruptedError("stopped before the commit")
            original_publish(spark, path, content)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="before the commit"
        ):
            patch.setattr(files, "publish_json", publish_or_fail)
            yield

    return inject_failure


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables in three sizes."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())
