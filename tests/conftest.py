import pytest

from tests import samples
from tests.support import LARGE_SCALE_CONF, settings, write_tables
from trendmart.session import build_session
from trendmart.storage import StoragePath


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "8g",
            # Disable the C2 JIT compiler: its overhead isn't worth it for thousands of tiny stages.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
                "-Duser.timezone=UTC"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def root(spark, tmp_path):
    """Return an empty output location for the test."""
    return StoragePath(spark, tmp_path / "out")


@pytest.fixture(scope="session")
def tiny_dir(tmp_path_factory):
    """Write the manually verified snapshot and return its data directory."""
    return write_tables(tmp_path_factory.mktemp("tiny"), samples.tiny())


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write the snapshot covering each kind of data quality issue and return its data directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), samples.awkward())


@pytest.fixture
def at_scale(spark):
    """Configure Spark so that small inputs exercise the large-scale code paths."""
    with settings(spark, LARGE_SCALE_CONF):
        yield
