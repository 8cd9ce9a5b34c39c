import pytest

from holdshort.operators.lookups import local_table
from holdshort.session import build_session
from tests.awkward import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with DST and a half-hour offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def table(spark):
    """Return a factory that builds a multi-partition DataFrame from tuples."""
    return lambda rows, schema: local_table(spark, rows, schema).repartition(3)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles keep multiple partitions, as on a cluster."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, False)
    yield
    spark.conf.unset(config_key)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
