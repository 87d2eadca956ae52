import pytest

from staygrid import Workspace, build_session
from staygrid.operators import joins, skew
from staygrid.workspace import WORKSPACE_SETTING
from tests import ward
from tests.crowded import generate_dense_tables
from tests.messy import write_messy_copy
from tests.support import sample_dir, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Test inputs are tiny, so favour fast JIT compilation over optimised code.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving to expose time-zone-dependent behaviour.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        WORKSPACE_SETTING: str(tmp_path_factory.mktemp("workspace")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_messy_copy(sample_dir("sf0.01"), tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def crowded_dir(spark, tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("crowded"), generate_dense_tables(seed=1)
    )


@pytest.fixture(scope="session")
def ward_dir(spark, tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("ward"), ward.TABLES)


@pytest.fixture(scope="session")
def ward_workspace(spark, ward_dir):
    return Workspace.open(spark, ward_dir)


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_FILE_BYTES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 1000)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def fixed_partitions(spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)
