import pytest

from tallyworks.session import build_session
from tallyworks.sources.store import TableStore
from tallyworks.sources.tables import SCHEMAS
from tests.awkward_tables import generate_edge_case_tables
from tests.support import data_folder, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tallyworks-tests",
        {
            # Retry failed tasks once to mimic cluster behavior.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def foreign_spark(spark):
    """Simulate an externally configured session: a different time zone, ANSI mode off and no auto-broadcast joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session", params=["sf0.001", "awkward", "empty"])
def setting(request, spark, foreign_spark, awkward, tmp_path_factory):
    """Return a Spark session and a folder of input tables for each test dataset."""
    if request.param == "awkward":
        return foreign_spark, awkward
    if request.param == "empty":
        return spark, write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])
        )
    return spark, data_folder(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))
