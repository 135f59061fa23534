import os

import pytest

from casemart.session import start_session
from casemart.sources.store import TableStore
from tests.messy_tables import generate_messy_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return start_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))


@pytest.fixture(params=["data_dir", "messy_dir"])
def tables(request):
    """Run a test against both the sample data and the generated edge-case tables."""
    return request.getfixturevalue(request.param)
