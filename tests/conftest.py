import os
from pathlib import Path

import pytest

from orderloom.plans.rehearsals import temporary_sql_store
from orderloom.session import session_builder, settings
from orderloom.sources.folders import Location
from orderloom.sources.store import ParquetStore
from tests import odd_data
from tests.helpers import CLUSTER_LIKE_CONF, NON_DEFAULT_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dirs(data_root, tmp_path_factory) -> dict[str, str]:
    """Dataset paths by name: generated shop data and small edge-case datasets from `odd_data`."""
    datasets = {
        "odd": odd_data.tables(seed=1, loadable=True),
        "faulty": odd_data.tables(seed=2, loadable=False),
        "empty": {},
    }
    paths = {
        name: odd_data.write(tmp_path_factory.mktemp(name), **datasets[name])
        for name in datasets
    }
    return {"shop": str(data_root / "sf0.01"), **paths}


@pytest.fixture
def like_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def unusual_session(spark):
    with settings(spark, NON_DEFAULT_CONF):
        yield


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def store(spark, tmp_path) -> ParquetStore:
    return ParquetStore(spark, str(tmp_path / "store"))


@pytest.fixture
def sql_store(spark):
    with temporary_sql_store(spark) as store:
        yield store
