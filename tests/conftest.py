import pytest

from tapeworks.sources.trade_table import TradeTable
from tapeworks.sources.workspace import Workspace
from tapeworks.streaming.runner import RetryPolicy, StreamSettings
from tests.support import odd_data
from tests.support.session import get_data_dir, start_session


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        action="append",
        help="a folder in TEST_DATA_DIR to run the named queries on, or 'built' for the tests' own odd rows",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--data") or ["sf0.01", "built"]
        metafunc.parametrize("data_dir", dataset_names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def built_dir(tmp_path_factory) -> str:
    return odd_data.write_tables(
        tmp_path_factory.mktemp("built"), odd_data.build_tables()
    )


@pytest.fixture
def data_dir(request) -> str:
    if request.param == "built":
        return request.getfixturevalue("built_dir")
    return get_data_dir(request.param)


@pytest.fixture
def workspace(spark) -> Workspace:
    return Workspace(spark)


@pytest.fixture
def table(spark, workspace) -> TradeTable:
    return TradeTable(spark, workspace.table("trades"))


@pytest.fixture
def settings(workspace) -> StreamSettings:
    return StreamSettings(
        workspace.path("checkpoint"),
        files_per_batch=1,
        retry=RetryPolicy(wait_seconds=0),
    )
