import os

import pytest

from ledgerloom.operators import intervals, skew
from ledgerloom.session import build_session
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture
def many_tasks(spark):
    """Disable auto-broadcast joins and partition coalescing so small inputs run like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def hot_keys(monkeypatch):
    """Treat keys with a few dozen rows as hot so that small inputs exercise skew handling."""
    monkeypatch.setattr(skew, "HOT_ROWS", 20)
    monkeypatch.setattr(skew, "PROBED_SHARE", 1.0)
    monkeypatch.setattr(skew, "ROWS_PER_TILE_SIDE", 4)
    monkeypatch.setattr(intervals, "FEW_SLOTS", 4)


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session", params=["awkward", "sample"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
