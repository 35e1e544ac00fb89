import os

import pytest

from cinetally.catalog.movies import load_movies
from cinetally.operators import joins
from cinetally.session import build_session
from cinetally.workspace import SHARED_FOLDER_SETTING, materialize_table
from tests import builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_data(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def small_data(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return builders.write_data_folder(
        tmp_path_factory.mktemp("odd"), builders.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return builders.write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def many_movies(spark, data_root):
    """Return a catalog large enough to measure estimation error or model accuracy."""
    return materialize_table(load_movies(spark, f"{data_root}/sf0.1"))


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_ansi_mode(spark, request):
    with builders.session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-input code paths by zeroing the broadcast row limit and disabling AQE partition coalescing."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    with builders.session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
