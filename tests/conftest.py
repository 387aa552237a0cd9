import os

import pytest

from aerocast.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    shared = tmp_path_factory.mktemp("shared")
    session = build_session("aerocast-tests", master="local[4]", extra={
        "spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": str(shared),
        "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
