import os
import tempfile

import pytest

from tandem.session import build_session

# Keys made up for the tests.
os.environ["TANDEM_ENC_KEY"] = "0b" * 32
os.environ["TANDEM_MAC_KEY"] = "0c" * 32


def _data_dir() -> str:
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return path


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    path = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tandem-tests-", dir="/tmp")
    session = build_session(
        "local[4]",
        app="tandem-tests",
        **{
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": f"{work}/spark-warehouse",
            "spark.checkpoint.dir": f"{work}/checkpoints",
            "spark.default.parallelism": "4",
            "spark.tandem.secret.salt": "test-salt",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
