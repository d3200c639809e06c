import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
sys.path.insert(0, str(ROOT))
sys.path.insert(0, str(Path(__file__).resolve().parent))

# The folder that holds the sf0.001, sf0.01 and sf0.1 table folders.
DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    return f"{DATA_DIR.rstrip('/')}/{scale}"


@pytest.fixture(scope="session")
def spark():
    from meritspark.session import build_session

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[8]", app_name="meritspark-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": f"{scratch}/checkpoints",
               "spark.meritspark.outputDir": f"{scratch}/outputs",
               "spark.sql.warehouse.dir": f"{scratch}/warehouse",
               "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
