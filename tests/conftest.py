import os
import tempfile

import pytest

from cardwatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app="cardwatch-tests", **{"spark.sql.shuffle.partitions": "8"})
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        path = tempfile.mkdtemp(prefix="cardwatch-tests-")
        session.sparkContext.setCheckpointDir(path)
        session.conf.set("spark.checkpoint.dir", path)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    """A folder of tables under TEST_DATA_DIR; tests on the dirty copy
    (``odd``) are skipped where that copy is not provided."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables under TEST_DATA_DIR")
    return path


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cardwatch-scratch-")
