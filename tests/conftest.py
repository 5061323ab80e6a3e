import os
import sys

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, REPO)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
# Python workers started by Spark import the package from the repository.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (REPO, os.environ.get("PYTHONPATH")) if p)



@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from letterlag.session import build_session, ensure_checkpoint_dir

    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    session = build_session("local[4]", "letterlag-tests", shuffle_partitions=8,
                            extra={"spark.sql.warehouse.dir": warehouse})
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    """The small copy of the tables with nulls, repeated rows and keys."""
    for candidate in (os.path.join(data_root, "odd"),
                      os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")):
        if os.path.isdir(candidate):
            return candidate
    pytest.skip("no odd-rows tables next to the test data")
