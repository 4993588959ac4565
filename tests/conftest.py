import pytest

from draftroom.session import build_session
from tests.raw_files import write_raw_files
from tests.support import sample_folder, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def training_dir():
    """Return a directory of sample tables large enough for model training."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def raw(tmp_path):
    """Create a per-test directory of raw CSV files that is safe to modify."""
    return write_raw_files(tmp_path / "raw")
