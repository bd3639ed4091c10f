import pytest

from packlens.jobs.training import fit_models
from packlens.plans.models import TRAINING_INPUTS
from packlens.session import build_session
from packlens.sources.tables import read_tables
from tests.odd_rows import generate_edge_case_tables
from tests.support import data_dir, write_tables


@pytest.fixture(scope="session")
def spark():
    local_conf = {
        "spark.master": "local[*,2]",  # Retry a failed task once, to mimic task retries on a cluster
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.retainedExecutions": "100000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("packlens-tests", local_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "odd"])
def folder(request):
    """Parametrize a test over both data directories: the realistic sample and the small edge-case tables."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def model_registry(spark, sample_dir, tmp_path_factory):
    """Train all four models on the sample data and return the registry directory."""
    registry_dir = str(tmp_path_factory.mktemp("models"))
    fit_models(spark, *read_tables(spark, sample_dir, *TRAINING_INPUTS), registry_dir)
    return registry_dir
