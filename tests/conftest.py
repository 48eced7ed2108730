import os
from itertools import count

import pytest

from subtide.session import build_session
from tests.support.tables import (
    make_boundary_tables,
    make_messy_tables,
    write_export,
    write_partitioned_export,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("messy"), **make_messy_tables())


@pytest.fixture(scope="session")
def partitioned(tmp_path_factory):
    """Write the same small export in two layouts: with event tables partitioned by date, and unpartitioned."""
    tables = make_messy_tables(size=12, hot_rows=0)
    base_dir = tmp_path_factory.mktemp("partitioned")
    return write_partitioned_export(base_dir / "by date", **tables), write_export(
        base_dir / "flat", **tables
    )


@pytest.fixture(scope="session")
def extreme(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("extreme"), **make_boundary_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "messy"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def export(tmp_path):
    """Provide a factory that writes the given tables as a new export and returns its directory."""
    counter = count()
    return lambda **tables: write_export(tmp_path / f"export {next(counter)}", **tables)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output folder")
