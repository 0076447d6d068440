import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from siltbed import TableSpec, VersionedTable, build_session
from siltbed.storage import unique_name
from tests.support.awkward import EdgeCaseTables


def pytest_addoption(parser):
    parser.addoption(
        "--hive", action="store_true", help="use an in-process Hive catalog"
    )


@pytest.fixture(scope="session")
def spark(pytestconfig, tmp_path_factory):
    catalog = "hive" if pytestconfig.getoption("--hive", False) else "in-memory"
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "siltbed-tests",
        master="local[*]",
        conf={
            "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.sql.catalogImplementation": catalog,
            "spark.hadoop.javax.jdo.option.ConnectionURL": "jdbc:derby:memory:catalog;create=true",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={spark_dir}/derby.log",
            # Use a large UTC offset to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, sample_dir, tmp_path_factory) -> str:
    schemas = pq.read_table(f"{sample_dir}/writer_schemas.parquet").to_pylist()
    return EdgeCaseTables(schemas).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def new_table(spark, tmp_path):
    """Return a factory for empty tables, with ``id``, ``group_id`` and ``note`` columns by default."""

    def create_table(
        columns: str = "id BIGINT, group_id INT, note STRING", **spec_options
    ) -> VersionedTable:
        name = unique_name("table")
        spec_options = {
            "identity": ["id"],
            "partition_by": ["group_id"],
            **spec_options,
        }
        spec = TableSpec(f"default.{name}", str(tmp_path / name), **spec_options)
        return VersionedTable.create(spark, spec, StructType.fromDDL(columns))

    return create_table
