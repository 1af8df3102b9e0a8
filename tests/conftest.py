import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import types as T

from metropulse.schemas import TABLE_SCHEMAS
from metropulse.session import build_session

AREAS = T.StructType([T.StructField("area_name", T.StringType()), T.StructField("guname", T.StringType())])


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    s = build_session(
        master="local[4]",
        shuffle_partitions=8,
        conf={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="metropulse-tests-")},
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


@pytest.fixture()
def table(spark):
    """Make rows of a stored table from the columns that matter; all others are null."""

    def make(name, *rows):
        schema = TABLE_SCHEMAS.get(name, AREAS)
        return spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in rows], schema)

    return make
