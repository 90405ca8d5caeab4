import os
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck
from hypothesis import settings as hypothesis_settings
from pyspark.sql import SparkSession

from lotline import settings
from lotline.session import build_session, configured
from lotline.tables import RAW_SCHEMA
from tests.odd_tables import arrow_table, generate_edge_case_tables, write_tables

hypothesis_settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
hypothesis_settings.load_profile("spark")

# These limits let a few hundred rows exercise every code path meant for very large tables.
TINY_LIMITS = {settings.TASK_ROWS: "20", settings.BROADCAST_BYTES: "0"}
EDGE_CASE_SETTINGS = {**TINY_LIMITS, "spark.sql.session.timeZone": "Asia/Kathmandu"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms1g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tiny_limits(spark) -> Iterator[None]:
    with configured(
        spark, {**TINY_LIMITS, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("odd"))
    write_tables(data_dir, generate_edge_case_tables())
    return data_dir


@pytest.fixture
def odd_data(spark, odd_folder) -> Iterator[str]:
    """Yield the edge-case data directory, with tiny size limits and a fractional-hour session time zone offset."""
    with configured(spark, EDGE_CASE_SETTINGS):
        yield odd_folder


@pytest.fixture(params=["medium_data", "odd_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(spark):
    """Build a DataFrame from a schema and rows."""

    def create_df(schema: str, *rows):
        return spark.createDataFrame(arrow_table(schema, rows), schema)

    return create_df


@pytest.fixture
def listings(table):
    """Build raw listings from partial rows; unspecified columns are null."""
    return lambda *rows: table(RAW_SCHEMA, *rows)
