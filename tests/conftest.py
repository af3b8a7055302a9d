from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession

from starmart.runtime import run_concurrently, session_builder
from starmart.sources.database import Database, create_scratch_database
from starmart.sources.operational import Source, parquet_source
from starmart.sources.warehouse import Warehouse
from tests.made_up import build_arrow_table, generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny jobs, too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with daylight saving exposes code that treats wall-clock times as instants.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = (
        session_builder("starmart-tests")
        .master("local[*]")
        .config(map=settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def supplied() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def on_all_tables(
    spark, supplied, awkward, empty
) -> Callable[[Callable[[str], None]], None]:
    """Run a check against the edge-case, supplied and empty datasets, concurrently to save time."""

    def run(check: Callable[[str], None]) -> None:
        def check_with_error_context(folder: str) -> None:
            try:
                check(folder)
            except Exception as error:
                error.add_note(f"on the tables in {folder}")
                raise

        run_concurrently(spark, check_with_error_context, [awkward, supplied, empty])

    return run


@pytest.fixture
def source(spark, awkward) -> Source:
    return parquet_source(spark, awkward)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def database(spark) -> Database:
    return create_scratch_database(spark)


@pytest.fixture(params=["warehouse", "database"])
def store(request) -> Warehouse | Database:
    """Return an empty store, parametrized over both backends."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def frame(spark) -> Callable[[str, Sequence[Sequence]], DataFrame]:
    return lambda ddl, rows: spark.createDataFrame(build_arrow_table(rows, ddl), ddl)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
