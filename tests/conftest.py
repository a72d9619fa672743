"""Shared fixtures for Spark sessions, sample data and small pipeline runs."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from spotledger.plans.opening import initialize_tables
from spotledger.plans.run import Run
from spotledger.session import build_session
from spotledger.sources.inputs import Inputs
from spotledger.storage.warehouse import Table, Warehouse
from tests.builders import get_physical_plan, write_inputs

SPARK_CONF = {
    "spark.master": "local[*]",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "4",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def as_if_large(spark: SparkSession) -> SparkSession:
    """Return a session with automatic broadcast joins disabled and a time zone that has DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def make_inputs(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes source rows to an input directory; omitted sources are empty."""
    return lambda **sources: write_inputs(tmp_path_factory.mktemp("inputs"), sources)


@pytest.fixture
def make_run(
    spark: SparkSession, make_inputs: Callable, tmp_path: Path
) -> Callable[..., Run]:
    """Return a factory that creates a run from source rows. Runs in a test share a warehouse."""

    def create_run(*tables: Table, **sources: list[dict]) -> Run:
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
        run = Run(Inputs(spark, make_inputs(**sources)), warehouse)
        initialize_tables(run, tables)
        return run

    return create_run


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of each DataFrame that the test writes or stages."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
