import os
import shutil
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from claimloom.session import build_session
from claimloom.sources.store import TableStore
from tests.builders import write_rows, write_tables
from tests.messy import generate_messy_tables
from tests.oracle import executed_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            # On tiny inputs, the optimising (C2) JIT compiler costs far more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def input_dir(spark, tmp_path_factory) -> str:
    """Return a directory of the sample tables, each with a second file containing ties, nulls and duplicates."""
    sample_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"
    mixed_dir = tmp_path_factory.mktemp("mixed")
    for table, rows in generate_messy_tables(seed=1).items():
        write_rows(mixed_dir / f"{table}.parquet" / "messy.parquet", table, rows)
        shutil.copyfile(
            sample_dir / f"{table}.parquet",
            mixed_dir / f"{table}.parquet" / "sample.parquet",
        )
    return str(mixed_dir)


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Return a factory that writes the given rows to an input directory. Other tables, bar `code_lists`, are empty."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("input"), **rows)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "output"))


@pytest.fixture(scope="module")
def selected_names(request) -> list[str]:
    """Return the `name` parameters of the requesting module's tests that are selected in this session."""
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    return [
        item.callspec.params["name"]
        for item in module_items
        if "name" in item.fixturenames
    ]


@pytest.fixture(scope="module")
def written_plans(spark):
    """Capture the physical plan of every staged or stored table, keyed by Spark job description."""
    plans = defaultdict(list)
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans[spark.sparkContext.getLocalProperty("spark.job.description")].append(
            executed_plan(writer._df)
        )
        original_parquet(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session configs, and restore them after the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
