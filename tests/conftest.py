"""Shared fixtures for the Spark session, data directories and test table factories."""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest

from tablecraft.literals import create_literal_df
from tablecraft.session import build_local_session, override_conf
from tests import built_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Return a local SparkSession that retries failed tasks, as a cluster would."""
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.master": "local[8,2]",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} -XX:+UseParallelGC",
    }
    session = build_local_session(8, "4g", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_data_dir():
    return _get_sample_data_dir("sf0.001")


def _get_sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def built_dir(tmp_path_factory):
    """Return a directory of small synthetic tables with a known signal and dirty data."""
    output_dir = tmp_path_factory.mktemp("built")
    built_tables.write_all_tables(output_dir)
    return str(output_dir)


@pytest.fixture
def plan(capsys):
    """Return a function that captures a DataFrame's physical plan as a string."""

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def table(spark):
    """Return a function that builds a DataFrame from rows and a schema."""
    return partial(create_literal_df, spark)


@pytest.fixture
def data_folder(table, tmp_path):
    """Return a function that writes a named Parquet table and returns its data directory."""

    def write_table(name, rows, schema):
        table(rows, schema).coalesce(2).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_table


@pytest.fixture
def files(tmp_path):
    """Return a function that writes ``{file_name: text}`` to a directory and returns its path."""

    def write_files(contents_by_name, folder="input"):
        (tmp_path / folder).mkdir(exist_ok=True)
        for name, text in contents_by_name.items():
            (tmp_path / folder / name).write_bytes(text.encode())
        return str(tmp_path / folder)

    return write_files


@pytest.fixture(params=["one slice", "many slices"])
def slicing(request, spark):
    """Run a test with AQE coalescing on and off, covering single- and multi-partition execution."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    with override_conf(spark, config_key, request.param == "one slice"):
        yield
