"""Shared fixtures for the Spark session, register datasets and query plan capture."""

import os
import threading

import pytest
from pyspark.sql import DataFrameWriter

from tests.made_up import make_admission, generate_dense_registers, write_registers
from wardlink import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        local_cores=4,
        settings={
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A large UTC offset and daylight saving expose any dependence on local time.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_folder():
    """Root directory of the sample tables at their three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(data_folder):
    """Path to the sample tables with about 30,000 admissions."""
    return os.path.join(data_folder, "sf0.01")


@pytest.fixture(scope="session")
def crowded(tmp_path_factory):
    """Path to small registers with ties, nulls, duplicates, dirty text and a hot patient key."""
    return write_registers(
        tmp_path_factory.mktemp("crowded"), **generate_dense_registers(seed=7)
    )


@pytest.fixture(scope="session")
def crowded_with_histories(tmp_path_factory):
    """Path to the `crowded` data plus admissions in the years before the patients' first stays."""
    tables = generate_dense_registers(seed=7)
    diagnosis_lists = ("E119 i10", "e11.2", "I109,J449", "J449 J449 C")
    for day in (-3700, -2500, -900):
        tables["par"] += [
            make_admission(n, day, diagnosis_lists[(n + day // 900) % 4])
            for n in range(90)
        ]
    return write_registers(tmp_path_factory.mktemp("histories"), **tables)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Path to empty register tables."""
    return write_registers(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def registers(tmp_path_factory):
    """Factory that writes register tables and returns their path; omitted tables are empty."""
    return lambda **tables: write_registers(
        tmp_path_factory.mktemp("registers"), **tables
    )


@pytest.fixture
def plan_of(capsys):
    """Function that returns a DataFrame's physical plan as text."""

    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_run(spark, plan_of, monkeypatch):
    """List that captures the plan of every DataFrame counted, collected or written to Parquet."""
    dataframe_cls = type(spark.range(0))
    plans = []
    capture_lock = threading.Lock()
    original_collect = dataframe_cls.collect
    original_parquet = DataFrameWriter.parquet

    def record_plan(df):
        with capture_lock:
            plans.append(plan_of(df, "formatted"))

    def spy_collect(df):
        record_plan(df)
        return original_collect(df)

    def spy_parquet(writer, *args, **kwargs):
        record_plan(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(dataframe_cls, "collect", spy_collect)
    monkeypatch.setattr(
        dataframe_cls, "count", lambda df: df.groupBy().count().first()[0]
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans
