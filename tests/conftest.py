import configparser
import functools
import os
import sys
from pathlib import Path

import pytest

from passata.jobs import discover_jobs
from passata.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import Dataset


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="awkward-1",
        help="folders under TEST_DATA_DIR to check the jobs on; awkward-N builds odd rows from seed N",
    )


def pytest_configure(config):
    """Validate every job result against its expected schema, which row comparisons alone do not check."""
    expected_schemas = configparser.ConfigParser()
    expected_schemas.read(Path(__file__).with_name("result_columns.ini"))
    for name, job in discover_jobs().items():
        if name in expected_schemas["jobs"]:
            setattr(
                sys.modules[job.__module__],
                name,
                with_column_check(
                    " ".join(expected_schemas["jobs"][name].split()), job
                ),
            )


def with_column_check(expected_schema, job):
    @functools.wraps(job)
    def checked_job(*args, **kwargs):
        result = job(*args, **kwargs)
        assert ", ".join(map(" ".join, result.dtypes)) == expected_schema
        return result

    return checked_job


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--datasets").split(",")
        metafunc.parametrize("data", dataset_names, indirect=True, scope="session")


def get_test_dataset(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Dataset(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Jobs must not depend on the session time zone, so run the tests in one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data(request, spark, tmp_path_factory):
    """Provide each dataset listed in ``--datasets``."""
    kind, _, seed = request.param.partition("-")
    if kind != "awkward":
        return get_test_dataset(request.param)
    dataset = Dataset(tmp_path_factory.mktemp("awkward"))
    tables = generate_edge_case_tables(int(seed))
    # Write a few rows to separate files so that a merge rewrites some files and must preserve the rest.
    for name in (
        "staged_submissions",
        "staged_responses",
        "staged_drums",
        "intake_facts",
    ):
        for _ in range(9):
            dataset.land(**{name: [tables[name].pop()]})
    return dataset.land(**tables)


@pytest.fixture(scope="session")
def small():
    """Return the smallest dataset in ``TEST_DATA_DIR``."""
    return get_test_dataset("sf0.001")


@pytest.fixture(scope="session")
def history():
    """Return a dataset from ``TEST_DATA_DIR`` with enough rows for model training."""
    return get_test_dataset("sf0.01")


@pytest.fixture
def landing(spark, tmp_path):
    """Return a dataset backed by an empty input directory for the test to populate."""
    (tmp_path / "in").mkdir()
    return Dataset(tmp_path / "in")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the query plan of every DataFrame that is written, collected or counted during the test."""
    captured_plans = []
    df_class = type(spark.range(1))

    def with_plan_capture(action):
        def wrapper(df):
            captured_plans.append(
                spark._jvm.PythonSQLUtils.explainString(
                    df._jdf.queryExecution(), "formatted"
                )
            )
            return action(df)

        return wrapper

    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    for name in ("collect", "count", "isEmpty"):
        monkeypatch.setattr(df_class, name, with_plan_capture(getattr(df_class, name)))
    return captured_plans
