"""Shared fixtures for Spark sessions and small test datasets."""

import pytest

from churnlake.ml.config import TrainingConfig
from churnlake.ml.fitting import fit_model
from churnlake.ml.inputs import TrainingData
from churnlake.operators.ordering import SLICE_ROWS_SETTING
from churnlake.queries.gold import create_gold_export
from churnlake.session import build_session
from tests.helpers import data_dir
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_spark(spark):
    """Return a session that forces large-group code paths, disables auto-broadcast and uses a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "7")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def gold_file(spark):
    return create_gold_export(spark, data_dir("sf0.01"))


@pytest.fixture(scope="session")
def training_data(spark, gold_file):
    return TrainingData.prepare(
        spark.read.parquet(gold_file), TrainingConfig.preset("logistic_regression")
    )


@pytest.fixture(scope="session")
def linear_model(training_data):
    return fit_model(training_data, TrainingConfig.preset("logistic_regression")).model
