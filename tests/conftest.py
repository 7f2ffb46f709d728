from __future__ import annotations

import os

import pytest

from tests.comparison import table
from tests.odd_tables import write_edge_case_tables
from topicmill import Model, Tokenizer, get_session

SMALL_CORPUS = [
    ("space", "Rocket launch: the rocket reached orbit today"),
    ("space", "Orbit of the moon"),
    ("food", "Pasta and sauce today"),
    ("food", "Moon cake, more pasta!"),
    ("tiny", "Rocket today"),
    ("mini", "Rocket today"),
    ("empty", "The and of"),
]


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Hours and days must be computed in UTC regardless of the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["sample_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_corpus(spark):
    return table(spark, "topic string, text string", SMALL_CORPUS)


@pytest.fixture(scope="session")
def small_model(small_corpus):
    return Model.train(small_corpus, Tokenizer())
