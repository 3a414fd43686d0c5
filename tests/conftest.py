"""Shared Spark session and corpus fixtures.

``TEST_DATA_DIR`` points to the directory of sample corpora; ``TEST_SCALES`` optionally selects
which of them to test the queries against.
"""

import contextlib
import os
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pytest

from longfolio.queries.inputs import load_led_and_px_tokenizers
from longfolio.session import build_session
from tests.corpora import Corpus, make_edge_case_tables, write_corpus
from tests.lost_shuffles import before_and_after_loss

SCALES = os.environ.get("TEST_SCALES", "sf0.01").split(",")


def start_session(shared: Path, local: Path):
    settings = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(shared),
        "spark.local.dir": str(local),
        # Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Start outside the repository so Python workers can't import the package, as on a cluster.
    with contextlib.chdir(local):
        session = build_session(settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(*map(tmp_path_factory.mktemp, ("shared", "executor")))
    yield session
    session.stop()


@pytest.fixture(scope="module")
def losing_shuffles(tmp_path_factory):
    """Yield a function that runs ``before_and_after_loss`` in a subprocess with its own session."""
    session_dirs = tuple(map(tmp_path_factory.mktemp, ("shared", "executor")))
    with ProcessPoolExecutor(
        1, get_context("spawn"), start_session, session_dirs
    ) as pool:
        yield lambda job, table: pool.submit(before_and_after_loss, job, table).result()


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    return Corpus(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(sample, tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("awkward"), sample, make_edge_case_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty(sample, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"), sample, {})


@pytest.fixture(scope="session", params=["awkward", *SCALES])
def corpus(request, data_dir):
    if request.param in ("awkward", "empty"):
        return request.getfixturevalue(request.param)
    return Corpus(data_dir / request.param)


@pytest.fixture(scope="session")
def tokenizers(spark, sample):
    return load_led_and_px_tokenizers(spark, sample.folder)
