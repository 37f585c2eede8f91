import os
import re
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """Return the path to a dataset with 1,000 realistic documents."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def small_corpus_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def assert_native(capsys):
    """Assert that a DataFrame's physical plan has no Python UDFs and no Cartesian or nested loop joins."""

    def check_plan(df) -> None:
        df.explain()
        assert not re.search(
            "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
        )

    return check_plan
