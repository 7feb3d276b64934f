"""The test tables that the jobs over training text read."""

import os

import pytest


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"
