import pytest

from tests.conftest import data_dir


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.1")
