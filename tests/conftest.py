"""The shared Spark session of the tests."""

import pytest

from tests.support import make_spark


@pytest.fixture(scope="session")
def spark():
    yield make_spark()
