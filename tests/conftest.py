import pytest

from carefold.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session("carefold-tests", shuffle_partitions=8)
    yield s
    s.stop()
