import pytest

from tests.support.streams import FakeMessageSource


@pytest.fixture
def inbox(spark, tmp_path):
    return FakeMessageSource(spark, str(tmp_path / "inbox"))
