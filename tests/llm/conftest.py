import pytest

from tests.llm.support import LARGE_DATA_CONF
from tests.support.settings import applied


@pytest.fixture(params=[{}, LARGE_DATA_CONF], ids=["small", "large"])
def either_size(request, spark):
    with applied(spark, request.param):
        yield
