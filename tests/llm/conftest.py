import random

import pytest

from skytally.operators.joins import BROADCAST_BYTES_KEY


@pytest.fixture
def draw():
    return random.Random(11)


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure("spark.sql.shuffle.partitions", "3")


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, configure):
    """Run a test twice: with default settings and with broadcast joins disabled."""
    if request.param == "shuffle":
        configure(BROADCAST_BYTES_KEY, "0")
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
