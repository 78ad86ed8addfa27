from __future__ import annotations

from collections.abc import Iterator

import pytest

from stopgrid.llm.columns import BROADCAST_ROWS_SETTING
from stopgrid.llm.sharded_table import BROADCAST_BYTES_SETTING
from tests.support import settings


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Disable broadcasts to simulate a corpus whose tables all exceed the broadcast thresholds."""
    threshold_keys = (
        BROADCAST_ROWS_SETTING,
        BROADCAST_BYTES_SETTING,
        "spark.sql.autoBroadcastJoinThreshold",
    )
    with settings(spark, dict.fromkeys(threshold_keys, "-1")):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_size(request) -> None:
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcasts")
