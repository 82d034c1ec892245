"""Fixtures for the corpus tests."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tillcast.operators import relational
from tillcast.session import changed_settings


@pytest.fixture
def nothing_broadcast(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Make every table exceed the broadcast threshold so joins are planned as for a very large corpus."""
    monkeypatch.setattr(
        relational,
        "_measured_bytes",
        lambda _: relational.BROADCAST_THRESHOLD_BYTES + 1,
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
