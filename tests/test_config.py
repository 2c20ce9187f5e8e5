"""Resolution settings are validated before any window job starts."""

from __future__ import annotations

import pytest

from tagroll.config import Resolution, resolutions_from_table, window_configurations

SCHEMA = "name string, duration_ms bigint, grace_ms bigint"


def test_expansion(spark):
    df = spark.createDataFrame([("one_minute_telem", 60000, 5)], SCHEMA)
    row = window_configurations(df).first()
    assert row.asDict() == {"name": "one_minute_telem", "duration_ms": 60000, "grace_ms": 0,
                            "store_name": "telemetry-window-aggregation-store-one_minute_telem",
                            "topic": "aggregation.one_minute_telem.json"}


@pytest.mark.parametrize("rows", [[], [("a", 0, 0)], [("a", None, 0)], [("a", -5, 0), ("b", 60000, 0)]])
def test_invalid_sets_fail(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    with pytest.raises(ValueError):
        window_configurations(df)
    with pytest.raises(ValueError):
        resolutions_from_table(df)


def test_resolution_rules():
    with pytest.raises(ValueError):
        Resolution("x", 60000, -1)
    assert Resolution("x", 60000).topic("p.") == "p.x.json"
