"""Results do not depend on the session time zone (times are UTC wall clocks)."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from tallyframe import queries
from tallyframe.functions.fields import epoch_seconds_to_utc, floor_to_hour, seconds_between, utc_instant, utc_wall

TIME_QUERIES = ["log_quality_by_hour", "log_level_counts", "late_rating_report", "rating_activity_daily", "parse_ratings"]


@pytest.fixture
def zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    yield lambda tz: spark.conf.set("spark.sql.session.timeZone", tz)
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("name", TIME_QUERIES)
def test_time_queries_ignore_session_zone(spark, data_root, zone, name):
    tables = os.path.join(data_root, "sf0.01")
    results = []
    for tz in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
        zone(tz)
        results.append(Counter(tuple(str(v) for v in r) for r in getattr(queries, name)(spark, tables).collect()))
    assert results[0] == results[1] == results[2]


def test_helpers_across_a_daylight_saving_gap(spark, zone):
    zone("America/Los_Angeles")
    # 2024-03-10 02:30 does not exist on Los Angeles clocks; as a UTC wall time it is ordinary.
    df = spark.createDataFrame([("2024-03-10 02:30:01", 1710037800)], "s string, e long").selectExpr(
        "CAST(s AS TIMESTAMP_NTZ) AS t", "e"
    )
    r = df.select(
        floor_to_hour("t").cast("string").alias("hour"),
        epoch_seconds_to_utc("e").cast("string").alias("from_epoch"),
        seconds_between(epoch_seconds_to_utc("e"), "t").alias("gap"),
        utc_wall(utc_instant("t")).cast("string").alias("round_trip"),
    ).collect()[0]
    assert r["hour"] == "2024-03-10 02:00:00"
    assert r["from_epoch"] == "2024-03-10 02:30:00"
    assert r["gap"] == 1
    assert r["round_trip"] == "2024-03-10 02:30:01"
