"""Sessions of user activity: events of one user with no long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.fields import ntz_micros

GAP_SECONDS = 3 * 3600


def distinct_events(events: DataFrame) -> DataFrame:
    """``event_id, user_id, ts`` of events that name a user and a time; repeated deliveries count once."""
    return events.where("user_id is not null and ts is not null").select("event_id", "user_id", "ts").distinct()


def user_sessions(events: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Each user's events in sessions that end when more than ``gap_seconds`` pass without one.

    Events are first grouped within each day, which leaves a few rows per user
    and day; only those are put in order over all days. So a user with a large
    share of all events is not one task's work.
    """
    daily = (
        distinct_events(events)
        .groupBy("user_id", F.to_date("ts").alias("day"), F.session_window("ts", f"{gap_seconds} seconds"))
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"))
    )
    in_order = Window.partitionBy("user_id").orderBy("first")
    pause = ntz_micros("first") - ntz_micros(F.lag("last").over(in_order))
    begun = daily.withColumn("begins", F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True)).cast("int"))
    numbered = begun.withColumn("number", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "number").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("n_events")
    ).drop("number")


# ---------------------------------------------------------------- reference SQL (DuckDB)

USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
b AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 3 HOUR, true) AS begins FROM e
),
s AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY user_id ORDER BY ts) AS number FROM b)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events FROM s GROUP BY user_id, number
"""
