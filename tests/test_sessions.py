"""User sessions and other groupings of events at the edges of their rules."""

from __future__ import annotations

import datetime as dt
import os
import time

from tallyframe.plans import movies, sessions, transactions
from tallyframe.streaming import jobs

START = dt.datetime(2024, 5, 1, 22)


def at(**after) -> dt.datetime:
    return START + dt.timedelta(**after)


def test_sessions_end_after_more_than_three_hours(spark):
    tick = dt.timedelta(microseconds=1)
    rows = [(1, at(), 7), (2, at(hours=3), 7), (3, at(hours=6) + tick, 7), (4, at(hours=6), 8), (4, at(hours=6), 8), (5, None, 8), (6, at(), None)]
    got = sessions.user_sessions(spark.createDataFrame(rows, jobs.EVENT_SCHEMA)).collect()
    assert {tuple(r) for r in got} == {(7, at(), at(hours=3), 2), (7, rows[2][1], rows[2][1], 1), (8, at(hours=6), at(hours=6), 1)}


def test_stream_takes_events_a_day_late_and_forms_the_same_sessions(spark, scratch):
    landing, out, ck = (os.path.join(scratch, part) for part in ("landing", "out", "ck"))
    files = [
        [(1, at(), 7), (2, at(hours=30), 8)],
        # A day late and joining two sessions' events, next to a repeated delivery.
        [(3, at(hours=6), 7), (1, at(), 7), (4, at(hours=3), 7), (5, at(hours=27), 8)],
        [(6, at(days=9), 9)],
        [(7, at(days=9, hours=1), 9)],
    ]
    for i, rows in enumerate(files):
        folder = os.path.join(landing, f"file={i}")
        spark.createDataFrame(rows, jobs.EVENT_SCHEMA).coalesce(1).write.parquet(folder)
        for name in os.listdir(folder):
            os.utime(os.path.join(folder, name), (time.time() - 1000 + i,) * 2)
        if i == 1:
            # Stops here and resumes below.
            jobs.user_sessions_stream(spark, landing, out, ck)
    jobs.user_sessions_stream(spark, landing, out, ck)
    finished = {tuple(r) for r in jobs.user_sessions_result(spark, out).collect()}
    assert finished == {(7, at(), at(hours=6), 3), (8, at(hours=27), at(hours=30), 2)}
    everything = sorted(tuple(r) for r in jobs.user_sessions_result(spark, out, landing).collect())
    assert everything == sorted(tuple(r) for r in sessions.user_sessions(spark.read.parquet(landing)).collect())


def test_no_transactions_give_no_subtotals(spark):
    assert transactions.sales_subtotals(spark.createDataFrame([], "line_id long, src_file string, line string")).isEmpty()


def test_public_ratings_of_the_same_second_do_not_count(spark):
    def lines(*texts):
        return spark.createDataFrame(list(enumerate(texts)), "line_id long, line string")

    club = lines("c::m::5::7300", "c::m::5::100", "c::m::4::7301")
    public = lines("a::m::1::100", "a::m::2::100", "b::m::3::7200", "b::m::5::7300", "b::n::5::1")
    got = {r.line_id: (r.n_public, r.public_mean) for r in movies.ratings_against_public(club, public).collect()}
    assert got == {0: (2, 2.5), 1: (0, None), 2: (3, 10 / 3)}
