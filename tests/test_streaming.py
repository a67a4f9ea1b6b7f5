"""Streaming jobs over small landing folders: restart, resume and exactly-once results."""

from __future__ import annotations

import datetime as dt
import os
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import tags, transactions, upserts
from tallyframe.streaming import jobs

from .compare import norm

BASE = dt.datetime(2024, 3, 1)


def land(spark, landing: str, files: list[list[str]], start_id: int = 1, first_file: int = 0) -> int:
    """Write each list of lines as one arriving file; returns the next free line_id."""
    line_id = start_id
    for k, lines in enumerate(files, start=first_file):
        rows = []
        for text in lines:
            rows.append((line_id, f"in/file-{k:03d}.txt", BASE + dt.timedelta(minutes=line_id), text))
            line_id += 1
        folder = os.path.join(landing, f"file={k:03d}")
        spark.createDataFrame(rows, "line_id long, src_file string, arrived_at timestamp_ntz, line string").coalesce(1).write.parquet(folder)
        stamp = time.time() - 10_000 + k
        for name in os.listdir(folder):
            os.utime(os.path.join(folder, name), (stamp, stamp))
    return line_id


def as_rows(df):
    cols = sorted(df.columns)
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def test_token_counts_survive_restart_without_double_counting(spark, scratch):
    landing, out, ck = (os.path.join(scratch, p) for p in ("landing", "out", "ck"))
    first = [["a,b,a", "b"], ["", "c,,"]]
    later = [[",,", "a"]]
    nxt = land(spark, landing, first)
    jobs.token_frequencies_stream(spark, landing, out, ck, files_per_batch=1)
    mid = {r["token"]: r["n"] for r in jobs.token_frequencies_result(spark, out).collect()}
    assert mid == {"a": 2, "b": 2, "": 1, "c": 1}
    # Running again with nothing new changes nothing.
    jobs.token_frequencies_stream(spark, landing, out, ck, files_per_batch=1)
    land(spark, landing, later, start_id=nxt, first_file=2)
    jobs.token_frequencies_stream(spark, landing, out, ck, files_per_batch=1)
    final = {r["token"]: r["n"] for r in jobs.token_frequencies_result(spark, out).collect()}
    assert final == {"a": 3, "b": 2, "": 1, "c": 1}


def test_file_without_a_modification_time_is_read_after_newer_ones(spark, scratch):
    landing, out, ck = (os.path.join(scratch, p) for p in ("landing", "out", "ck"))
    nxt = land(spark, landing, [["a"]])
    jobs.token_frequencies_stream(spark, landing, out, ck)
    land(spark, landing, [["b"]], start_id=nxt, first_file=1)
    folder = os.path.join(landing, "file=001")
    for name in os.listdir(folder):
        os.utime(os.path.join(folder, name), (0, 0))
    jobs.token_frequencies_stream(spark, landing, out, ck)
    assert {r["token"]: r["n"] for r in jobs.token_frequencies_result(spark, out).collect()} == {"a": 1, "b": 1}


def test_credit_totals_stream_sets_rejects_aside(spark, scratch):
    landing, out, ck = (os.path.join(scratch, p) for p in ("landing", "out", "ck"))
    files = [["1,01-01-2024,7,10,P,Oslo,credit", "2,01-01-2024,7,x,P,Oslo,credit"], ["3,01-01-2024,7,5,P,Oslo,CREDIT", "4,5"]]
    land(spark, landing, files)
    jobs.credit_totals_stream(spark, landing, out, ck, files_per_batch=1)
    assert [tuple(r) for r in jobs.credit_totals_result(spark, out).collect()] == [("Oslo", 15)]
    q = spark.read.parquet(os.path.join(out, "_quarantine", "batch_id=*", "attempt=*"))
    assert sorted(r["reason"] for r in q.collect()) == ["bad_amount", "too_few_fields"]


def test_dedup_keeps_first_delivery_within_and_across_files(spark, scratch):
    landing, out, ck = (os.path.join(scratch, p) for p in ("landing", "out", "ck"))
    files = [
        ["9,01-01-2024,7,10,P,Oslo,cash", "9,01-01-2024,7,11,P,Oslo,cash", "8,bad"],
        ["9,01-01-2024,7,12,P,Oslo,cash", "8,01-02-2024,7,1,P,Oslo,cash"],
    ]
    land(spark, landing, files)
    jobs.transaction_dedup_stream(spark, landing, out, ck, files_per_batch=2)
    got = sorted((r["txn_id"], r["line_id"], r["amount"]) for r in jobs.transaction_dedup_result(spark, out).collect())
    assert got == [("8", 5, 1), ("9", 1, 10)]


def test_dedup_with_one_id_on_most_lines(spark, scratch):
    landing, out, ck = (os.path.join(scratch, p) for p in ("landing", "out", "ck"))
    hot = "1,01-01-2024,7,{},P,Oslo,cash"
    files = [[hot.format(i) for i in range(400)] + ["2,01-01-2024,8,5,P,Oslo,cash"], [hot.format(9)] * 300, ["3,01-01-2024,9,1,P,Oslo,cash"]]
    land(spark, landing, files)
    jobs.transaction_dedup_stream(spark, landing, out, ck, files_per_batch=1)
    got = sorted((r["txn_id"], r["line_id"], r["amount"]) for r in jobs.transaction_dedup_result(spark, out).collect())
    assert got == [("1", 1, 0), ("2", 401, 5), ("3", 702, 1)]


def test_upsert_stream_matches_one_merge_run(spark, scratch):
    files = [
        ["1,01-01-2024,7,10,P,Oslo,cash", "2,01-01-2024,8,20,P,Oslo,cash", ""],
        ["1,01-01-2024,7,15,P,Oslo,cash", "3,13-01-2024,8,20,P,Oslo,cash"],
        ["2,01-01-2024,8,20,P,Oslo,cash"],
    ]
    results = []
    for per in (1, 2):
        landing, out, ck = (os.path.join(scratch, f"{p}{per}") for p in ("landing", "out", "ck"))
        land(spark, landing, files)
        jobs.upsert_stream(spark, "transactions", landing, out, ck, files_per_batch=per)
        results.append(as_rows(jobs.upsert_result(spark, "transactions", out)))
    all_lines = spark.read.parquet(os.path.join(scratch, "landing1", "file=*")).drop("arrived_at")
    want = as_rows(upserts.current_transactions(all_lines))
    assert results[0] == results[1] == want


def test_replayed_batch_attempts_count_once(spark, scratch):
    from tallyframe.streaming.runtime import appended, write_batches

    out = os.path.join(scratch, "out")
    write = write_batches(out, lambda b: {"result": b})
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write(batch, 0)
    write(batch, 0)  # the same batch written again, as after a crash before the checkpoint commit
    write(batch.limit(1), 1)
    assert sorted(tuple(r) for r in appended(spark, out, "result", "k int, v string").collect()) == [(1, "a"), (1, "a"), (2, "b")]


UPSERT_FILES = {
    "users": [["7,a@example.com,Ann", "8,b@example.com,Bo", "9"], ["7,A@example.com,Ann", "08,c@example.com,Cy"], ["8,,Bo"]],
    "movies": [["1::One (2001)::Drama", "2::Two::Comedy|War", "3::x"], ["1::One (2001)::Drama|War"], ["2::Two::"]],
}
UPSERT_BATCH = {"users": upserts.current_users, "movies": upserts.current_movies}


@pytest.mark.parametrize("kind", sorted(UPSERT_FILES))
def test_upsert_stream_resumes_after_a_stop(spark, scratch, kind):
    # Made-up directory and catalogue lines for the test.
    files = UPSERT_FILES[kind]
    landing, out, ck = (os.path.join(scratch, p) for p in ("landing", "out", "ck"))
    nxt = land(spark, landing, files[:2])
    jobs.upsert_stream(spark, kind, landing, out, ck, files_per_batch=1)
    jobs.upsert_stream(spark, kind, landing, out, ck, files_per_batch=1)
    land(spark, landing, files[2:], start_id=nxt, first_file=2)
    jobs.upsert_stream(spark, kind, landing, out, ck, files_per_batch=1)
    all_lines = spark.read.parquet(os.path.join(landing, "file=*")).drop("arrived_at")
    assert as_rows(jobs.upsert_result(spark, kind, out)) == as_rows(UPSERT_BATCH[kind](all_lines))


def test_stream_token_frequencies_equal_batch(spark, scratch):
    landing, out, ck = (os.path.join(scratch, p) for p in ("landing", "out", "ck"))
    files = [["x,y", "Café,café"], ["x,,", ""], ["y"]]
    land(spark, landing, files)
    jobs.token_frequencies_stream(spark, landing, out, ck, files_per_batch=2)
    all_lines = spark.read.parquet(os.path.join(landing, "file=*"))
    assert as_rows(jobs.token_frequencies_result(spark, out)) == as_rows(tags.token_frequencies(all_lines))


def test_enriched_stream_emits_each_line_once(spark, scratch):
    landing, out, ck = (os.path.join(scratch, p) for p in ("landing", "out", "ck"))
    files = [["1,01-01-2024,7,10,P,Oslo,cash"], ["2,01-01-2024,8,x,P,Oslo,cash", "3,1"]]
    land(spark, landing, files)
    users = spark.createDataFrame(
        [(1, "u", "7,a@example.com,Ann"), (2, "u", "7,b@example.com,Bo"), (3, "u", "8")], "line_id long, src_file string, line string"
    )
    jobs.enriched_transactions_stream(spark, landing, users, out, ck, files_per_batch=1)
    jobs.enriched_transactions_stream(spark, landing, users, out, ck, files_per_batch=1)
    got = jobs.enriched_transactions_result(spark, out)
    all_lines = spark.read.parquet(os.path.join(landing, "file=*"))
    assert as_rows(got) == as_rows(transactions.enrich_transactions(all_lines, users))
    assert got.where(F.col("cust_id") == "7").select("address").collect()[0][0] == "b@example.com Bo"
    set_aside = spark.read.parquet(os.path.join(out, "_quarantine_directory", "start=*"))
    assert sorted(r["line_id"] for r in set_aside.collect()) == [3, 3]  # one snapshot per start


@pytest.mark.parametrize("kind", ["tokens", "upsert"])
def test_file_with_an_old_modification_time_is_read(spark, scratch, kind):
    landing, out, ck = (os.path.join(scratch, p) for p in ("landing", "out", "ck"))

    def run() -> set[str]:
        if kind == "tokens":
            jobs.token_frequencies_stream(spark, landing, out, ck, files_per_batch=1)
            return {r["token"] for r in jobs.token_frequencies_result(spark, out).collect()}
        jobs.upsert_stream(spark, "users", landing, out, ck, files_per_batch=1)
        return {r["cust_id"] for r in jobs.upsert_result(spark, "users", out).collect()}

    nxt = land(spark, landing, [["1,a@x.test,Ann"]])
    run()
    land(spark, landing, [["2,b@x.test,Bo"]], start_id=nxt, first_file=1)
    folder = os.path.join(landing, "file=001")
    old = time.time() - 10 * 86_400
    for name in os.listdir(folder):
        os.utime(os.path.join(folder, name), (old, old))
    assert {"1", "2"} <= run()


def test_lookup_table_is_joined_where_it_lies(spark):
    lookup = jobs._frozen(spark.range(50).selectExpr("cast(id as string) k", "id v"), "k")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as in a stream
    try:
        joined = spark.range(90).selectExpr("cast(id as string) k").join(lookup, "k", "left")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert joined.where("v is not null").count() == 50
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert "Broadcast" not in plan
    assert plan.count("Exchange hashpartitioning") == 1, plan


def test_state_has_a_partition_per_core_at_most(spark, scratch):
    landing, out, ck = (os.path.join(scratch, p) for p in ("landing", "out", "ck"))
    land(spark, landing, [["a,b"]])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        jobs.token_frequencies_stream(spark, landing, out, ck)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [p for p in os.listdir(os.path.join(ck, "result", "state", "0")) if p.isdigit()]
    assert len(parts) == max(8, spark.sparkContext.defaultParallelism)


def test_several_outputs_of_a_batch_come_from_one_computation(spark, scratch):
    from tallyframe.streaming.runtime import appended, write_batches

    # Reading the clock per row tells a second computation from the first.
    timed = spark.range(3).select(F.col("id").alias("k"), F.udf(lambda _: time.time_ns(), "long")("id").alias("t"))
    write_batches(scratch, lambda b, batch_id: {"one": b, "two": b})(timed, 0)
    one, two = (as_rows(appended(spark, scratch, name, "k long, t long")) for name in ("one", "two"))
    assert one == two
