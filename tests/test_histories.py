"""Queries about what changed in which order, against plain loops over the same rows."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from tallyframe import queries
from tallyframe.plans import logs, transactions
from tallyframe.plans.parsing import parse_transactions_full
from tallyframe.sources.lines import read_table
from tallyframe.storage import shared_folder


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def restated(lines) -> set[tuple]:
    """Publishes all totals after every file and lists those that changed."""
    files = defaultdict(list)
    for r in sorted(lines, key=lambda r: r.line_id):
        files[r.src_file].append(r)
    current, published, out = {}, {}, set()
    for name, rows in files.items():
        for r in rows:
            if r.status == "ok" and (r.txn_id not in current or current[r.txn_id].line_id < r.line_id):
                current[r.txn_id] = r
        totals = {key: (0, 0) for key in published}
        for r in current.values():
            n, total = totals.get((r.txn_date, r.city), (0, 0))
            totals[r.txn_date, r.city] = (n + 1, total + r.amount)
        for key, (n, total) in totals.items():
            if published.get(key) != (n, total):
                out.add((name, *key, published[key][1] if key in published else None, total, n))
        published = totals
    return out


def test_restatements_match_totals_published_file_by_file(spark, tables):
    want = restated(parse_transactions_full(read_table(spark, tables, "txn_lines")).collect())
    got = [tuple(r) for r in queries.sales_restatements(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_corrections_move_sales_between_days_and_arrive_out_of_order(spark):
    # Made-up lines: a corrected city, a correction older than the line in force, and one to the same total.
    rows = [
        (1, "a", "t1,01-02-2025,c,10,p,Oslo,cash"),
        (2, "a", "t2,01-02-2025,c,5,p,Oslo,cash"),
        (9, "b", "t1,01-02-2025,c,10,p,Rome,cash"),
        (5, "c", "t1,01-02-2025,c,99,p,Oslo,cash"),
        (6, "c", "t2,01-02-2025,c,5,p,Oslo,card"),
        (10, "d", "t2,01-03-2025,c,5,p,Oslo,card"),
    ]
    lines = spark.createDataFrame(rows, "line_id long, src_file string, line string")
    want = restated(parse_transactions_full(lines).collect())
    got = {tuple(r) for r in transactions.sales_restatements(lines).collect()}
    assert got == want and any(r[5] == 0 for r in got)


def test_totals_and_restatements_are_written(spark, tables, scratch):
    lines = read_table(spark, tables, "txn_lines")
    rows = {tuple(r) for r in transactions.publish_sales(lines, f"{scratch}/sales").collect()}
    restatements = spark.read.parquet(f"{scratch}/sales/restatements").collect()
    assert len(restatements) == len(set(restatements))
    assert {tuple(r) for r in restatements} == {r for r in rows if r[3] is not None}
    current = defaultdict(lambda: (0, 0))
    for r in transactions.current_transactions(lines).collect():
        total, n = current[r.txn_date, r.city]
        current[r.txn_date, r.city] = (total + r.amount, n + 1)
    totals = spark.read.parquet(f"{scratch}/sales/totals").collect()
    assert len(totals) == len({r[1:3] for r in rows})
    assert {(r.txn_date, r.city): (r.total, r.n_txn) for r in totals if r.n_txn} == current


def test_query_writes_both_sales_tables(spark, tables):
    folder = os.path.join(shared_folder(spark), "published-sales")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    queries.sales_restatements(spark, tables)
    (new,) = set(os.listdir(folder)) - before
    assert set(os.listdir(os.path.join(folder, new))) == {"totals", "restatements"}


def test_effective_settings_match_loading_records_one_by_one(spark, tables):
    held = {}
    records = [r for r in queries.xml_property_records(spark, tables).collect() if r.name]
    for r in sorted(records, key=lambda r: (r.path.encode(), r.file_id, r.ordinal)):
        key = (r.path.rpartition("/")[0], r.name)
        now, refused = held.get(key, (None, 0))
        if now is None or not now.final:
            held[key] = (r, 0)
        elif r.value != now.value:
            held[key] = (now, refused + 1)
    want = {(*key, r.value, r.file_id, r.ordinal, bool(r.final), refused) for key, (r, refused) in held.items()}
    got = [tuple(r) for r in queries.effective_settings(spark, tables).collect()]
    assert len(got) == len(want) and set(got) == want


def test_records_reach_over_blocks_and_strays_are_kept(spark, scratch, monkeypatch):
    monkeypatch.setattr(logs, "BLOCK_LINES", 3)
    start = "2025-01-02 03:04:05,678 ERROR [h] failed"
    lines = ["  stray", start, *["  at x"] * 8, "", start + "\r"]
    frame = spark.createDataFrame([(i, "f", line) for i, line in enumerate(lines)], "line_id long, src_file string, line string")
    rows = sorted(logs.multiline_log_records(frame, f"{scratch}/aside").collect())
    assert [(r.line_id, r.n_lines) for r in rows] == [(1, 10), (11, 1)]
    assert rows[0].text == "\n".join(lines[1:11]) and rows[1].text == start
    assert [r.line_id for r in spark.read.parquet(f"{scratch}/aside").collect()] == [0]
