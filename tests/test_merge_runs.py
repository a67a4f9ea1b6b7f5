"""Merging files run by run: stops, repeats and any grouping lead to the same table."""

from __future__ import annotations

import pytest

from tallyframe.plans.merge_runs import TransactionTable

LINES = "line_id long, src_file string, line string"
PLAN = "run_no long, src_file string"


@pytest.fixture
def txn_lines(spark):
    # Made-up sales; transaction 1 is corrected in c.csv, and its oldest line arrives in the last run.
    rows = [
        (1, "a.csv", "1,01-05-2024,7,10,Chess,oslo,cash"),
        (2, "a.csv", "2,01-05-2024,7,20,Chess,oslo,cash"),
        (3, "b.csv", "3,01-06-2024,8,oops,Darts,lima,cash"),
        (4, "b.csv", "1,01-05-2024,7,11,Chess,oslo,cash"),
        (5, "c.csv", "1,01-05-2024,7,12,Chess,oslo,cash"),
        (6, "c.csv", ""),
        (7, "never.csv", "9,01-06-2024,8,5,Darts,lima,cash"),
    ]
    return spark.createDataFrame(rows, LINES)


def state(table: TransactionTable) -> list[tuple]:
    return sorted((r.txn_id, r.amount, r.line_id, r.n_versions, r.first_run, r.last_run) for r in table.current().collect())


def test_older_lines_merged_later_do_not_win(spark, scratch, txn_lines):
    plan = spark.createDataFrame([(2, "c.csv"), (5, "a.csv"), (3, "b.csv"), (9, "c.csv"), (4, "no lines.csv"), (None, "never.csv"), (1, None)], PLAN)
    table = TransactionTable(spark, scratch)
    table.merge_planned(txn_lines, plan)
    assert state(table) == [("1", 12, 5, 3, 2, 2), ("2", 20, 2, 1, 5, 5)]
    assert sorted((r.line_id, r.status, r.run_no) for r in table.set_aside().collect()) == [(3, "bad_amount", 3), (6, "empty", 2)]


def test_merging_again_changes_nothing(spark, scratch, txn_lines):
    table = TransactionTable(spark, scratch)
    table.merge(txn_lines, 1, ["a.csv", "b.csv"])
    before = state(table)
    table.merge(txn_lines, 1, ["a.csv", "b.csv"])
    table.merge(txn_lines, 2, ["b.csv"])
    assert state(TransactionTable(spark, scratch)) == before
    assert table.set_aside().count() == 1


def test_a_stopped_run_is_done_anew_and_finished_ones_are_not(spark, scratch, txn_lines, monkeypatch):
    plan = spark.createDataFrame([(1, "a.csv"), (2, "b.csv"), (3, "c.csv")], PLAN)
    table = TransactionTable(spark, scratch)
    table.merge(txn_lines, 1, ["a.csv"])

    def stop(*_):
        raise InterruptedError

    # Stops when the rows of run 2 are stored but the run isn't finished.
    with monkeypatch.context() as patched:
        patched.setattr("tallyframe.plans.merge_runs.quarantine", stop)
        with pytest.raises(InterruptedError):
            table.merge_planned(txn_lines, plan)
    assert state(table) == [("1", 10, 1, 1, 1, 1), ("2", 20, 2, 1, 1, 1)]

    first_part = table.merged_files().collect()
    resumed = TransactionTable(spark, scratch)
    resumed.merge_planned(txn_lines, plan)
    assert set(first_part) < set(resumed.merged_files().collect())
    assert state(resumed) == [("1", 12, 5, 3, 1, 3), ("2", 20, 2, 1, 1, 1)]
    assert resumed.set_aside().count() == 2
