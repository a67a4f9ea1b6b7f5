"""Physical plan shapes: the strategies the queries rely on at scale."""

from __future__ import annotations

import inspect
import os

import pytest

from tallyframe import queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_aggregations_combine_before_the_shuffle(spark, tables):
    for name in ("credit_totals", "token_frequencies", "max_sale", "average_salary", "record_quality"):
        plan = executed_plan(getattr(queries, name)(spark, tables))
        assert plan.count("HashAggregate") >= 2, name
        assert "SortMergeJoin" not in plan and "Window" not in plan, name


def test_top_k_per_group_limits_before_the_shuffle(spark, tables):
    plan = executed_plan(queries.top_customers_per_city(spark, tables))
    assert plan.count("WindowGroupLimit") >= 2


def test_directory_join_is_a_broadcast_chosen_at_run_time(spark, tables):
    df = queries.enrich_transactions(spark, tables)
    assert "broadcast" not in df._jdf.queryExecution().analyzed().toString().lower()
    assert "BroadcastHashJoin" in executed_plan(df)


def test_scans_read_only_needed_columns(spark, tables):
    plan = executed_plan(queries.credit_totals(spark, tables))
    read = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert any("line" in r for r in read)
    assert not any("src_file" in r for r in read)


def test_ratings_are_reduced_before_meeting_the_catalogue(spark, tables):
    plan = executed_plan(queries.genre_rating_profile(spark, tables))
    assert "HashAggregate" in plan and "SortAggregate" not in plan.split("BroadcastHashJoin")[0]
