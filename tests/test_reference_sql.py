"""Every query that has reference SQL returns exactly the rows of that SQL."""

from __future__ import annotations

import inspect
import os

import pytest

from tallyframe import queries
from tallyframe.plans import logs, movies, parsing, sessions, settings, staff, tags, transactions, upserts, users

from .compare import diff, duck, rows_of_spark, rows_of_sql

PLAN_MODULES = [logs, movies, parsing, sessions, settings, staff, tags, transactions, upserts, users]


def reference_sql() -> dict[str, str]:
    out = {}
    for module in PLAN_MODULES:
        for name, value in vars(module).items():
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str):
                out[name[: -len("_SQL")].lower()] = value
    return out


REFERENCE = reference_sql()
QUERY_FUNCS = {n: f for n, f in inspect.getmembers(queries, inspect.isfunction) if not n.startswith("_")}


def test_every_reference_sql_has_a_query():
    assert set(REFERENCE) <= set(QUERY_FUNCS)


@pytest.mark.parametrize("scale", ["sf0.01"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_query_matches_reference_sql(spark, data_root, name, scale):
    tables = os.path.join(data_root, scale)
    cols, got = rows_of_spark(QUERY_FUNCS[name](spark, tables))
    want = rows_of_sql(duck(tables), REFERENCE[name], cols)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_query_matches_reference_sql_on_odd_rows(spark, data_root, name):
    tables = os.path.join(data_root, "odd")
    cols, got = rows_of_spark(QUERY_FUNCS[name](spark, tables))
    want = rows_of_sql(duck(tables), REFERENCE[name], cols)
    assert got == want, diff(got, want)
