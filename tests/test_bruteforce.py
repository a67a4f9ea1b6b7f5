"""Queries without reference SQL, checked against brute-force versions on the sample tables."""

from __future__ import annotations

import math
import os
import xml.parsers.expat

import pytest
from pyspark.sql import functions as F

from tallyframe import queries
from tallyframe.plans import staff, tags, upserts
from tallyframe.sources.lines import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_distinct_customers_within_five_percent(spark, tables):
    cur = upserts.current_transactions(read_table(spark, tables, "txn_lines"))
    exact = {r[0]: r[1] for r in cur.groupBy("city").agg(F.countDistinct("cust_id")).collect()}
    est = {r["city"]: r["est_customers"] for r in queries.approx_distinct_customers_per_city(spark, tables).collect()}
    assert set(est) == set(exact)
    for city, n in exact.items():
        assert abs(est[city] - n) <= max(1, 0.05 * n), (city, n, est[city])


def test_approx_distinct_raters_within_five_percent(spark, tables):
    lines = read_table(spark, tables, "rating_lines")
    f = F.split(F.regexp_replace("line", "\r$", ""), "::", -1)
    rows = lines.select(f.alias("f")).where(F.size("f") >= 3).select(F.col("f")[0].alias("u"), F.col("f")[1].alias("m"))
    exact = {r[0]: r[1] for r in rows.groupBy("m").agg(F.countDistinct("u")).collect()}
    est = {r["movie_id"]: r["est_users"] for r in queries.approx_distinct_raters_per_movie(spark, tables).collect()}
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= max(1, 0.05 * n), (m, n, est[m])


def test_approx_heavy_tags_reports_exactly_the_heavy_ones(spark, tables):
    counts = {r["token"]: r["n"] for r in tags.token_frequencies(read_table(spark, tables, "tag_lines")).collect()}
    total = sum(counts.values())
    got = {r["token"]: r["est_n"] for r in queries.approx_heavy_tags(spark, tables).collect()}
    for token, n in counts.items():
        if n >= 0.01 * total:
            assert token in got
        if n < 0.005 * total:
            assert token not in got
    for token, est in got.items():
        assert abs(est - counts[token]) <= 0.002 * total


def _rank_ok(values: list[int], pick: int, q: float) -> bool:
    """``pick`` occurs and one of its ranks lies within 0.01 n of ceil(q n)."""
    values = sorted(values)
    n = len(values)
    if pick not in values:
        return False
    first = values.index(pick) + 1
    last = n - values[::-1].index(pick)
    target = math.ceil(q * n)
    return first - 0.01 * n <= target <= last + 0.01 * n


def test_approx_amount_quantiles_rank_error(spark, tables):
    cur = upserts.current_transactions(read_table(spark, tables, "txn_lines"))
    amounts = {}
    for r in cur.select("product", "amount").collect():
        amounts.setdefault(r[0], []).append(r[1])
    for r in queries.approx_amount_quantiles(spark, tables).collect():
        vals = amounts[r["product"]]
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(vals, r[col], q), (r["product"], col)


def test_approx_salary_median_rank_error(spark, tables):
    cur = staff.current_staff(read_table(spark, tables, "employee_lines"))
    salaries = {}
    for r in cur.select("emp_type", "salary").collect():
        salaries.setdefault(r[0], []).append(r[1])
    got = queries.approx_salary_median_by_type(spark, tables).collect()
    assert {r["emp_type"] for r in got} == set(salaries)
    for r in got:
        assert _rank_ok(salaries[r["emp_type"]], r["median_salary"], 0.5)


# ---------------------------------------------------------------- XML fields, by an expat reading


def _frame(content: str) -> list[str]:
    out, pos = [], 0
    while True:
        s = content.find("<property>", pos)
        if s < 0:
            return out
        e = content.find("</property>", s + len("<property>"))
        if e < 0:
            return out
        out.append(content[s : e + len("</property>")])
        pos = e + len("</property>")


def _fields(fragment: str) -> dict[str, str]:
    """Text after the start of each element, credited to the element opened last."""
    texts: dict[str, list[str]] = {}
    last: list[str | None] = [None]
    parser = xml.parsers.expat.ParserCreate()

    def start(name, attrs):
        last[0] = name.lower()

    def data(text):
        if last[0] is not None:
            texts.setdefault(last[0], []).append(text)

    parser.StartElementHandler = start
    parser.CharacterDataHandler = data
    parser.Parse(fragment, True)
    strip = "".join(chr(c) for c in range(0x21))
    return {k: "".join(v).strip(strip) for k, v in texts.items()}


def test_xml_property_records_match_expat_reading(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    files = read_table(spark, tables, "xml_files").collect()
    want = []
    for f in files:
        for i, frag in enumerate(_frame(f["content"]), start=1):
            d = _fields(frag)
            want.append(
                (f["file_id"], i, d.get("name", ""), d.get("value", ""), d.get("description", ""), d.get("final", "").lower() == "true")
            )
    got = [
        (r["file_id"], r["ordinal"], r["name"], r["value"], r["description"], r["final"])
        for r in queries.xml_property_records(spark, tables).collect()
    ]
    assert sorted(got) == sorted(want)


def test_xml_file_summary_matches_expat_reading(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    files = read_table(spark, tables, "xml_files").collect()
    got = {r["file_id"]: r for r in queries.xml_file_summary(spark, tables).collect()}
    for f in files:
        frags = _frame(f["content"])
        last_end = f["content"].rfind("</property>")
        tail = f["content"][last_end + len("</property>") :] if frags else f["content"]
        row = got[f["file_id"]]
        assert row["n_records"] == len(frags)
        assert row["n_unnamed"] == sum(1 for x in frags if _fields(x).get("name", "") == "")
        assert row["truncated"] == ("<property>" in tail)
