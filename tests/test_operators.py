"""Operators on small frames built by the tests, including adversarial shapes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tallyframe.operators.aggregates import count_classes, integer_avg_by_key, last_by_key, max_by_key, top_record_by_key
from tallyframe.operators.graph import connected_components, with_component_sizes
from tallyframe.operators.order import count_greater_within, top_k_per_group, with_positions
from tallyframe.operators.sketches import heavy_hitters


def test_connected_components_on_a_long_chain_and_a_hub(spark):
    # A chain a0-a1-...-a59 through shared emails, a star of 30 around one email, and loners.
    edges = [(f"a{i:02d}", f"e{i}") for i in range(60)] + [(f"a{i + 1:02d}", f"e{i}") for i in range(59)]
    edges += [(f"h{i:02d}", "hub") for i in range(30)]
    nodes = sorted({n for n, _ in edges} | {"z1", "z2"})
    labels = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "node string, via string"),
    )
    got = {r["node"]: (r["component"], r["component_size"]) for r in with_component_sizes(labels).collect()}
    assert all(got[f"a{i:02d}"] == ("a00", 60) for i in range(60))
    assert all(got[f"h{i:02d}"] == ("h00", 30) for i in range(30))
    assert got["z1"] == ("z1", 1) and got["z2"] == ("z2", 1)


def test_positions_are_dense_across_many_partitions(spark):
    rows = [(random.Random(i).choice(["10", "2", "B", "b", "a"]), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, id long")
    pos = with_positions(df, ["k", "id"], "pos", partitions=13).collect()
    assert sorted(r["pos"] for r in pos) == list(range(1, 2001))
    order = [(r["k"].encode(), r["id"]) for r in sorted(pos, key=lambda r: r["pos"])]
    assert order == sorted(order)


def test_top_record_ties_go_to_smallest_tiebreak_and_nonpositive_groups_keep_a_row(spark):
    df = spark.createDataFrame(
        [("c", "t2", 5, "x"), ("c", "t1", 5, "y"), ("c", "t0", 4, "z"), ("d", "t9", -3, "w"), ("d", "t8", 0, "v")],
        "cust string, txn string, amount int, product string",
    )
    got = {
        r["cust"]: (r["amount"], r["product"])
        for r in top_record_by_key(df, "cust", "amount", "txn", ["product"], eligible=F.col("amount") > 0).collect()
    }
    assert got == {"c": (5, "y"), "d": (None, None)}


def test_max_floor_truncated_mean_and_latest(spark):
    df = spark.createDataFrame([("a", -7, 1), ("a", 0, 2), ("b", -7, 3), ("b", -8, 4)], "k string, v int, seq long")
    assert {r[0]: r[1] for r in max_by_key(df, "k", "v", "m", floor=0).collect()} == {"a": 0, "b": 0}
    assert {r[0]: r[1] for r in integer_avg_by_key(df, "k", "v", "avg").collect()} == {"a": -3, "b": -7}
    latest = {r["k"]: (r["v"], r["n"]) for r in last_by_key(df, "k", "seq", ["v"], count_name="n").collect()}
    assert latest == {"a": (0, 2), "b": (-8, 2)}


def test_count_classes_on_empty_input_is_zero(spark):
    empty = spark.createDataFrame([], "label string")
    assert count_classes(empty, "label", {"good": "GOOD", "bad": "BAD"}).collect()[0].asDict() == {"good": 0, "bad": 0}


def test_top_k_per_group_under_a_hot_group(spark):
    rows = [("hot", i, f"c{i:04d}") for i in range(3000)] + [("cold", 1, "x"), ("cold", 1, "a")]
    df = spark.createDataFrame(rows, "g string, v int, c string").repartition(8)
    got = top_k_per_group(df, ["g"], 3, [F.col("v").desc(), F.col("c").asc()]).collect()
    assert sorted((r["g"], r["rank"], r["c"]) for r in got) == [
        ("cold", 1, "a"), ("cold", 2, "x"), ("hot", 1, "c2999"), ("hot", 2, "c2998"), ("hot", 3, "c2997")
    ]


def test_count_greater_within_matches_brute_force(spark):
    rng = random.Random(5)
    rows = {}
    for _ in range(3000):
        key = (rng.choice(["p", "q", "r"]), rng.randint(-50, 50))
        rows[key] = rows.get(key, 0) + 1
    df = spark.createDataFrame([(g, v, c) for (g, v), c in rows.items()], "g string, v int, c long")
    got = {(r["g"], r["v"]): r["above"] for r in count_greater_within(df, "g", "v", "c", "above", partitions=7).collect()}
    for (g, v) in rows:
        assert got[(g, v)] == sum(c for (g2, v2), c in rows.items() if g2 == g and v2 > v)


def test_heavy_hitters_match_exact_counts(spark):
    rng = random.Random(3)
    items = ["hot"] * 4000 + ["warm"] * 300 + [f"x{rng.randint(0, 5000)}" for _ in range(20000)]
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(6)
    got = {r["item"]: r["n"] for r in heavy_hitters(df, "item", share=0.01, k=200).collect()}
    assert got == {"hot": 4000, "warm": 300}


def test_heavy_hitters_of_numbers_nulls_and_no_rows(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, 7, if(id % 3 = 1, null, id)) AS item")
    assert heavy_hitters(df, "item", share=0.01, k=200).collect() == [(7, 10_000)]
    assert heavy_hitters(df.where("false"), "item", share=0.01).collect() == []


def test_integer_and_digit_checks_match_their_rules(spark):
    from tallyframe.functions.fields import is_digits, is_int32

    # Texts and whether each is a 32-bit integer written with an optional sign and ASCII digits.
    cases = {
        "0": True, "-0": True, "+7": True, "0042": True, "2147483647": True, "-2147483648": True,
        "2147483648": False, "+": False, "-": False, "": False, " 300": False, "300 ": False,
        "12.50": False, "1e3": False, "+-1": False, "1-": False, "１２": False, "85k": False,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r["t"]: (r["i"], r["d"]) for r in df.select("t", is_int32("t").alias("i"), is_digits("t").alias("d")).collect()}
    for text, ok in cases.items():
        assert got[text][0] is ok, text
        assert got[text][1] is (text != "" and all("0" <= c <= "9" for c in text)), text
    assert got[None] == (False, False)


def test_salted_lookup_join_gives_the_plain_result(spark, data_root):
    import os

    from tallyframe.plans import transactions
    from tallyframe.sources.lines import read_table

    tables = os.path.join(data_root, "sf0.01")
    txn, users = read_table(spark, tables, "txn_lines"), read_table(spark, tables, "user_lines")
    plain = sorted(tuple(r) for r in transactions.enrich_transactions(txn, users).collect())
    salted = sorted(tuple(r) for r in transactions.enrich_transactions(txn, users, salt_buckets=16).collect())
    assert salted == plain


def test_simple_lower_matches_simple_case_mapping(spark):
    from tallyframe.functions.fields import simple_lower

    # Made-up city names with the letters where full and simple lower-casing differ.
    df = spark.createDataFrame([("İSTANBUL",), ("ΑΘΗΝΑΣ",), ("ÅRHUS",), ("Straße",)], "c string")
    got = [r[0] for r in df.select(simple_lower("c")).collect()]
    assert got == ["istanbul", "αθηνασ", "århus", "straße"]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_of_many_wide_rows_have_no_gaps(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(1_200_000).selectExpr("md5(string(id)) AS k", "repeat('x', int(id % 40)) AS other")
        found = with_positions(rows, ["k"]).agg(F.min("pos"), F.max("pos"), F.countDistinct("pos")).first()
        assert tuple(found) == (1, 1_200_000, 1_200_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
