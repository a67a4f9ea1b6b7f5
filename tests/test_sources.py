"""Raw-file readers: line endings, path lists, split-parallel tag framing, positional typing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tallyframe.functions.xml import framed_records
from tallyframe.sources.lines import read_delimited, read_tagged_records, read_text_lines


def write_bytes(path: str, data: bytes) -> str:
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def test_read_text_lines_accepts_crlf_and_path_lists(spark, scratch):
    a = write_bytes(os.path.join(scratch, "a.txt"), b"x,1\r\ny,2\r\n")
    b = write_bytes(os.path.join(scratch, "b.txt"), b"z,3\nw,4")
    df = read_text_lines(spark, f"{a},{b}")
    assert sorted(r["line"] for r in df.collect()) == ["w,4", "x,1", "y,2", "z,3"]
    assert df.select("line_id").distinct().count() == 4


def test_read_text_lines_can_order_ids_by_file(spark, scratch):
    b = write_bytes(os.path.join(scratch, "b.txt"), b"b1\nb2\n")
    a = write_bytes(os.path.join(scratch, "a.txt"), b"a1\na2\na3\n")
    df = read_text_lines(spark, [b, a], order_by_file=True)
    assert [r["line"] for r in df.orderBy("line_id").collect()] == ["a1", "a2", "a3", "b1", "b2"]
    assert sorted(r["line_id"] for r in df.collect()) == [1, 2, 3, 4, 5]


def test_read_tagged_records_matches_in_memory_framing_across_splits(spark, scratch):
    body = []
    for i in range(3000):
        body.append(f"<property>\r\n  <name>n{i}</name>\r\n  <value>{'v' * (i % 50)}</value>\r\n</property>\r\n")
        if i % 7 == 0:
            body.append('<property id="x"><name>skip</name></property>\r\n')
    text = "<configuration>\r\n" + "".join(body) + "<property><name>cut</name>"
    path = write_bytes(os.path.join(scratch, "big.xml"), text.encode())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = [r["fragment"] for r in read_tagged_records(spark, path).collect()]
        parts = read_tagged_records(spark, path).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = spark.createDataFrame([(text,)], "content string").select(F.explode(framed_records("content"))).collect()
    assert parts > 5
    assert sorted(got) == sorted(r[0] for r in want)
    assert len(got) == 3000  # attribute-bearing start tags open no record


def test_read_delimited_types_fields_by_position(spark, scratch):
    path = write_bytes(os.path.join(scratch, "staff.txt"), b"1 ann permanent 10\n2 bo contract 85k\n\n3 cy\n4 di intern 5 extra\n")
    rows = read_delimited(spark, path, " ", [("emp_id", "string"), ("name", "string"), ("emp_type", "string"), ("salary", "int")])
    got = sorted((r["emp_id"], r["salary"], r["status"]) for r in rows.collect())
    assert got == [("", None, "empty"), ("1", 10, "ok"), ("2", None, "bad_salary"), ("3", None, "too_few_fields"), ("4", 5, "ok")]


def test_read_delimited_bigint_fields(spark, scratch):
    path = write_bytes(os.path.join(scratch, "ids.txt"), b"1,9000000000\n2,-9000000000\n3, 5\n4,99999999999999999999\n")
    rows = read_delimited(spark, path, ",", [("k", "string"), ("v", "bigint")])
    got = sorted((r["k"], r["v"], r["status"]) for r in rows.collect())
    assert got == [("1", 9000000000, "ok"), ("2", -9000000000, "ok"), ("3", None, "bad_v"), ("4", None, "bad_v")]
