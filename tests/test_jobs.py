"""File-to-file runs of the report jobs on small hand-made line tables."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest

from tallyframe import queries
from tallyframe.plans import jobs


def write_lines(spark, folder: str, name: str, lines: list[str], with_arrival: bool = False) -> str:
    """Write ``lines`` as a line table (line_id in list order) and return its path."""
    base = dt.datetime(2024, 1, 1)
    rows = [
        (i + 1, f"{name}/part-{i // 3}.txt", base + dt.timedelta(minutes=i), line) if with_arrival else (i + 1, f"{name}/part-{i // 3}.txt", line)
        for i, line in enumerate(lines)
    ]
    schema = "line_id long, src_file string, arrived_at timestamp_ntz, line string" if with_arrival else "line_id long, src_file string, line string"
    path = os.path.join(folder, f"{name}.parquet")
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(path)
    return path


def read_text(folder: str) -> list[str]:
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(line.rstrip("\n") for line in fh)
    return out


TRANSACTIONS = [
    "01,01-05-2020,7,50,Chess,oslo,credit",
    "02,02-06-2020,7,900,Chess,oslo,CREDIT",
    "03,03-07-2020,7,70,Kites,Oslo,Credit\r",
    "04,04-08-2020,10,300,Kites,lima,cash",
    "05,05-09-2020,10,300,Darts,lima,cash",
    "06,06-10-2020,8,-40,Refund,oslo,credit",
    "07,07-11-2020,9,5,a_b,c,cash",
    "08,08-12-2020,09,6,a,b_c,cash,extra",
]
# Made-up directory lines for the test.
USERS = ["7,old@example.com,old", "10,ten@example.com,ten", "7,new@example.com,new", "9,nine@example.com,nine"]


def test_token_frequencies_sorted_bytewise(spark, scratch):
    src = write_lines(spark, scratch, "tags", ["fig,plum,fig", "Fig, plum,,kiwi,,", "", ",,"])
    out = os.path.join(scratch, "out")
    jobs.token_frequencies(spark, src, out)
    assert read_text(out) == ["\t2", " plum\t1", "Fig\t1", "fig\t2", "kiwi\t1", "plum\t1"]


def test_credit_totals_case_sensitive_cities(spark, scratch):
    src = write_lines(spark, scratch, "txn", TRANSACTIONS)
    out = os.path.join(scratch, "out")
    jobs.credit_totals(spark, src, out)
    assert read_text(out) == ["Oslo\t70", "oslo\t910"]


def test_credit_totals_quarantines_bad_credit_amounts_only(spark, scratch):
    lines = TRANSACTIONS + [
        "09,01-01-2020,7,12.50,Chess,oslo,credit",
        "10,01-01-2020,7, 300,Chess,oslo,credit",
        "11,01-01-2020,7,abc,Chess,oslo,cash",
        "12,01-01-2020,7,2147483648,Chess,oslo,credit",
        "13,01-01-2020,7,1,Chess,oslo,crédit",
        "",
    ]
    src = write_lines(spark, scratch, "txn", lines)
    out = os.path.join(scratch, "out")
    jobs.credit_totals(spark, src, out)
    assert read_text(out) == ["Oslo\t70", "oslo\t910"]
    q = spark.read.parquet(os.path.join(out, "_quarantine"))
    reasons = sorted((r["line_id"], r["reason"]) for r in q.collect())
    assert reasons == [(9, "bad_amount"), (10, "bad_amount"), (12, "bad_amount"), (14, "too_few_fields")]


def test_credit_totals_do_not_wrap(spark, scratch):
    src = write_lines(spark, scratch, "txn", ["1,01-01-2020,7,2147483647,P,big,credit"] * 2)
    out = os.path.join(scratch, "out")
    jobs.credit_totals(spark, src, out)
    assert read_text(out) == ["big\t4294967294"]


def test_max_sale_joins_product_and_city(spark, scratch):
    src = write_lines(spark, scratch, "txn", TRANSACTIONS)
    out = os.path.join(scratch, "out")
    jobs.max_sale(spark, src, out)
    assert read_text(out) == [
        "Chess_oslo\t900",
        "Darts_lima\t300",
        "Kites_Oslo\t70",
        "Kites_lima\t300",
        "Refund_oslo\t0",
        "a_b_c\t6",
    ]


def test_top_transaction(spark, scratch):
    src = write_lines(spark, scratch, "txn", TRANSACTIONS)
    out = os.path.join(scratch, "out")
    jobs.top_transaction(spark, src, out)
    assert read_text(out) == [
        "09\tMax amount = 6 & product = a & date = 08-12-2020",
        "10\tMax amount = 300 & product = Kites & date = 04-08-2020",
        "7\tMax amount = 900 & product = Chess & date = 02-06-2020",
        "8\tMax amount = 0 & product = null & date = null",
        "9\tMax amount = 5 & product = a_b & date = 07-11-2020",
    ]


def test_enrich_transactions_uses_latest_directory_line(spark, scratch):
    txn = write_lines(spark, scratch, "txn", TRANSACTIONS)
    usr = write_lines(spark, scratch, "users", USERS)
    out = os.path.join(scratch, "out")
    jobs.enrich_transactions(spark, txn, usr, out)
    assert sorted(read_text(out)) == sorted(
        [
            "7\tamount = 50 & product = Chess & address =new@example.com new",
            "7\tamount = 900 & product = Chess & address =new@example.com new",
            "7\tamount = 70 & product = Kites & address =new@example.com new",
            "10\tamount = 300 & product = Kites & address =ten@example.com ten",
            "10\tamount = 300 & product = Darts & address =ten@example.com ten",
            "8\tamount = -40 & product = Refund & address =null",
            "9\tamount = 5 & product = a_b & address =nine@example.com nine",
            "09\tamount = 6 & product = a & address =null",
        ]
    )


def test_average_salary_routes_exact_permanent(spark, scratch):
    src = write_lines(
        spark,
        scratch,
        "staff",
        ["1 a permanent 10", "2 b permanent 15", "3 c contract -3", "4 d contract -4", "5 e Permanent 8", "6 f intern 1"],
    )
    out = os.path.join(scratch, "out")
    jobs.average_salary(spark, src, out)
    assert sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "bucket=*"))) == ["bucket=0", "bucket=1"]
    assert read_text(os.path.join(out, "bucket=0")) == ["Permanent\t8", "contract\t-3", "intern\t1"]
    assert read_text(os.path.join(out, "bucket=1")) == ["permanent\t12"]


def test_average_salary_writes_no_empty_bucket(spark, scratch):
    src = write_lines(spark, scratch, "staff", ["1 a contract 10"])
    out = os.path.join(scratch, "out")
    jobs.average_salary(spark, src, out)
    assert [os.path.basename(p) for p in glob.glob(os.path.join(out, "bucket=*"))] == ["bucket=0"]


def test_record_quality_counts(spark, scratch):
    src = write_lines(spark, scratch, "log", ["GOOD start", "BAD disk", "BAD then GOOD", "good lower", "GOODBYE", ""], with_arrival=True)
    out = os.path.join(scratch, "out")
    assert jobs.record_quality(spark, src, out) == {"good": 3, "bad": 1}
    written = [json.loads(x) for x in read_text(out) if x]
    assert written == [{"good": 3, "bad": 1}]


def test_poorly_rated_threshold_and_text_match(spark, scratch):
    mov = write_lines(
        spark,
        scratch,
        "movies",
        ["1::One, The (2001)::Drama|War", "2::Two: Again (2002)::Comedy", "3::Three (2003)::Horror", "4::Four (2004)::Noir"],
    )
    ratings = (
        ["5::1::1::100"] * 11 + ["5::2::1::100"] * 10 + ["5::2::5::100"] * 5 + ["5::3::1.0::100"] * 11 + ["5::10::1::100"] * 12
    )
    rat = write_lines(spark, scratch, "ratings", ratings, with_arrival=True)
    out = os.path.join(scratch, "out")
    jobs.poorly_rated(spark, mov, rat, out)
    assert read_text(out) == ["1\tGenre = Drama|War", "10\tGenre = null"]


def test_xml_properties_framing_and_fields(spark, scratch):
    content = "\n".join(
        [
            "<settings>",
            "<property>",
            "  <name>\t pad </name>",
            "  <value>01</value>",
            "</property>",
            '<property id="1"><name>attr</name><value>2</value></property>',
            "<property><NAME>upper</NAME></property>",
            "<property><name>x</name><name>y</name><value>a&amp;b</value></property>",
            "<!-- <property><name>comment</name><value>3</value></property> -->",
            "<property><name>sti</name>cky<value>4</value><note>no</note></property>",
            "<property><name>c<![CDATA[<d>]]>e</name><value>5</value></property>",
            "<property><name>cut</name>",
        ]
    )
    path = os.path.join(scratch, "xml.parquet")
    spark.createDataFrame([(1, "conf/a.xml", content)], "file_id long, path string, content string").write.parquet(path)
    out = os.path.join(scratch, "out")
    jobs.xml_properties(spark, path, out)
    assert read_text(out) == ["c<d>e\t5", "comment\t3", "pad\t01", "sticky\t4", "upper\t", "xy\ta&b"]


def test_jobs_refuse_existing_output(spark, scratch):
    src = write_lines(spark, scratch, "txn", TRANSACTIONS)
    out = os.path.join(scratch, "out")
    os.makedirs(out)
    with pytest.raises(Exception, match="already exists"):
        jobs.credit_totals(spark, src, out)


def test_parse_source_splits_table_and_quarantine(spark, scratch):
    src = write_lines(spark, scratch, "txn", TRANSACTIONS + ["", "1,2", "3,02-30-2020,7,1,P,c,cash"])
    out = os.path.join(scratch, "out")
    jobs.parse_source(spark, "txn_lines", src, out)
    table = spark.read.parquet(os.path.join(out, "table"))
    quarantine = spark.read.parquet(os.path.join(out, "_quarantine"))
    assert table.count() == len(TRANSACTIONS)
    assert sorted(r["status"] for r in quarantine.collect()) == ["bad_date", "empty", "too_few_fields"]


def test_jobs_read_raw_text_files_in_file_order(spark, scratch):
    folder = os.path.join(scratch, "raw")
    os.makedirs(folder)
    # Transactions split over two files; the directory's later file changes customer 7.
    with open(os.path.join(folder, "txn-1.csv"), "w", encoding="utf-8") as fh:
        fh.write("\r\n".join(TRANSACTIONS[:4]) + "\r\n")
    with open(os.path.join(folder, "txn-2.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(TRANSACTIONS[4:]))
    users = os.path.join(scratch, "users")
    os.makedirs(users)
    with open(os.path.join(users, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("7,old@example.com,old\n10,ten@example.com,ten\n")
    with open(os.path.join(users, "b.txt"), "w", encoding="utf-8") as fh:
        fh.write("7,new@example.com,new\n9,nine@example.com,nine\n")
    out = os.path.join(scratch, "credit")
    jobs.credit_totals(spark, os.path.join(folder, "*.csv"), out)
    assert read_text(out) == ["Oslo\t70", "oslo\t910"]
    out = os.path.join(scratch, "enriched")
    jobs.enrich_transactions(spark, os.path.join(folder, "*.csv"), users, out)
    assert "7\tamount = 50 & product = Chess & address =new@example.com new" in read_text(out)


def test_xml_properties_from_raw_files(spark, scratch):
    path = os.path.join(scratch, "conf.xml")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("<configuration>\r\n<property><name> b </name><value>2</value></property>\r\n"
                 "<property><name>a</name><value>1</value></property>\r\n<property><name>cut</name>")
    out = os.path.join(scratch, "out")
    jobs.xml_properties(spark, path, out)
    assert read_text(out) == ["a\t1", "b\t2"]


@pytest.mark.parametrize("name", ["token_frequencies", "credit_totals", "max_sale", "top_transaction", "poorly_rated", "xml_properties"])
def test_report_queries_come_sorted_by_key(spark, data_root, name):
    keys = [r[0] for r in getattr(queries, name)(spark, f"{data_root}/sf0.01").collect()]
    assert keys == sorted(keys, key=lambda k: (k is not None, (k or "").encode()))
