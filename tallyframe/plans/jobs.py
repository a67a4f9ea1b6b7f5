"""File-to-file jobs: read line tables, write reports, tables and quarantine.

Every job takes its input location(s) and one output folder. An input
ending in ``.parquet`` is a line table; anything else is read as raw text
files (a file, folder, glob or comma-separated list), with lines numbered
in file-path order and then position, so "the later line wins" follows the
file order. The
report goes into that folder (Spark refuses to write into an existing one,
so a job never overwrites earlier output) and rejected input lines, with a
reason, go to ``<output>/_quarantine``. Folders whose names start with an
underscore are skipped by Spark readers, so reading the report folder reads
the report only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans import logs, movies, parsing, settings, staff, tags, transactions, users
from tallyframe.sinks.text import write_key_value, write_routed, write_table
from tallyframe.sources.lines import read_tagged_records, read_text_lines

QUARANTINE = "_quarantine"


def _is_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read(spark: SparkSession, path: str) -> DataFrame:
    if _is_table(path):
        return spark.read.parquet(path)
    return read_text_lines(spark, path, order_by_file=True)


def _quarantine(df: DataFrame, out_dir: str) -> None:
    write_table(df, os.path.join(out_dir, QUARANTINE))


def token_frequencies(spark: SparkSession, tag_lines: str, out_dir: str) -> None:
    """Write ``token<TAB>count`` lines sorted by token."""
    write_key_value(tags.token_frequencies(_read(spark, tag_lines)), out_dir, "token", "n")


def credit_totals(spark: SparkSession, txn_lines: str, out_dir: str) -> None:
    """Write ``city<TAB>total`` lines sorted by city; rejects go to quarantine."""
    lines = _read(spark, txn_lines)
    write_key_value(transactions.credit_totals(lines), out_dir, "city", "total")
    _quarantine(transactions.credit_totals_rejects(lines), out_dir)


def max_sale(spark: SparkSession, txn_lines: str, out_dir: str) -> None:
    """Write ``product_city<TAB>max_amount`` lines sorted by key; rejects go to quarantine."""
    lines = _read(spark, txn_lines)
    write_key_value(transactions.max_sale(lines), out_dir, "product_city", "max_amount")
    _quarantine(transactions.amount_rejects(lines, 6), out_dir)


def top_transaction(spark: SparkSession, txn_lines: str, out_dir: str) -> None:
    """Write ``cust_id<TAB>report`` lines sorted by cust_id; rejects go to quarantine."""
    lines = _read(spark, txn_lines)
    write_key_value(transactions.top_transaction(lines), out_dir, "cust_id", "report")
    _quarantine(transactions.amount_rejects(lines, 5), out_dir)


def enrich_transactions(spark: SparkSession, txn_lines: str, user_lines: str, out_dir: str) -> None:
    """Write one ``cust_id<TAB>report`` line per transaction (unsorted); rejects go to quarantine."""
    txn = _read(spark, txn_lines)
    usr = _read(spark, user_lines)
    write_key_value(transactions.enrich_transactions(txn, usr), out_dir, "cust_id", "report", sort=False)
    _quarantine(transactions.enrich_rejects(txn, usr), out_dir)


def average_salary(spark: SparkSession, employee_lines: str, out_dir: str) -> None:
    """Write ``emp_type<TAB>avg_salary`` lines into ``bucket=1`` (exactly 'permanent') and ``bucket=0``."""
    lines = _read(spark, employee_lines)
    write_routed(staff.average_salary(lines), out_dir, "bucket", "emp_type", "avg_salary")
    _quarantine(staff.salary_rejects(lines), out_dir)


def poorly_rated(spark: SparkSession, movie_lines: str, rating_lines: str, out_dir: str) -> None:
    """Write ``movie_id<TAB>Genre = ...`` lines sorted by movie_id; rejects go to quarantine."""
    mov = _read(spark, movie_lines)
    rat = _read(spark, rating_lines)
    write_key_value(movies.poorly_rated(rat, mov), out_dir, "movie_id", "report")
    rejects = movies.rating_rejects(rat).withColumn("source", F.lit("rating_lines")).unionByName(
        movies.movie_rejects(mov).withColumn("source", F.lit("movie_lines"))
    )
    _quarantine(rejects, out_dir)


def record_quality(spark: SparkSession, log_lines: str, out_dir: str) -> dict[str, int]:
    """Count GOOD and BAD records; return the totals and write them as one JSON line.

    No empty data output is written: the only output is the totals row.
    """
    counts = logs.record_quality(_read(spark, log_lines))
    row = counts.collect()[0]
    spark.createDataFrame([row], counts.schema).coalesce(1).write.mode("errorifexists").json(out_dir)
    return {"good": row["good"], "bad": row["bad"]}


def xml_properties(spark: SparkSession, xml_files: str, out_dir: str) -> None:
    """Write ``name<TAB>value`` lines of every framed property record, sorted by name.

    Raw XML files are framed by the split-parallel tag reader, so one large
    file is read by many tasks.
    """
    if _is_table(xml_files):
        props = settings.xml_properties(spark.read.parquet(xml_files))
    else:
        props = settings.fragment_fields(read_tagged_records(spark, xml_files))
    write_key_value(props, out_dir, "name", "value")


PARSERS = {
    "txn_lines": parsing.parse_transactions_full,
    "user_lines": parsing.parse_users_full,
    "employee_lines": parsing.parse_employees_full,
    "movie_lines": parsing.parse_movies_full,
    "rating_lines": parsing.parse_ratings_full,
}


def parse_source(spark: SparkSession, source: str, lines: str, out_dir: str) -> None:
    """Write the typed 'ok' rows to ``<out>/table`` and the other lines to ``<out>/_quarantine``."""
    parsed = PARSERS[source](_read(spark, lines))
    drop = [c for c in ("src_file", "line", "n_fields") if c in parsed.columns]
    write_table(parsing.ok_rows(parsed).drop(*drop), os.path.join(out_dir, "table"))
    _quarantine(parsing.quarantine(parsed), out_dir)


def validation_report(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the line counts per source table and validation status as a parquet table."""
    names = ["txn_lines", "user_lines", "employee_lines", "movie_lines", "rating_lines"]
    tables = {n: _read(spark, os.path.join(tables_dir, f"{n}.parquet")) for n in names}
    write_table(parsing.validation_report(tables), out_dir)


def transaction_file_audit(spark: SparkSession, txn_lines: str, out_dir: str) -> None:
    """Write the per-file transaction audit as a parquet table."""
    write_table(parsing.transaction_file_audit(_read(spark, txn_lines)), out_dir)


def xml_property_records(spark: SparkSession, xml_files: str, out_dir: str) -> None:
    """Write one typed row per framed XML property record as a parquet table."""
    write_table(settings.xml_property_records(_read(spark, xml_files)), out_dir)


def customer_email_clusters(spark: SparkSession, user_lines: str, out_dir: str) -> None:
    """Write the customer cluster table (customers linked by shared emails)."""
    write_table(users.customer_email_clusters(_read(spark, user_lines)), out_dir)
