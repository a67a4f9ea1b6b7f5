"""Typed parsing of the five delimited line sources, with a validation status.

Each parser keeps one row per input line (``line_id`` is the key) and adds a
``status``: ``ok`` or the first rule the line breaks. Everything is a
projection of built-in column expressions, so parsing fuses into the scan's
code-generated stage and never shuffles. ``ok`` rows feed the typed tables;
the others go to a quarantine table with their raw text and reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.fields import (
    epoch_seconds_to_utc,
    field,
    is_digits,
    is_int32,
    to_date_mdy,
    to_int32,
    with_computed,
    with_fields,
)
from tallyframe.plans.sql_parts import EMPLOYEE_PARSED, MOVIE_PARSED, RATING_PARSED, TXN_PARSED, USER_PARSED

TXN_SEP = ","
USER_SEP = ","
EMPLOYEE_SEP = " "
MOVIE_SEP = "::"
RATING_SEP = "::"

NO_GENRES = "(no genres listed)"
# Valid rating texts: half stars from 0.5 to 5, one digit optionally followed by ".0" or ".5".
RATING_TEXTS = ["0.5", "1", "1.0", "1.5", "2", "2.0", "2.5", "3", "3.0", "3.5", "4", "4.0", "4.5", "5", "5.0"]


def _with_fields(lines: DataFrame, sep: str) -> DataFrame:
    return with_fields(lines, sep, ("line_id", "src_file", "line", "arrived_at")).withColumn("_empty", F.col("_t") == "")


def _quarantine_cols(lines: DataFrame) -> list[str]:
    return [c for c in ("src_file", "line", "arrived_at") if c in lines.columns]


def parse_transactions_full(txn_lines: DataFrame) -> DataFrame:
    """Parsed transactions plus ``src_file`` and the raw ``line``."""
    f = F.col("_f")
    split = with_computed(
        _with_fields(txn_lines, TXN_SEP),
        {"_a_ok": is_int32(field(f, 4)), "_date": to_date_mdy(field(f, 2))},
    )
    status = (
        F.when(F.col("_empty"), "empty")
        .when(F.col("_n") < 7, "too_few_fields")
        .when(~F.col("_a_ok"), "bad_amount")
        .when(F.col("_date").isNull(), "bad_date")
        .otherwise("ok")
    )
    return split.select(
        "line_id",
        field(f, 1).alias("txn_id"),
        F.col("_date").alias("txn_date"),
        field(f, 3).alias("cust_id"),
        F.when(F.col("_a_ok"), field(f, 4).try_cast("int")).alias("amount"),
        field(f, 5).alias("product"),
        field(f, 6).alias("city"),
        field(f, 7).alias("pay_type"),
        status.alias("status"),
        *_quarantine_cols(txn_lines),
    )


TXN_COLUMNS = ["line_id", "txn_id", "txn_date", "cust_id", "amount", "product", "city", "pay_type", "status"]


def parse_transactions(txn_lines: DataFrame) -> DataFrame:
    """One typed row per transaction line with its validation status."""
    return parse_transactions_full(txn_lines).select(*TXN_COLUMNS)


def parse_users_full(user_lines: DataFrame) -> DataFrame:
    """Parsed directory lines plus ``n_fields``, ``src_file`` and the raw ``line``."""
    f = F.col("_f")
    status = (
        F.when(F.col("_empty"), "empty")
        .when(F.col("_n") < 3, "too_few_fields")
        .when(field(f, 2) == "", "no_email")
        .otherwise("ok")
    )
    return _with_fields(user_lines, USER_SEP).select(
        "line_id",
        field(f, 1).alias("cust_id"),
        field(f, 2).alias("email"),
        field(f, 3).alias("name"),
        status.alias("status"),
        F.col("_n").alias("n_fields"),
        *_quarantine_cols(user_lines),
    )


def parse_users(user_lines: DataFrame) -> DataFrame:
    """One typed row per directory line with its validation status."""
    return parse_users_full(user_lines).select("line_id", "cust_id", "email", "name", "status")


def parse_employees_full(employee_lines: DataFrame) -> DataFrame:
    """Parsed staff lines plus ``src_file`` and the raw ``line``."""
    f = F.col("_f")
    status = (
        F.when(F.col("_empty"), "empty")
        .when(F.col("_n") < 4, "too_few_fields")
        .when(~is_int32(field(f, 4)), "bad_salary")
        .otherwise("ok")
    )
    return _with_fields(employee_lines, EMPLOYEE_SEP).select(
        "line_id",
        field(f, 1).alias("emp_id"),
        field(f, 2).alias("name"),
        field(f, 3).alias("emp_type"),
        to_int32(field(f, 4)).alias("salary"),
        status.alias("status"),
        *_quarantine_cols(employee_lines),
    )


def parse_employees(employee_lines: DataFrame) -> DataFrame:
    """One typed row per staff line with its validation status."""
    return parse_employees_full(employee_lines).select("line_id", "emp_id", "name", "emp_type", "salary", "status")


def genre_list(genres: str) -> F.Column:
    """Genres split on ``|`` in written order; empty for the no-genres marker."""
    g = F.col(genres)
    return F.when(g.isNull(), F.lit(None).cast("array<string>")).when(g == NO_GENRES, F.array().cast("array<string>")).otherwise(
        F.split(g, r"\|", -1)
    )


def parse_movies_full(movie_lines: DataFrame) -> DataFrame:
    """Parsed catalogue lines plus ``src_file`` and the raw ``line``."""
    f = F.col("_f")
    status = F.when(F.col("_empty"), "empty").when(F.col("_n") < 3, "too_few_fields").otherwise("ok")
    return (
        _with_fields(movie_lines, MOVIE_SEP)
        .select(
            "line_id",
            field(f, 1).alias("movie_id"),
            field(f, 2).alias("title"),
            field(f, 3).alias("genres"),
            status.alias("status"),
            *_quarantine_cols(movie_lines),
        )
        .withColumn("genre_list", genre_list("genres"))
    )


def parse_movies(movie_lines: DataFrame) -> DataFrame:
    """One typed row per catalogue line with its genre list and validation status."""
    return parse_movies_full(movie_lines).select("line_id", "movie_id", "title", "genres", "genre_list", "status")


def parse_ratings_full(rating_lines: DataFrame) -> DataFrame:
    """Parsed rating lines plus ``src_file`` and the raw ``line``."""
    f = F.col("_f")
    rating = field(f, 3)
    time_text = field(f, 4)
    status = (
        F.when(F.col("_empty"), "empty")
        .when(F.col("_n") < 4, "too_few_fields")
        .when(~F.coalesce(rating.isin(RATING_TEXTS), F.lit(False)), "bad_rating")
        .when(~is_digits(time_text), "bad_time")
        .otherwise("ok")
    )
    ok = F.col("status") == "ok"
    extra = [c for c in ("src_file", "line") if c in rating_lines.columns]
    return (
        _with_fields(rating_lines, RATING_SEP)
        .select(
            "line_id",
            field(f, 1).alias("user_id"),
            field(f, 2).alias("movie_id"),
            rating.alias("rating"),
            time_text.alias("_time"),
            (F.col("arrived_at") if "arrived_at" in rating_lines.columns else F.lit(None).cast("timestamp_ntz")).alias(
                "arrived_at"
            ),
            status.alias("status"),
            *extra,
        )
        .select(
            "line_id",
            "user_id",
            "movie_id",
            "rating",
            F.when(ok, F.col("rating").try_cast("double")).alias("stars"),
            F.when(ok, epoch_seconds_to_utc("_time")).alias("rated_at"),
            "arrived_at",
            "status",
            *extra,
        )
    )


def parse_ratings(rating_lines: DataFrame) -> DataFrame:
    """One typed row per rating line with stars, event and arrival time and status."""
    return parse_ratings_full(rating_lines).select(
        "line_id", "user_id", "movie_id", "rating", "stars", "rated_at", "arrived_at", "status"
    )


def ok_rows(parsed: DataFrame) -> DataFrame:
    """Rows whose validation status is ``ok``."""
    return parsed.where(F.col("status") == "ok")


def quarantine(parsed: DataFrame) -> DataFrame:
    """Lines that failed validation, with their raw text and reason."""
    cols = ["line_id"] + [c for c in ("src_file", "line", "arrived_at") if c in parsed.columns] + ["status"]
    return parsed.where(F.col("status") != "ok").select(*cols)


def distinct_ratings(parsed_ratings: DataFrame) -> DataFrame:
    """OK ratings with repeats removed: one per (user_id, movie_id, rated_at), the latest line wins.

    A hash aggregate on the rating identity; the rows of one rating are few,
    so no key can be hot.
    """
    ok = ok_rows(parsed_ratings)
    # Scalar max_by keeps a fixed-width buffer, so Spark can use a hash aggregate.
    return ok.groupBy("user_id", "movie_id", "rated_at").agg(
        F.max("line_id").alias("line_id"), F.max_by("stars", "line_id").alias("stars")
    )


SOURCES = {
    "txn_lines": parse_transactions,
    "user_lines": parse_users,
    "employee_lines": parse_employees,
    "movie_lines": parse_movies,
    "rating_lines": parse_ratings,
}


def validation_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Line counts per source table and validation status.

    Each source is parsed and aggregated on its own (partial aggregation
    leaves a handful of rows per task) before the small results are stacked.
    """
    out = None
    for name, parser in SOURCES.items():
        if name not in tables:
            continue
        counts = parser(tables[name]).groupBy("status").agg(F.count(F.lit(1)).alias("n"))
        part = counts.select(F.lit(name).alias("source"), "status", "n")
        out = part if out is None else out.unionByName(part)
    return out


def transaction_file_audit(txn_lines: DataFrame) -> DataFrame:
    """Per transaction file: line counts by validation status and the line-id range."""
    parsed = parse_transactions_full(txn_lines.select("line_id", "src_file", "line"))

    def n(status: str):
        return F.count_if(F.col("status") == status).alias(f"n_{status}")

    return parsed.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        n("ok"),
        n("empty"),
        n("too_few_fields"),
        n("bad_amount"),
        n("bad_date"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)


PARSE_TRANSACTIONS_SQL = f"""
WITH {TXN_PARSED}
SELECT line_id, txn_id, txn_date, cust_id, amount, product, city, pay_type, status FROM txn_p
"""

PARSE_USERS_SQL = f"""
WITH {USER_PARSED}
SELECT line_id, cust_id, email, name,
  CASE WHEN t = '' THEN 'empty' WHEN n < 3 THEN 'too_few_fields' WHEN email = '' THEN 'no_email' ELSE 'ok' END AS status
FROM user_p
"""

PARSE_EMPLOYEES_SQL = f"""
WITH {EMPLOYEE_PARSED}
SELECT line_id, emp_id, name, emp_type, salary, status FROM emp_p
"""

PARSE_MOVIES_SQL = f"""
WITH {MOVIE_PARSED}
SELECT line_id, movie_id, title, genres,
  CASE WHEN genres IS NULL THEN NULL WHEN genres = '(no genres listed)' THEN CAST([] AS VARCHAR[])
       ELSE string_split(genres, '|') END AS genre_list,
  CASE WHEN t = '' THEN 'empty' WHEN n < 3 THEN 'too_few_fields' ELSE 'ok' END AS status
FROM movie_p
"""

PARSE_RATINGS_SQL = f"""
WITH {RATING_PARSED}
SELECT line_id, user_id, movie_id, rating, stars, rated_at, arrived_at, status FROM rating_p
"""

VALIDATION_REPORT_SQL = f"""
WITH {TXN_PARSED}, {USER_PARSED}, {EMPLOYEE_PARSED}, {MOVIE_PARSED}, {RATING_PARSED}
SELECT 'txn_lines' AS source, status, count(*) AS n FROM txn_p GROUP BY status
UNION ALL
SELECT 'user_lines', CASE WHEN t = '' THEN 'empty' WHEN n < 3 THEN 'too_few_fields'
                          WHEN email = '' THEN 'no_email' ELSE 'ok' END AS status, count(*) FROM user_p GROUP BY 2
UNION ALL
SELECT 'employee_lines', status, count(*) FROM emp_p GROUP BY status
UNION ALL
SELECT 'movie_lines', CASE WHEN t = '' THEN 'empty' WHEN n < 3 THEN 'too_few_fields' ELSE 'ok' END, count(*)
FROM movie_p GROUP BY 2
UNION ALL
SELECT 'rating_lines', status, count(*) FROM rating_p GROUP BY status
"""

TRANSACTION_FILE_AUDIT_SQL = f"""
WITH {TXN_PARSED}
SELECT src_file, count(*) AS n_lines,
  count(*) FILTER (WHERE status = 'ok') AS n_ok,
  count(*) FILTER (WHERE status = 'empty') AS n_empty,
  count(*) FILTER (WHERE status = 'too_few_fields') AS n_too_few_fields,
  count(*) FILTER (WHERE status = 'bad_amount') AS n_bad_amount,
  count(*) FILTER (WHERE status = 'bad_date') AS n_bad_date,
  min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM txn_p GROUP BY src_file
"""
