"""Current-state tables kept by key, where a later line replaces an earlier one.

The merge is associative: the state for a key is the row with the largest
``line_id`` plus a running count of versions. Merging runs of files one by
one (see :func:`tallyframe.streaming.jobs.upsert_stream`) or all lines at once gives the
same table, so the batch form below is also the reference for the
incremental one. It is a single hash aggregate on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.aggregates import last_by_key
from tallyframe.plans.parsing import (
    ok_rows,
    parse_movies_full,
    parse_transactions_full,
    parse_users_full,
)
from tallyframe.plans.sql_parts import MOVIE_CURRENT, TXN_CURRENT, TXN_PARSED, USER_CURRENT

TXN_FIELDS = ["txn_date", "cust_id", "amount", "product", "city", "pay_type", "line_id"]
TXN_STATE_COLUMNS = ["txn_id", *TXN_FIELDS, "n_versions"]
USER_STATE_COLUMNS = ["cust_id", "email", "name", "line_id", "n_versions"]
MOVIE_STATE_COLUMNS = ["movie_id", "title", "genres", "line_id", "n_versions"]


def transaction_rows(txn_lines: DataFrame) -> DataFrame:
    """Rows that may change the transaction table: the 'ok' lines."""
    return ok_rows(parse_transactions_full(txn_lines))


def reduce_transactions(ok: DataFrame) -> DataFrame:
    """One state row per txn_id: fields of the latest line and the number of versions."""
    return last_by_key(ok, "txn_id", "line_id", TXN_FIELDS, count_name="n_versions")


def current_transactions(txn_lines: DataFrame) -> DataFrame:
    """Final state of the transaction table: one row per txn_id from its latest ok line."""
    return reduce_transactions(transaction_rows(txn_lines)).select(*TXN_STATE_COLUMNS)


def usable_user_rows(user_lines: DataFrame) -> DataFrame:
    """Directory lines with at least three fields."""
    return parse_users_full(user_lines).where(F.col("n_fields") >= 3)


def reduce_users(rows: DataFrame) -> DataFrame:
    """One state row per cust_id: the latest email and name and the number of versions."""
    return last_by_key(rows, "cust_id", "line_id", ["email", "name", "line_id"], count_name="n_versions")


def current_users(user_lines: DataFrame) -> DataFrame:
    """Final state of the customer directory: one row per cust_id from its latest usable line."""
    return reduce_users(usable_user_rows(user_lines)).select(*USER_STATE_COLUMNS)


def usable_movie_rows(movie_lines: DataFrame) -> DataFrame:
    """Catalogue lines with at least three fields."""
    return ok_rows(parse_movies_full(movie_lines))


def reduce_movies(rows: DataFrame) -> DataFrame:
    """One state row per movie_id: the latest title and genres and the number of versions."""
    return last_by_key(rows, "movie_id", "line_id", ["title", "genres", "line_id"], count_name="n_versions")


def current_movies(movie_lines: DataFrame) -> DataFrame:
    """Final state of the movie catalogue: one row per movie_id from its latest usable line."""
    return reduce_movies(usable_movie_rows(movie_lines)).select(*MOVIE_STATE_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB)


TRANSACTION_UPSERT_SQL = f"WITH {TXN_CURRENT} SELECT * FROM txn_cur"
USER_DIRECTORY_UPSERT_SQL = f"WITH {USER_CURRENT} SELECT * FROM user_cur"
MOVIE_CATALOG_UPSERT_SQL = f"WITH {MOVIE_CURRENT} SELECT * FROM movie_cur"
UPSERT_MERGE_RUNS_SQL = f"""
WITH {TXN_PARSED},
runs AS (SELECT src_file, min(run_no) AS run_no FROM merge_plan GROUP BY src_file),
merged AS (SELECT txn_p.*, run_no FROM txn_p JOIN runs USING (src_file) WHERE status = 'ok')
SELECT txn_id, txn_date, cust_id, amount, product, city, pay_type, line_id,
       count(*) OVER (PARTITION BY txn_id) AS n_versions, min(run_no) OVER (PARTITION BY txn_id) AS first_run, run_no AS last_run
FROM merged QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY line_id DESC) = 1
"""
