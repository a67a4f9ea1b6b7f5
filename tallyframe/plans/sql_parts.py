"""Common table expressions for the DuckDB reference SQL of the queries.

The plan modules state, next to each query, a DuckDB query over the raw line
tables (registered as views under their table names) that returns the same
rows. They are used to check the Spark plans. These fragments hold the
parsing rules shared by several of them, written independently of the Spark
code: a line drops one trailing CR and splits on its separator with empty
fields kept.
"""

from __future__ import annotations

# 32-bit integer text: optional sign and ASCII digits, within range.
INT_OK = "coalesce(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS INTEGER) IS NOT NULL, false)"


def int_ok(x: str) -> str:
    """DuckDB test that ``x`` is a 32-bit integer written with ASCII digits."""
    return INT_OK.format(x=x)


def ascii_lower(x: str) -> str:
    """DuckDB expression lower-casing ASCII letters only."""
    return f"translate({x}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


TXN_PARSED = f"""
txn_s AS (
  SELECT line_id, src_file, line, regexp_replace(line, '\\r$', '') AS t
  FROM txn_lines
),
txn_f AS (SELECT *, string_split(t, ',') AS f FROM txn_s),
txn_v AS (
  SELECT *, len(f) AS n, {int_ok('f[4]')} AS a_ok,
    CASE WHEN regexp_full_match(f[2], '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
         THEN CAST(try_strptime(f[2], '%m-%d-%Y') AS DATE) END AS dt
  FROM txn_f
),
txn_p AS (
  SELECT line_id, src_file, line, t, n, f,
    f[1] AS txn_id, dt AS txn_date, f[3] AS cust_id,
    CASE WHEN a_ok THEN TRY_CAST(f[4] AS INTEGER) END AS amount,
    f[5] AS product, f[6] AS city, f[7] AS pay_type,
    CASE WHEN t = '' THEN 'empty' WHEN n < 7 THEN 'too_few_fields'
         WHEN NOT a_ok THEN 'bad_amount' WHEN dt IS NULL THEN 'bad_date' ELSE 'ok' END AS status
  FROM txn_v
)"""

TXN_CURRENT = (
    TXN_PARSED
    + """,
txn_cur AS (
  SELECT txn_id, txn_date, cust_id, amount, product, city, pay_type, line_id,
         count(*) OVER (PARTITION BY txn_id) AS n_versions
  FROM txn_p WHERE status = 'ok'
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY line_id DESC) = 1
)"""
)

USER_PARSED = f"""
user_s AS (SELECT line_id, src_file, line, regexp_replace(line, '\\r$', '') AS t FROM user_lines),
user_p AS (
  SELECT line_id, t, len(string_split(t, ',')) AS n, string_split(t, ',')[1] AS cust_id,
         string_split(t, ',')[2] AS email, string_split(t, ',')[3] AS name
  FROM user_s
)"""

USER_CURRENT = (
    USER_PARSED
    + """,
user_cur AS (
  SELECT cust_id, email, name, line_id, count(*) OVER (PARTITION BY cust_id) AS n_versions
  FROM user_p WHERE n >= 3
  QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY line_id DESC) = 1
)"""
)

MOVIE_PARSED = """
movie_s AS (SELECT line_id, src_file, line, regexp_replace(line, '\\r$', '') AS t FROM movie_lines),
movie_p AS (
  SELECT line_id, t, len(string_split(t, '::')) AS n, string_split(t, '::')[1] AS movie_id,
         string_split(t, '::')[2] AS title, string_split(t, '::')[3] AS genres
  FROM movie_s
)"""

MOVIE_CURRENT = (
    MOVIE_PARSED
    + """,
movie_cur AS (
  SELECT movie_id, title, genres, line_id, count(*) OVER (PARTITION BY movie_id) AS n_versions
  FROM movie_p WHERE n >= 3
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC) = 1
)"""
)

RATING_PARSED = """
rating_s AS (SELECT line_id, arrived_at, line, regexp_replace(line, '\\r$', '') AS t FROM rating_lines),
rating_f AS (SELECT *, string_split(t, '::') AS f, len(string_split(t, '::')) AS n FROM rating_s),
rating_v AS (
  SELECT *, f[1] AS user_id, f[2] AS movie_id, f[3] AS rating,
    CASE WHEN t = '' THEN 'empty' WHEN n < 4 THEN 'too_few_fields'
         WHEN NOT coalesce(f[3] IN ('0.5','1','1.0','1.5','2','2.0','2.5','3','3.0','3.5','4','4.0','4.5','5','5.0'), false)
           THEN 'bad_rating'
         WHEN NOT coalesce(regexp_full_match(f[4], '[0-9]+'), false) THEN 'bad_time'
         ELSE 'ok' END AS status
  FROM rating_f
),
rating_p AS (
  SELECT line_id, user_id, movie_id, rating,
    CASE WHEN status = 'ok' THEN CAST(rating AS DOUBLE) END AS stars,
    CASE WHEN status = 'ok' THEN CAST(make_timestamp(CAST(f[4] AS BIGINT) * 1000000) AS TIMESTAMP) END AS rated_at,
    arrived_at, status
  FROM rating_v
),
rating_ok AS (SELECT * FROM rating_p WHERE status = 'ok'),
rating_d AS (
  SELECT * FROM rating_ok
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id, rated_at ORDER BY line_id DESC) = 1
)"""

TAG_TOKENS = """
tag_s AS (SELECT line_id, src_file, regexp_replace(line, '\\r$', '') AS t FROM tag_lines),
tag_l AS (
  SELECT line_id, src_file,
    CASE WHEN t = '' THEN ['']
         WHEN regexp_replace(t, ',+$', '') = '' THEN CAST([] AS VARCHAR[])
         ELSE string_split(regexp_replace(t, ',+$', ''), ',') END AS toks
  FROM tag_s
),
tag_t AS (SELECT line_id, src_file, unnest(toks) AS token FROM tag_l)"""

LOG_TIMED = """
log_v AS (
  SELECT line_id, line, arrived_at,
    CASE WHEN regexp_matches(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} ')
         THEN try_strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S,%g') END AS time
  FROM log_lines
),
log_t AS (
  SELECT line_id, arrived_at, time,
    split_part(substr(line, 25), ' ', 1) AS level,
    CASE WHEN strpos(substr(line, 24), '[') > 0
          AND strpos(substr(substr(line, 24), strpos(substr(line, 24), '[') + 1), ']') > 0
         THEN split_part(substr(substr(line, 24), strpos(substr(line, 24), '[') + 1), ']', 1) END AS host,
    CASE WHEN contains(line, 'GOOD') THEN 'GOOD' WHEN contains(line, 'BAD') THEN 'BAD' END AS label
  FROM log_v WHERE time IS NOT NULL
)"""

EMPLOYEE_PARSED = f"""
emp_s AS (SELECT line_id, regexp_replace(line, '\\r$', '') AS t FROM employee_lines),
emp_f AS (SELECT line_id, t, string_split(t, ' ') AS f FROM emp_s),
emp_p AS (
  SELECT line_id, f[1] AS emp_id, f[2] AS name, f[3] AS emp_type,
    CASE WHEN {int_ok('f[4]')} THEN TRY_CAST(f[4] AS INTEGER) END AS salary,
    CASE WHEN t = '' THEN 'empty' WHEN len(f) < 4 THEN 'too_few_fields'
         WHEN NOT {int_ok('f[4]')} THEN 'bad_salary' ELSE 'ok' END AS status
  FROM emp_f
)"""
