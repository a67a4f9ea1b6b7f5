"""Queries over a folder of line tables, one function per query.

Each function takes a ``SparkSession`` and a folder holding the tables as
``<name>.parquet`` (``txn_lines``, ``user_lines``, ``employee_lines``,
``movie_lines``, ``rating_lines``, ``log_lines``, ``tag_lines``,
``xml_files``) and returns the result as a lazy DataFrame. The work itself
lives in :mod:`tallyframe.plans`; these functions only read the inputs and
choose the column order of the result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans import logs, movies, parsing, sessions, settings, staff, tags, transactions, upserts, users
from tallyframe.plans.merge_runs import TransactionTable
from tallyframe.sources.lines import read_table
from tallyframe.storage import saved, shared_folder


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ---------------------------------------------------------------- parsing and validation


def parse_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per transaction line with its validation status."""
    return parsing.parse_transactions(_t(spark, tables_dir, "txn_lines"))


def parse_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per directory line with its validation status."""
    return parsing.parse_users(_t(spark, tables_dir, "user_lines"))


def parse_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per staff line with its validation status."""
    return parsing.parse_employees(_t(spark, tables_dir, "employee_lines"))


def parse_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per catalogue line with its genre list and validation status."""
    return parsing.parse_movies(_t(spark, tables_dir, "movie_lines"))


def parse_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per rating line with stars, event and arrival time and status."""
    return parsing.parse_ratings(_t(spark, tables_dir, "rating_lines"))


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts per source table and validation status."""
    names = ["txn_lines", "user_lines", "employee_lines", "movie_lines", "rating_lines"]
    return parsing.validation_report({n: _t(spark, tables_dir, n) for n in names})


def transaction_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction file: line counts by validation status and the line-id range."""
    return parsing.transaction_file_audit(_t(spark, tables_dir, "txn_lines"))


# ---------------------------------------------------------------- keyed current state


def transaction_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final state of the transaction table: one row per txn_id from its latest ok line."""
    return upserts.current_transactions(_t(spark, tables_dir, "txn_lines"))


def user_directory_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final state of the customer directory: one row per cust_id from its latest usable line."""
    return upserts.current_users(_t(spark, tables_dir, "user_lines"))


def movie_catalog_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final state of the movie catalogue: one row per movie_id from its latest usable line."""
    return upserts.current_movies(_t(spark, tables_dir, "movie_lines"))


# ---------------------------------------------------------------- transactions


def credit_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total amount of valid credit-paid lines per city (city as written), in order of city."""
    return transactions.credit_totals(_t(spark, tables_dir, "txn_lines")).orderBy("city")


def credit_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines paid by credit (ASCII case folded), with city and the amount as written."""
    return transactions.credit_transactions(_t(spark, tables_dir, "txn_lines"))


def max_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest amount per ``product_city`` (product + '_' + city), never below 0, in order of product_city."""
    return transactions.max_sale(_t(spark, tables_dir, "txn_lines")).orderBy("product_city")


def max_amount_by_product_and_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest amount per (product, city) as two key columns, never below 0."""
    return transactions.max_amount_by_product_and_city(_t(spark, tables_dir, "txn_lines"))


def top_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's largest positive transaction, ties to the smallest txn_id, in order of cust_id."""
    return transactions.top_transaction(_t(spark, tables_dir, "txn_lines")).orderBy("cust_id")


def enrich_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per transaction line (5+ fields) with its customer's current address."""
    return transactions.enrich_transactions(_t(spark, tables_dir, "txn_lines"), _t(spark, tables_dir, "user_lines"))


def monthly_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and product over current transactions: count and net amount."""
    return transactions.monthly_product_sales(_t(spark, tables_dir, "txn_lines"))


def sales_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and customers by product, city and month, with every subtotal and the grand total."""
    return transactions.sales_subtotals(_t(spark, tables_dir, "txn_lines"))


def daily_city_credit_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and city over current credit-paid transactions: count and total."""
    return transactions.daily_city_credit_totals(_t(spark, tables_dir, "txn_lines"))


def top_customers_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` customers with the largest net spend per city (ties by cust_id)."""
    return transactions.top_customers_per_city(_t(spark, tables_dir, "txn_lines"))


def customer_purchase_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: first and last purchase date, transactions and active days."""
    return transactions.customer_purchase_span(_t(spark, tables_dir, "txn_lines"))


def refund_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: transactions, refunds (amount below 0) and their share."""
    return transactions.refund_rate_by_product(_t(spark, tables_dir, "txn_lines"))


def duplicate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """txn_ids on more than one ok line, with line and distinct-text counts."""
    return transactions.duplicate_transactions(_t(spark, tables_dir, "txn_lines"))


def orphan_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with current transactions but no directory row, with count and total."""
    return transactions.orphan_transactions(_t(spark, tables_dir, "txn_lines"), _t(spark, tables_dir, "user_lines"))


def customers_without_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory customers who are on no ok transaction line."""
    return transactions.customers_without_transactions(
        _t(spark, tables_dir, "user_lines"), _t(spark, tables_dir, "txn_lines")
    )


def customer_spend_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer over current transactions: count, net total and refunds."""
    return transactions.customer_spend_totals(_t(spark, tables_dir, "txn_lines"))


def customer_spend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer spend with the current email and name from the directory (null when absent)."""
    return transactions.customer_spend_report(_t(spark, tables_dir, "txn_lines"), _t(spark, tables_dir, "user_lines"))


def approx_distinct_customers_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per city (relative SD ``rsd``)."""
    return transactions.approx_distinct_customers_per_city(_t(spark, tables_dir, "txn_lines"))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 amount per product (rank error ``1/accuracy``)."""
    return transactions.approx_amount_quantiles(_t(spark, tables_dir, "txn_lines"))


def customer_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net spend per customer and month, with the change from the customer's previous active month."""
    return transactions.customer_monthly_spend(_t(spark, tables_dir, "txn_lines"))


def city_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal forms (trimmed, lower-cased) covering at least two written city names."""
    return transactions.city_name_variants(_t(spark, tables_dir, "txn_lines"))


# ---------------------------------------------------------------- customer directory


def shared_email_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased emails held by two or more current customers, with their ids."""
    return users.shared_email_groups(_t(spark, tables_dir, "user_lines"))


def customer_email_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers linked, directly or through others, by a shared email in any version."""
    return users.customer_email_clusters(_t(spark, tables_dir, "user_lines"))


# ---------------------------------------------------------------- staff


def average_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated mean salary per type, routed to bucket 1 for exactly 'permanent', else 0."""
    return staff.average_salary(_t(spark, tables_dir, "employee_lines"))


def salary_rank_within_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 + the number of same-type employees with a strictly higher salary."""
    return staff.salary_rank_within_type(_t(spark, tables_dir, "employee_lines"))


def employee_type_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per type over current staff: headcount, lowest, highest and truncated mean salary."""
    return staff.employee_type_stats(_t(spark, tables_dir, "employee_lines"))


def approx_salary_median_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median salary per type over current staff (rank error ``1/accuracy``)."""
    return staff.approx_salary_median_by_type(_t(spark, tables_dir, "employee_lines"))


# ---------------------------------------------------------------- movies and ratings


def poorly_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poorly rated movies with the genre string of their current catalogue line, in order of movie_id."""
    return movies.poorly_rated(_t(spark, tables_dir, "rating_lines"), _t(spark, tables_dir, "movie_lines")).orderBy("movie_id")


def poorly_rated_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of poorly rated movies per genre part (null genre counts as null)."""
    return movies.poorly_rated_by_genre(_t(spark, tables_dir, "rating_lines"), _t(spark, tables_dir, "movie_lines"))


def movie_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie: rating lines (3+ fields, repeats included) and those written exactly '1'."""
    return movies.movie_rating_counts(_t(spark, tables_dir, "rating_lines"))


def movie_rating_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie and rating lines stacked as ``source, line_id, key, value`` (UNION ALL)."""
    return movies.movie_rating_union(_t(spark, tables_dir, "movie_lines"), _t(spark, tables_dir, "rating_lines"))


def sorted_movie_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue movie ids in byte order (ties by line_id) with 1-based positions."""
    return movies.sorted_movie_ids(_t(spark, tables_dir, "movie_lines"))


def genre_rating_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, mean stars and rated movies per genre of the movies' current genres."""
    return movies.genre_rating_profile(_t(spark, tables_dir, "rating_lines"), _t(spark, tables_dir, "movie_lines"))


def unrated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current catalogue movies that no rating line names."""
    return movies.unrated_movies(_t(spark, tables_dir, "movie_lines"), _t(spark, tables_dir, "rating_lines"))


def ratings_without_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated movie ids with no current catalogue row: ratings and distinct users."""
    return movies.ratings_without_movie(_t(spark, tables_dir, "rating_lines"), _t(spark, tables_dir, "movie_lines"))


def movie_rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per movie and star value (repeats of a rating count once)."""
    return movies.movie_rating_histogram(_t(spark, tables_dir, "rating_lines"))


def rating_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, distinct raters and distinct movies per UTC day of the rating time."""
    return movies.rating_activity_daily(_t(spark, tables_dir, "rating_lines"))


def late_rating_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: ok rating lines, those arriving over an hour late, and the worst delay."""
    return movies.late_rating_report(_t(spark, tables_dir, "rating_lines"))


def club_ratings_vs_public(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each club rating next to the public's mean stars for that movie until then."""
    return movies.ratings_against_public(_t(spark, tables_dir, "club_rating_lines"), _t(spark, tables_dir, "rating_lines"))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's events grouped into sessions that end after three hours without one."""
    return sessions.user_sessions(_t(spark, tables_dir, "events"))


def ratings_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: distinct ratings and their mean stars."""
    return movies.ratings_per_user(_t(spark, tables_dir, "rating_lines"))


def top_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` movies with the best mean stars among those with ``min_ratings`` or more."""
    return movies.top_rated_movies(_t(spark, tables_dir, "rating_lines"), _t(spark, tables_dir, "movie_lines"))


def approx_distinct_raters_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per movie (relative SD ``rsd``)."""
    return movies.approx_distinct_raters_per_movie(_t(spark, tables_dir, "rating_lines"))


# ---------------------------------------------------------------- logs


def log_line_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's label: GOOD, BAD or null, by the first marker it contains."""
    return logs.log_line_labels(_t(spark, tables_dir, "log_lines"))


def record_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of GOOD and BAD lines in the whole table."""
    return logs.record_quality(_t(spark, tables_dir, "log_lines"))


def log_quality_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, GOOD and BAD counts per UTC hour (from the time in the line) and host."""
    return logs.log_quality_by_hour(_t(spark, tables_dir, "log_lines"))


def log_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per UTC day, host and level, for spotting bursts of errors."""
    return logs.log_level_counts(_t(spark, tables_dir, "log_lines"))


# ---------------------------------------------------------------- tags


def token_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each token over all tag lines, in order of token."""
    return tags.token_frequencies(_t(spark, tables_dir, "tag_lines")).orderBy("token")


def token_frequencies_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each token per source file."""
    return tags.token_frequencies_by_file(_t(spark, tables_dir, "tag_lines"))


def top_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` most frequent tokens, ties by byte order, ranked 1..k."""
    return tags.top_tokens(_t(spark, tables_dir, "tag_lines"))


def tag_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal forms (spaces trimmed, lower-cased) that cover two or more written tags."""
    return tags.tag_variants(_t(spark, tables_dir, "tag_lines"))


def approx_heavy_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens holding at least ``share`` of all occurrences, found with bounded memory."""
    return tags.approx_heavy_tags(_t(spark, tables_dir, "tag_lines"))


# ---------------------------------------------------------------- XML settings


def tagged_record_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per framed record: file_id, 1-based ordinal and the exact span."""
    return settings.tagged_record_spans(_t(spark, tables_dir, "xml_files"))


def xml_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and value of every framed record (duplicates kept), in order of name."""
    return settings.xml_properties(_t(spark, tables_dir, "xml_files")).orderBy("name", "value")


def xml_property_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per framed record: name, value, description and the final flag."""
    return settings.xml_property_records(_t(spark, tables_dir, "xml_files"))


def xml_conflicting_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names set to two or more distinct values across records."""
    return settings.xml_conflicting_properties(_t(spark, tables_dir, "xml_files"))


def xml_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: framed records, records without a name, and whether a cut record was dropped."""
    return settings.xml_file_summary(_t(spark, tables_dir, "xml_files"))


def effective_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The settings in effect in each folder after its files have loaded, final ones locked."""
    return settings.effective_settings(_t(spark, tables_dir, "xml_files"))


# ---------------------------------------------------------------- trends and relations


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the customers who first buy in a month, how many buy again in each later month."""
    return transactions.customer_retention(_t(spark, tables_dir, "txn_lines"))


def upsert_merge_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction table after merging the planned runs of files one by one; it is stored in a folder of its own."""
    table = TransactionTable(spark, f"{shared_folder(spark)}/merged-transactions/{uuid.uuid4().hex}")
    table.merge_planned(_t(spark, tables_dir, "txn_lines"), _t(spark, tables_dir, "merge_plan"))
    return table.current()


def sales_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales per city as every arriving file first publishes or restates them; totals and restatements go to a folder of their own."""
    folder = f"{shared_folder(spark)}/published-sales/{uuid.uuid4().hex}"
    return transactions.publish_sales(_t(spark, tables_dir, "txn_lines"), folder)


def log_error_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a gateway host logs over three times its usual number of errors."""
    return logs.log_error_bursts(_t(spark, tables_dir, "gateway_log_lines"))


def error_burst_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateway log records around each burst of errors of their host, stack traces included."""
    return logs.error_burst_records(_t(spark, tables_dir, "gateway_log_lines"))


def multiline_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateway log records put back together from their lines; lines of no record go to a folder of their own."""
    aside = f"{shared_folder(spark)}/lines-without-record/{uuid.uuid4().hex}"
    return logs.multiline_log_records(_t(spark, tables_dir, "gateway_log_lines"), aside)


def related_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five tags most closely tied to each tag by sharing its lines."""
    return tags.related_tags(_t(spark, tables_dir, "tag_lines"))
