"""Queries over shop transaction lines (and the customer directory).

Fields of a transaction line, separated by ``,``: txn_id, txn_date
(MM-dd-yyyy), cust_id, amount, product, city, pay_type. The classic jobs
(credit totals, largest sale, top transaction, enrichment) validate only the
fields they use; the analytic queries read the current transaction table
(latest ok line per txn_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.fields import (
    equals_ascii_ignore_case,
    field,
    simple_lower,
    is_int32,
    with_fields,
    strip_cr,
)
from tallyframe.operators.aggregates import count_by_key, max_by_key, sum_by_key, top_record_by_key
from tallyframe.operators.joins import lookup_join, without_match
from tallyframe.operators.order import top_k_per_group
from tallyframe.plans.parsing import TXN_SEP, ok_rows, parse_transactions_full, parse_users_full
from tallyframe.plans.sql_parts import TXN_CURRENT, TXN_PARSED, USER_CURRENT, int_ok
from tallyframe.plans.sql_parts import ascii_lower as ascii_lower_sql
from tallyframe.plans.upserts import current_transactions, current_users
from tallyframe.sinks.text import as_text
from tallyframe.storage import saved

CREDIT = "credit"


def _split(txn_lines: DataFrame) -> DataFrame:
    return with_fields(txn_lines, TXN_SEP)


def _reject(df: DataFrame, reason) -> DataFrame:
    return df.select("line_id", "src_file", "line", reason.alias("reason"))


# ---------------------------------------------------------------- credit totals


def _credit_classified(txn_lines: DataFrame) -> DataFrame:
    f = F.col("_f")
    return _split(txn_lines).withColumn(
        "_reason",
        F.when(F.col("_n") < 7, "too_few_fields").when(
            equals_ascii_ignore_case(field(f, 7), CREDIT) & ~is_int32(field(f, 4)), "bad_amount"
        ),
    )


def credit_rows(txn_lines: DataFrame) -> DataFrame:
    """Valid credit-paid lines with city and integer amount."""
    f = F.col("_f")
    c = _credit_classified(txn_lines)
    return c.where(F.col("_reason").isNull() & equals_ascii_ignore_case(field(f, 7), CREDIT)).select(
        "line_id", field(f, 6).alias("city"), field(f, 4).cast("int").alias("amount")
    )


def credit_totals(txn_lines: DataFrame) -> DataFrame:
    """Total amount of valid credit-paid lines per city (city as written)."""
    return sum_by_key(credit_rows(txn_lines), "city", "amount", "total")


def credit_totals_rejects(txn_lines: DataFrame) -> DataFrame:
    """Lines set aside by the credit totals: too few fields, or a credit line with a bad amount."""
    c = _credit_classified(txn_lines)
    return _reject(c.where(F.col("_reason").isNotNull()), F.col("_reason"))


def credit_transactions(txn_lines: DataFrame) -> DataFrame:
    """Lines paid by credit (ASCII case folded), with city and the amount as written."""
    f = F.col("_f")
    s = _split(txn_lines)
    return s.where((F.col("_n") >= 7) & equals_ascii_ignore_case(field(f, 7), CREDIT)).select(
        "line_id", field(f, 1).alias("txn_id"), field(f, 6).alias("city"), field(f, 4).alias("amount")
    )


# ---------------------------------------------------------------- largest sale


def _amount_classified(txn_lines: DataFrame, min_fields: int) -> DataFrame:
    f = F.col("_f")
    return _split(txn_lines).withColumn(
        "_reason",
        F.when(F.col("_n") < min_fields, "too_few_fields").when(~is_int32(field(f, 4)), "bad_amount"),
    )


def sale_rows(txn_lines: DataFrame, min_fields: int = 6) -> DataFrame:
    """Lines with at least ``min_fields`` fields and an integer amount."""
    f = F.col("_f")
    return _amount_classified(txn_lines, min_fields).where(F.col("_reason").isNull()).select(
        "line_id",
        field(f, 1).alias("txn_id"),
        field(f, 2).alias("txn_date_text"),
        field(f, 3).alias("cust_id"),
        field(f, 4).cast("int").alias("amount"),
        field(f, 5).alias("product"),
        field(f, 6).alias("city"),
    )


def amount_rejects(txn_lines: DataFrame, min_fields: int) -> DataFrame:
    """Lines with fewer than ``min_fields`` fields or an amount that is not an integer."""
    c = _amount_classified(txn_lines, min_fields)
    return _reject(c.where(F.col("_reason").isNotNull()), F.col("_reason"))


def max_sale(txn_lines: DataFrame) -> DataFrame:
    """Largest amount per ``product_city`` (product + '_' + city), never below 0."""
    rows = sale_rows(txn_lines).withColumn("product_city", F.concat("product", F.lit("_"), "city"))
    return max_by_key(rows, "product_city", "amount", "max_amount", floor=0)


def max_amount_by_product_and_city(txn_lines: DataFrame) -> DataFrame:
    """Largest amount per (product, city) as two key columns, never below 0."""
    return max_by_key(sale_rows(txn_lines), ["product", "city"], "amount", "max_amount", floor=0)


# ---------------------------------------------------------------- top transaction


def top_transaction(txn_lines: DataFrame) -> DataFrame:
    """Each customer's largest positive transaction, ties to the smallest txn_id.

    A customer with no positive amount gets amount 0 and null product/date.
    """
    rows = sale_rows(txn_lines, min_fields=5).withColumnRenamed("txn_date_text", "txn_date")
    best = top_record_by_key(
        rows, "cust_id", by="amount", tiebreak="txn_id", fields=["product", "txn_date"], eligible=F.col("amount") > 0
    )
    amount = F.coalesce(F.col("amount"), F.lit(0))
    report = F.concat(
        F.lit("Max amount = "),
        amount.cast("string"),
        F.lit(" & product = "),
        as_text("product"),
        F.lit(" & date = "),
        as_text("txn_date"),
    )
    return best.select("cust_id", amount.alias("amount"), "product", "txn_date", report.alias("report"))


# ---------------------------------------------------------------- enrichment


def directory_addresses(user_lines: DataFrame) -> DataFrame:
    """Current ``address`` (email, a space, name) per cust_id from the directory."""
    return current_users(user_lines).select(
        "cust_id", F.concat("email", F.lit(" "), "name").alias("address")
    )


def enrich_transactions(txn_lines: DataFrame, user_lines: DataFrame, salt_buckets: int = 1) -> DataFrame:
    """One row per transaction line (5+ fields) with its customer's current address.

    ``salt_buckets`` spreads each customer's lines over that many join tasks
    (see :func:`tallyframe.operators.joins.lookup_join`).
    """
    # Stored before it is joined: Spark then splits a customer with very many lines.
    return enrich_with_directory(txn_lines, saved(directory_addresses(user_lines)), salt_buckets)


def enrich_with_directory(txn_lines: DataFrame, directory: DataFrame, salt_buckets: int = 1) -> DataFrame:
    """Enrich transaction lines with ``directory`` (one ``cust_id, address`` row per customer)."""
    f = F.col("_f")
    facts = (
        _split(txn_lines)
        .where(F.col("_n") >= 5)
        .select("line_id", field(f, 3).alias("cust_id"), field(f, 4).alias("amount"), field(f, 5).alias("product"))
    )
    joined = lookup_join(facts, directory, "cust_id", "left", salt_buckets=salt_buckets, salt_by="line_id")
    report = F.concat(
        F.lit("amount = "),
        as_text("amount"),
        F.lit(" & product = "),
        as_text("product"),
        F.lit(" & address ="),
        as_text("address"),
    )
    return joined.select("line_id", "cust_id", "amount", "product", "address", report.alias("report"))


def short_line_rejects(txn_lines: DataFrame, min_fields: int) -> DataFrame:
    """Transaction lines with fewer than ``min_fields`` fields."""
    return _reject(_split(txn_lines).where(F.col("_n") < min_fields), F.lit("too_few_fields"))


def user_rejects(user_lines: DataFrame) -> DataFrame:
    """Directory lines with fewer than three fields."""
    u = parse_users_full(user_lines).where(F.col("n_fields") < 3)
    return u.select("line_id", "src_file", "line", F.lit("too_few_fields").alias("reason"))


def enrich_rejects(txn_lines: DataFrame, user_lines: DataFrame) -> DataFrame:
    """Transaction and directory lines set aside by the enrichment, tagged by source."""
    txn = short_line_rejects(txn_lines, 5).withColumn("source", F.lit("txn_lines"))
    users = user_rejects(user_lines).withColumn("source", F.lit("user_lines"))
    return txn.unionByName(users)


# ---------------------------------------------------------------- current-state analytics


def monthly_product_sales(txn_lines: DataFrame) -> DataFrame:
    """Per month and product over current transactions: count and net amount."""
    cur = current_transactions(txn_lines)
    return cur.groupBy(F.date_format("txn_date", "yyyy-MM").alias("month"), "product").agg(
        F.count(F.lit(1)).alias("n_txn"), F.sum(F.col("amount").cast("bigint")).alias("total")
    )


def sales_subtotals(txn_lines: DataFrame) -> DataFrame:
    """Sales and customers by product, city and month, with all subtotals and the grand total.

    A column that a row sums over is null. Sales are first added up per
    customer, so the levels are built from far fewer rows than there are
    transactions, and each level counts a customer once.
    """
    month = F.date_format("txn_date", "yyyy-MM").alias("month")
    per_customer = current_transactions(txn_lines).groupBy("product", "city", month, "cust_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast("bigint")).alias("amount")
    )
    return per_customer.cube("product", "city", "month").agg(
        F.sum("n").alias("n_txn"), F.sum("amount").alias("total"), F.count_distinct("cust_id").alias("n_customers")
    )


def daily_city_credit_totals(txn_lines: DataFrame) -> DataFrame:
    """Per day and city over current credit-paid transactions: count and total."""
    cur = current_transactions(txn_lines).where(equals_ascii_ignore_case("pay_type", CREDIT))
    return cur.groupBy("txn_date", "city").agg(
        F.count(F.lit(1)).alias("n_txn"), F.sum(F.col("amount").cast("bigint")).alias("total")
    )


def top_customers_per_city(txn_lines: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` customers with the largest net spend per city (ties by cust_id)."""
    spend = sum_by_key(current_transactions(txn_lines), ["city", "cust_id"], "amount", "spend")
    top = top_k_per_group(spend, ["city"], k, [F.col("spend").desc(), F.col("cust_id").asc()])
    return top.select("city", "rank", "cust_id", "spend")


def customer_purchase_span(txn_lines: DataFrame) -> DataFrame:
    """Per customer: first and last purchase date, transactions and active days."""
    cur = current_transactions(txn_lines)
    return cur.groupBy("cust_id").agg(
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_txn"),
        F.count_distinct("txn_date").alias("active_days"),
    )


def refund_rate_by_product(txn_lines: DataFrame) -> DataFrame:
    """Per product: transactions, refunds (amount below 0) and their share."""
    cur = current_transactions(txn_lines)
    return cur.groupBy("product").agg(
        F.count(F.lit(1)).alias("n_txn"), F.count_if(F.col("amount") < 0).alias("n_refunds")
    ).withColumn("refund_share", F.col("n_refunds") / F.col("n_txn"))


def customer_spend_totals(txn_lines: DataFrame) -> DataFrame:
    """Per customer over current transactions: count, net total and refunds."""
    cur = current_transactions(txn_lines)
    return cur.groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("n_txn"),
        F.sum(F.col("amount").cast("bigint")).alias("total"),
        F.count_if(F.col("amount") < 0).alias("n_refunds"),
    )


def customer_spend_report(txn_lines: DataFrame, user_lines: DataFrame) -> DataFrame:
    """Customer spend with the current email and name from the directory (null when absent)."""
    spend = customer_spend_totals(txn_lines)
    directory = current_users(user_lines).select("cust_id", "email", "name")
    return lookup_join(spend, directory, "cust_id", "left").select("cust_id", "email", "name", "n_txn", "total")


def orphan_transactions(txn_lines: DataFrame, user_lines: DataFrame) -> DataFrame:
    """Customers with current transactions but no directory row, with count and total."""
    spend = customer_spend_totals(txn_lines)
    return without_match(spend, current_users(user_lines).select("cust_id"), "cust_id").select(
        "cust_id", "n_txn", "total"
    )


def customers_without_transactions(user_lines: DataFrame, txn_lines: DataFrame) -> DataFrame:
    """Directory customers who are on no ok transaction line."""
    buyers = ok_rows(parse_transactions_full(txn_lines)).select("cust_id").distinct()
    return without_match(current_users(user_lines).select("cust_id", "email"), buyers, "cust_id")


def duplicate_transactions(txn_lines: DataFrame) -> DataFrame:
    """txn_ids on more than one ok line, with line and distinct-text counts."""
    ok = ok_rows(parse_transactions_full(txn_lines))
    agg = ok.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(strip_cr("line")).alias("n_variants"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    )
    return agg.where(F.col("n_lines") > 1)


def approx_distinct_customers_per_city(txn_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per city (relative SD ``rsd``)."""
    cur = current_transactions(txn_lines)
    return cur.groupBy("city").agg(F.approx_count_distinct("cust_id", rsd).alias("est_customers"))


def approx_amount_quantiles(txn_lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 amount per product (rank error ``1/accuracy``)."""
    cur = current_transactions(txn_lines)
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return cur.groupBy("product").agg(q.alias("_q")).select(
        "product", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def customer_monthly_spend(txn_lines: DataFrame) -> DataFrame:
    """Net spend per customer and month, with the change from the customer's previous active month.

    The window runs over the monthly totals of one customer (at most one row
    per month), never over raw transactions, so a customer with a large
    share of all lines still forms a small window partition.
    """
    cur = current_transactions(txn_lines)
    monthly = cur.groupBy("cust_id", F.date_format("txn_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n_txn"), F.sum(F.col("amount").cast("bigint")).alias("total")
    )
    prev = Window.partitionBy("cust_id").orderBy("month")
    return monthly.select(
        "cust_id",
        "month",
        "n_txn",
        "total",
        F.lag("month").over(prev).alias("prev_month"),
        (F.col("total") - F.lag("total").over(prev)).alias("change"),
    )


def city_name_variants(txn_lines: DataFrame) -> DataFrame:
    """Normal forms (trimmed, lower-cased) covering at least two written city names."""
    f = F.col("_f")
    rows = _split(txn_lines).where(F.col("_n") >= 6).select(field(f, 6).alias("city"))
    per_city = count_by_key(rows, "city", "n")
    per_city = per_city.withColumn("norm", simple_lower(F.trim(F.col("city"))))
    agg = per_city.groupBy("norm").agg(
        F.array_sort(F.collect_list("city")).alias("variants"), F.sum("n").alias("n_lines")
    )
    return agg.where(F.size("variants") >= 2)


def customer_retention(txn_lines: DataFrame) -> DataFrame:
    """Of the customers who first buy in a month, how many buy again in each later month.

    Refunds and zero amounts are no purchases. A customer is one row with the
    set of months they bought in, built on the map side first.
    """
    month = F.year("txn_date") * 12 + F.month("txn_date") - 1
    buyers = current_transactions(txn_lines).where("amount > 0").groupBy("cust_id").agg(F.collect_set(month).alias("months"))
    active = buyers.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counted = active.groupBy("first", (F.col("month") - F.col("first")).alias("month_no")).agg(F.count(F.lit(1)).alias("n_active"))
    # Everyone is active in their first month; one row per month and cohort is left here.
    counted = counted.withColumn("n_cohort", F.max("n_active").over(Window.partitionBy("first")))
    cohort = F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1))
    return counted.select(cohort.alias("cohort"), "month_no", "n_active", "n_cohort", (F.col("n_active") / F.col("n_cohort")).alias("retention"))


def sales_restatements(txn_lines: DataFrame) -> DataFrame:
    """Daily sales per city as every file in turn first publishes or restates them.

    Files arrive in order of their first line. A file's latest version of a
    transaction takes its old amount off the old day and city and adds the
    new one; those changes, summed per file, run up to the published totals.
    """
    files = txn_lines.groupBy("src_file").agg(F.min("line_id").alias("arrival"))
    fields = ["txn_date", "city", "amount"]
    versions = ok_rows(parse_transactions_full(txn_lines)).groupBy("txn_id", "src_file").agg(
        F.max("line_id").alias("line_id"), F.max_by(F.struct(*fields), "line_id").alias("new")
    )
    so_far = Window.partitionBy("txn_id").orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    taken = versions.join(files, "src_file").select(
        "src_file", "arrival", "line_id", "new", F.max("line_id").over(so_far).alias("before"), F.max_by("new", "line_id").over(so_far).alias("old")
    ).where("before is null or line_id > before")
    sides = F.array(F.struct("new.*", F.lit(1).alias("sign")), F.struct("old.*", F.lit(-1).alias("sign")))
    changes = (
        taken.select("src_file", "arrival", F.inline(sides))
        .where("txn_date is not null")
        .groupBy("src_file", "arrival", "txn_date", "city")
        .agg(F.sum("sign").alias("n"), F.sum(F.col("amount").cast("long") * F.col("sign")).alias("total"))
        .where("n <> 0 or total <> 0")
    )
    published = Window.partitionBy("txn_date", "city").orderBy("arrival")
    running = published.rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.select("src_file", "arrival", "txn_date", "city", F.sum("total").over(running).alias("new_total"), F.sum("n").over(running).alias("n_txn"))
    return totals.select("src_file", "txn_date", "city", F.lag("new_total").over(published).alias("old_total"), "new_total", "n_txn")


def publish_sales(txn_lines: DataFrame, folder: str) -> DataFrame:
    """The rows of :func:`sales_restatements`, with two tables written as Parquet to the new folder ``folder``.

    ``totals`` has the published total and ``n_txn`` of every day and city
    after the last file; ``restatements`` has the rows that change a total or
    count published before.
    """
    rows = saved(sales_restatements(txn_lines))
    files = txn_lines.groupBy("src_file").agg(F.min("line_id").alias("arrival"))
    latest = [F.max_by(c, "arrival").alias(name) for c, name in (("new_total", "total"), ("n_txn", "n_txn"))]
    rows.join(files, "src_file").groupBy("txn_date", "city").agg(*latest).write.parquet(f"{folder}/totals")
    rows.where("old_total is not null").write.parquet(f"{folder}/restatements")
    return rows


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CREDIT = ascii_lower_sql("f[7]") + " = 'credit'"

CREDIT_TOTALS_SQL = f"""
WITH {TXN_PARSED}
SELECT f[6] AS city, sum(CAST(f[4] AS BIGINT)) AS total
FROM txn_p
WHERE n >= 7 AND {_CREDIT} AND {int_ok('f[4]')}
GROUP BY f[6]
"""

CREDIT_TRANSACTIONS_SQL = f"""
WITH {TXN_PARSED}
SELECT line_id, f[1] AS txn_id, f[6] AS city, f[4] AS amount FROM txn_p WHERE n >= 7 AND {_CREDIT}
"""

MAX_SALE_SQL = f"""
WITH {TXN_PARSED}
SELECT f[5] || '_' || f[6] AS product_city, CAST(greatest(max(CAST(f[4] AS INTEGER)), 0) AS INTEGER) AS max_amount
FROM txn_p WHERE n >= 6 AND {int_ok('f[4]')}
GROUP BY 1
"""

MAX_AMOUNT_BY_PRODUCT_AND_CITY_SQL = f"""
WITH {TXN_PARSED}
SELECT f[5] AS product, f[6] AS city, CAST(greatest(max(CAST(f[4] AS INTEGER)), 0) AS INTEGER) AS max_amount
FROM txn_p WHERE n >= 6 AND {int_ok('f[4]')}
GROUP BY 1, 2
"""

TOP_TRANSACTION_SQL = f"""
WITH {TXN_PARSED},
valid AS (
  SELECT f[1] AS txn_id, f[2] AS txn_date, f[3] AS cust_id, CAST(f[4] AS INTEGER) AS amount, f[5] AS product
  FROM txn_p WHERE n >= 5 AND {int_ok('f[4]')}
),
winners AS (
  SELECT cust_id, amount, product, txn_date FROM valid WHERE amount > 0
  QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY amount DESC, txn_id) = 1
),
custs AS (SELECT DISTINCT cust_id FROM valid)
SELECT c.cust_id, coalesce(w.amount, 0) AS amount, w.product, w.txn_date,
  'Max amount = ' || CAST(coalesce(w.amount, 0) AS VARCHAR) || ' & product = ' || coalesce(w.product, 'null')
    || ' & date = ' || coalesce(w.txn_date, 'null') AS report
FROM custs c LEFT JOIN winners w USING (cust_id)
"""

ENRICH_TRANSACTIONS_SQL = f"""
WITH {TXN_PARSED}, {USER_CURRENT}
SELECT t.line_id, t.f[3] AS cust_id, t.f[4] AS amount, t.f[5] AS product, u.email || ' ' || u.name AS address,
  'amount = ' || coalesce(t.f[4], 'null') || ' & product = ' || coalesce(t.f[5], 'null') || ' & address ='
    || coalesce(u.email || ' ' || u.name, 'null') AS report
FROM txn_p t LEFT JOIN user_cur u ON u.cust_id = t.f[3]
WHERE t.n >= 5
"""

MONTHLY_PRODUCT_SALES_SQL = f"""
WITH {TXN_CURRENT}
SELECT strftime(txn_date, '%Y-%m') AS month, product, count(*) AS n_txn, sum(CAST(amount AS BIGINT)) AS total
FROM txn_cur GROUP BY 1, 2
"""

SALES_SUBTOTALS_SQL = f"""
WITH {TXN_CURRENT},
m AS (SELECT product, city, strftime(txn_date, '%Y-%m') AS month, amount, cust_id FROM txn_cur)
SELECT product, city, month, count(*) AS n_txn, CAST(sum(amount) AS BIGINT) AS total, count(DISTINCT cust_id) AS n_customers
FROM m GROUP BY CUBE (product, city, month) HAVING count(*) > 0
"""

DAILY_CITY_CREDIT_TOTALS_SQL = f"""
WITH {TXN_CURRENT}
SELECT txn_date, city, count(*) AS n_txn, sum(CAST(amount AS BIGINT)) AS total
FROM txn_cur WHERE {ascii_lower_sql('pay_type')} = 'credit' GROUP BY 1, 2
"""

TOP_CUSTOMERS_PER_CITY_SQL = f"""
WITH {TXN_CURRENT},
spend AS (SELECT city, cust_id, sum(CAST(amount AS BIGINT)) AS spend FROM txn_cur GROUP BY 1, 2)
SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY spend DESC, cust_id) AS INTEGER) AS rank, cust_id, spend
FROM spend QUALIFY rank <= 3
"""

CUSTOMER_PURCHASE_SPAN_SQL = f"""
WITH {TXN_CURRENT}
SELECT cust_id, min(txn_date) AS first_date, max(txn_date) AS last_date, count(*) AS n_txn,
  count(DISTINCT txn_date) AS active_days
FROM txn_cur GROUP BY cust_id
"""

REFUND_RATE_BY_PRODUCT_SQL = f"""
WITH {TXN_CURRENT}
SELECT product, count(*) AS n_txn, count(*) FILTER (WHERE amount < 0) AS n_refunds,
  (count(*) FILTER (WHERE amount < 0)) / count(*) AS refund_share
FROM txn_cur GROUP BY product
"""

CUSTOMER_SPEND_TOTALS_SQL = f"""
WITH {TXN_CURRENT}
SELECT cust_id, count(*) AS n_txn, sum(CAST(amount AS BIGINT)) AS total, count(*) FILTER (WHERE amount < 0) AS n_refunds
FROM txn_cur GROUP BY cust_id
"""

CUSTOMER_SPEND_REPORT_SQL = f"""
WITH {TXN_CURRENT}, {USER_CURRENT},
spend AS (SELECT cust_id, count(*) AS n_txn, sum(CAST(amount AS BIGINT)) AS total FROM txn_cur GROUP BY cust_id)
SELECT s.cust_id, u.email, u.name, s.n_txn, s.total FROM spend s LEFT JOIN user_cur u USING (cust_id)
"""

ORPHAN_TRANSACTIONS_SQL = f"""
WITH {TXN_CURRENT}, {USER_CURRENT}
SELECT cust_id, count(*) AS n_txn, sum(CAST(amount AS BIGINT)) AS total
FROM txn_cur WHERE cust_id NOT IN (SELECT cust_id FROM user_cur WHERE cust_id IS NOT NULL)
GROUP BY cust_id
"""

CUSTOMERS_WITHOUT_TRANSACTIONS_SQL = f"""
WITH {TXN_PARSED}, {USER_CURRENT}
SELECT cust_id, email FROM user_cur
WHERE NOT EXISTS (SELECT 1 FROM txn_p WHERE txn_p.status = 'ok' AND txn_p.cust_id = user_cur.cust_id)
"""

DUPLICATE_TRANSACTIONS_SQL = f"""
WITH {TXN_PARSED}
SELECT txn_id, count(*) AS n_lines, count(DISTINCT t) AS n_variants, min(line_id) AS first_line_id,
  max(line_id) AS last_line_id
FROM txn_p WHERE status = 'ok' GROUP BY txn_id HAVING count(*) > 1
"""

CITY_NAME_VARIANTS_SQL = f"""
WITH {TXN_PARSED}
SELECT lower(trim(f[6], ' ')) AS norm, list_sort(list(DISTINCT f[6])) AS variants, count(*) AS n_lines
FROM txn_p WHERE n >= 6 GROUP BY 1 HAVING count(DISTINCT f[6]) >= 2
"""

CUSTOMER_MONTHLY_SPEND_SQL = f"""
WITH {TXN_CURRENT},
m AS (
  SELECT cust_id, strftime(txn_date, '%Y-%m') AS month, count(*) AS n_txn, sum(CAST(amount AS BIGINT)) AS total
  FROM txn_cur GROUP BY 1, 2
)
SELECT cust_id, month, n_txn, total,
  lag(month) OVER (PARTITION BY cust_id ORDER BY month) AS prev_month,
  total - lag(total) OVER (PARTITION BY cust_id ORDER BY month) AS change
FROM m
"""

CUSTOMER_RETENTION_SQL = f"""
WITH {TXN_CURRENT},
b AS (SELECT DISTINCT cust_id, date_trunc('month', txn_date) AS m FROM txn_cur WHERE amount > 0),
f AS (SELECT cust_id, min(m) AS cohort FROM b GROUP BY 1),
n AS (SELECT cohort, count(*) AS n_cohort FROM f GROUP BY 1),
a AS (SELECT cohort, CAST(date_diff('month', cohort, m) AS INTEGER) AS month_no, count(*) AS n_active FROM b JOIN f USING (cust_id) GROUP BY 1, 2)
SELECT CAST(cohort AS DATE) AS cohort, month_no, n_active, n_cohort, n_active / n_cohort AS retention FROM a JOIN n USING (cohort)
"""
