"""Queries over the customer directory (``cust_id,email,name`` lines).

The current directory keeps, per cust_id, the usable line (3+ fields) with
the largest line_id. IDs are exact text: ``0100001`` and ``100001`` are
different customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.fields import ascii_lower, field, with_fields
from tallyframe.operators.graph import connected_components, with_component_sizes
from tallyframe.operators.order import piece_starts
from tallyframe.plans.parsing import USER_SEP
from tallyframe.plans.upserts import current_users, usable_user_rows
from tallyframe.plans.sql_parts import USER_CURRENT, USER_PARSED
from tallyframe.plans.sql_parts import ascii_lower as ascii_lower_sql
from tallyframe.storage import saved


def shared_email_groups(user_lines: DataFrame) -> DataFrame:
    """Lower-cased emails held by two or more current customers, with their ids."""
    cur = current_users(user_lines).withColumn("email", ascii_lower("email")).where(F.col("email") != "")
    agg = cur.groupBy("email").agg(
        F.count(F.lit(1)).alias("n_customers"), F.array_sort(F.collect_list("cust_id")).alias("cust_ids")
    )
    return agg.where(F.col("n_customers") >= 2)


def customer_email_clusters(user_lines: DataFrame) -> DataFrame:
    """Customers linked, directly or through others, by a shared email in any version.

    ``cluster_id`` is the smallest cust_id of the cluster, ``cluster_size`` its
    number of customers; a customer sharing no email is a cluster of one.
    """
    rows = usable_user_rows(user_lines).select("cust_id", ascii_lower("email").alias("email"))
    nodes = rows.select(F.col("cust_id").alias("node"))
    edges = rows.where(F.col("email") != "").select(F.col("cust_id").alias("node"), F.col("email").alias("via"))
    labels = with_component_sizes(connected_components(nodes, edges))
    return labels.select(
        F.col("node").alias("cust_id"), F.col("component").alias("cluster_id"), F.col("component_size").alias("cluster_size")
    )


def directory_from_placed_lines(lines: DataFrame) -> DataFrame:
    """The current directory from text files: each customer's last usable line, and where it stands.

    ``lines`` come from :func:`tallyframe.sources.lines.read_placed_lines`.
    Files count in the byte order of ``src_file``, lines by their position.
    ``line_no`` counts every line of the file from 1, empty ones included.

    One pass finds both the last line of each customer and the number of lines
    in each piece of a file, so no line is sorted, stored or read again, and
    both always see the same pieces, however Spark cuts the files. Only one row
    per customer and piece is left to be joined.
    """
    split = with_fields(lines, USER_SEP, ("src_file", "path", "piece", "place"))
    f = F.col("_f")
    where = [F.col(c) for c in ("src_file", "path", "piece", "place")]
    parsed = split.select(
        "path",
        "piece",
        "place",
        F.when(F.col("_n") >= 3, field(f, 1)).alias("cust_id"),
        F.struct(*where, field(f, 2).alias("email"), field(f, 3).alias("name")).alias("entry"),
    )
    by_customer, by_piece = [F.col("cust_id")], [F.col("path"), F.col("piece")]
    both = saved(
        parsed.groupingSets([by_customer, by_piece], *by_customer, *by_piece).agg(
            F.max("entry").alias("last"), F.count(F.lit(1)).alias("n"), F.min("place").alias("first")
        )
    )
    starts = piece_starts(both.where("path is not null").select("path", "piece", "n", "first"))
    last = both.where("cust_id is not null").select("cust_id", "last.*")
    return last.join(starts, ["path", "piece"]).select(
        "cust_id", "email", "name", "src_file", (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

SHARED_EMAIL_GROUPS_SQL = f"""
WITH {USER_CURRENT}
SELECT {ascii_lower_sql('email')} AS email, count(*) AS n_customers, list_sort(list(cust_id)) AS cust_ids
FROM user_cur WHERE email <> '' GROUP BY 1 HAVING count(*) >= 2
"""

CUSTOMER_EMAIL_CLUSTERS_SQL = f"""
WITH RECURSIVE {USER_PARSED},
u AS (SELECT cust_id, {ascii_lower_sql('email')} AS email FROM user_p WHERE n >= 3),
e AS (SELECT DISTINCT a.cust_id AS x, b.cust_id AS y FROM u a JOIN u b ON a.email = b.email WHERE a.email <> ''),
reach(x, y) AS (
  SELECT DISTINCT cust_id, cust_id FROM u
  UNION
  SELECT reach.x, e.y FROM reach JOIN e ON reach.y = e.x
)
SELECT x AS cust_id, min(y) AS cluster_id, count(DISTINCT y) AS cluster_size FROM reach GROUP BY x
"""
