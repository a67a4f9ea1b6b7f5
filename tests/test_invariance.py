"""Results do not depend on partitioning, split size or line endings."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyframe import queries
from tallyframe.plans import tags, transactions

from .compare import norm

NAMES = ["token_frequencies", "credit_totals", "transaction_upsert", "sorted_movie_ids", "top_transaction", "salary_rank_within_type", "customer_email_clusters"]


def rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


@pytest.fixture
def restore_settings(spark):
    keys = ["spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.enabled"]
    old = {k: spark.conf.get(k) for k in keys}
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("name", NAMES)
def test_same_rows_under_other_partitioning(spark, data_root, restore_settings, name):
    tables = os.path.join(data_root, "sf0.01")
    base = rows(getattr(queries, name)(spark, tables))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    assert rows(getattr(queries, name)(spark, tables)) == base
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert rows(getattr(queries, name)(spark, tables)) == base


def test_crlf_endings_change_nothing(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    for table, fn in (("tag_lines", tags.token_frequencies), ("txn_lines", transactions.max_sale)):
        lines = spark.read.parquet(os.path.join(tables, f"{table}.parquet"))
        lf = lines.withColumn("line", F.regexp_replace("line", "\r$", ""))
        crlf = lf.withColumn("line", F.concat("line", F.lit("\r")))
        assert rows(fn(lf)) == rows(fn(crlf))
