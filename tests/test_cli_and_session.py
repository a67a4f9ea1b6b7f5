"""Command line and recommended settings."""

from __future__ import annotations

import os

from tallyframe.__main__ import main
from tallyframe.session import apply_where_unset, recommended_settings


def test_recommended_settings_scale_with_input():
    small = recommended_settings(64)
    big = recommended_settings(8000, input_bytes=100 * 1024**4)
    assert int(small["spark.sql.shuffle.partitions"]) >= 200
    assert int(big["spark.sql.adaptive.coalescePartitions.initialPartitionNum"]) > 100_000
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_apply_where_unset_keeps_explicit_settings(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    applied = apply_where_unset(spark, {"spark.sql.shuffle.partitions": "999", "spark.sql.files.maxPartitionBytes": "1234567"})
    try:
        # The test session sets shuffle partitions explicitly, so only the other key is applied.
        assert "spark.sql.shuffle.partitions" not in applied
        assert spark.conf.get("spark.sql.shuffle.partitions") == before
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") in ("1234567", "1234567b")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_command_line_checks_arguments_and_runs(spark, data_root, scratch):
    keys = list(recommended_settings(8))
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        assert main([]) == 2
        assert main(["credit_totals", "only-one-argument"]) == 2
        out = os.path.join(scratch, "out")
        assert main(["credit_totals", os.path.join(data_root, "sf0.001", "txn_lines.parquet"), out]) == 0
        assert os.path.exists(os.path.join(out, "_SUCCESS"))
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
