"""Bounded-memory frequency sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.storage import saved


def heavy_hitters(df: DataFrame, column: str, share: float, k: int = 1000) -> DataFrame:
    """Items that make up at least ``share`` of all rows, with exact counts ``n``.

    Pass 1 finds candidates with Spark's ``approx_top_k``, which tracks at
    least ``k`` items and no fewer than ``6 / share``. Its counts are then off
    by less than half of ``share`` of the rows, so all items sought are among
    its top ``2 / share``. Pass 2 counts these exactly and keeps those at or
    above the share. Nulls count as rows, not as items.
    """
    if not 0 < share < 1:
        raise ValueError("share must be between 0 and 1")
    if 1.0 / (k + 1) >= share:
        raise ValueError("k must exceed 1/share - 1 for the sketch to separate heavy items")
    items = df.select(F.col(column).alias("item"))
    tracked = max(k, math.ceil(6 / share))
    top = F.expr(f"approx_top_k(item, {math.ceil(2 / share)}, {tracked}) FILTER (WHERE item IS NOT NULL)")
    found = saved(items.agg(F.count(F.lit(1)).alias("total"), top.alias("top")))
    total = found.first()["total"]
    candidates = found.select(F.explode("top.item").alias("item"))
    exact = items.join(F.broadcast(candidates), "item", "left_semi").groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    return exact.where(F.col("n") >= share * total).select(F.col("item").alias(column), "n")
