"""Ordering operators: global positions, top-k and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.fields import col
from tallyframe.storage import saved


def with_positions(df: DataFrame, order: Sequence[str | Column], name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in a total order, without a single-task sort.

    Rows are range-partitioned and sorted on ``order`` and stored with their
    partition and index; each row's position is the number of rows in earlier
    partitions (a tiny per-partition count, broadcast back) plus that index.
    Storing fixes the ranges, which Spark samples anew for every shuffle: both
    passes then see the same ones, whatever columns they read. The order must be
    total (end it with a unique column) for positions to be deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [col(c) for c in order]
    ranged = saved(
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: a bounded broadcast whatever the data size.
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    local = F.col("_rid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + local + 1)
        .drop("_pid", "_rid", "_off")
    )


def piece_starts(pieces: DataFrame) -> DataFrame:
    """How many lines of a file stand before each of its pieces.

    ``pieces`` has one row per ``path`` and ``piece`` with its number of lines
    ``n``; the result adds ``before``. A window sees the pieces of one file,
    each of which is a whole task's share of reading.
    """
    earlier = Window.partitionBy("path").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    Spark plans this as a per-partition top-k followed by a merge of ``k``
    rows per partition, so no task sees more than its own input.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_name, F.row_number().over(w).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with a dense 1..k rank.

    ``row_number() <= k`` lets Spark insert a group limit before the shuffle,
    so a hot group sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*[col(g) for g in group]).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= k)


def count_greater_within(
    df: DataFrame, group: str, value: str, weight: str, name: str = "n_greater", partitions: int | None = None
) -> DataFrame:
    """For each row, the total ``weight`` of rows in its group with a strictly greater ``value``.

    ``df`` must hold one row per (group, value). Rows are range-partitioned on
    (group, value descending), so one group may span many tasks. Inside a
    partition a running sum covers the earlier rows; a small table with one
    row per (partition, group) supplies the totals of earlier partitions. No
    task holds more than its range, however large a group is.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(group).asc(), F.col(value).desc()]
    ranged = saved(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()))
    in_part = Window.partitionBy("_pid", group).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum(weight).over(in_part), F.lit(0)))
    totals = ranged.groupBy("_pid", group).agg(F.sum(weight).alias("_tot"))
    # One row per (partition, group): at most partitions + groups rows, since
    # each partition holds one contiguous range. Not hinted: with many groups
    # it is not small, so adaptive execution picks the join.
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", group, F.coalesce(F.sum("_tot").over(earlier), F.lit(0)).alias("_off"))
    return (
        local.join(offsets, ["_pid", group])
        .withColumn(name, F.col("_off") + F.col("_before"))
        .drop("_pid", "_before", "_off")
    )
