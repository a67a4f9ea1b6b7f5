"""Grouped aggregations.

All of them are hash aggregates that Spark splits into a partial
(map-side) and a final step, so a key holding a large share of the rows
costs one partial row per map task instead of one hot task holding every
row of the group. Arg-max style picks use ``min``/``max`` over a struct
rather than a window sort per group for the same reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.fields import col

Keys = str | Column | Sequence[str | Column]


def _keys(keys: Keys) -> list[Column]:
    if isinstance(keys, (str, Column)):
        return [col(keys)]
    return [col(k) for k in keys]


def count_by_key(df: DataFrame, keys: Keys, name: str = "n") -> DataFrame:
    """Number of rows per key."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(name))


def sum_by_key(df: DataFrame, keys: Keys, value: str | Column, name: str = "total") -> DataFrame:
    """Sum of an integer value per key, as BIGINT so totals never wrap."""
    return df.groupBy(*_keys(keys)).agg(F.sum(col(value).cast("bigint")).alias(name))


def max_by_key(
    df: DataFrame, keys: Keys, value: str | Column, name: str = "max_value", floor: int | None = None
) -> DataFrame:
    """Largest value per key, optionally never below ``floor``."""
    m = F.max(col(value))
    if floor is not None:
        m = F.greatest(m, F.lit(floor).cast(df.select(col(value)).schema[0].dataType))
    return df.groupBy(*_keys(keys)).agg(m.alias(name))


def integer_avg_by_key(df: DataFrame, keys: Keys, value: str | Column, name: str = "avg") -> DataFrame:
    """Integer mean per key: sum of values divided by their count, truncated toward zero."""
    agg = df.groupBy(*_keys(keys)).agg(
        F.sum(col(value).cast("bigint")).alias("_sum"), F.count(col(value)).alias("_n")
    )
    return agg.select(*_key_names(df, keys), int_div(F.col("_sum"), F.col("_n")).cast("int").alias(name))


def int_div(numerator: Column, denominator: Column) -> Column:
    """Integer division truncated toward zero, like Java's ``/`` on integers."""
    return F.call_function("div", numerator.cast("bigint"), denominator.cast("bigint"))


def _key_names(df: DataFrame, keys: Keys) -> list[str]:
    return [df.select(k).columns[0] for k in _keys(keys)]


def top_record_by_key(
    df: DataFrame,
    keys: Keys,
    by: str | Column,
    tiebreak: str | Column,
    fields: Sequence[str],
    eligible: Column | None = None,
) -> DataFrame:
    """Arg-max per key: the fields of the row with the largest ``by``.

    Ties go to the smallest ``tiebreak``. Rows failing ``eligible`` never win;
    a key with no eligible row keeps its row with null fields. Runs as one
    hash aggregate over ``min(struct(-by, tiebreak, fields...))``.
    """
    cand = F.struct(
        (-col(by).cast("bigint")).alias("_neg"),
        col(tiebreak).alias("_tie"),
        col(by).alias("_by"),
        *[col(f).alias(f) for f in fields],
    )
    if eligible is not None:
        cand = F.when(eligible, cand)
    agg = df.groupBy(*_keys(keys)).agg(F.min(cand).alias("_best"))
    names = _key_names(df, keys)
    return agg.select(*names, F.col("_best._by").alias(df.select(col(by)).columns[0]), *[F.col(f"_best.{f}").alias(f) for f in fields])


def count_having(df: DataFrame, keys: Keys, predicate: Column, more_than: int, name: str = "n") -> DataFrame:
    """Keys with more than ``more_than`` rows satisfying ``predicate``, with that count."""
    return count_by_key(df.where(predicate), keys, name).where(F.col(name) > more_than)


def last_by_key(df: DataFrame, keys: Keys, order: str | Column, fields: Sequence[str], count_name: str | None = None) -> DataFrame:
    """One row per key: ``fields`` of the row with the largest ``order``.

    With ``count_name`` the number of rows of the key is added too.
    """
    latest = F.max_by(F.struct(*[col(f).alias(f) for f in fields]), col(order))
    aggs = [latest.alias("_last")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = df.groupBy(*_keys(keys)).agg(*aggs)
    names = _key_names(df, keys)
    extra = [count_name] if count_name else []
    return out.select(*names, *[F.col(f"_last.{f}").alias(f) for f in fields], *extra)


def count_classes(df: DataFrame, label: str | Column, classes: dict[str, str]) -> DataFrame:
    """One row with the number of rows per class label (0 for an unseen class).

    ``classes`` maps an output column name to the label it counts.
    """
    lab = col(label)
    return df.agg(*[F.count_if(F.coalesce(lab == value, F.lit(False))).alias(name) for name, value in classes.items()])
