"""Writers for reports and tables.

Every writer uses the default ``errorifexists`` mode, so a job never
overwrites an existing output folder. Sorted outputs are range-partitioned
and sorted before the write; part files then hold consecutive key ranges and
reading them in name order gives the global order, with no single-task sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.fields import col


def as_text(c: str | Column) -> Column:
    """Text form of a value for a report line; null prints as ``null``."""
    return F.coalesce(col(c).cast("string"), F.lit("null"))


def key_value_lines(df: DataFrame, key: str | Column, value: str | Column) -> DataFrame:
    """A one-column ``value`` frame of ``key<TAB>value`` lines."""
    return df.select(F.concat(as_text(key), F.lit("\t"), as_text(value)).alias("value"))


def write_key_value(
    df: DataFrame,
    path: str,
    key: str,
    value: str | Column,
    sort: bool = True,
) -> None:
    """Write ``key<TAB>value`` text lines with no header; fails if ``path`` exists.

    With ``sort`` the lines come out in ascending byte order of the key.
    """
    if sort:
        df = df.orderBy(col(key))
    key_value_lines(df, key, value).write.mode("errorifexists").text(path)


def write_routed(
    df: DataFrame,
    path: str,
    bucket: str,
    key: str,
    value: str | Column,
) -> None:
    """Write ``key<TAB>value`` lines into one ``bucket=<n>`` folder per bucket.

    Each folder is sorted by key and only buckets that hold rows get a folder.
    """
    lines = df.orderBy(col(bucket), col(key)).select(
        col(bucket).alias(bucket),
        F.concat(as_text(key), F.lit("\t"), as_text(value)).alias("value"),
    )
    lines.write.mode("errorifexists").partitionBy(bucket).text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a result or quarantine table as parquet."""
    df.write.mode(mode).parquet(path)
