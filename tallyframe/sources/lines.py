"""Readers for line tables and raw text files.

A line table holds one row per raw text line: ``line_id`` (unique, ordering
lines by arrival), ``src_file`` (the file it came from) and ``line`` (the
text without its line terminator). Some tables also carry ``arrived_at``.
Raw files can be turned into the same shape with :func:`read_text_lines`.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read parquet table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def split_path_list(paths: str | Iterable[str]) -> list[str]:
    """Accept a comma-separated path list as well as a sequence of paths."""
    if isinstance(paths, str):
        return [p for p in (s.strip() for s in paths.split(",")) if p]
    return list(paths)


def read_text_lines(
    spark: SparkSession, paths: str | Iterable[str], line_sep: str | None = None, order_by_file: bool = False
) -> DataFrame:
    """One row per line of text files, directories or globs, as a line table.

    By default ``line_id`` is unique and increases with the position of a
    line inside its file (Spark's monotonically increasing id: split index
    and row number, no shuffle). Spark packs files into scan splits by size,
    so these ids do not order different files. With ``order_by_file`` the
    ids are 1..n in file-path order, then position, so that "the later line
    wins" also holds across files; that costs one range-partitioned sort.
    LF, CRLF and CR endings are accepted unless ``line_sep`` fixes one.
    """
    reader = spark.read.format("text")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    df = reader.load(split_path_list(paths)).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("src_file"),
        F.col("value").alias("line"),
    )
    if not order_by_file:
        return df
    from tallyframe.operators.order import with_positions

    ordered = with_positions(df.withColumnRenamed("line_id", "_in_file"), ["src_file", "_in_file"], "line_id")
    return ordered.select("line_id", "src_file", "line")


def read_placed_lines(spark: SparkSession, paths: str | Iterable[str], file_column: str | None = None) -> DataFrame:
    """Lines of text files with where they stand, read in pieces and without a shuffle.

    Large files are cut into pieces for parallel reading. ``path`` and
    ``piece`` name the piece a line starts in, and ``place`` grows with its
    position there; :func:`tallyframe.operators.order.piece_starts` turns
    these into line numbers. ``src_file`` is the file's path or, with
    ``file_column``, the value that a ``<file_column>=<value>`` folder above
    the file gives. LF, CRLF and a lone CR each end a line.
    """
    schema = "value STRING" + (f", {file_column} STRING" if file_column else "")
    return spark.read.schema(schema).text(split_path_list(paths)).select(
        F.col(file_column or "_metadata.file_path").alias("src_file"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )


def read_tagged_records(
    spark: SparkSession, paths: str | Iterable[str], start_tag: str = "<property>", end_tag: str = "</property>"
) -> DataFrame:
    """One row per record framed by literal tags in raw files, read split-parallel.

    The text reader cuts files at every occurrence of the end tag without its
    first character, so a large file is read by many tasks and a record that
    crosses a split boundary is still read whole. A piece that ends in that
    first character was closed by a real end tag; its record starts at the
    first start tag in the piece. Pieces without a start tag, and a last
    record never closed, yield nothing. Returns ``src_file, fragment``.
    """
    if len(end_tag) < 2 or not start_tag:
        raise ValueError("start and end tags must be non-empty, end tag at least 2 characters")
    head, rest = end_tag[0], end_tag[1:]
    pieces = spark.read.format("text").option("lineSep", rest).load(split_path_list(paths))
    v = F.col("value")
    at = F.instr(v, start_tag)
    closed = pieces.where(v.endswith(head) & (at > 0))
    return closed.select(
        F.col("_metadata.file_path").alias("src_file"),
        F.concat(F.substring(v, at, 1 << 30), F.lit(rest)).alias("fragment"),
    )


def read_delimited(
    spark: SparkSession,
    paths: str | Iterable[str],
    sep: str,
    columns: list[tuple[str, str]],
) -> DataFrame:
    """Headerless, unquoted delimited text as a typed table, fields taken by position.

    ``columns`` lists ``(name, type)`` in field order; ``int``/``bigint``
    fields must be ASCII-digit integers in range, otherwise they are null and
    the row's ``status`` names the first failing column. Surplus fields are
    ignored and missing ones are null (status ``too_few_fields``). Blank
    lines are kept with status ``empty``; ``line_id`` orders the rows.
    """
    from tallyframe.functions.fields import field, is_int32, is_integer_text, with_fields

    lines = read_text_lines(spark, paths)
    split = with_fields(lines, sep)
    f = F.col("_f")
    out = []
    status = F.when(F.col("_t") == "", "empty").when(F.col("_n") < len(columns), "too_few_fields")
    for k, (name, dtype) in enumerate(columns, start=1):
        raw = field(f, k)
        if dtype in ("int", "integer"):
            ok = is_int32(raw)
            out.append(F.when(ok, raw.try_cast("int")).alias(name))
            status = status.when(~ok, f"bad_{name}")
        elif dtype in ("bigint", "long"):
            ok = is_integer_text(raw, "bigint")
            out.append(F.when(ok, raw.try_cast("bigint")).alias(name))
            status = status.when(~ok, f"bad_{name}")
        else:
            out.append(raw.alias(name))
    return split.select("line_id", *out, status.otherwise("ok").alias("status"))
