"""Queries over XML settings files (``<configuration>`` of ``<property>`` records).

The table holds one row per file: ``file_id``, ``path`` and the whole
``content``. Records are framed by literal tags inside each file (see
:mod:`tallyframe.functions.xml`), so framing is a per-row array expression
and never crosses files or needs a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.fields import ascii_lower
from tallyframe.functions.xml import element_text, framed_records, has_cut_record
from tallyframe.storage import saved


def tagged_record_spans(xml_files: DataFrame) -> DataFrame:
    """One row per framed record: file_id, 1-based ordinal and the exact span."""
    return xml_files.select("file_id", F.posexplode(framed_records("content")).alias("_pos", "fragment")).select(
        "file_id", (F.col("_pos") + 1).cast("int").alias("ordinal"), "fragment"
    )


def xml_property_records(xml_files: DataFrame) -> DataFrame:
    """One typed row per framed record: name, value, description and the final flag."""
    spans = xml_files.select(
        "file_id", "path", F.posexplode(framed_records("content")).alias("_pos", "fragment")
    )
    return spans.select(
        "file_id",
        (F.col("_pos") + 1).cast("int").alias("ordinal"),
        "path",
        element_text("fragment", "name").alias("name"),
        element_text("fragment", "value").alias("value"),
        element_text("fragment", "description").alias("description"),
        (ascii_lower(element_text("fragment", "final")) == "true").alias("final"),
    )


def fragment_fields(fragments: DataFrame) -> DataFrame:
    """``name, value`` of each record in a ``fragment`` column."""
    return fragments.select(element_text("fragment", "name").alias("name"), element_text("fragment", "value").alias("value"))


def xml_properties(xml_files: DataFrame) -> DataFrame:
    """Name and value of every framed record (duplicates kept)."""
    return fragment_fields(tagged_record_spans(xml_files))


def xml_conflicting_properties(xml_files: DataFrame) -> DataFrame:
    """Names set to two or more distinct values across records."""
    recs = xml_property_records(xml_files).where(F.col("name") != "")
    agg = recs.groupBy("name").agg(
        F.count_distinct("value").alias("n_values"),
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("file_id").alias("n_files"),
    )
    return agg.where(F.col("n_values") >= 2)


def xml_file_summary(xml_files: DataFrame) -> DataFrame:
    """Per file: framed records, records without a name, and whether a cut record was dropped."""
    names = F.transform(framed_records("content"), lambda r: element_text(r, "name"))
    return xml_files.select(
        "file_id",
        "path",
        F.size(names).cast("bigint").alias("n_records"),
        F.size(F.filter(names, lambda n: n == "")).cast("bigint").alias("n_unnamed"),
        has_cut_record("content").alias("truncated"),
    )


def effective_settings(xml_files: DataFrame) -> DataFrame:
    """The settings in effect in each folder once its files have loaded in order of path.

    A later record replaces an earlier one of its name until a final one has
    loaded; that one stays, and later ones are refused. ``n_refused`` counts
    refused records that would have changed the value.
    """
    folder = F.when(F.col("path").contains("/"), F.regexp_replace("path", r"(?s)/[^/]*\z", "")).otherwise("")
    order = F.struct("path", "file_id", "ordinal", "value")
    records = xml_property_records(xml_files).where(F.col("name") != "")
    records = saved(records.select(folder.alias("folder"), "name", order.alias("record"), F.coalesce("final", F.lit(False)).alias("final")))
    ends = records.groupBy("folder", "name").agg(F.max("record").alias("last"), F.min(F.when(F.col("final"), F.col("record"))).alias("locked"))
    refused = (
        records.join(ends.where("locked is not null").select("folder", "name", "locked"), ["folder", "name"])
        .where((F.col("record") > F.col("locked")) & ~F.col("record.value").eqNullSafe(F.col("locked.value")))
        .groupBy("folder", "name")
        .agg(F.count(F.lit(1)).alias("n_refused"))
    )
    held = F.coalesce("locked", "last")
    return ends.join(refused, ["folder", "name"], "left").select(
        "folder",
        "name",
        *[held[c].alias(c) for c in ("value", "file_id", "ordinal")],
        F.col("locked").isNotNull().alias("locked"),
        F.coalesce("n_refused", F.lit(0)).alias("n_refused"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

TAGGED_RECORD_SPANS_SQL = """
WITH p AS (SELECT file_id, string_split(content, '</property>') AS pieces FROM xml_files),
q AS (
  SELECT file_id, list_filter(
    list_transform(pieces[1:len(pieces) - 1],
      lambda x: CASE WHEN strpos(x, '<property>') > 0 THEN substr(x, strpos(x, '<property>')) || '</property>' END),
    lambda y: y IS NOT NULL) AS recs
  FROM p
)
SELECT file_id, CAST(generate_subscripts(recs, 1) AS INTEGER) AS ordinal, unnest(recs) AS fragment FROM q
"""
