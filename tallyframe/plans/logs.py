"""Queries over service log lines.

Records are labelled by the first marker they contain: ``GOOD`` first, then
``BAD`` (case-sensitive substrings). Time-based queries use the UTC time
written at the start of the line; lines without one are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.fields import floor_to_hour, strip_cr
from tallyframe.functions.logs import first_marker_label, log_host, log_level, log_time
from tallyframe.operators.aggregates import count_classes
from tallyframe.plans.sql_parts import LOG_TIMED
from tallyframe.storage import saved

# Label rules in priority order: (marker substring, label).
QUALITY_RULES = [("GOOD", "GOOD"), ("BAD", "BAD")]


def log_line_labels(log_lines: DataFrame) -> DataFrame:
    """Each line's label: GOOD, BAD or null, by the first marker it contains."""
    return log_lines.select("line_id", first_marker_label("line", QUALITY_RULES).alias("label"))


def record_quality(log_lines: DataFrame) -> DataFrame:
    """One row: the number of GOOD and BAD lines in the whole table."""
    return count_classes(log_line_labels(log_lines), "label", {"good": "GOOD", "bad": "BAD"})


def timed_lines(log_lines: DataFrame) -> DataFrame:
    """Lines that carry a valid time, with time, host, level and label."""
    t = log_lines.select("line_id", "line", log_time("line").alias("time"), *[c for c in ("arrived_at",) if c in log_lines.columns])
    return t.where(F.col("time").isNotNull()).select(
        "line_id",
        "time",
        *[c for c in ("arrived_at",) if c in log_lines.columns],
        log_host("line").alias("host"),
        log_level("line").alias("level"),
        first_marker_label("line", QUALITY_RULES).alias("label"),
    )


def log_quality_by_hour(log_lines: DataFrame) -> DataFrame:
    """Lines, GOOD and BAD counts per UTC hour (from the time in the line) and host."""
    t = timed_lines(log_lines)
    return t.groupBy(floor_to_hour("time").alias("hour"), "host").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("label") == "GOOD").alias("good"),
        F.count_if(F.col("label") == "BAD").alias("bad"),
    )


def log_level_counts(log_lines: DataFrame) -> DataFrame:
    """Lines per UTC day, host and level, for spotting bursts of errors."""
    t = timed_lines(log_lines)
    return t.groupBy(F.to_date("time").alias("day"), "host", "level").agg(F.count(F.lit(1)).alias("n"))


def log_error_bursts(log_lines: DataFrame, factor: float = 3.0) -> DataFrame:
    """Hours in which a host logs more than ``factor`` times its median number of ERROR lines an hour.

    The median is over all hours in which the host logs anything. Each host's
    window holds one row an hour, however many lines it writes.
    """
    t = timed_lines(log_lines).where(F.col("host").isNotNull())
    hourly = t.groupBy(floor_to_hour("time").alias("hour"), "host").agg(F.count_if(F.col("level") == "ERROR").alias("n_errors"))
    usual = F.median("n_errors").over(Window.partitionBy("host"))
    return hourly.withColumn("median_errors", usual).where(F.col("n_errors") > factor * F.col("median_errors"))


#: Neighbouring line ids that one task looks at together.
BLOCK_LINES = 1 << 16


def with_record_start(log_lines: DataFrame) -> DataFrame:
    """Add ``start``: the id of the timed line whose record a line belongs to, null before a file's first one.

    Files are looked through in blocks of line ids, and each block learns the
    last start before it from one row per block, so a large file is not one task's work.
    """
    lines = log_lines.select(
        "line_id", "src_file", "line", F.when(log_time("line").isNotNull(), F.col("line_id")).alias("own"),
        F.floor(F.col("line_id") / BLOCK_LINES).alias("block"),
    )
    earlier = Window.partitionBy("src_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = lines.groupBy("src_file", "block").agg(F.max("own").alias("last")).select("src_file", "block", F.max("last").over(earlier).alias("carried"))
    within = Window.partitionBy("src_file", "block").orderBy("line_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = lines.withColumn("own", F.max("own").over(within)).join(carried, ["src_file", "block"])
    return placed.select("line_id", "src_file", "line", F.coalesce("own", "carried").alias("start"))


def multiline_log_records(log_lines: DataFrame, aside: str) -> DataFrame:
    """Log records with the untimed lines that follow them, such as stack traces.

    Lines before a file's first timed line belong to no record; they are
    written as Parquet to the new folder ``aside``.
    """
    placed = saved(with_record_start(log_lines))
    placed.where("start is null").drop("start").write.parquet(aside)
    return whole_records(placed)


def whole_records(placed: DataFrame) -> DataFrame:
    """One row per record from the lines that :func:`with_record_start` has placed."""
    records = placed.where("start is not null").groupBy("start", "src_file").agg(F.array_sort(F.collect_list(F.struct("line_id", "line"))).alias("lines"))
    head = F.col("lines")[0]["line"]
    return records.select(
        F.col("start").alias("line_id"),
        "src_file",
        log_time(head).alias("logged_at"),
        F.nullif(log_level(strip_cr(head)), F.lit("")).alias("level"),
        log_host(head).alias("host"),
        F.array_join(F.transform("lines", lambda x: strip_cr(x["line"])), "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
    )


def error_burst_records(log_lines: DataFrame, margin_minutes: int = 30) -> DataFrame:
    """Records that a host wrote during its error bursts and up to ``margin_minutes`` before and after.

    Every burst is looked up under each hour that its span touches, so records
    and bursts meet by host and hour; a record near two bursts appears with both.
    """
    margin = F.make_dt_interval(mins=F.lit(margin_minutes))
    one_hour = F.make_dt_interval(hours=F.lit(1))
    around = -(-margin_minutes // 60)
    bursts = log_error_bursts(log_lines).select(
        "hour", "host", F.explode(F.transform(F.sequence(F.lit(-around), F.lit(around)), lambda i: F.col("hour") + one_hour * i)).alias("near_hour")
    )
    records = whole_records(with_record_start(log_lines).where("start is not null")).withColumn("near_hour", floor_to_hour("logged_at"))
    in_span = (F.col("logged_at") >= F.col("hour") - margin) & (F.col("logged_at") < F.col("hour") + one_hour + margin)
    return records.join(bursts, ["host", "near_hour"]).where(in_span).select("hour", "host", "line_id", "logged_at", "level", "text")


# ---------------------------------------------------------------- reference SQL (DuckDB)

LOG_LINE_LABELS_SQL = """
SELECT line_id, CASE WHEN contains(line, 'GOOD') THEN 'GOOD' WHEN contains(line, 'BAD') THEN 'BAD' END AS label
FROM log_lines
"""

RECORD_QUALITY_SQL = """
SELECT CAST(count(*) FILTER (WHERE contains(line, 'GOOD')) AS BIGINT) AS good,
  CAST(count(*) FILTER (WHERE NOT contains(line, 'GOOD') AND contains(line, 'BAD')) AS BIGINT) AS bad
FROM log_lines
"""

LOG_QUALITY_BY_HOUR_SQL = f"""
WITH {LOG_TIMED}
SELECT date_trunc('hour', time) AS hour, host, count(*) AS n_lines,
  count(*) FILTER (WHERE label = 'GOOD') AS good, count(*) FILTER (WHERE label = 'BAD') AS bad
FROM log_t GROUP BY 1, 2
"""

LOG_LEVEL_COUNTS_SQL = f"""
WITH {LOG_TIMED}
SELECT CAST(time AS DATE) AS day, host, level, count(*) AS n FROM log_t GROUP BY 1, 2, 3
"""

_GATEWAY_TIMED = LOG_TIMED.replace("FROM log_lines", "FROM gateway_log_lines")

LOG_ERROR_BURSTS_SQL = f"""
WITH {_GATEWAY_TIMED},
h AS (
  SELECT date_trunc('hour', time) AS hour, host, count(*) FILTER (WHERE level = 'ERROR') AS n_errors
  FROM log_t WHERE host IS NOT NULL GROUP BY 1, 2
),
m AS (SELECT host, CAST(median(n_errors) AS DOUBLE) AS median_errors FROM h GROUP BY 1)
SELECT hour, host, n_errors, median_errors FROM h JOIN m USING (host) WHERE n_errors > 3 * median_errors
"""

MULTILINE_LOG_RECORDS_SQL = f"""
WITH {_GATEWAY_TIMED},
p AS (
  SELECT g.line_id, g.src_file, regexp_replace(g.line, '\\r$', '') AS line,
    max(t.line_id) OVER (PARTITION BY g.src_file ORDER BY g.line_id ROWS UNBOUNDED PRECEDING) AS start
  FROM gateway_log_lines g LEFT JOIN log_t t USING (line_id)
),
r AS (
  SELECT start AS line_id, src_file, string_agg(line, chr(10) ORDER BY line_id) AS text, count(*) AS n_lines
  FROM p WHERE start IS NOT NULL GROUP BY 1, 2
)
SELECT line_id, src_file, time AS logged_at, nullif(regexp_replace(level, '\\r$', ''), '') AS level, host, text, n_lines
FROM r JOIN log_t USING (line_id)
"""

ERROR_BURST_RECORDS_SQL = f"""
WITH b AS ({LOG_ERROR_BURSTS_SQL}), r AS ({MULTILINE_LOG_RECORDS_SQL})
SELECT b.hour, b.host, r.line_id, r.logged_at, r.level, r.text
FROM b JOIN r ON r.host = b.host AND r.logged_at >= b.hour - INTERVAL 30 MINUTE AND r.logged_at < b.hour + INTERVAL 90 MINUTE
"""
