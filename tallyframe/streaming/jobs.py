"""Streaming versions of the jobs: results kept current while files arrive.

Each ``*_stream`` function starts the query (or queries) over a landing
folder of arriving line-table files and, by default, runs until every file
present has been processed. Calling it again with the same ``checkpoint_dir``
continues with the files that arrived since. The matching ``*_result``
function reads the current result table from ``out_dir``.

The running aggregates use Spark's state store (update mode), so per-batch
work is proportional to the batch, not to the history. Rejected lines go to
``<out>/_quarantine`` through a second query on the same landing folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.fields import floor_to_hour, utc_instant, utc_wall
from tallyframe.plans import logs, movies, sessions, tags, transactions
from tallyframe.plans.parsing import ok_rows, parse_ratings_full, parse_transactions_full
from tallyframe.plans.sql_parts import TXN_PARSED
from tallyframe.plans.upserts import (
    reduce_movies,
    reduce_transactions,
    reduce_users,
    transaction_rows,
    usable_movie_rows,
    usable_user_rows,
)
from tallyframe.streaming.runtime import (
    LINE_SCHEMA,
    TIMED_LINE_SCHEMA,
    appended,
    batch_partitions,
    latest_per_key,
    read_batch,
    read_batches,
    read_line_stream,
    run,
    settings_held,
    start,
)

QUARANTINE = "_quarantine"


def _frozen(df: DataFrame, key: str) -> DataFrame:
    """Materialise a static input once, when the job starts (reliable checkpoint), for joins on ``key``.

    It is dealt and sorted by ``key`` as the micro-batches are, so each batch
    is merged with it where it lies. A broadcast would send the whole of it
    through the driver again for every batch.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("streaming jobs need spark.checkpoint.dir for their static inputs")
        spark.sparkContext.setCheckpointDir(configured)
    dealt = df.repartition(batch_partitions(spark), key).sortWithinPartitions(key)
    # An adaptive plan doesn't tell how its rows are dealt, and each join would deal them again.
    with settings_held(spark, {"spark.sql.adaptive.enabled": "false"}):
        return dealt.checkpoint(eager=True).hint("merge")


def _same(df: DataFrame) -> dict[str, DataFrame]:
    return {"result": df}


def _quarantine_query(rejects: DataFrame, out_dir: str, checkpoint_dir: str, until_caught_up: bool):
    return start(rejects, out_dir, checkpoint_dir, lambda b: {QUARANTINE: b}, "append", QUARANTINE, until_caught_up)


# ---------------------------------------------------------------- running token counts


def token_frequencies_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1, until_caught_up: bool = True
) -> None:
    """Keep token counts current as tag files arrive."""
    lines = read_line_stream(spark, landing_dir, LINE_SCHEMA, files_per_batch)
    q = start(tags.token_frequencies(lines), out_dir, checkpoint_dir, _same, "update", "result", until_caught_up)
    if until_caught_up:
        run([q])


def token_frequencies_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current token counts."""
    return latest_per_key(spark, out_dir, "result", ["token"], "token string, n bigint")


# ---------------------------------------------------------------- running credit totals


def credit_totals_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1, until_caught_up: bool = True
) -> None:
    """Keep per-city credit totals current as transaction files arrive; rejects go to quarantine."""
    lines = read_line_stream(spark, landing_dir, LINE_SCHEMA, files_per_batch)
    totals = start(transactions.credit_totals(lines), out_dir, checkpoint_dir, _same, "update", "result", until_caught_up)
    rejects = _quarantine_query(transactions.credit_totals_rejects(lines), out_dir, checkpoint_dir, until_caught_up)
    if until_caught_up:
        run([totals, rejects])


def credit_totals_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current credit totals per city."""
    return latest_per_key(spark, out_dir, "result", ["city"], "city string, total bigint")


# ---------------------------------------------------------------- running record quality


def record_quality_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1, until_caught_up: bool = True
) -> None:
    """Keep the GOOD and BAD line counts current as log files arrive."""
    lines = read_line_stream(spark, landing_dir, TIMED_LINE_SCHEMA, files_per_batch)
    q = start(logs.record_quality(lines), out_dir, checkpoint_dir, _same, "update", "result", until_caught_up)
    if until_caught_up:
        run([q])


def record_quality_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current GOOD and BAD counts (zero before any batch)."""
    current = latest_per_key(spark, out_dir, "result", [], "good bigint, bad bigint")
    zero = spark.createDataFrame([(0, 0)], "good bigint, bad bigint")
    # Before the first batch the counts are zero.
    return current.unionByName(zero).agg(F.max("good").alias("good"), F.max("bad").alias("bad"))


# ---------------------------------------------------------------- poorly rated movies


def poorly_rated_stream(
    spark: SparkSession,
    landing_dir: str,
    movie_lines: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    more_than: int = 10,
    until_caught_up: bool = True,
) -> None:
    """Movies with more than ``more_than`` ratings of '1', with the catalogue read at start."""
    genres = _frozen(movies.current_genre_strings(movie_lines), "movie_id")
    lines = read_line_stream(spark, landing_dir, TIMED_LINE_SCHEMA, files_per_batch)
    counts = movies.poorly_rated_counts(lines, more_than).select("movie_id")

    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        return {"result": movies.with_genre_report(batch, genres)}

    q = start(counts, out_dir, checkpoint_dir, outputs, "update", "result", until_caught_up)
    rejects = _quarantine_query(movies.rating_rejects(lines), out_dir, checkpoint_dir, until_caught_up)
    if until_caught_up:
        run([q, rejects])


def poorly_rated_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current poorly rated movies with their genre strings."""
    return latest_per_key(spark, out_dir, "result", ["movie_id"], "movie_id string, genre string, report string")


# ---------------------------------------------------------------- enrichment


def enriched_transactions_stream(
    spark: SparkSession,
    landing_dir: str,
    user_lines: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    until_caught_up: bool = True,
) -> None:
    """Append each arriving transaction with its customer's address (directory read at start).

    Unusable directory lines of that snapshot are set aside once per start in
    ``<out>/_quarantine_directory``; rejected transaction lines stream into
    ``<out>/_quarantine``.
    """
    directory = _frozen(transactions.directory_addresses(user_lines), "cust_id")
    snapshot = os.path.join(out_dir, "_quarantine_directory", f"start=a{uuid.uuid4().hex}")
    transactions.user_rejects(user_lines).write.mode("errorifexists").parquet(snapshot)
    lines = read_line_stream(spark, landing_dir, LINE_SCHEMA, files_per_batch)
    enriched = transactions.enrich_with_directory(lines, directory)
    q = start(enriched, out_dir, checkpoint_dir, _same, "append", "result", until_caught_up)
    rejects = _quarantine_query(transactions.short_line_rejects(lines, 5), out_dir, checkpoint_dir, until_caught_up)
    if until_caught_up:
        run([q, rejects])


def enriched_transactions_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """All enriched transaction rows appended so far."""
    schema = "line_id bigint, cust_id string, amount string, product string, address string, report string"
    return appended(spark, out_dir, "result", schema)


# ---------------------------------------------------------------- first delivery of each transaction

_DEDUP_FIELDS = ["line_id", "txn_date", "cust_id", "amount", "product", "city", "pay_type"]
_DEDUP_OUT = "txn_id string, line_id bigint, txn_date date, cust_id string, amount int, product string, city string, pay_type string"


def _previous_high_water(spark: SparkSession, out_dir: str, batch_id: int):
    """Largest ok line_id of all batches before ``batch_id`` (None for the first batch).

    Every batch records the running mark, so reading the previous batch's
    record is enough; older records are scanned only if that one is missing.
    """
    if batch_id == 0:
        return None
    previous = read_batch(spark, out_dir, "_progress", batch_id - 1)
    if previous is None:
        previous = read_batches(spark, out_dir, "_progress")
        if previous is None:
            return None
        previous = previous.where(F.col("batch_id") < batch_id)
    return previous.agg(F.max("last_line")).collect()[0][0]


def transaction_dedup_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1, until_caught_up: bool = True
) -> None:
    """Append every txn_id once, from its first ok line, as files arrive in line order.

    The state store keeps, per txn_id, its first ok line (``min_by`` on
    line_id, combined map-side, so an id with a huge share of the lines costs
    one partial row per task) and its last line_id. Files are taken oldest
    first and line ids grow with arrival, so an id is new in a batch exactly
    when its first line is newer than every ok line of earlier batches; each
    batch records that high-water mark in ``<out>/_progress``.
    """
    lines = read_line_stream(spark, landing_dir, LINE_SCHEMA, files_per_batch)
    ok = ok_rows(parse_transactions_full(lines))
    firsts = ok.groupBy("txn_id").agg(
        F.min_by(F.struct(*_DEDUP_FIELDS), F.col("line_id")).alias("first"), F.max("line_id").alias("last_line")
    )

    def outputs(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        mark = _previous_high_water(batch.sparkSession, out_dir, batch_id)
        new = batch if mark is None else batch.where(F.col("first.line_id") > F.lit(mark))
        high = batch.agg(F.max("last_line").alias("last_line"))
        if mark is not None:
            high = high.select(F.greatest(F.col("last_line"), F.lit(mark)).alias("last_line"))
        return {"result": new.select("txn_id", *[F.col(f"first.{c}").alias(c) for c in _DEDUP_FIELDS]), "_progress": high}

    q = start(firsts, out_dir, checkpoint_dir, outputs, "update", "result", until_caught_up, state_on_disk=True)
    if until_caught_up:
        run([q])


def transaction_dedup_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """All first deliveries emitted so far."""
    return appended(spark, out_dir, "result", _DEDUP_OUT)


# ---------------------------------------------------------------- event-time windows


def log_quality_windows(lines: DataFrame, allowed_lateness: str = "2 hours") -> DataFrame:
    """Hourly GOOD/BAD counts by the time written in each line, with a lateness allowance."""
    timed = logs.timed_lines(lines).withColumn("event_time", utc_instant("time"))
    return (
        timed.withWatermark("event_time", allowed_lateness)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("label") == "GOOD").alias("good"),
            F.count_if(F.col("label") == "BAD").alias("bad"),
        )
        .select(utc_wall(F.col("window.start")).alias("window_start"), "n_lines", "good", "bad")
    )


def windowed_log_quality_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1, until_caught_up: bool = True
) -> None:
    """Write each hour once the event time seen has passed its end by the allowance."""
    lines = read_line_stream(spark, landing_dir, TIMED_LINE_SCHEMA, files_per_batch)
    # A few open hours are all the state there is, however many lines arrive.
    q = start(log_quality_windows(lines), out_dir, checkpoint_dir, _same, "append", "result", until_caught_up, partitions=1)
    if until_caught_up:
        run([q])


def windowed_log_quality_result(spark: SparkSession, out_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Final hours; with ``landing_dir`` also the hours still open when the input ended.

    Open hours are counted from every line of those hours (a batch aggregate
    over the hours after the last final one), which lies within the allowed
    range: at least the on-time lines and at most all lines of the hour.
    """
    final = appended(spark, out_dir, "result", "window_start timestamp_ntz, n_lines bigint, good bigint, bad bigint")
    if landing_dir is None:
        return final
    last = final.agg(F.max("window_start")).collect()[0][0]
    timed = logs.timed_lines(spark.read.schema(TIMED_LINE_SCHEMA).parquet(landing_dir))
    pending = timed.withColumn("window_start", floor_to_hour("time"))
    if last is not None:
        # Through text, so the wall-clock value is not shifted by the session zone.
        pending = pending.where(F.col("window_start") > F.lit(last.isoformat(sep=" ")).cast("timestamp_ntz"))
    pending = (
        pending.groupBy("window_start")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("label") == "GOOD").alias("good"),
            F.count_if(F.col("label") == "BAD").alias("bad"),
        )
    )
    return final.unionByName(pending)


def movie_rating_windows(lines: DataFrame, allowed_lateness: str = "1 day") -> DataFrame:
    """Daily rating counts per movie by rating time, with a lateness allowance."""
    ok = ok_rows(parse_ratings_full(lines)).withColumn("event_time", utc_instant("rated_at"))
    return (
        ok.withWatermark("event_time", allowed_lateness)
        .groupBy(F.window("event_time", "1 day"), "movie_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.count_if(F.col("rating") == movies.POOR_RATING).alias("n_ones"))
        .select(F.to_date(utc_wall(F.col("window.start"))).alias("day"), "movie_id", "n_ratings", "n_ones")
    )


def windowed_movie_ratings_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1, until_caught_up: bool = True
) -> None:
    """Write each day's rating counts per movie once event time passes its end by the allowance."""
    lines = read_line_stream(spark, landing_dir, TIMED_LINE_SCHEMA, files_per_batch)
    q = start(movie_rating_windows(lines), out_dir, checkpoint_dir, _same, "append", "result", until_caught_up)
    if until_caught_up:
        run([q])


def windowed_movie_ratings_result(spark: SparkSession, out_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Final days; with ``landing_dir`` also the days still open when the input ended."""
    final = appended(spark, out_dir, "result", "day date, movie_id string, n_ratings bigint, n_ones bigint")
    if landing_dir is None:
        return final
    last = final.agg(F.max("day")).collect()[0][0]
    ok = ok_rows(parse_ratings_full(spark.read.schema(TIMED_LINE_SCHEMA).parquet(landing_dir)))
    pending = ok.withColumn("day", F.to_date("rated_at"))
    if last is not None:
        pending = pending.where(F.col("day") > F.lit(last))
    pending = (
        pending.groupBy("day", "movie_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.count_if(F.col("rating") == movies.POOR_RATING).alias("n_ones"))
    )
    return final.unionByName(pending)


# ---------------------------------------------------------------- sessions

EVENT_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint"
_SESSION_SCHEMA = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, n_events bigint"


def session_windows(events: DataFrame, gap_seconds: int = sessions.GAP_SECONDS, allowed_lateness: str = "1 day 1 second") -> DataFrame:
    """Finished user sessions of a stream of events; a repeated delivery counts once.

    An event exactly as late as the allowance is already dropped, so the
    default, which takes events up to a day late, is a second longer.
    """
    timed = events.where("user_id is not null and ts is not null").select("event_id", "user_id", utc_instant("ts").alias("event_time"))
    return (
        timed.withWatermark("event_time", allowed_lateness)
        .dropDuplicates(["event_id", "user_id", "event_time"])
        .groupBy("user_id", F.session_window("event_time", f"{gap_seconds} seconds"))
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("n_events"))
        .select("user_id", utc_wall("first").alias("session_start"), utc_wall("last").alias("session_end"), "n_events")
    )


def user_sessions_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1, until_caught_up: bool = True
) -> None:
    """Write each session once no event that may still arrive can belong to it."""
    events = read_line_stream(spark, landing_dir, EVENT_SCHEMA, files_per_batch)
    q = start(session_windows(events), out_dir, checkpoint_dir, _same, "append", "result", until_caught_up)
    if until_caught_up:
        run([q])


def user_sessions_result(spark: SparkSession, out_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Finished sessions; with ``landing_dir`` also those still open when the input ended."""
    final = appended(spark, out_dir, "result", _SESSION_SCHEMA)
    if landing_dir is None:
        return final
    closed = final.groupBy("user_id").agg(F.max("session_end").alias("closed"))
    gap = F.make_dt_interval(secs=F.lit(sessions.GAP_SECONDS))
    events = spark.read.schema(EVENT_SCHEMA).parquet(landing_dir).join(closed, "user_id", "left")
    return final.unionByName(sessions.user_sessions(events.where(F.col("closed").isNull() | (F.col("ts") > F.col("closed") + gap))))


# ---------------------------------------------------------------- keyed upserts

_UPSERTS = {
    "transactions": ("txn_id", LINE_SCHEMA, transaction_rows, reduce_transactions),
    "users": ("cust_id", LINE_SCHEMA, usable_user_rows, reduce_users),
    "movies": ("movie_id", LINE_SCHEMA, usable_movie_rows, reduce_movies),
}


def upsert_stream(
    spark: SparkSession,
    kind: str,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    until_caught_up: bool = True,
) -> None:
    """Merge each arriving file into a table keyed by id; later lines replace earlier ones.

    ``kind`` is ``transactions``, ``users`` or ``movies``. The keyed state
    (latest row and version count) lives in the state store; every batch
    writes the new rows of the keys it changed. Unusable lines go to the
    quarantine output.
    """
    key, schema, usable, reduce = _UPSERTS[kind]
    lines = read_line_stream(spark, landing_dir, schema, files_per_batch)
    state = start(reduce(usable(lines)), out_dir, checkpoint_dir, _same, "update", "result", until_caught_up)
    rejects = _quarantine_query(_unusable(kind, lines), out_dir, checkpoint_dir, until_caught_up)
    if until_caught_up:
        run([state, rejects])


def _unusable(kind: str, lines: DataFrame) -> DataFrame:
    if kind == "transactions":
        parsed = parse_transactions_full(lines)
        return parsed.where(F.col("status") != "ok").select("line_id", "src_file", "line", "status")
    if kind == "users":
        return transactions.user_rejects(lines)
    return movies.movie_rejects(lines)


def upsert_result(spark: SparkSession, kind: str, out_dir: str) -> DataFrame:
    """Current keyed table of an upsert stream (``transactions``, ``users`` or ``movies``)."""
    key = _UPSERTS[kind][0]
    schemas = {
        "transactions": "txn_id string, txn_date date, cust_id string, amount int, product string, city string, pay_type string, line_id bigint, n_versions bigint",
        "users": "cust_id string, email string, name string, line_id bigint, n_versions bigint",
        "movies": "movie_id string, title string, genres string, line_id bigint, n_versions bigint",
    }
    cur = latest_per_key(spark, out_dir, "result", [key], schemas[kind])
    return cur.select(*[f.strip().split(" ")[0] for f in schemas[kind].split(",")])



# ---------------------------------------------------------------- reference SQL (DuckDB)

FIRST_TRANSACTION_DELIVERY_SQL = f"""
WITH {TXN_PARSED}
SELECT txn_id, line_id, txn_date, cust_id, amount, product, city, pay_type FROM txn_p WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY line_id) = 1
"""
