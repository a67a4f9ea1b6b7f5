"""Structured Streaming plumbing shared by the streaming jobs.

Arriving files land in a folder (any layout the parquet reader accepts);
the file source picks them up oldest first, ``files_per_batch`` files per
micro-batch, and records every file it has taken in the checkpoint. A
restarted job therefore resumes with the first file it has not processed,
and a file is never processed twice.

Results are written per micro-batch into a new folder
``<out>/<name>/batch_id=<n>/attempt=a<id>``; nothing is ever overwritten or
deleted. A batch replayed after a failure carries the same rows, and
readers take exactly one committed attempt per batch id (uncommitted
attempts hold no visible files), so output is exactly-once. For keyed
running aggregates, each batch holds the new value of every key that
changed in it; the current table is the newest value per key.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

LINE_SCHEMA = "line_id bigint, src_file string, line string"
TIMED_LINE_SCHEMA = "line_id bigint, src_file string, arrived_at timestamp_ntz, line string"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_line_stream(spark: SparkSession, landing_dir: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """Stream a folder of arriving line-table files, oldest file first.

    A file may arrive with any modification time: none is skipped for being
    older than others. For that the checkpoint remembers the names of all
    files of the last hundred years, which reaches back before time 0 (1970).
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .option("maxFileAge", "36500d")
        .parquet(landing_dir)
        .select(*[f.strip().split(" ")[0] for f in schema.split(",")])
    )


def batch_folder(out_dir: str, name: str, batch_id: int) -> str:
    """A fresh folder for one attempt at writing one micro-batch."""
    return os.path.join(out_dir, name, f"batch_id={batch_id}", f"attempt=a{uuid.uuid4().hex}")


def write_batches(out_dir: str, outputs: Callable[..., dict[str, DataFrame]]):
    """A ``foreachBatch`` function writing each named output of a micro-batch to a new folder.

    ``outputs`` takes the batch, or (to write several outputs) the batch and its id.
    """
    takes_id = outputs.__code__.co_argcount >= 2

    def write(batch: DataFrame, batch_id: int) -> None:
        if takes_id:
            # Several outputs: kept, so that the state is read and updated once for all of them.
            batch.persist()
        try:
            named = outputs(batch, batch_id) if takes_id else outputs(batch)
            for name, df in named.items():
                df.write.mode("errorifexists").parquet(batch_folder(out_dir, name, batch_id))
        finally:
            if takes_id:
                batch.unpersist()

    return write


def batch_partitions(spark: SparkSession) -> int:
    """Partitions for the shuffles and the state of a stream: one per core, or the session's number if that is smaller.

    A micro-batch holds a few files, and every partition of the state costs a
    task, a commit and a report to the driver in each batch.
    """
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(8, spark.sparkContext.defaultParallelism))


@contextmanager
def settings_held(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Set ``values`` for a while. A stream started meanwhile goes on with a copy of them."""
    before = {k: spark.conf.get(k, None) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def start(
    frame: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    outputs: Callable[..., dict[str, DataFrame]],
    mode: str = "append",
    name: str = "result",
    until_caught_up: bool = True,
    partitions: int | None = None,
    state_on_disk: bool = False,
) -> StreamingQuery:
    """Start a query that writes its micro-batches with :func:`write_batches`.

    With ``until_caught_up`` the query processes every file present now and
    stops (``availableNow``); otherwise it keeps polling for new files. Its
    shuffles and state have ``partitions`` parts (:func:`batch_partitions` if
    not given); a checkpoint keeps the number it began with.
    ``state_on_disk`` is for state that grows with the input: it lies in
    RocksDB and not in the executors' heap.
    """
    spark = frame.sparkSession
    settings = {"spark.sql.shuffle.partitions": str(partitions or batch_partitions(spark))}
    if state_on_disk:
        settings["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB
    writer = (
        frame.writeStream.outputMode(mode)
        .option("checkpointLocation", os.path.join(checkpoint_dir, name))
        .foreachBatch(write_batches(out_dir, outputs))
    )
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="10 seconds")
    with settings_held(spark, settings):
        return writer.start()


def run(queries: Sequence[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to finish, raising the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


def read_batches(spark: SparkSession, out_dir: str, name: str) -> DataFrame | None:
    """All micro-batch outputs of ``name`` with their ``batch_id``, or None before the first batch."""
    try:
        rows = spark.read.option("basePath", os.path.join(out_dir, name)).parquet(
            os.path.join(out_dir, name, "batch_id=*", "attempt=*")
        )
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise
    # A replayed batch may have two committed attempts with the same rows: keep one.
    chosen = rows.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return rows.join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt")


def read_batch(spark: SparkSession, out_dir: str, name: str, batch_id: int) -> DataFrame | None:
    """The output ``name`` of one micro-batch (one committed attempt), or None if absent."""
    folder = os.path.join(out_dir, name, f"batch_id={batch_id}")
    try:
        rows = spark.read.option("basePath", folder).parquet(os.path.join(folder, "attempt=*"))
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise
    chosen = rows.agg(F.min("attempt").alias("attempt"))
    return rows.join(chosen, "attempt", "left_semi").drop("attempt")


def latest_per_key(spark: SparkSession, out_dir: str, name: str, keys: Sequence[str], empty_schema: str) -> DataFrame:
    """Current table of a keyed running aggregate: the newest value of every key."""
    changes = read_batches(spark, out_dir, name)
    if changes is None:
        return spark.createDataFrame([], empty_schema)
    values = [c for c in changes.columns if c not in (*keys, "batch_id")]
    if not keys:
        latest = changes.agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return latest.select("_v.*")
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, "_v.*")


def appended(spark: SparkSession, out_dir: str, name: str, empty_schema: str) -> DataFrame:
    """All rows appended by an append-mode query, without the batch column."""
    rows = read_batches(spark, out_dir, name)
    if rows is None:
        return spark.createDataFrame([], empty_schema)
    return rows.drop("batch_id")
