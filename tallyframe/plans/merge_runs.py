"""A transaction table that grows run by run as batches of files are merged into it.

The table lives in one folder:

- ``rows/part=<name>``: what one run adds, a row for each ``txn_id``;
- ``set_aside/part=<name>``: lines of that run that aren't valid transactions;
- ``merged_files``: the files merged so far, with their run and part.

A run counts once its files are listed in ``merged_files``, by one small write
after everything else. A run that was stopped leaves only parts that nothing
refers to, and is done anew. Listed files are never merged again. So merging
can stop at any time and go on later, and a run costs as much as its own files
however large the table has become: rows of one key are brought together when
the table is read.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans.parsing import ok_rows, parse_transactions_full, quarantine
from tallyframe.plans.upserts import TXN_FIELDS, TXN_STATE_COLUMNS, reduce_transactions

_MERGED = "src_file STRING, run_no BIGINT, part STRING"


class TransactionTable:
    """The transaction table in ``folder``, which all executors must share. Only one process may merge at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        spark.createDataFrame([], _MERGED).write.mode("ignore").parquet(f"{self.folder}/merged_files")

    def merged_files(self) -> DataFrame:
        """Files merged so far: ``src_file``, ``run_no``, ``part``."""
        return self.spark.read.schema(_MERGED).parquet(f"{self.folder}/merged_files")

    def merge(self, txn_lines: DataFrame, run_no: int, files: Iterable[str]) -> None:
        """Merge the lines of ``files`` as run ``run_no``. Files merged before are left out."""
        self._merge_new(txn_lines, run_no, set(files) - self._merged_names())

    def merge_planned(self, txn_lines: DataFrame, plan: DataFrame) -> None:
        """Merge the runs of ``plan`` (``run_no``, ``src_file``) in ascending order, starting with the first unfinished one.

        A file named more than once belongs to the first run that names it.
        Entries without a run or a file are ignored. The plan has a row for
        each file, not each line, and is read by the driver as a whole.
        """
        first = plan.where("run_no is not null and src_file is not null").groupBy("src_file").agg(F.min("run_no").alias("run_no"))
        merged = self._merged_names()
        runs = defaultdict(set)
        for row in first.collect():
            if row.src_file not in merged:
                runs[row.run_no].add(row.src_file)
        for run_no in sorted(runs):
            self._merge_new(txn_lines, run_no, runs[run_no])

    def _merged_names(self) -> set[str]:
        return {row.src_file for row in self.merged_files().select("src_file").collect()}

    def _merge_new(self, txn_lines: DataFrame, run_no: int, files: set[str]) -> None:
        if not files:
            return
        part = f"run-{uuid.uuid4().hex}"
        parsed = parse_transactions_full(txn_lines.where(F.col("src_file").isin(sorted(files))))
        reduce_transactions(ok_rows(parsed)).select(*TXN_STATE_COLUMNS).write.parquet(f"{self.folder}/rows/part={part}")
        quarantine(parsed).write.parquet(f"{self.folder}/set_aside/part={part}")
        merged = self.spark.createDataFrame([(name, run_no, part) for name in sorted(files)], _MERGED)
        merged.coalesce(1).write.mode("append").parquet(f"{self.folder}/merged_files")

    def _finished(self, kind: str) -> DataFrame:
        """Stored rows of finished runs with their ``run_no``. There must be one."""
        # One row per run.
        runs = F.broadcast(self.merged_files().select("part", "run_no").distinct())
        return self.spark.read.parquet(f"{self.folder}/{kind}").join(runs, "part").drop("part")

    def current(self) -> DataFrame:
        """One row per ``txn_id``: its merged valid line with the largest ``line_id``, whichever run brought it.

        ``n_versions`` counts the merged valid lines of the transaction,
        ``first_run`` is the first run that brought one, and ``last_run`` the
        run that brought the line shown. At least one run must be finished.
        """
        latest = F.max_by(F.struct(*TXN_FIELDS, F.col("run_no").alias("last_run")), "line_id").alias("latest")
        merged = self._finished("rows").groupBy("txn_id").agg(latest, F.sum("n_versions").alias("n_versions"), F.min("run_no").alias("first_run"))
        return merged.select("txn_id", *[f"latest.{name}" for name in TXN_FIELDS], "n_versions", "first_run", "latest.last_run")

    def set_aside(self) -> DataFrame:
        """Merged lines that aren't valid transactions, with the reason as ``status`` and their ``run_no``."""
        return self._finished("set_aside")
