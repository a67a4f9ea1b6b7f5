"""Command line: ``python -m tallyframe <job> <input>... <output>``.

Run it under ``spark-submit`` (or plain ``python`` for a local session).
Settings given with ``--conf`` win; otherwise the adaptive-execution and
split sizes of :mod:`tallyframe.session` are applied.

Jobs and their arguments:

  token_frequencies      <tag_lines> <out>
  credit_totals          <txn_lines> <out>
  max_sale               <txn_lines> <out>
  top_transaction        <txn_lines> <out>
  enrich_transactions    <txn_lines> <user_lines> <out>
  average_salary         <employee_lines> <out>
  poorly_rated           <movie_lines> <rating_lines> <out>
  record_quality         <log_lines> <out>
  xml_properties         <xml_files> <out>
  parse_source           <source name> <lines> <out>
  validation_report      <tables folder> <out>
  transaction_file_audit <txn_lines> <out>
  xml_property_records   <xml_files> <out>
  customer_email_clusters <user_lines> <out>
"""

from __future__ import annotations

import inspect
import json
import sys

from pyspark.sql import SparkSession

from tallyframe.plans import jobs
from tallyframe.session import apply_where_unset, default_parallelism, recommended_settings

JOBS = {
    name: fn
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
}


def main(argv: list[str]) -> int:
    """Run one job from command-line arguments; returns the process exit code."""
    if len(argv) < 2 or argv[0] not in JOBS:
        print(__doc__, file=sys.stderr)
        return 2
    fn = JOBS[argv[0]]
    expected = len(inspect.signature(fn).parameters) - 1
    if len(argv) - 1 != expected:
        print(f"{argv[0]} takes {expected} arguments", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"tallyframe-{argv[0]}").getOrCreate()
    apply_where_unset(spark, recommended_settings(default_parallelism(spark)))
    result = fn(spark, *argv[1:])
    if result is not None:
        print(json.dumps(result))
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
