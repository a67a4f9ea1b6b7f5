"""Column expressions for service log lines.

A log line usually reads ``yyyy-MM-dd HH:mm:ss,SSS LEVEL [host] message`` with
the time in UTC. Continuation lines of stack traces carry no time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.fields import col

_TIME_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9],[0-9]{3} "
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss,SSS"


def log_time(line: str | Column) -> Column:
    """The UTC time in the first 23 characters, when followed by a space.

    Returns a TIMESTAMP_NTZ, or null for a line without a valid time.
    """
    s = col(line)
    valid = F.coalesce(
        s.rlike(_TIME_SHAPE) & F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd").isNotNull(),
        F.lit(False),
    )
    return F.when(valid, F.to_timestamp_ntz(F.substring(s, 1, 23), F.lit(_TIME_FORMAT)))


def log_level(line: str | Column) -> Column:
    """The space-delimited word right after the time (call only on timed lines)."""
    return F.substring_index(F.substring(col(line), 25, 1 << 30), " ", 1)


def log_host(line: str | Column) -> Column:
    """Text between the first ``[`` after the time and the next ``]``."""
    rest = F.substring(col(line), 24, 1 << 30)
    after = F.substring(rest, F.instr(rest, "[") + 1, 1 << 30)
    return F.when(
        (F.instr(rest, "[") > 0) & (F.instr(after, "]") > 0),
        F.substring(after, 1, F.instr(after, "]") - 1),
    )


def first_marker_label(line: str | Column, rules: list[tuple[str, str]]) -> Column:
    """Label of the first ``(marker, label)`` rule whose marker the line contains.

    Matching is a case-sensitive substring test; no match gives null.
    """
    s = col(line)
    expr = None
    for marker, label in rules:
        cond = F.instr(s, marker) > 0
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
