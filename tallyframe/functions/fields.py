"""Column expressions for headerless, unquoted delimited text lines.

A raw line may end in one carriage return left over from a CRLF file; it
belongs to no field. Fields are split on a literal separator with empty
fields kept, and field numbers count from 1. Every helper returns a Spark
``Column`` so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def col(c: str | Column) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def regex_quote(text: str) -> str:
    """Escape ``text`` so a Java regular expression matches it literally."""
    return re.sub(r"([\\^$.|?*+()\[\]{}])", r"\\\1", text)


def strip_cr(line: str | Column) -> Column:
    """The line without one trailing carriage return (no regular expression per row)."""
    s = col(line)
    return F.when(s.endswith("\r"), s.substr(F.lit(1), F.length(s) - 1)).otherwise(s)


def split_fields(line: str | Column, sep: str) -> Column:
    """All fields of a line, empty ones included (``a,,b,`` has four)."""
    return F.split(strip_cr(line), regex_quote(sep), -1)


def field(fields: Column, k: int) -> Column:
    """Field ``k`` (1-based) of a split line, or null when the line is shorter."""
    return F.try_element_at(fields, F.lit(k))


def is_int32(text: str | Column) -> Column:
    """True when the text is a 32-bit signed integer written with ASCII digits.

    An optional sign, then one or more ASCII digits; checked with string
    functions rather than a regular expression, then range-checked by cast.
    """
    return is_integer_text(text, "int")


def is_integer_text(text: str | Column, type_name: str = "bigint") -> Column:
    """True when the text is an optional sign and ASCII digits that fit ``type_name``."""
    t = col(text)
    signed = t.startswith("+") | t.startswith("-")
    body = F.when(signed, t.substr(F.lit(2), F.length(t))).otherwise(t)
    digits_only = F.translate(body, "0123456789", "") == ""
    return F.coalesce((F.length(body) > 0) & digits_only & t.try_cast(type_name).isNotNull(), F.lit(False))


def to_int32(text: str | Column) -> Column:
    """The text as INT when :func:`is_int32` holds, else null."""
    t = col(text)
    return F.when(is_int32(t), t.try_cast("int"))


def is_digits(text: str | Column) -> Column:
    """True when the text is one or more ASCII digits."""
    t = col(text)
    return F.coalesce((F.length(t) > 0) & (F.translate(t, "0123456789", "") == ""), F.lit(False))


def to_date_mdy(text: str | Column) -> Column:
    """A real calendar date written ``MM-dd-yyyy`` (2, 2 and 4 digits), else null."""
    t = col(text)
    return F.when(
        t.rlike(r"\A[0-9]{2}-[0-9]{2}-[0-9]{4}\z"),
        F.try_to_date(t, "MM-dd-yyyy"),
    )


def tokens(line: str | Column, sep: str = ",") -> Column:
    """Tokens of a line split on ``sep`` the way Java's ``String.split`` does.

    Trailing empty tokens are dropped, an empty line is one empty token and a
    line holding only separators has none. Inner empty tokens are kept and
    nothing is trimmed or case-folded.
    """
    s = strip_cr(line)
    q = regex_quote(sep)
    trimmed = F.regexp_replace(s, f"(?:{q})+\\z", "")
    return (
        F.when(s == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, q, -1))
    )


def equals_ascii_ignore_case(text: str | Column, word: str) -> Column:
    """Equality that folds ASCII letters only (``crédit`` never equals ``credit``)."""
    return F.coalesce(ascii_lower(col(text)) == word.lower(), F.lit(False))


def simple_lower(text: str | Column) -> Column:
    """Lower-case by Unicode simple case mapping.

    Spark's ``lower`` follows Java's full mapping, which differs from the
    simple one in two places: capital I with dot above becomes two
    characters, and a word-final capital sigma becomes final sigma. Mapping
    those two letters first leaves ``lower`` with the simple mapping.
    """
    return F.lower(F.translate(col(text), "\u0130\u03a3", "i\u03c3"))


def ascii_lower(text: str | Column) -> Column:
    """Lower-case the ASCII letters A-Z and leave every other character alone."""
    return F.translate(col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_fields(lines: DataFrame, sep: str, keep: Sequence[str] = ("line_id", "src_file", "line")) -> DataFrame:
    """The ``keep`` columns plus ``_t`` (line without its CR), ``_f`` (its fields) and ``_n`` (field count).

    The text is split once per row. The split is produced by a one-element
    ``inline`` so that Catalyst cannot copy it into each predicate it pushes
    below this point; filters get no common-subexpression elimination, and a
    validation CASE would otherwise split the line once per branch.
    """
    cols = [c for c in keep if c in lines.columns]
    t = strip_cr("line")
    parts = F.array(F.struct(t.alias("_t"), F.split(t, regex_quote(sep), -1).alias("_f")))
    return lines.select(*cols, F.inline(parts)).withColumn("_n", F.size("_f"))


def with_computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus ``columns``, each evaluated once per row.

    Same device as :func:`with_fields`: a one-element ``inline`` keeps
    Catalyst from copying costly expressions (date parsing, regex checks)
    into every predicate that a later filter pushes below this point.
    """
    parts = F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))
    return df.select("*", F.inline(parts))


# ---------------------------------------------------------------- UTC wall-clock times
#
# Times are kept as TIMESTAMP_NTZ holding the UTC wall clock. Spark's
# timestamp_add/timestamp_diff and date_trunc apply the session time zone
# even to TIMESTAMP_NTZ (a daylight-saving gap shifts them by an hour), so
# these helpers use only zone-free pieces: date and clock fields of an NTZ
# value, and day-time interval arithmetic.

# Largest epoch second that is still a valid timestamp (9999-12-31 23:59:59).
_MAX_EPOCH_SECOND = 253402300799
_MICROS_PER_HOUR = 3_600_000_000


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_micros(wall: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a UTC wall-clock TIMESTAMP_NTZ."""
    t = col(wall)
    seconds = F.unix_date(F.to_date(t)).cast("bigint") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("bigint")


def micros_to_ntz(micros: str | Column) -> Column:
    """The UTC wall-clock TIMESTAMP_NTZ that lies ``micros`` after 1970-01-01 00:00."""
    secs = (col(micros).cast("decimal(24,0)") / 1_000_000).cast("decimal(18,6)")
    return _epoch() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


def epoch_seconds_to_utc(seconds: str | Column) -> Column:
    """Epoch seconds (text or number) as a UTC wall-clock TIMESTAMP_NTZ, null when out of range."""
    s = col(seconds).try_cast("bigint")
    return F.when(s.between(-_MAX_EPOCH_SECOND, _MAX_EPOCH_SECOND), micros_to_ntz(s * 1_000_000))


def utc_instant(wall: str | Column) -> Column:
    """A UTC wall-clock TIMESTAMP_NTZ as an instant (TIMESTAMP)."""
    return F.timestamp_micros(ntz_micros(wall))


def utc_wall(instant: str | Column) -> Column:
    """An instant (TIMESTAMP) as its UTC wall-clock TIMESTAMP_NTZ."""
    return micros_to_ntz(F.unix_micros(col(instant)))


def floor_to_hour(wall: str | Column) -> Column:
    """Start of the UTC hour of a TIMESTAMP_NTZ, as TIMESTAMP_NTZ."""
    m = ntz_micros(wall)
    return micros_to_ntz(m - F.pmod(m, F.lit(_MICROS_PER_HOUR)))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (TIMESTAMP_NTZ), truncated toward zero."""
    diff = ntz_micros(end) - ntz_micros(start)
    return F.call_function("div", diff, F.lit(1_000_000).cast("bigint"))
