"""Equi-joins on one key.

No join here forces a broadcast. The lookup side of an enrichment is always
an aggregate (one row per key), so adaptive query execution measures its
real size when that stage finishes and switches to a broadcast hash join
only when it is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``;
above it the join stays a sort-merge join. The skew-join rule splits a hot key
on the fact side only where the lookup side is a stored table, not an
aggregate of the same plan; so callers store it first (``storage.saved``). A customer directory or a movie catalogue grows
with the data, so a fixed broadcast would not hold at scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    salt_buckets: int = 1,
    salt_by: str | None = None,
) -> DataFrame:
    """Enrich every fact row with at most one lookup row (``lookup`` unique on ``on``).

    The fact row count never changes for ``how='left'``. With
    ``salt_buckets > 1`` each fact row gets a salt from a hash of ``salt_by``
    (a unique column, so the result is deterministic) and the lookup rows are
    repeated once per salt: a key holding a large share of the facts is then
    spread over ``salt_buckets`` tasks even where adaptive skew handling does
    not apply. The lookup side grows ``salt_buckets`` times, so keep it small.
    """
    if salt_buckets <= 1:
        return facts.join(lookup, on=on, how=how)
    if salt_by is None:
        raise ValueError("salting needs salt_by, a unique column of the facts")
    keys = [on] if isinstance(on, str) else list(on)
    salted_facts = facts.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_by)), F.lit(salt_buckets)).cast("int"))
    salted_lookup = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_facts.join(salted_lookup, on=[*keys, "_salt"], how=how).drop("_salt")


def shuffle_join(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "left") -> DataFrame:
    """Join two large inputs on a key; Spark picks the strategy from measured sizes."""
    return left.join(right, on=on, how=how)


def without_match(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key has no row in ``right`` (anti join)."""
    return left.join(right, on=on, how="left_anti")


def with_match(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key has a row in ``right`` (semi join)."""
    return left.join(right, on=on, how="left_semi")
