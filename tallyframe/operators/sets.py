"""Set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_tagged(sources: Sequence[tuple[str, DataFrame, dict[str, Column]]]) -> DataFrame:
    """UNION ALL of inputs with different layouts, each tagged with its source name.

    Each entry is ``(tag, frame, columns)``; every frame is projected to the
    same named columns plus ``source`` and the results are stacked by name.
    """
    out = None
    for tag, frame, columns in sources:
        part = frame.select(F.lit(tag).alias("source"), *[c.alias(n) for n, c in columns.items()])
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("union_tagged needs at least one source")
    return out
