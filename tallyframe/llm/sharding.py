"""Equal-sized shards by histogram sort.

Rows are ordered by a 64-bit key, and shards are key ranges whose byte totals
are nearly equal. The ranges' boundaries are found without sorting: each
round counts the exact bytes between evenly spaced probe keys on every
partition, adds them up, and narrows each boundary to the gap between two
probes that holds it, until all are within tolerance. Only then do rows move,
once, to their shards.

A round brings at most ``shards * PROBES`` sums to the driver, whatever the
number of rows.
"""

from __future__ import annotations

import bisect
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.storage import saved

PROBES = 1 << 10
TOLERANCE = 0.001
ROWS_TOGETHER = 500_000
_KEY_BITS = 62


def text_key(text: Column, row_id: Column) -> Column:
    """A 62-bit sort key that puts equal texts side by side: the text's CRC-32, then a hash of the row's id."""
    low = F.xxhash64(row_id).bitwiseAND(F.lit((1 << 30) - 1))
    return F.shiftleft(F.crc32(F.coalesce(text, F.lit(""))), 30).bitwiseOR(low)


def _nested(key: Column, bounds: list[int], first: int) -> Column:
    """How many of the sorted ``bounds`` are at or below ``key``, plus ``first``, by halving."""
    if not bounds:
        return F.lit(first)
    half = len(bounds) // 2
    above = _nested(key, bounds[half + 1 :], first + half + 1)
    return F.when(key < bounds[half], _nested(key, bounds[:half], first)).otherwise(above)


def splitters(sized: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """The ``shards - 1`` keys at which the shards after the first begin.

    ``sized`` has ``key`` (0 to 2^62 - 1) and ``size``. The bytes below each
    key are within ``tolerance`` of a shard from its exact share, unless one
    key alone holds more than that.
    """
    total = sized.agg(F.sum("size")).first()[0] or 0
    targets = [total * i / shards for i in range(1, shards)]
    # Each boundary lies in [low, high); below[i] are the exact bytes below low.
    low, high, below = [0] * len(targets), [1 << _KEY_BITS] * len(targets), [0] * len(targets)
    best = [(abs(t), 0) for t in targets]
    open_ones = [i for i, t in enumerate(targets) if best[i][0] > tolerance * total / shards]
    while open_ones:
        gaps = sorted({(low[i], high[i]) for i in open_ones})
        gap = _nested(F.col("key"), [g[0] for g in gaps[1:]], 0)
        starts, widths = F.array(*[F.lit(g[0]) for g in gaps]), F.array(*[F.lit(max(1, -(-(g[1] - g[0]) // PROBES))) for g in gaps])
        inside = F.lit(False)
        for begin, end in gaps:
            inside = inside | F.col("key").between(begin, end - 1)
        counted = (
            sized.where(inside)
            .withColumn("gap", gap)
            .withColumn("probe", F.floor((F.col("key") - starts[F.col("gap")]) / widths[F.col("gap")]))
            .groupBy("gap", "probe")
            .agg(F.sum("size").alias("size"))
            .collect()
        )
        sums: dict[int, dict[int, int]] = {}
        for row in counted:
            sums.setdefault(row["gap"], {})[row["probe"]] = row["size"]
        still = []
        for i in open_ones:
            number = gaps.index((low[i], high[i]))
            width = max(1, -(-(high[i] - low[i]) // PROBES))
            filled = sorted(sums.get(number, {}).items())
            reached = list(accumulate((s for _, s in filled), initial=below[i]))
            at = bisect.bisect_right(reached, targets[i]) - 1
            base = low[i]
            for place in (at, at + 1):
                if place < len(reached):
                    edge = base + filled[place - 1][0] * width + width if place else base
                    best[i] = min(best[i], (abs(reached[place] - targets[i]), edge))
            if at < len(filled):
                low[i], below[i] = base + filled[at][0] * width, reached[at]
                high[i] = min(high[i], low[i] + width)
            if best[i][0] > tolerance * total / shards and high[i] - low[i] > 1 and at < len(filled):
                still.append(i)
        open_ones = still
    return sorted(edge for _, edge in best)


def shard_of(key: Column, bounds: list[int]) -> Column:
    """The number of the shard whose key range holds ``key``."""
    return _nested(key, bounds, 0).cast("int")


def with_slots(sharded: DataFrame, row_id: str = "doc_id", rows_together: int = ROWS_TOGETHER) -> DataFrame:
    """Add ``slot``: each shard's rows numbered from 0 without gaps.

    A shard is numbered in parts of about ``rows_together`` rows, so no task
    has to hold a whole shard. Parts are picked by a hash of all columns but
    the key's, which also splits a key that many rows share.
    """
    rows = sharded.count()
    shards = max(1, sharded.agg(F.countDistinct("shard")).first()[0])
    parts = -(-rows // (shards * rows_together)) or 1
    part = F.pmod(F.xxhash64(F.lit(7), F.col(row_id), F.col("key")), F.lit(parts))
    rows_in = sharded.withColumn("part", part)
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows_in.groupBy("shard", "part").count()
    offsets = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    order = Window.partitionBy("shard", "part").orderBy("key", row_id)
    numbered = rows_in.withColumn("in_part", F.row_number().over(order) - 1)
    return numbered.join(offsets, ["shard", "part"]).withColumn("slot", F.col("offset") + F.col("in_part")).drop("part", "offset", "in_part")


def sharded_texts(documents: DataFrame, shards: int, id_column: str = "doc_id") -> DataFrame:
    """Every document's place: ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 length plus 16 (null counts as empty). Shards
    have nearly equal total sizes, and equal texts share a shard unless they
    are too many for it. Repeated rows and rows without an id get places of
    their own; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    sized = saved(
        documents.select(
            id_column,
            (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            text_key(F.col("text"), F.col(id_column)).alias("key"),
        )
    )
    bounds = splitters(sized, shards)
    return with_slots(sized.withColumn("shard", shard_of(F.col("key"), bounds)), id_column).drop("key")
