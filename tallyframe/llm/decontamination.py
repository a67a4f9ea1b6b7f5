"""Benchmark passages inside training documents, found by winnowing.

The benchmark's word runs and the documents' word runs are hashed
(``GRAM`` words each); of every few neighbouring hashes only the smallest is
kept as a fingerprint. Two texts that share ``window`` consecutive words
always keep a common fingerprint there, so joining the fingerprints misses
no shared window. Each hit is then extended word by word to the whole shared
run, and only runs of at least ``window`` words count.

The benchmark is the small side. It is handed to the tasks in blocks of at
most ``block_words`` words, so memory is bounded for any benchmark, and
documents are never shuffled. A benchmark of one block (all but the largest)
takes a single pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tallyframe.llm.text_arrays import Splitter, Texts, texts_of, window_hashes
from tallyframe.storage import saved

WINDOW = 10
GRAM = 5
BLOCK_WORDS = 2_000_000

#: Words are runs of letters, digits and non-ASCII characters, in any ASCII case.
WORDS = Splitter(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), fold_case=True)


def fingerprints(hashes: np.ndarray, gram: int, neighbours: int) -> np.ndarray:
    """Positions of the smallest ``gram``-word hash among every ``neighbours`` in a row."""
    grams = window_hashes(hashes, gram)
    if len(grams) <= neighbours:
        return np.flatnonzero(grams == grams.min()) if len(grams) else np.zeros(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(grams, neighbours).argmin(axis=1)
    return np.unique(least + np.arange(len(least)))


class BenchmarkBlock:
    """Fingerprints of some benchmark items, by length: most have ``GRAM`` words, those of short items the whole item."""

    def __init__(self, items: list[tuple[int | None, np.ndarray]], window: int):
        self.window = window
        self.items = [i for i, _ in items]
        self.words = np.concatenate([h for _, h in items]) if items else np.zeros(0, np.uint64)
        self.first = np.concatenate(([0], np.cumsum([len(h) for _, h in items]))).astype(np.int64)
        found: dict[int, list[np.ndarray]] = {}
        for (_, hashes), at in zip(items, self.first, strict=False):
            gram = GRAM if len(hashes) >= window else len(hashes)
            kept = fingerprints(hashes, gram, window - GRAM + 1) if len(hashes) >= window else np.zeros(1, np.int64)
            found.setdefault(gram if len(hashes) >= window else -gram, []).append(kept + at)
        self.index = {}
        for kind, places in found.items():
            where = np.concatenate(places)
            prints = np.array([window_hashes(self.words[p : p + abs(kind)], abs(kind))[0] for p in where], np.uint64)
            order = np.argsort(prints, kind="stable")
            self.index[kind] = prints[order], where[order]

    def shared(self, hashes: np.ndarray) -> tuple[list[tuple[int, int]], set[int]]:
        """Word ranges of a text that lie in this block's windows, and the numbers of the items they come from."""
        spans: set[tuple[int, int]] = set()
        items: set[int] = set()
        for kind, (prints, where) in self.index.items():
            gram = abs(kind)
            grams = window_hashes(hashes, gram)
            if kind > 0:
                at = fingerprints(hashes, gram, self.window - GRAM + 1) if len(hashes) >= self.window else np.zeros(0, np.int64)
            else:
                at = np.arange(len(grams))
            low = np.searchsorted(prints, grams[at], "left")
            high = np.searchsorted(prints, grams[at], "right")
            reached: dict[int, int] = {}
            for i in np.flatnonzero(high > low):
                for place in where[low[i] : high[i]].tolist():
                    begin, end, item = self._extended(hashes, int(at[i]), place, gram, reached)
                    if end - begin >= (self.window if kind > 0 else gram):
                        spans.add((begin, end))
                        items.add(item)
        return sorted(spans), items

    def _extended(self, hashes: np.ndarray, at: int, place: int, gram: int, reached: dict[int, int]) -> tuple[int, int, int]:
        """The whole run of equal words around a hit. ``reached`` has the end of the last run of each alignment."""
        item = int(np.searchsorted(self.first, place, "right")) - 1
        if reached.get(place - at, -1) >= at + gram:
            return 0, 0, item
        before = min(at, place - int(self.first[item]))
        after = min(len(hashes) - at, int(self.first[item + 1]) - place)
        left = np.flatnonzero(hashes[at - before : at][::-1] != self.words[place - before : place][::-1])
        right = np.flatnonzero(hashes[at : at + after] != self.words[place : place + after])
        begin = at - (int(left[0]) if len(left) else before)
        end = at + (int(right[0]) if len(right) else after)
        reached[place - at] = end
        return begin, end, item


def _blocks(benchmark: DataFrame, window: int, block_words: int) -> Iterator[BenchmarkBlock]:
    """The benchmark in blocks; a longer item fills a block of its own."""
    items: list[tuple[int | None, np.ndarray]] = []
    size = 0
    for row in benchmark.select("item_id", "text").where(F.col("text").isNotNull()).toLocalIterator():
        hashes = WORDS.split(next(texts_of(pa.array([row.text])))).hashes
        if size and size + len(hashes) > block_words:
            yield BenchmarkBlock(items, window)
            items, size = [], 0
        if len(hashes):
            items.append((row.item_id, hashes))
            size += len(hashes)
    yield BenchmarkBlock(items, window)


_FOUND = StructType(
    [
        StructField("n_words", LongType()),
        StructField("hit_begins", ArrayType(LongType())),
        StructField("hit_ends", ArrayType(LongType())),
        StructField("items", ArrayType(LongType())),
    ]
)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((begin, end))
    return out


def _lists(values: list[list[int]]) -> pa.Array:
    return pa.array(values, pa.list_(pa.int64()))


def _scan(texts: Texts, block: BenchmarkBlock, earlier: tuple[list, list, list] | None) -> tuple[list[list[int]], ...]:
    words = WORDS.split(texts)
    rows: tuple[list[list[int]], ...] = ([], [], [], [])
    for i in range(texts.count):
        spans, numbers = block.shared(words.hashes[words.first[i] : words.first[i + 1]])
        items = {block.items[n] for n in numbers} - {None}
        if earlier:
            begins, ends, before = (x[texts.first + i] for x in earlier)
            spans, items = [*spans, *zip(begins, ends, strict=True)], items | set(before)
        spans = _merged(spans)
        for out, value in zip(rows, (int(words.first[i + 1] - words.first[i]), [b for b, _ in spans], [e for _, e in spans], sorted(items)), strict=True):
            out.append(value)
    return rows


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``documents`` with what each text shares with the benchmark.

    Adds ``n_words``, the word ranges inside benchmark windows (``hit_begins``
    and ``hit_ends``, merged and in order, counted from 0) and ``items`` (the
    distinct ``item_id`` values found, sorted). A window is ``window``
    consecutive words of an item, or the whole of a shorter one. Items
    without text or words match nothing; one without an id marks words but
    isn't listed. Null and empty texts have no words. Every document row
    gives one row; input columns with the added names are replaced.
    """
    if window < GRAM:
        raise ValueError(f"a window has {GRAM} words or more")
    names = _FOUND.fieldNames()
    rows, first = documents.drop(*names), True
    schema = StructType([*rows.schema, *_FOUND])
    text_at = rows.columns.index("text")
    width = len(rows.columns)
    context = documents.sparkSession.sparkContext
    for block in _blocks(benchmark, window, block_words):
        shipped = context.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shipped=shipped, first=first) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                earlier = None if first else tuple(batch.column(width + i).to_pylist() for i in (1, 2, 3))
                parts = [_scan(t, shipped.value, earlier) for t in texts_of(batch.column(text_at))]
                if parts:
                    n_words, *lists = ([x for p in parts for x in p[i]] for i in range(4))
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns[:width], pa.array(n_words, pa.int64()), *map(_lists, lists)], names=schema.names
                    )

        rows = (rows if first else saved(rows)).mapInArrow(run, schema)
        first = False
    return rows


def n_hit() -> Column:
    """Words of a document inside benchmark windows."""
    pairs = F.arrays_zip("hit_begins", "hit_ends")
    return F.aggregate(pairs, F.lit(0).cast("long"), lambda total, s: total + s["hit_ends"] - s["hit_begins"])
