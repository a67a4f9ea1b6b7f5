"""Removal of long word sequences that occur more than once in a corpus.

Windows of ``WINDOW`` words are compared through anchors: shorter word runs
hashed only at certain positions, those whose number modulo ``PERIOD`` lies
in a difference cover. For any two positions in any two texts the cover has a
common shift, so two equal windows always contain an equal anchor. A
quarter of all positions is enough.

1. Anchors that occur more than once are found by their hash.
2. Only around these, whole windows are hashed and compared in turn, which
   extends every hit to exactly the words that repeat.

Of texts that are equal as a whole only one takes part, since all their
windows repeat anyway. What a task meets more than once itself needs no
comparison, so a passage in a third of all texts brings one row for each task
to the place where its hash is compared, and not one for each text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyframe.llm.text_arrays import SPACES, Splitter, Words, covered, mix, signed, texts_of
from tallyframe.storage import saved, sent_if_few

WINDOW = 35
PERIOD = 21
#: Every difference modulo 21 is one between two of these numbers.
COVER = (0, 1, 4, 14, 16)
BATCH_HASHES = 1_000_000

_WORDS = Splitter(SPACES)
_ROW = "text_key"

#: A hash and where it was met. ``place`` is doubled, plus 1 if it is known to repeat.
_MET = "hash long, text_key long, place long"


def _met(hashes: np.ndarray, keys: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(hashes, kind="stable")
    hashes, keys, places = hashes[order], keys[order], places[order]
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    repeats = again.copy()
    repeats[:-1] |= again[1:]
    # The first place stands for the hash; the others, known to repeat, are dealt out by hashes of their own.
    own = mix(keys.view(np.uint64) ^ mix(places.astype(np.uint64)))
    columns = [signed(np.where(again, own, hashes)), pa.array(keys), pa.array(places * 2 + repeats)]
    return pa.RecordBatch.from_arrays(columns, names=["hash", _ROW, "place"])


def _hashed(rows: DataFrame, pick: Callable[[Words, pa.RecordBatch, int], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Hashes that ``pick`` takes from the texts, as rows of ``_MET``; ``pick`` returns first words and hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        size = 0
        for batch in batches:
            batch = batch.filter(pc.fill_null(batch.column("stands_in"), True))
            keys = batch.column(_ROW).to_numpy()
            for texts in texts_of(batch.column("text")):
                words = _WORDS.split(texts)
                at, hashes = pick(words, batch, texts.first)
                owner = words.owner[at]
                held.append((hashes, keys[texts.first + owner], at - words.first[owner]))
                size += len(at)
                if size > BATCH_HASHES:
                    yield _met(*map(np.concatenate, zip(*held, strict=True)))
                    held, size = [], 0
        if size:
            yield _met(*map(np.concatenate, zip(*held, strict=True)))

    return rows.mapInArrow(run, _MET)


def _repeated(met: DataFrame) -> DataFrame:
    """For each text the places whose hash was met more than once: ``text_key, places``."""
    rows = met.withColumn("rows", F.count("*").over(Window.partitionBy("hash"))).where("rows > 1 or place % 2 = 1")
    return rows.groupBy(_ROW).agg(F.collect_set(F.shiftright("place", 1)).alias("places"))


def _copies(keyed: DataFrame) -> DataFrame:
    """Texts that others equal as a whole: ``text_key, stands_in``, true for one of each group."""
    rows = keyed.select(_ROW, F.xxhash64("text").alias("whole"))
    groups = saved(rows.groupBy("whole").agg(F.count("*").alias("rows"), F.min(_ROW).alias("first")).where("rows > 1"))
    found = rows.join(groups, "whole").select(_ROW, (F.col(_ROW) == F.col("first")).alias("stands_in"))
    return saved(found.distinct())


def _anchors(window: int) -> Callable:
    size = window - PERIOD + 1
    cover = np.isin(np.arange(PERIOD), COVER)

    def pick(words: Words, batch: pa.RecordBatch, first: int) -> tuple[np.ndarray, np.ndarray]:
        at, hashes = words.windows(size)
        kept = cover[(at - words.first[words.owner[at]]) % PERIOD]
        return at[kept], hashes[kept]

    return pick


def _windows_around(window: int) -> Callable:
    def pick(words: Words, batch: pa.RecordBatch, first: int) -> tuple[np.ndarray, np.ndarray]:
        at, hashes = words.windows(window)
        count = len(words.first) - 1
        places = batch.column("places").slice(first, count)
        anchors = places.flatten().to_numpy() + np.repeat(words.first[:-1], places.value_lengths().to_numpy())
        near = np.zeros(len(words) + 1, np.int64)
        np.add.at(near, np.maximum(anchors - PERIOD + 1, 0), 1)
        np.add.at(near, anchors + 1, -1)
        kept = np.cumsum(near)[at] > 0
        return at[kept], hashes[kept]

    return pick


def without_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` with all words cut from ``text`` that lie in a repeated window of ``window`` words.

    A window repeats if its word sequence begins anywhere else too, in the
    same text or another; all its occurrences go. Adds ``n_words`` (before)
    and ``n_removed``. Texts without such words stay as they are, null
    included; in the others a word goes with the white space after it. Repeated
    rows are places like any others, so they empty each other. Input columns
    with the added names are replaced.
    """
    if window < PERIOD:
        raise ValueError(f"a window has {PERIOD} words or more")
    rows = documents.drop("n_words", "n_removed", _ROW, "places", "stands_in")
    keyed = rows.withColumn(_ROW, F.xxhash64("doc_id", "text"))
    keyed = keyed.join(sent_if_few(_copies(keyed)), _ROW, "left")
    shared = _repeated(_hashed(keyed.select(_ROW, "text", "stands_in"), _anchors(window)))
    # Both joins take the same columns, so that the texts move once.
    repeats = _repeated(_hashed(keyed.join(shared, _ROW), _windows_around(window)))
    schema = StructType(
        [
            *(StructField("text", StringType()) if f.name == "text" else f for f in rows.schema),
            StructField("n_words", LongType()),
            StructField("n_removed", LongType()),
        ]
    )
    text_at, width = rows.columns.index("text"), len(rows.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, places, copied = batch.column(text_at), batch.column("places"), batch.column("stands_in").is_valid()
            kept: list[str | None] = []
            counts: list[np.ndarray] = []
            removed: list[int] = []
            for texts in texts_of(column):
                words = _WORDS.split(texts)
                counts.append(np.diff(words.first))
                for i in range(texts.count):
                    a, b = words.first[i], words.first[i + 1]
                    begins = places[texts.first + i].as_py()
                    if copied[texts.first + i].as_py():
                        begins = range(b - a - window + 1)
                    if not begins:
                        kept.append(column[texts.first + i].as_py())
                        removed.append(0)
                        continue
                    gone = covered(np.array(begins), window, b - a)
                    bytes_gone = np.zeros(texts.offsets[i + 1] - texts.offsets[i] + 1, np.int64)
                    # A word goes with the white space after it.
                    ends = np.append(words.starts[a + 1 : b], texts.offsets[i + 1]) - texts.offsets[i]
                    np.add.at(bytes_gone, words.starts[a:b][gone] - texts.offsets[i], 1)
                    np.add.at(bytes_gone, ends[gone], -1)
                    own = texts.data[texts.offsets[i] : texts.offsets[i + 1]]
                    kept.append(own[np.cumsum(bytes_gone[:-1]) == 0].tobytes().decode())
                    removed.append(int(gone.sum()))
            if kept:
                n_words = pa.array(np.concatenate(counts).astype(np.int64))
                others = batch.columns[:width]
                others[text_at] = pa.array(kept, pa.string())
                yield pa.RecordBatch.from_arrays([*others, n_words, pa.array(removed, pa.int64())], names=schema.names)

    return keyed.join(repeats, _ROW, "left").select(*[keyed[c] for c in rows.columns], "stands_in", "places").mapInArrow(run, schema)
