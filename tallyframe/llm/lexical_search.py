"""The best documents for each of some queries, by a ranking of weighted common terms.

Documents are indexed in blocks of a few thousand: for every term that some
query holds, which documents have it and how often. In each block a query's
rare terms are added up first, term by term, into one list of documents with
sums. That list, with its highest sum as its bound, then takes part like any
other in going through the frequent terms document by document: lists whose
bounds together can't reach the ranks still open name no documents of their
own, and are only looked up for those that others name.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.text_arrays import Splitter, texts_of
from tallyframe.storage import saved

BLOCK_DOCUMENTS = 4096
#: So many queries are answered by one pass over the documents.
QUERIES_AT_ONCE = 2000
#: Lists of at most this share of a block's documents are added up term by term.
SHORT = 1 / 16

_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_TERMS = Splitter(_SEPARATORS, fold_case=True)


def _query_terms(texts: list[str | None]) -> tuple[np.ndarray, list[dict[int, int]]]:
    """All distinct terms' hashes, sorted, and for each text how often it has each, by position in them."""
    hashes = []
    for slice_ in texts_of(pa.array(texts, pa.string())):
        words = _TERMS.split(slice_)
        hashes += [words.hashes[a:b] for a, b in zip(words.first, words.first[1:], strict=False)]
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
    return known, [dict(Counter(np.searchsorted(known, h).tolist())) for h in hashes]


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """One row that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))


def _index(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """Blocks of documents: their ids and lengths, and postings of ``terms`` sorted by term and document.

    Documents without a term of any kind are in no block.
    """
    known = documents.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = known.value
        parts: list[tuple[np.ndarray, ...]] = []
        count = 0

        def block() -> pa.RecordBatch:
            ids, lengths, term, doc, times = (np.concatenate(c) for c in zip(*parts, strict=True))
            order = np.argsort(term, kind="stable")
            columns = [_lists(ids, pa.int64()), _lists(lengths, pa.int64())] + [_lists(c[order], pa.int32()) for c in (term, doc, times)]
            return pa.RecordBatch.from_arrays(columns, names=["doc_ids", "lengths", "terms", "docs", "times"])

        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for texts in texts_of(batch.column("text")):
                words = _TERMS.split(texts)
                lengths = np.diff(words.first)
                full = np.flatnonzero(lengths)
                if not len(full):
                    continue
                place = np.cumsum(lengths > 0) - 1
                at = np.minimum(np.searchsorted(terms, words.hashes), max(len(terms) - 1, 0))
                hits = np.flatnonzero(terms[at] == words.hashes) if len(terms) else np.zeros(0, np.int64)
                both, times = np.unique(at[hits].astype(np.int64) * len(full) + place[words.owner[hits]], return_counts=True)
                parts.append((ids[texts.first + full], lengths[full], both // len(full), both % len(full) + count, times))
                count += len(full)
                if count >= BLOCK_DOCUMENTS:
                    yield block()
                    parts, count = [], 0
        if parts:
            yield block()

    schema = "doc_ids array<long>, lengths array<long>, terms array<int>, docs array<int>, times array<int>"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def _document_counts(index: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents have each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_terms, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], names=["term", "n"])

    found = index.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_terms, np.int64)
    counts[found["term"].to_numpy()] = found["n"].to_numpy()
    return counts


@dataclass
class Postings:
    """A block's documents of each term, in ascending order, with what the term adds to their scores."""

    starts: np.ndarray
    docs: np.ndarray
    gains: np.ndarray
    bounds: np.ndarray
    doc_ids: np.ndarray

    def of(self, term: int, times: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.starts[term], self.starts[term + 1])
        return self.docs[own], self.gains[own] * times


@dataclass
class Best:
    """The highest scores so far, equal ones by ascending document."""

    size: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    doc_ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @property
    def needed(self) -> int:
        """The lowest score that can still enter."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.size else 1

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        scores, doc_ids = np.concatenate([self.scores, scores]), np.concatenate([self.doc_ids, doc_ids])
        order = np.lexsort((doc_ids, -scores))[: self.size]
        self.scores, self.doc_ids = scores[order], doc_ids[order]


def _summed(lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One list of the documents of all lists, with sums."""
    if len(lists) == 1:
        return lists[0]
    docs, gains = (np.concatenate(c) for c in zip(*lists, strict=True))
    order = np.argsort(docs, kind="stable")
    docs, gains = docs[order], gains[order]
    heads = np.flatnonzero(np.diff(docs, prepend=-1))
    return docs[heads], np.add.reduceat(gains, heads)


def search(postings: Postings, query: dict[int, int], best: Best) -> None:
    """Bring into ``best`` the documents of a block that score high enough for ``query`` (times by term)."""
    lists = [(postings.of(t, n), int(postings.bounds[t]) * n) for t, n in query.items() if postings.bounds[t]]
    short = [own for own, _ in lists if len(own[0]) <= SHORT * len(postings.doc_ids)]
    ordered = [(own, bound) for own, bound in lists if len(own[0]) > SHORT * len(postings.doc_ids)]
    if short:
        accumulated = _summed(short)
        ordered.append((accumulated, int(accumulated[1].max())))
    ordered.sort(key=lambda x: x[1])
    # reach[i]: the most that the first i lists can give a document together.
    reach = np.cumsum([0, *(bound for _, bound in ordered)]).tolist()
    skipped = next((i for i in range(len(ordered)) if reach[i + 1] >= best.needed), len(ordered))
    if skipped == len(ordered):
        return
    docs, scores = _summed([own for own, _ in ordered[skipped:]])
    for i in range(skipped, -1, -1):
        hopeful = scores + reach[i] >= best.needed
        docs, scores = docs[hopeful], scores[hopeful]
        if not i or not len(docs):
            break
        others, gains = ordered[i - 1][0]
        at = np.minimum(np.searchsorted(others, docs), len(others) - 1)
        scores = scores + np.where(others[at] == docs, gains[at], 0)
    best.add(scores, postings.doc_ids[docs])


def _postings(block: dict[str, np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int) -> Postings:
    """``n_terms`` is the number of terms in all documents, repeats included."""
    damping = np.array([8 * (100 - 75 + 75 * n * n_docs // n_terms) for n in block["lengths"].tolist()], np.int64)
    times = block["times"].astype(np.int64)
    gains = weights[block["terms"]] * (1_000_000_000 * times // (1000 * times + damping[block["docs"]]))
    starts = np.searchsorted(block["terms"], np.arange(len(weights) + 1))
    bounds = np.zeros(len(weights), np.int64)
    used = np.flatnonzero(np.diff(starts))
    if len(used):
        bounds[used] = np.maximum.reduceat(gains, starts[used])
    return Postings(starts, block["docs"], gains, bounds, block["doc_ids"])


def _ranked(documents: DataFrame, items: pa.Table, id_type: str, top: int) -> DataFrame:
    spark = documents.sparkSession
    terms, queries = _query_terms(items["text"].to_pylist())
    index = saved(_index(documents, terms))
    totals = index.select(F.sum(F.size("doc_ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    n_docs, n_terms = totals[0] or 0, totals[1] or 0
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in _document_counts(index, len(terms)).tolist()], np.int64)
    shared = spark.sparkContext.broadcast((weights, queries))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, queries = shared.value
        best = [Best(top) for _ in queries]
        for batch in batches:
            for i in range(batch.num_rows):
                block = {name: batch.column(name)[i].values.to_numpy() for name in batch.schema.names}
                postings = _postings(block, weights, n_docs, n_terms)
                for query, own in zip(queries, best, strict=True):
                    search(postings, query, own)
        places = np.repeat(np.arange(len(best)), [len(b.scores) for b in best])
        columns = [np.concatenate([np.zeros(0, np.int64), *(getattr(b, name) for b in best)]) for name in ("doc_ids", "scores")]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (places, *columns)], names=["place", "doc_id", "score"])

    found = index.mapInArrow(run, "place long, doc_id long, score long")
    order = Window.partitionBy("place").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = spark.createDataFrame([(i, v) for i, v in enumerate(items["item_id"].to_pylist())], f"place long, item_id {id_type}")
    return saved(ranked.join(F.broadcast(names), "place").select("item_id", "rank", "doc_id", "score"))


def best_documents(documents: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents with the highest scores for each of ``queries``.

    ``documents`` has ``doc_id, text``, ``queries`` has ``item_id, text``.
    Terms are runs of ASCII letters and digits and of any characters beyond
    ASCII; the case of ASCII letters is ignored. A document's score sums, over
    the query's terms with repeats, how rare the term is times how often it
    occurs, damped for repeats and long documents. Only scores above 0 count,
    so a query without terms (null, too) has no rows; equal scores are ranked
    by ``doc_id``. Repeated documents and queries are ranked like any others.
    Documents without a ``doc_id`` are left out.

    Queries may be many: each ``QUERIES_AT_ONCE`` of them take a pass over the
    documents.
    """
    id_type = queries.schema["item_id"].dataType.simpleString()
    rows = queries.select("item_id", "text").toLocalIterator()
    results = []
    while block := list(islice(rows, QUERIES_AT_ONCE)):
        items = pa.table({"item_id": pa.array([r[0] for r in block]), "text": pa.array([r[1] for r in block], pa.string())})
        results.append(_ranked(documents.where("doc_id is not null"), items, id_type, top))
    if not results:
        return documents.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    return reduce(DataFrame.union, results)
