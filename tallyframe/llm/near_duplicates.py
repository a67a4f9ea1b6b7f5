"""Groups of documents whose word shingles are nearly the same: an exact similarity join.

A text's shingles are sorted so that those of widespread text come last. Two
sets can only reach the wanted Jaccard similarity if they share a shingle
among the first few (the prefix), have similar sizes, first meet early enough
in both, and have similar numbers of shingles in every range of hashes; so
documents are joined on their prefixes, and only the texts of pairs that pass
these tests are moved and compared in full, each pair once.

Groups of copies don't become pairs of copies. Equal sets are one node. Each
node is first compared with one other only, with which it shares most of its
first shingles; after that, pairs matter only between different groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.text_arrays import SPACES, Splitter, Words, mix, signed, texts_of, window_hashes
from tallyframe.operators.graph import connected_components
from tallyframe.storage import saved, sent_if_few

GRAM = 5
SIMILARITY = 0.8
#: Shingles are counted in this many groups by hash, to know which are widespread.
COUNTERS = 1 << 19
#: Into so many ranges of hashes, 2 to this power, each set is divided to see how much two can have in common.
RANGE_BITS = 6

_WORDS = Splitter(SPACES, fold_case=True)


def _shingles(words: Words, text: int, gram: int) -> np.ndarray:
    """Distinct shingle hashes of a text, sorted; a shorter text is one shingle."""
    hashes = words.hashes[words.first[text] : words.first[text + 1]]
    return np.unique(window_hashes(hashes, min(gram, len(hashes)))) if len(hashes) else hashes


def _sets(column: pa.Array, gram: int) -> Iterator[np.ndarray]:
    for texts in texts_of(column):
        words = _WORDS.split(texts)
        for i in range(texts.count):
            yield _shingles(words, i, gram)


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(COUNTERS - 1)).astype(np.int64)


def _spread(documents: DataFrame, gram: int) -> np.ndarray:
    """How widespread the shingles of each counter are, from 0 to 255.

    Steps are fine (1/64 of a doubling) from the usual count on, so that a
    shingle in a few dozen texts stands out from those of a single text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for texts in texts_of(batch.column(0)):
                words = _WORDS.split(texts)
                sets = [_shingles(words, i, gram) for i in range(texts.count)]
                counts += np.bincount(_counter(np.concatenate(sets)), minlength=COUNTERS)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], names=["counter", "n"])

    rows = documents.select("text").mapInArrow(run, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    found = rows.toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    usual = np.quantile(counts, 0.02)
    return np.clip(64 * np.log2((counts + 1) / (usual + 1)), 0, 255).astype(np.uint64)


def _needed(share: Fraction, size: int) -> int:
    """The smallest whole number that is at least ``share`` of ``size``."""
    return -(-share.numerator * size // share.denominator)


def _prefixes(documents: DataFrame, gram: int, similarity: Fraction) -> DataFrame:
    """Each document's set: its id as a ``node`` (equal sets are one), its size, its first shingles, rarest first, and the sizes of its ranges.

    Of equal sets in a batch only the first has its shingles and ranges listed.
    """
    context = documents.sparkSession.sparkContext
    spread = context.broadcast(_spread(documents, gram))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, prefixes, ranges, known = [], [], [], [], set()
            for hashes in _sets(batch.column("text"), gram):
                size = len(hashes)
                node = int(mix(np.array([hashes.sum(dtype=np.uint64) + np.uint64(size)]))[0].view(np.int64)) if size else None
                first, spread_out = np.zeros(0, np.uint64), None
                if size and node not in known:
                    order = np.sort(spread.value[_counter(hashes)] << np.uint64(56) | hashes >> np.uint64(8))
                    first = order[: size - _needed(similarity, size) + 1]
                    spread_out = np.bincount((hashes >> np.uint64(64 - RANGE_BITS)).astype(np.int64), minlength=1 << RANGE_BITS).tolist()
                    known.add(node)
                nodes.append(node)
                sizes.append(size)
                prefixes.append(first)
                ranges.append(spread_out)
            ends = np.cumsum([0, *map(len, prefixes)])
            listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), signed(np.concatenate([np.zeros(0, np.uint64), *prefixes])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), listed, pa.array(ranges, pa.list_(pa.int32()))],
                names=["doc_id", "text_key", "node", "n_shingles", "prefix", "ranges"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text_key long, node long, n_shingles long, prefix array<long>, ranges array<int>"
    return documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("text_key")).mapInArrow(run, schema)


def _possible(similarity: Fraction, size: Column, place: Column, other_size: Column, other_place: Column) -> Column:
    """Whether two sets can be similar enough by their sizes and by where in them their first common shingle stands."""
    top, bottom = similarity.numerator, similarity.denominator
    alike = F.least(size, other_size) * bottom >= F.greatest(size, other_size) * top
    common = F.least(size - place, other_size - other_place)
    return alike & (common * (top + bottom) >= (size + other_size) * top)


def _alike(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Those of ``pairs`` (node, hub) that can still be similar enough when each range has as much in common as its sizes allow."""
    top, bottom = similarity.numerator, similarity.denominator
    ranges = saved(sets.where("ranges is not null").groupBy("node").agg(F.any_value("n_shingles").alias("size"), F.any_value("ranges").alias("ranges")))
    both = pairs.join(ranges, "node").join(ranges.select(*(F.col(c).alias(f"hub_{c}" if c != "node" else "hub") for c in ranges.columns)), "hub")
    common = F.aggregate(F.zip_with("ranges", "hub_ranges", lambda a, b: F.least(a, b)), F.lit(0), lambda total, n: total + n)
    return both.where(common.cast("long") * (top + bottom) >= (F.col("size") + F.col("hub_size")) * top).select("node", "hub")


def _linked(pairs: DataFrame, documents: DataFrame, sets: DataFrame, gram: int, similarity: Fraction) -> DataFrame:
    """Those of ``pairs`` (node, hub) whose whole texts are similar enough."""
    pairs = saved(_alike(pairs, sets, similarity))
    wanted = pairs.select("node").union(pairs.select(F.col("hub").alias("node"))).distinct()
    # Copies are combined before they are dealt by node, so a large group is a few rows.
    holders = saved(sets.groupBy("node").agg(F.min("text_key").alias("text_key")).join(wanted, "node"))
    keyed = documents.select(F.xxhash64("doc_id", "text").alias("text_key"), "text")
    texts = saved(keyed.join(sent_if_few(holders), "text_key").select("node", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_set = None, np.zeros(0, np.uint64)
        for batch in batches:
            kept = []
            hubs = batch.column("hub").to_pylist()
            for i, own in enumerate(_sets(batch.column("text"), gram)):
                if hubs[i] != hub:
                    hub, hub_set = hubs[i], next(_sets(batch.column("hub_text").slice(i, 1), gram))
                need = _needed(similarity / (1 + similarity), len(own) + len(hub_set))
                kept.append(len(np.intersect1d(own, hub_set, assume_unique=True)) >= need)
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("hub")], names=["node", "hub"]).filter(pa.array(kept, pa.bool_()))

    both = pairs.join(texts, "node").join(texts.select(F.col("node").alias("hub"), F.col("text").alias("hub_text")), "hub")
    return saved(both.select("node", "hub", "text", "hub_text").mapInArrow(run, "node long, hub long").distinct())


def _groups(links: DataFrame) -> DataFrame:
    """``node, component`` of all linked nodes."""
    ends = links.select("node", F.col("hub").alias("via")).union(links.select("hub", "hub"))
    return connected_components(ends, ends)


def _grouped(documents: DataFrame, gram: int, similarity: float) -> DataFrame:
    """``doc_id, text_key, n_shingles, component, component_id`` for every document; texts without words have no ``component``."""
    share = Fraction(similarity).limit_denominator(10_000)
    sets = saved(_prefixes(documents, gram, share))
    entries = sets.where("node is not null").select("node", F.col("n_shingles").alias("size"), F.posexplode("prefix").alias("place", "shingle"))
    # Most shingles occur once. They are left out by a count alone, before anything wider is grouped.
    recurring = saved(entries.groupBy("shingle").count().where("count > 1").select("shingle"))
    candidates = saved(entries.join(recurring, "shingle"))
    # Of the sets that share a shingle, the one with the fewest rarer shingles is the most typical: their hub.
    met = saved(
        candidates.groupBy("shingle")
        .agg(
            F.min("node").alias("first"),
            F.max("node").alias("last"),
            # Three picks by the same measure in one aggregate are of the same row, and need no sorting as one record would.
            *[F.min_by(c, F.col("place") / F.col("size")).alias(name) for c, name in (("node", "hub"), ("size", "hub_size"), ("place", "hub_place"))],
        )
        .where("first < last")
        .drop("first", "last")
    )
    shared = saved(candidates.join(met, "shingle"))
    first = shared.where((F.col("node") != F.col("hub")) & _possible(share, *map(F.col, ("size", "place", "hub_size", "hub_place"))))
    # The hub that a node shares most of its first shingles with is most likely its near duplicate.
    met_often = saved(first.groupBy("node", "hub").count().groupBy("node").agg(F.max_by("hub", F.struct("count", "hub")).alias("hub")))
    links = _linked(met_often, documents, sets, gram, share)
    groups = _groups(links)

    # Only pairs between different groups that haven't been compared yet can still matter.
    placed = saved(shared.join(groups, "node", "left").select("shingle", "node", "size", "place", F.coalesce("component", "node").alias("component")))
    mixed = saved(placed.groupBy("shingle").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b").select("shingle"))
    open_ones = saved(placed.join(mixed, "shingle").distinct())
    one, other = open_ones.alias("one"), open_ones.alias("other")
    rest = (
        one.join(
            other,
            (F.col("one.shingle") == F.col("other.shingle"))
            & (F.col("one.node") < F.col("other.node"))
            & (F.col("one.component") != F.col("other.component"))
            & _possible(share, F.col("one.size"), F.col("one.place"), F.col("other.size"), F.col("other.place")),
        )
        .select(F.col("other.node").alias("node"), F.col("one.node").alias("hub"))
        .distinct()
        .join(met_often.select(F.greatest("node", "hub").alias("node"), F.least("node", "hub").alias("hub")), ["node", "hub"], "left_anti")
    )
    more = _linked(rest, documents, sets, gram, share)
    if not more.isEmpty():
        groups = _groups(links.union(more))

    smallest = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    in_group = saved(smallest.join(groups, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("component")))
    heads = in_group.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = saved(in_group.join(heads, "component").select("node", "component", "component_id"))
    return sets.select("doc_id", "text_key", "n_shingles", "node").join(named, "node", "left").drop("node")


def duplicate_groups(documents: DataFrame, gram: int = GRAM, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    ``n_shingles`` is the number of distinct shingles of ``gram`` words
    (ASCII case is ignored; a shorter text is one shingle). Documents link
    when the Jaccard similarity of their shingles is at least ``similarity``;
    ``component_id`` is the smallest id that links reach, the document's own
    included. Texts without words, null ones too, link with nothing. Repeated
    rows link like any equal texts.
    """
    return _grouped(documents, gram, similarity).select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_duplicates(documents: DataFrame, gram: int = GRAM, similarity: float = SIMILARITY) -> DataFrame:
    """Exactly one row of ``documents`` for each group of near duplicates: one with the group's smallest id.

    Repeated rows and rows without an id are members like any others; a row
    without an id stays only where no member has one. Texts without words are
    in no group and all stay.
    """
    members = _grouped(documents, gram, similarity).where("component is not null")
    # Equal rows are combined first, so a large group of them is a few rows.
    alike = saved(members.groupBy("component", "component_id", "doc_id", "text_key").agg(F.count("*").alias("rows")))
    first = alike.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("component").agg(F.min("text_key").alias("first_key"))
    crowded = alike.groupBy("component").agg(F.sum("rows").alias("members")).where("members > 1").select("component")
    judged = saved(alike.join(first.join(crowded, "component"), "component").select("text_key", "rows", (F.col("text_key") == F.col("first_key")).alias("stays")))
    surplus = judged.where("not stays").select("text_key")
    repeated = judged.where("stays and rows > 1").select("text_key")
    keyed = documents.withColumn("text_key", F.xxhash64("doc_id", "text"))
    single = keyed.join(sent_if_few(surplus.union(repeated)), "text_key", "left_anti")
    one_each = keyed.join(sent_if_few(repeated), "text_key", "left_semi").dropDuplicates(["text_key"])
    return single.union(one_each).select(*documents.columns)
