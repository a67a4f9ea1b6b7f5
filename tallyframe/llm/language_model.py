"""Log-bilinear language model: trained with noise-contrastive estimation, applied to whole texts.

The model predicts each word from the ``REACH`` words before it: their vectors,
each weighted by its distance, add up to a prediction, which is compared with
the vectors of all words it may be. The most frequent words have vectors of
their own, ``4 * sqrt(tokens)`` of them, so their number grows with the
training texts. All other words share one vector by their last letter, and
split its chance by their counts. One unseen word has its part too, so the
chances of all words add up to one.

Training goes over all training texts ``ROUNDS`` times. In each round every
Spark task trains a copy of the model on its own texts, telling the words that
come next from drawn noise words. Spark then averages the rows that the tasks
changed. Words are dealt to about as many groups as a group has words; a
word's chance is its group's times its own within the group, so that exact
chances take a few hundred comparisons and not one for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.text_arrays import SPACES, Splitter, Texts, Words, signed, texts_of
from tallyframe.storage import saved

ENDINGS = 28
#: Number of the end of a text; those of words with their own vectors follow.
END = ENDINGS
DIMENSIONS = 32
REACH = 6
NOISE = 128
ROUNDS = 2
RATE = 0.1
#: A training step takes so many runs of so many words.
RUNS, RUN = 16, 64
#: So many of the most frequent words have their counts (and at most so many their vectors) in every task; the counts of others are joined.
HEAD_WORDS = 300_000
#: Rows of the model that travel together when copies are averaged.
BLOCK = 512

_WORDS = Splitter(SPACES, fold_case=True)
#: The hash under which ends of texts are counted.
_END_HASH = -1
#: Class of a word by its last byte: a letter, another ASCII sign, or a byte beyond ASCII.
_ENDING = np.full(256, 27, np.int64)
_ENDING[:128] = 26
_ENDING[65:91] = _ENDING[97:123] = np.arange(26)


def _endings(texts: Texts, words: Words) -> np.ndarray:
    return _ENDING[texts.data[words.ends - 1]]


def _word_counts(documents: DataFrame) -> DataFrame:
    """``hash, ending, n`` of every distinct word, and of the end of a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        ends = size = 0

        def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            hashes, endings, counts = map(np.concatenate, zip(*held, strict=True))
            distinct, first, group = np.unique(hashes, return_index=True, return_inverse=True)
            return distinct, endings[first], np.bincount(group, counts, len(distinct)).astype(np.int64)

        def rows(part: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([signed(part[0]), pa.array(part[1]), pa.array(part[2])], names=["hash", "ending", "n"])

        for batch in batches:
            ends += batch.num_rows
            for texts in texts_of(batch.column(0)):
                words = _WORDS.split(texts)
                held.append((words.hashes, _endings(texts, words), np.ones(len(words), np.int64)))
                size += len(words)
                if size > 4_000_000:
                    held = [merged()]
                    size = len(held[0][0])
                    if size > 2_000_000:
                        yield rows(held[0])
                        held, size = [], 0
        if held:
            yield rows(merged())
        yield rows((np.array([_END_HASH], np.int64).view(np.uint64), np.array([ENDINGS]), np.array([ends])))

    counted = documents.select("text").mapInArrow(run, "hash long, ending long, n long")
    return saved(counted.groupBy("hash", "ending").agg(F.sum("n").alias("n")).where("n > 0"))


@dataclass(frozen=True)
class Vocabulary:
    """Counts of the training texts that every task needs."""

    total: int
    distinct: int
    #: The most frequent words, sorted by hash: hash, count and number (their own or their ending's).
    hashes: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray
    #: Training tokens of each number, and distinct words of each ending without one of their own.
    tokens: np.ndarray
    sharing: np.ndarray

    @property
    def share(self) -> np.ndarray:
        """Smoothed share of each number in the training tokens."""
        return (self.tokens + 0.5) / (self.total + 0.5 * len(self.tokens))

    def look_up(self, texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number and count of each word, and whether the count is known here."""
        if not len(self.hashes):
            return _endings(texts, words), np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        at = np.minimum(np.searchsorted(self.hashes, words.hashes), len(self.hashes) - 1)
        here = self.hashes[at] == words.hashes
        return np.where(here, self.numbers[at], _endings(texts, words)), np.where(here, self.counts[at], 0), here


def vocabulary(counts: DataFrame, head_words: int = HEAD_WORDS) -> Vocabulary:
    """The bounded part of the word counts, with totals over all of them."""
    words = counts.where(F.col("ending") < ENDINGS)
    # The lowest count (in steps of 1/64 doubling) from which on few enough words are left.
    level = F.floor(F.log2("n") * 64).cast("int")
    least, taken = 0, 0
    for row in sorted(words.groupBy(level.alias("level")).count().collect(), reverse=True):
        taken += row["count"]
        if taken > head_words:
            least = row["level"] + 1
            break
    head = words.where(level >= least).toArrow().sort_by([("n", "descending"), ("hash", "ascending")])
    hashes, counted, numbers = (head[c].to_numpy().copy() for c in ("hash", "n", "ending"))
    sums = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    total, distinct = sum(r["n"] for r in sums), sum(r["words"] for r in sums)
    own = min(int(4 * total**0.5), len(hashes))
    tokens, sharing = np.zeros(END + 1 + own, np.int64), np.zeros(ENDINGS + 1, np.int64)
    for row in sums:
        tokens[row["ending"]], sharing[row["ending"]] = row["n"], row["words"]
    np.subtract.at(tokens, numbers[:own], counted[:own])
    np.subtract.at(sharing, numbers[:own], 1)
    tokens[END + 1 :] = counted[:own]
    numbers[:own] = END + 1 + np.arange(own)
    order = np.argsort(hashes.view(np.uint64))
    return Vocabulary(total, distinct, hashes.view(np.uint64)[order], counted[order], numbers[order], tokens, sharing[:ENDINGS])


def _line(texts: Texts, words: Words, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one line of numbers, and the places to predict: each word and each text's end.

    Before the first word of a text stand ``REACH`` ends that aren't predicted.
    """
    line = np.full(len(words) + (REACH + 1) * texts.count, END, np.int64)
    line[np.arange(len(words)) + (REACH + 1) * words.owner + REACH] = numbers
    predicted = np.ones(len(line), bool)
    begins = words.first[:-1] + (REACH + 1) * np.arange(texts.count)
    predicted[(begins[:, None] + np.arange(REACH)).ravel()] = False
    return line, predicted


@dataclass(frozen=True)
class Model:
    """Vectors by number. The last column of each table holds the sum of squared slopes so far, which slows later steps."""

    context: np.ndarray
    distance: np.ndarray
    #: What predictions are compared with; the last column but one is added to the result.
    words: np.ndarray
    groups: np.ndarray
    #: The group of each number.
    group_of: np.ndarray

    TABLES = ("context", "distance", "words", "groups")

    def predictions(self, runs: np.ndarray) -> np.ndarray:
        """What to expect at each place of each run but its first ``REACH``, with a one at the end for the added part."""
        near = self.context[runs, :-1]
        size = runs.shape[1] - REACH
        out = np.ones((len(runs), size, DIMENSIONS + 1), np.float32)
        out[..., :-1] = sum(self.distance[i, :-1] * near[:, REACH - 1 - i :][:, :size] for i in range(REACH))
        return out


def untrained(share: np.ndarray, seed: int = 7) -> Model:
    """A model that gives each number its share, whatever comes before; all are in one group."""

    def table(vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([vectors, np.full(len(vectors), 1e-6)]).astype(np.float32)

    context = np.random.default_rng(seed).normal(0, 0.1, (len(share), DIMENSIONS))
    distance = np.repeat(np.arange(1, REACH + 1)[:, None] ** -0.5, DIMENSIONS, axis=1)
    words = np.column_stack([np.zeros((len(share), DIMENSIONS)), np.log(share)])
    return Model(table(context), table(distance), table(words), table(np.zeros((1, DIMENSIONS + 1))), np.zeros(len(share), np.int64))


def grouped(model: Model, share: np.ndarray) -> Model:
    """Deal numbers with similar vectors to groups of equal size, by halving along the direction in which they differ most."""
    parts = [np.arange(len(share))]
    for _ in range(round(np.log2(len(share)) / 2)):
        halves = []
        for part in parts:
            vectors = model.words[part, :DIMENSIONS] - model.words[part, :DIMENSIONS].mean(axis=0)
            along = vectors @ np.linalg.eigh(vectors.T @ vectors)[1][:, -1]
            halves += np.array_split(part[np.argsort(along, kind="stable")], 2)
        parts = halves
    group_of = np.empty(len(share), np.int64)
    groups = np.empty((len(parts), DIMENSIONS + 2), np.float32)
    for i, part in enumerate(parts):
        group_of[part] = i
        groups[i] = np.average(model.words[part], axis=0, weights=share[part])
        groups[i, -2] = np.log(share[part].sum())
    return replace(model, groups=groups, group_of=group_of)


class Trainer:
    """A copy of a model that learns from lines of numbers; ``steps`` counts the steps that changed each row."""

    def __init__(self, model: Model, share: np.ndarray, seed: int):
        self.model = replace(model, **{name: getattr(model, name).copy() for name in Model.TABLES})
        self.steps = {name: np.zeros(len(getattr(model, name)), np.float32) for name in Model.TABLES}
        self.random = np.random.default_rng(seed)
        self.below = np.cumsum(share)
        self.levels = [("words", np.arange(len(share)), np.log(NOISE * share).astype(np.float32))]
        if len(model.groups) > 1:
            group_share = np.bincount(model.group_of, share, len(model.groups))
            self.levels.append(("groups", model.group_of, np.log(NOISE * group_share).astype(np.float32)))

    def _change(self, name: str, rows: np.ndarray, slopes: np.ndarray) -> None:
        order = np.argsort(rows, kind="stable")
        ordered = rows[order]
        first = np.flatnonzero(np.diff(ordered, prepend=-1))
        at, slope = ordered[first], np.add.reduceat(slopes[order], first, axis=0)
        table = getattr(self.model, name)
        table[at, -1] += (slope * slope).mean(axis=1)
        table[at, :-1] += RATE * slope / np.sqrt(table[at, -1:])
        self.steps[name][at] += 1

    def learn(self, line: np.ndarray, predicted: np.ndarray) -> None:
        """Go once over all places to predict, in runs of neighbours taken in random order."""
        starts = self.random.permutation(np.arange(REACH, len(line), RUN))
        line = np.append(line, np.full(RUN, END))
        predicted = np.append(predicted, np.zeros(RUN, bool)).astype(np.float32)
        for i in range(0, len(starts), RUNS):
            begin = starts[i : i + RUNS, None]
            self._step(line[begin + np.arange(-REACH, RUN)], predicted[begin + np.arange(RUN)].ravel())

    def _step(self, runs: np.ndarray, predicted: np.ndarray) -> None:
        model = self.model
        guess = model.predictions(runs).reshape(-1, DIMENSIONS + 1)
        real = runs[:, REACH:].ravel()
        drawn = np.minimum(np.searchsorted(self.below, self.random.random(NOISE) * self.below[-1]), len(self.below) - 1)
        back = np.zeros_like(guess)
        for name, number, offset in self.levels:
            table, seen, noise = getattr(model, name), number[real], number[drawn]
            for_seen, for_noise = table[seen, :-1], table[noise, :-1]
            with np.errstate(over="ignore"):
                missed = predicted / (1 + np.exp(np.einsum("ij,ij->i", guess, for_seen) - offset[seen]))
                # The chance that noise passes for real, worked out in place.
                against = -for_noise
                against[:, -1] += offset[noise]
                fooled = guess @ against.T
                np.exp(fooled, out=fooled)
                fooled += 1
                np.divide(-predicted[:, None], fooled, out=fooled)
            back += missed[:, None] * for_seen + fooled @ for_noise
            self._change(name, np.append(seen, noise), np.concatenate([missed[:, None] * guess, fooled.T @ guess]))
        back = back[:, :-1].reshape(len(runs), RUN, DIMENSIONS)
        near = model.context[runs, :-1]
        slopes, distance = np.zeros_like(near), np.empty((REACH, DIMENSIONS), np.float32)
        for i in range(REACH):
            part = slice(REACH - 1 - i, REACH - 1 - i + RUN)
            slopes[:, part] += model.distance[i, :-1] * back
            distance[i] = np.einsum("abc,abc->c", near[:, part], back)
        self._change("context", runs.ravel(), slopes.reshape(-1, DIMENSIONS))
        self._change("distance", np.arange(REACH), distance)


_ROWS = "name string, block int, steps binary, vectors binary"


def _trained_once(documents: DataFrame, known: Vocabulary, model: Model, round_number: int) -> Model:
    """The average of the copies that all tasks train on their texts, each row weighted by the steps that changed it."""
    shipped = documents.sparkSession.sparkContext.broadcast((known, model))

    def batch_of(rows: list[tuple[str, int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        columns = [[r[0] for r in rows], pa.array([r[1] for r in rows], pa.int32()), [r[2].tobytes() for r in rows], [r[3].tobytes() for r in rows]]
        return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=["name", "block", "steps", "vectors"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = shipped.value
        trainer = Trainer(model, known.share, 1000 * TaskContext.get().partitionId() + round_number)
        for batch in batches:
            for texts in texts_of(batch.column(0)):
                words = _WORDS.split(texts)
                trainer.learn(*_line(texts, words, known.look_up(texts, words)[0]))
        for name, steps in trainer.steps.items():
            for block in np.unique(np.flatnonzero(steps) // BLOCK):
                part = slice(block * BLOCK, (block + 1) * BLOCK)
                yield batch_of([(name, block, steps[part], getattr(trainer.model, name)[part])])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], list[np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                steps = np.frombuffer(row["steps"], np.float32)
                vectors = np.frombuffer(row["vectors"], np.float32).reshape(len(steps), -1) * steps[:, None]
                held = sums.setdefault((row["name"], row["block"]), [np.zeros(len(steps)), np.zeros(vectors.shape)])
                held[0] += steps
                held[1] += vectors
        for (name, block), (steps, vectors) in sums.items():
            average = vectors / np.maximum(steps, 1)[:, None]
            yield batch_of([(name, block, steps.astype(np.float32), average.astype(np.float32))])

    copies = documents.select("text").mapInArrow(learn, _ROWS)
    tables = {name: getattr(model, name).copy() for name in Model.TABLES}
    for row in copies.repartition("name", "block").mapInArrow(add_up, _ROWS).toArrow().to_pylist():
        changed = np.frombuffer(row["steps"], np.float32) > 0
        part = tables[row["name"]][row["block"] * BLOCK : (row["block"] + 1) * BLOCK]
        part[changed] = np.frombuffer(row["vectors"], np.float32).reshape(part.shape)[changed]
    return replace(model, **tables)


def trained(documents: DataFrame, known: Vocabulary) -> Model:
    """A model that has gone over all texts ``ROUNDS`` times; words are grouped after the first."""
    model = untrained(known.share)
    for i in range(ROUNDS):
        model = _trained_once(documents, known, model, i)
        if i == 0:
            model = grouped(model, known.share)
    return model


def _log_chances(guess: np.ndarray, table: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log10 chance of the chosen row of a table for each prediction, among all its rows."""
    out = np.empty(len(guess))
    for i in range(0, len(guess), 8192):
        scores = guess[i : i + 8192] @ table[:, :-1].T
        scores -= scores.max(axis=1, keepdims=True)
        own = scores[np.arange(len(scores)), chosen[i : i + 8192]]
        out[i : i + 8192] = own - np.log(np.exp(scores).sum(axis=1))
    return out / np.log(10)


def log_chances(model: Model, line: np.ndarray, predicted: np.ndarray) -> np.ndarray:
    """Log10 chance of each number at the places to predict, given those before it."""
    if not len(line):
        return np.zeros(0)
    guess = model.predictions(line[None])[0][predicted[REACH:]]
    real = line[predicted]
    group = model.group_of[real]
    out = _log_chances(guess, model.groups, group)
    order = np.argsort(group, kind="stable")
    members = np.argsort(model.group_of, kind="stable")
    ends = np.cumsum(np.bincount(model.group_of, minlength=len(model.groups)))
    place = np.empty(len(members), np.int64)
    place[members] = np.arange(len(members))
    for at in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        g = group[at[0]]
        first = ends[g - 1] if g else 0
        out[at] += _log_chances(guess[at], model.words[members[first : ends[g]]], place[real[at]] - first)
    return out


_SCORED = "n_tokens long, n_known long, base_score double, score double, rare array<long>"


def scored(documents: DataFrame, learn: Column) -> DataFrame:
    """``doc_id`` of every document with the model's log10 probability of its text; learned from the rows where ``learn`` holds.

    ``n_tokens`` counts the words and the end of the text, ``n_known`` those
    that the training texts have, ``train_tokens`` the training texts' tokens;
    ``base_score`` is what word counts alone would give. Null and empty texts
    are an end alone. Without training texts all words are equally unknown.
    Each row gives one result row; repeated rows have equal results.
    """
    training = documents.where(learn)
    counts = _word_counts(training)
    known = vocabulary(counts)
    shipped = documents.sparkSession.sparkContext.broadcast((known, trained(training, known)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = shipped.value
        # Words that share a vector split its chance by their counts; one unseen word has its part.
        within = np.log10(known.tokens[:ENDINGS] + 0.5 * (known.sharing + 1))
        all_log = np.log10(known.total + 0.5 * (known.distinct + 1))
        ends = known.tokens[END]
        for batch in batches:
            parts = []
            for texts in texts_of(batch.column("text")):
                words = _WORDS.split(texts)
                numbers, counts, here = known.look_up(texts, words)
                line, predicted = _line(texts, words, numbers)
                size = np.diff(words.first)
                # Counts that aren't known here add their part after the join.
                count_log = np.where(here, np.log10(counts + 0.5), 0.0)
                base = np.bincount(words.owner, count_log, texts.count) - (size + 1) * all_log + np.log10(ends + 0.5)
                own = np.where(numbers < ENDINGS, count_log - within[np.minimum(numbers, ENDINGS - 1)], 0.0)
                owner = np.repeat(np.arange(texts.count), size + 1)
                score = np.bincount(owner, log_chances(model, line, predicted), texts.count) + np.bincount(words.owner, own, texts.count)
                n_known = np.bincount(words.owner[here], minlength=texts.count) + (ends > 0)
                rare = np.bincount(words.owner[~here], minlength=texts.count)
                parts.append((size + 1, n_known, base, score, rare, words.hashes[~here]))
            if parts:
                size, n_known, base, score, rare, hashes = map(np.concatenate, zip(*parts, strict=True))
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(rare)), pa.int32()), signed(hashes))
                columns = [pa.array(size), pa.array(n_known.astype(np.int64)), pa.array(base), pa.array(score), lists]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=names)

    rows = documents.select("doc_id", "text")
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {_SCORED}"
    names = [part.split()[0] for part in schema.split(", ")]
    partly = saved(rows.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()))
    # A rare word is outside the most frequent ones, so no key of this join is hot.
    found = (
        partly.select("row", F.explode("rare").alias("hash"))
        .join(counts.where(F.col("ending") < ENDINGS).select("hash", "n"), "hash", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("count_log"), F.count("n").alias("more_known"))
    )
    more = F.coalesce("count_log", F.lit(0.0))
    return partly.join(found, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(known.total).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
