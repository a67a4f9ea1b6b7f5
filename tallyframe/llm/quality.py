"""Document quality by weak supervision.

Each rule looks at one measured property of a text and votes good, bad or
abstains. Expectation-maximisation over the votes of all documents estimates
how often each rule votes each way on good and on bad documents, without any
labels, and gives every combination of votes a posterior probability of good
quality. A document is kept by that probability, so a single failed rule
doesn't reject it.

The votes are counted per combination before they leave Spark: R rules have
at most 3^R combinations, whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyframe.llm.text_arrays import SPACES, Splitter, Texts, covered, mix, running, texts_of
from tallyframe.storage import saved

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
    "n_plain_words",
)

_WORDS = Splitter(SPACES)
_LINES = Splitter(b"\n")
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.isin(np.arange(256), list(range(65, 91)))
_MARKS = np.isin(np.arange(256), list(b"!?#*$%&|<>=~^_\\{}[]@+"))
_LEADING = (np.arange(256) & 0xC0) != 0x80


def _repeated(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur twice or more under their owner, and which of them are not the first."""
    keys = hashes ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


def _measure(texts: Texts) -> list[np.ndarray]:
    words, lines = _WORDS.split(texts), _LINES.split(texts)
    at, hashes = words.windows(3)
    repeats = covered(at[_repeated(words.owner[at], hashes)[0]], 3, len(words))
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    owner = lines.owner[filled]
    again = _repeated(owner, lines.hashes[filled])[1]
    marks = running(_MARKS[texts.data])
    plain = marks[words.ends] == marks[words.starts]
    return [
        np.diff(words.first),
        texts.per_text(_LEADING[texts.data] & _WORDS.inside[texts.data]),
        texts.per_text(_SYMBOLS[texts.data]),
        np.bincount(owner[again], minlength=texts.count),
        np.bincount(words.owner[repeats], minlength=texts.count),
        np.bincount(owner, minlength=texts.count),
        texts.per_text(_CAPITALS[texts.data]),
        np.bincount(words.owner[plain], minlength=texts.count),
    ]


def measured(documents: DataFrame, keep_text: bool = True) -> DataFrame:
    """``documents`` with the measures of ``text`` added (BIGINT each).

    ``n_words`` and ``word_chars`` count words and the code points in them;
    ``n_symbols`` characters of ``#*$%&|<>``; ``n_dup_lines`` lines with a
    word that equal an earlier line; ``n_repeat_words`` words in three-word
    windows that the text holds twice or more; ``n_lines`` lines with a word;
    ``n_capitals`` letters A-Z; ``n_plain_words`` words without marks such as
    ``!`` or ``#``. Null and empty texts measure 0. Columns of the input with
    these names are replaced; every input row gives one row.
    """
    rows = documents.drop(*MEASURES, "_measured").withColumn("_measured", F.col("text"))
    if not keep_text:
        rows = rows.drop("text")
    schema = StructType([*rows.schema[:-1], *(StructField(name, LongType()) for name in MEASURES)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = zip(*(_measure(t) for t in texts_of(batch.column(batch.num_columns - 1))), strict=True)
                sums = [pa.array(np.concatenate(part).astype(np.int64)) for part in parts]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *sums], names=schema.names)

    return rows.mapInArrow(run, schema)


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rules() -> dict[str, Column]:
    """Each rule's vote on a measured document: 1 good, -1 bad, 0 abstains."""
    c = F.col
    return {
        "few_symbols": _vote(c("n_symbols") * 10 > c("n_words"), c("n_symbols") * 50 <= c("n_words")),
        "plain_words": _vote(c("n_plain_words") * 10 < c("n_words") * 7, c("n_plain_words") * 20 >= c("n_words") * 19),
        "mixed_case": _vote(c("n_capitals") * 10 > c("word_chars") * 4, c("n_capitals") * 20 <= c("word_chars") * 3),
        "few_repeats": _vote(c("n_repeat_words") * 10 > c("n_words") * 3, c("n_repeat_words") * 10 <= c("n_words")),
        "new_lines": _vote(c("n_dup_lines") * 10 > c("n_lines") * 3, (c("n_lines") >= 3) & (c("n_dup_lines") * 10 <= c("n_lines"))),
        "word_length": _vote(
            (c("word_chars") < c("n_words") * 2) | (c("word_chars") > c("n_words") * 30),
            c("word_chars").between(c("n_words") * 3, c("n_words") * 12),
        ),
    }


@dataclass(frozen=True)
class QualityModel:
    """Log-odds of good quality: those of any document, and what each rule's vote of -1, 0 or 1 adds."""

    prior: float
    votes: dict[str, tuple[float, float, float]]

    def probability(self) -> Column:
        """Posterior probability that a measured document is good."""
        odds = F.lit(self.prior)
        for name, vote in rules().items():
            bad, abstain, good = self.votes[name]
            odds = odds + F.when(vote < 0, bad).when(vote > 0, good).otherwise(abstain)
        return 1 / (1 + F.exp(-odds))


def base_failed() -> Column:
    """Too short, or mostly repeats of itself: rejected whatever the rules say."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)


def estimate(votes: np.ndarray, counts: np.ndarray, names: list[str], rounds: int = 200) -> QualityModel:
    """Expectation-maximisation over distinct vote combinations and how many documents have each.

    Starts from the majority vote. One imagined document per outcome keeps
    every probability above zero, so no rule can settle a case alone.
    """
    good = np.where(votes.sum(axis=1) > 0, 0.9, 0.1) if len(votes) else np.zeros(0)
    outcomes = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    for _ in range(rounds):
        weights = np.stack([good * counts, (1 - good) * counts])
        share = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        chance = np.einsum("cn,nrv->crv", weights, outcomes) + 1
        chance /= chance.sum(axis=2, keepdims=True)
        ratio, prior = np.log(chance[0] / chance[1]), float(np.log(share[0] / share[1]))
        good = 1 / (1 + np.exp(-prior - np.einsum("nrv,rv->n", outcomes, ratio)))
    return QualityModel(prior, {name: tuple(map(float, ratio[i])) for i, name in enumerate(names)})


def fit(measures: DataFrame) -> QualityModel:
    """Estimate the rules' accuracies from all measured documents that pass the base checks."""
    votes = rules()
    rows = measures.where(~base_failed()).groupBy(*[v.alias(k) for k, v in votes.items()]).count().collect()
    table = np.array([tuple(r) for r in rows], dtype=float).reshape(-1, len(votes) + 1)
    return estimate(table[:, :-1], table[:, -1], list(votes))


def judged(measures: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``quality`` (posterior probability) and ``kept`` to measured documents."""
    return (
        measures.withColumn("base_failed", base_failed())
        .withColumn("quality", model.probability())
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))
    )


def document_quality(documents: DataFrame) -> DataFrame:
    """Measures, posterior quality and the decision for every document, without its text.

    The texts are read once; the measures are stored before the rules'
    accuracies are estimated from them. An empty table gives an empty result.
    """
    measures = saved(measured(documents, keep_text=False))
    return judged(measures, fit(measures))


def good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that are judged good, with their columns as they are."""
    model = fit(saved(measured(documents.select("text"), keep_text=False)))
    named = documents.select(F.struct(*documents.columns).alias("row"), "text")
    return judged(measured(named), model).where("kept").select("row.*")
