"""Document operators against brute-force versions, over small made-up texts with odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallyframe.llm import decontamination, language_model, near_duplicates, quality, sharding, substrings, tokens
from tallyframe.storage import saved

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def made_up_texts() -> list[tuple[int, str | None]]:
    """Random prose with exact and near copies, shared passages, and odd rows: null, empty, spaces, repeats, a very long one."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 6))) for _ in range(400)]

    def prose(n: int) -> list[str]:
        return [rng.choice(words) + rng.choice(["", "", "", ".", "\n", ","]) for _ in range(n)]

    passage, base = prose(60), prose(300)
    texts = [" ".join(prose(rng.randint(1, 200))) for _ in range(60)]
    texts += [" ".join([*prose(40), *passage, *prose(30)]) for _ in range(8)]
    for _ in range(12):
        near = base.copy()
        for at in rng.sample(range(300), rng.randint(1, 12)):
            near[at] = rng.choice(words)
        texts.append(" ".join(near))
    odd = [None, "", " \n\t ", "One", "one", "a b c", texts[0], texts[0], " ".join(prose(20_000)), "x " * 90, "\x00\u2003 é\u3000"]
    return list(enumerate([*texts, *odd]))


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    # Columns that operators add themselves must not get in the way.
    return frame.withColumns({"n_words": F.lit("own"), "place": F.lit(1), "size": F.lit(2), "node": F.lit(None).cast("long")})


def test_quality_measures(documents, rows):
    def measures(text):
        words = WORD.findall(text or "")
        found = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeats = {k for i in range(len(words) - 2) if found[tuple(words[i : i + 3])] > 1 for k in (i, i + 1, i + 2)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeats)

    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = quality.document_quality(documents).select(*names).collect()
    assert sorted(map(tuple, got)) == [(i, *measures(t)) for i, t in rows]


def test_rule_accuracies_are_found_without_labels():
    rng = np.random.default_rng(1)
    good = rng.random(20_000) < 0.7
    accuracy = np.array([0.95, 0.9, 0.85, 0.8, 0.6])
    votes = np.where(rng.random((20_000, 5)) < accuracy, 1, -1) * np.where(good, 1, -1)[:, None]
    votes[rng.random(votes.shape) < 0.2] = 0
    kinds, counts = np.unique(votes, axis=0, return_counts=True)
    model = quality.estimate(kinds.astype(float), counts.astype(float), list("abcde"))
    odds = model.prior + sum(np.array(model.votes[n])[votes[:, i] + 1] for i, n in enumerate("abcde"))
    majority = votes.sum(axis=1) > 0
    assert ((odds > 0) == good).mean() > max(0.95, (majority == good).mean())
    spread = [model.votes[n][2] - model.votes[n][0] for n in "abcde"]
    assert spread == sorted(spread, reverse=True)


@pytest.mark.parametrize("block_words", [10**6, 60])
def test_benchmark_hits(spark, documents, rows, block_words):
    words = PLAIN_WORD.findall(lower(rows[60][1]))
    items = [(1, " ".join(words[30:70])), (2, "a b C"), (3, ""), (4, None), (None, words[45]), (5, " ".join(words[80:90])), (6, "none of it")]
    windows: dict = {}
    for item, text in items:
        own = PLAIN_WORD.findall(lower(text))
        for i in range(len(own) - min(10, len(own)) + 1) if own else []:
            windows.setdefault(tuple(own[i : i + 10]), set()).add(item)

    def hits(text):
        own, hit, found = PLAIN_WORD.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(own[i : i + size])]
        return len(own), len(hit), sorted(found - {None})

    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_hits(documents, benchmark, block_words=block_words)
    got = found.select("doc_id", "n_words", decontamination.n_hit(), "items").collect()
    assert sorted(map(tuple, got)) == [(i, *hits(t)) for i, t in rows]


def test_repeated_passages(documents, rows):
    seen: Counter = Counter()
    for _, text in rows:
        words = WORD.findall(text or "")
        seen.update(tuple(words[i : i + 35]) for i in range(len(words) - 34))

    def kept(text):
        words = WORD.findall(text or "")
        gone = {k for i in range(len(words) - 34) if seen[tuple(words[i : i + 35])] > 1 for k in range(i, i + 35)}
        return len(words), len(gone), [w for i, w in enumerate(words) if i not in gone]

    got = substrings.without_repeats(documents).select("doc_id", "n_words", "n_removed", "text").collect()
    assert sorted((r[0], r[1], r[2], WORD.findall(r[3] or "")) for r in got) == [(i, *kept(t)) for i, t in rows]
    untouched = dict(rows)
    assert all(r["text"] == untouched[r["doc_id"]] for r in got if not r["n_removed"])


@pytest.mark.parametrize(("gram", "similarity"), [(4, 0.85), (5, 0.8)])
def test_near_duplicate_groups(documents, rows, gram, similarity):
    sets = {}
    for i, text in rows:
        words = WORD.findall(lower(text))
        sets[i] = {tuple(words[k : k + gram]) for k in range(max(1, len(words) - gram + 1))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for k in range(i):
            if sets[i] and sets[k] and len(sets[i] & sets[k]) >= similarity * len(sets[i] | sets[k]) and group[i] != group[k]:
                low, high = sorted((group[i], group[k]))
                group = {n: low if g == high else g for n, g in group.items()}
    got = near_duplicates.duplicate_groups(documents, gram, similarity).collect()
    assert sorted(map(tuple, got)) == [(i, len(sets[i]), group[i]) for i, _ in rows]


def test_one_row_of_each_group_passes_all_stages(spark, scratch):
    """Repeated rows and copies without an id neither stay twice nor empty each other."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(3000)]
    prose = [" ".join(rng.choices(words, k=120)) for _ in range(6)]
    near = prose[4].rsplit(" ", 1)[0] + " other"
    rows = [(1, prose[0]), (1, prose[0]), (1, prose[0]), (2, prose[1]), (None, prose[1]), (None, prose[2]), (None, prose[2])]
    rows += [(3, prose[3]), (4, prose[4]), (4, near), (5, prose[4]), (3, prose[5]), (6, None), (7, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.char_length("text").cast("long"))
    kept = near_duplicates.without_near_duplicates(frame)
    got = [(r["doc_id"], near if r["text"] == prose[4] else r["text"]) for r in kept.collect()]
    want = [(1, prose[0]), (2, prose[1]), (None, prose[2]), (3, prose[3]), (4, near), (3, prose[5]), (6, None), (7, "")]
    assert kept.columns == frame.columns
    assert sorted(got, key=str) == sorted(want, key=str)

    spark.createDataFrame([(1, "none of it")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[1:]:
        frame = saved(stage(spark, frame, scratch))
    assert sorted((r["doc_id"] for r in frame.collect()), key=str) == sorted((i for i, _ in want), key=str)
    assert frame.where("not decodes").count() == 0


def test_token_ids_equal_the_tokenizers_own(spark, rows):
    rng = random.Random(3)
    pieces = [" ", "  ", "\n", "\t", "\u00a0", "\u3000", "a", "Bc", "'s", "'", "é", "漢", "12", ".", "!?", "<|endoftext|>", "\x85", "\x1c"]
    texts = [*rows, *((1000 + i, "".join(rng.choices(pieces, k=rng.randint(0, 12)))) for i in range(3000))]
    own = Tokenizer.from_file(tokens.default_tokenizer())
    frame = tokens.decoded(tokens.encoded(spark.createDataFrame(texts, "doc_id long, text string")))
    for row in frame.collect():
        ids = own.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        assert row["decoded_text"] == own.decode(ids, skip_special_tokens=False) == (row["text"] or "")


def test_model_beats_word_counts_on_held_out_texts(spark):
    rng = random.Random(2)
    sides = [[f"{side}{i}" for i in range(40)] for side in "pq"]
    texts = [(i, " ".join(rng.choices(sides[i % 2], k=60))) for i in range(600)]
    scored = language_model.scored(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") % 5 != 1)
    held_out = scored.where("doc_id % 5 = 1").agg(F.sum("score"), F.sum("base_score")).first()
    assert held_out[0] > 0.9 * held_out[1]


def test_model_learns_thousands_of_words(spark):
    # Made-up texts in 50 topics of 60 words each: earlier words tell the topic, so the next word is one of 60 and not of 3,000.
    rng = random.Random(3)
    texts = [(i, " ".join(f"w{i % 50}x{rng.randrange(60)}" for _ in range(150))) for i in range(3000)]
    scored = language_model.scored(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") % 7 != 1)
    held_out = scored.where("doc_id % 7 = 1").agg(F.sum("score"), F.sum("base_score")).first()
    assert held_out[0] > 0.8 * held_out[1]


def test_chances_of_all_words_add_up_to_one():
    rng = np.random.default_rng(0)
    share = rng.dirichlet(np.ones(60))
    trainer = language_model.Trainer(language_model.grouped(language_model.untrained(share), share), share, 1)
    line, predicted = rng.integers(0, 60, 2000), np.ones(2000, bool)
    predicted[: language_model.REACH] = False
    trainer.learn(line, predicted)
    assert len(trainer.model.groups) == 8
    lines = [np.append(line[: language_model.REACH], i) for i in range(60)]
    last = np.arange(language_model.REACH + 1) == language_model.REACH
    chances = [10 ** language_model.log_chances(trainer.model, each, last)[0] for each in lines]
    assert abs(sum(chances) - 1) < 1e-4 and max(chances) > 1.5 * min(chances)


def test_word_counts_behind_the_model_match_plain_counting(spark):
    # Texts made up for the test: repeated rows, odd spaces, capitals, an empty text and none.
    texts = [(1, "The cat\x0bthe  DOG"), (1, "The cat\x0bthe  DOG"), (2, ""), (3, None), (4, "\u00c4rger the\u00a0cat x"), (5, "bird cat")]
    rows = language_model.scored(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") < 5).collect()
    words = {i: [*re.findall("[^ \t-\r]+", "".join(c.lower() if c.isascii() else c for c in text or "")), None] for i, text in texts}
    counts = Counter(w for i, _ in texts if i < 5 for w in words[i])
    total = sum(counts.values())
    assert sorted(r.doc_id for r in rows) == [1, 1, 2, 3, 4, 5]
    for r in rows:
        own = words[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert abs(r.base_score - base) < 1e-9 and r.score < 0


def test_shards_are_equal_in_bytes_and_numbered_without_gaps(spark):
    frame = spark.range(30_000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'same', repeat('y', int(id % 500))) AS text")
    sized = sharding.sharded_texts(frame, 7)
    per_shard = sized.groupBy("shard").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"), F.max("slot"), F.countDistinct("slot")).collect()
    sizes = [r["bytes"] for r in per_shard]
    assert len(sizes) == 7 and max(sizes) < 1.01 * min(sizes)
    assert all(r[2] == r[3] + 1 == r[4] for r in per_shard)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    results = [
        quality.document_quality(empty), quality.good_documents(empty), decontamination.benchmark_hits(empty, empty.withColumnRenamed("doc_id", "item_id")),
        substrings.without_repeats(empty), near_duplicates.duplicate_groups(empty), tokens.encoded(empty),
        language_model.scored(empty, F.lit(True)), sharding.sharded_texts(empty, 4),
    ]
    assert [r.count() for r in results] == [0] * len(results)
