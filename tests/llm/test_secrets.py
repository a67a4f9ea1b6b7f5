"""Secret scan: patterns against plain rules, learned formats on credentials they haven't seen.

All credentials here are made up for the test.
"""

from __future__ import annotations

import random
import re

from tallyframe.llm.secrets import MARGIN, OrdinaryStrings, format_examples, found_secrets, published_formats

ORDINARY = ["internationalisation", "mail7.example.com", "docs/en/reference/index", "2024-01-02T03:04:05", "user-agent-string-v12", "well_known_setting_name"]


def brute_force(text: str | None) -> list[tuple]:
    """The patterns, literally: leftmost matches first, then those that are long enough."""
    text = text or ""
    names = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in n) for n in ("password", "passwd", "secret", "token", "api_?key"))
    assign = rf"""({names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end(), "assign") for m in re.finditer(assign, text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_patterns_equal_plain_rules(spark):
    rng = random.Random(4)
    parts = ["password", "API_KEY", "apikey", "toKen", "ſecret", "toKen", '"', "'", " ", "  ", ":", "=", "é", "\n", ".", "AKIA", "AKIAAB12", "QWERTY12", "0123abcd", "deadbeef", "xyz-", "hunter2x"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(3000)] + [None, "", "token=" + "a1" * 200_000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(0, texts[0], "clash"), (None, "token: abcdefghijkl", None)]
    found = found_secrets(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert len(found) == len(rows)
    texts_by_id = {i: t for i, t, _ in rows}
    for doc_id, spans in found:
        assert [tuple(s) for s in spans if s["kind"] != "format"] == brute_force(texts_by_id[doc_id])


def test_learned_formats_find_unseen_credentials(spark):
    unseen = [s for own in format_examples(40, seed=99).values() for s in own]
    rng = random.Random(1)
    prose = [" ".join(rng.choices(ORDINARY, k=30)) for _ in range(200)]
    rows = [(i, f"é {p} {s} end") for i, (p, s) in enumerate(zip(prose * 2, unseen, strict=False))] + [(1000 + i, p) for i, p in enumerate(prose)]
    found = {r["doc_id"]: r["spans"] for r in found_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    hits = 0
    for doc_id, text in rows:
        start = len(text) - len(unseen[doc_id]) - 4 if doc_id < 1000 else None
        if start is None:
            assert not found[doc_id]
        else:
            hits += any(s["start"] <= start and s["end"] >= start + len(unseen[doc_id]) for s in found[doc_id])
    assert hits >= 0.97 * len(unseen)


def test_automata_hold_out(spark):
    plain = OrdinaryStrings(ORDINARY)
    for own in format_examples(100, seed=7).values():
        gains = [max(f.log_likelihood(s) for f in published_formats()) - plain.log_likelihood(s) for s in own]
        assert sum(g > MARGIN for g in gains) >= 97


def test_no_documents(spark):
    assert found_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
