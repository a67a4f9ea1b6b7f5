"""Corpus queries over whole table folders against plain Python versions of what they return."""

from __future__ import annotations

import hashlib
import os

import pytest

from tallyframe.llm import queries
from tests.llm.test_secrets import brute_force as secret_spans


@pytest.fixture(scope="module")
def tables(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, tables) -> dict[int, str]:
    return {r[0]: r[1] or "" for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_secret_spans(spark, tables, texts):
    rows = {r["doc_id"]: r for r in queries.secret_spans(spark, tables).collect()}
    assert set(rows) == set(texts)
    for doc_id, text in texts.items():
        spans, row = secret_spans(text), rows[doc_id]
        listed = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert row["base_sha256"] == sha256(",".join(listed))
        assert [row[f"n_{kind}"] for kind in ("assign", "access", "hex")] == [sum(s[2] == kind for s in spans) for kind in ("assign", "access", "hex")]
        assert [s for s in row["spans"].split(",") if s and not s.startswith("format")] == listed
