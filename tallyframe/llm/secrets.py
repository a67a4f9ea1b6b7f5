"""Secrets in whole texts: patterns for the usual places, learned automata for what stands elsewhere.

Labelled credentials teach a grammar of each format. All examples form a
prefix tree whose states count what follows them; states that don't differ
more than chance allows are merged, which leaves a small probabilistic
automaton: fixed prefixes stay, random parts become loops. Long unbroken
strings outside the patterns' matches are then secrets if some automaton
finds them far more likely than a model of the ordinary strings of the same
texts does.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.storage import saved

ASSIGNED = re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
UNBROKEN = re.compile(r"[A-Za-z0-9+/_=-][A-Za-z0-9+/_.=-]{14,}[A-Za-z0-9+/_=-]")
ASSIGNED_LENGTH = 12
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "format")

#: The labelled sample: so many assigned values and so many ordinary strings at most, none longer than LONGEST_EXAMPLE.
EXAMPLES = 2000
LONGEST_EXAMPLE = 200
#: A string is a secret if a format makes it e^MARGIN times as likely as ordinary text does.
MARGIN = 25.0

_LETTERS_DIGITS = string.ascii_letters + string.digits
_URL_SAFE = _LETTERS_DIGITS + "-_"
#: Published token formats: fixed parts, each followed by so many random characters of an alphabet.
FORMATS = {
    "AWS access key": [("AKIA", string.ascii_uppercase + "234567", 16)],
    "GitHub token": [("ghp_", _LETTERS_DIGITS, 36)],
    "GitLab token": [("glpat-", _URL_SAFE, 20)],
    "Google API key": [("AIza", _URL_SAFE, 35)],
    "npm token": [("npm_", _LETTERS_DIGITS, 36)],
    "Slack token": [("xoxb-", string.digits, 12), ("-", string.digits, 12), ("-", _LETTERS_DIGITS, 24)],
    "Stripe key": [("sk_live_", _LETTERS_DIGITS, 24)],
    "JSON web token": [("eyJ", _URL_SAFE, 33), (".eyJ", _URL_SAFE, 60), (".", _URL_SAFE, 43)],
    "upper-case digest": [("", "0123456789ABCDEF", 40)],
}


def format_examples(count: int = 150, seed: int = 0) -> dict[str, list[str]]:
    """Made-up credentials of each published format, for teaching; none of them is real."""
    rng = random.Random(seed)
    return {name: ["".join(fixed + "".join(rng.choices(letters, k=n)) for fixed, letters, n in parts) for _ in range(count)] for name, parts in FORMATS.items()}


class _State:
    """What follows a state: how often texts end here, and how often each character leads where."""

    __slots__ = ("ends", "times", "to")

    def __init__(self) -> None:
        self.ends, self.times, self.to = 0, Counter(), {}

    def total(self) -> int:
        return self.ends + self.times.total()


class FormatAutomaton:
    """A probabilistic automaton learned from the examples of one format."""

    def __init__(self, examples: Iterable[str], doubt: float = 0.05):
        """States merge unless they differ more than chance would let them with probability ``doubt``."""
        self._chance = math.sqrt(0.5 * math.log(2 / doubt))
        root = _State()
        for example in examples:
            state = root
            for character in example:
                state.times[character] += 1
                state = state.to.setdefault(character, _State())
            state.ends += 1
        kept = self._merged(root)
        places = {id(state): i for i, state in enumerate(kept)}
        self.states = []
        for state in kept:
            total = state.total() + 1
            known = {c: (places[id(state.to[c])], math.log(n / total)) for c, n in state.times.items()}
            self.states.append((known, math.log((state.ends or 0.01) / total), math.log(0.01 / total)))

    def _alike(self, one: _State, other: _State) -> bool:
        """Whether two states, and those that both lead to, may be the same but for chance."""
        pairs = [(one, other)]
        while pairs:
            a, b = pairs.pop()
            n, m = a.total(), b.total()
            if not n or not m:
                continue
            bound = self._chance * (n**-0.5 + m**-0.5)
            if abs(a.ends / n - b.ends / m) > bound or any(abs(a.times[c] / n - b.times[c] / m) > bound for c in a.times | b.times):
                return False
            pairs += [(a.to[c], b.to[c]) for c in b.to if c in a.to]
        return True

    @staticmethod
    def _fold(one: _State, other: _State) -> None:
        """Add the tree below ``other`` to ``one``."""
        pairs = [(one, other)]
        while pairs:
            a, b = pairs.pop()
            a.ends += b.ends
            a.times.update(b.times)
            pairs += [(a.to[c], b.to[c]) for c in b.to if c in a.to]
            a.to = b.to | a.to

    def _merged(self, root: _State) -> list[_State]:
        """The states that stay when each next one, the most visited first, is merged into one that stays or stays itself.

        The state it comes from is tried first, so that random characters become a loop.
        """
        kept = [root]
        while True:
            known = {id(s) for s in kept}
            edges = [(s.times[c], i, c) for i, s in enumerate(kept) for c in s.to if id(s.to[c]) not in known]
            if not edges:
                return kept
            _, i, character = max(edges)
            source = kept[i]
            state = source.to[character]
            target = next((s for s in [source, *reversed(kept)] if self._alike(s, state)), None)
            if target is None:
                kept.append(state)
            else:
                source.to[character] = target
                self._fold(target, state)

    def log_likelihood(self, text: str) -> float:
        """Natural log of the chance that this format gives ``text``."""
        total, at = 0.0, 0
        for character in text:
            known, _, unknown = self.states[at]
            at, gain = known.get(character, (at, unknown))
            total += gain
        return total + self.states[at][1]


@cache
def published_formats() -> list[FormatAutomaton]:
    return [FormatAutomaton(examples) for examples in format_examples().values()]


class OrdinaryStrings:
    """How likely each character is after the one before it, in strings that are no secrets."""

    def __init__(self, examples: Iterable[str]):
        follows: dict[str, Counter] = defaultdict(Counter)
        for example in examples:
            for before, after in zip(" " + example, example + " ", strict=True):
                follows[before][after] += 1
        self.gains = {b: {a: math.log((n + 0.1) / (c.total() + 10)) for a, n in c.items()} for b, c in follows.items()}
        self.unknown = {b: math.log(0.1 / (c.total() + 10)) for b, c in follows.items()}

    def log_likelihood(self, text: str) -> float:
        return sum(self.gains.get(b, {}).get(a, self.unknown.get(b, -4.6)) for b, a in zip(" " + text, text + " ", strict=True))


def matches(text: str) -> tuple[list[tuple[int, int, str]], list[str]]:
    """``start, end, kind`` of all matches of the patterns, and the values that are assigned in them."""
    assigned = [m for m in ASSIGNED.finditer(text) if len(m[1]) >= ASSIGNED_LENGTH]
    found = [(*m.span(), "assign") for m in assigned]
    found += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2]))), [m[1] for m in assigned]


def unmatched(text: str, found: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """``start, end, string`` of long unbroken strings that touch none of the matches ``found``."""
    out, at, reach = [], 0, 0
    for own in UNBROKEN.finditer(text):
        while at < len(found) and found[at][0] < own.end():
            reach = max(reach, found[at][1])
            at += 1
        if reach <= own.start():
            out.append((*own.span(), own[0]))
    return out


_SPANS = "array<struct<start: long, end: long, kind: string>>"
_SPAN_LIST = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()}))
_STRING_LIST = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64(), "string": pa.string()}))


def _spans(rows: list[tuple[int, int, str]], name: str = "kind") -> list[dict]:
    return [{"start": start, "end": end, name: own} for start, end, own in rows]


def _scanned(documents: DataFrame) -> DataFrame:
    """The patterns' matches of each text, the values assigned in them, and the other long strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, values, others = [], [], []
            for text in batch.column("text"):
                own = text.as_py() or ""
                found, assigned = matches(own)
                spans.append(_spans(found))
                values.append(assigned)
                others.append(_spans(unmatched(own, found), "string"))
            columns = [batch.column("doc_id"), pa.array(spans, _SPAN_LIST), pa.array(values, pa.list_(pa.string())), pa.array(others, _STRING_LIST)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "spans", "assigned", "others"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    others = "array<struct<start: long, end: long, string: string>>"
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, spans {_SPANS}, assigned array<string>, others {others}")


def _sample(strings: DataFrame) -> list[str]:
    """At most ``EXAMPLES`` values of the first column, picked by the hashes of all columns."""
    name = strings.columns[0]
    picked = strings.where(F.char_length(name) <= LONGEST_EXAMPLE).orderBy(F.xxhash64(*strings.columns), name).limit(EXAMPLES)
    return [r[0] for r in picked.select(name).collect()]


def _ordinary(strings: list[str], formats: list[FormatAutomaton]) -> OrdinaryStrings:
    """A model of ``strings`` without those that turn out to look like credentials."""
    everything = OrdinaryStrings(strings)
    return OrdinaryStrings(s for s in strings if max(f.log_likelihood(s) for f in formats) - everything.log_likelihood(s) < MARGIN / 2)


def found_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id, spans``: where secrets stand in each whole text, in order; ``start`` and ``end`` count code points.

    Kinds are ``assign`` (a value of 12 or more characters given to a password,
    secret, token or API key), ``access`` (an AWS access key), ``hex`` (16 or
    more hexadecimal digits) and ``format``: a long string that looks like a
    labelled credential. Labelled are made-up examples of the published formats
    and a sample of the values that the texts assign. Null and empty texts
    have no secrets; repeated rows are scanned like any others.
    """
    scanned = saved(_scanned(documents))
    formats = list(published_formats())
    if assigned := _sample(scanned.select(F.explode("assigned")).distinct()):
        formats.append(FormatAutomaton(assigned))
    # Every occurrence counts: ordinary strings recur, secrets seldom do.
    ordinary = _sample(scanned.select(F.explode("others").alias("own"), "doc_id").select("own.string", "own.start", "doc_id"))
    models = documents.sparkSession.sparkContext.broadcast((formats, _ordinary(ordinary, formats)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        formats, plain = models.value
        for batch in batches:
            spans = []
            for known, others in zip(batch.column("spans").to_pylist(), batch.column("others").to_pylist(), strict=True):
                for other in others:
                    own = other["string"]
                    if max(f.log_likelihood(own) for f in formats) - plain.log_likelihood(own) > MARGIN:
                        known.append({"start": other["start"], "end": other["end"], "kind": "format"})
                spans.append(sorted(known, key=lambda s: (s["start"], KINDS.index(s["kind"]))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, _SPAN_LIST)], names=["doc_id", "spans"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return scanned.select("doc_id", "spans", "others").mapInArrow(run, f"doc_id {id_type}, spans {_SPANS}")
