"""Byte-pair encoding and decoding of whole texts, cut at certain boundaries.

A pair of neighbouring bytes that occurs inside no token of the vocabulary
is a certain cut: no merge can cross it. Where such a pair is a character
followed by white space, the tokenizer's own splitting begins anew there too.
So texts are cut at these places, every distinct fragment is encoded once,
and the ids are put together again. Most fragments are single words, which
recur, so a bounded memory of encoded fragments answers most of them. It lasts
as long as the task that fills it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from tokenizers import Tokenizer, pre_tokenizers

from tallyframe.llm.text_arrays import Texts, texts_of

#: Encoded fragments are remembered until they and their ids take so many bytes, Python's own needs for each included.
REMEMBERED_BYTES = 64 << 20
_LONGEST_REMEMBERED = 64
_BYTES_EACH = 200


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_values(tokenizer: Tokenizer) -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, have the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    values = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    if set(values) != set(pre_tokenizers.ByteLevel.alphabet()):
        raise ValueError("the tokenizer isn't byte-level")
    return values


class FragmentCodec:
    """Encodes and decodes texts like the given tokenizer file, fragment by fragment."""

    def __init__(self, definition: str):
        settings = json.loads(definition) | {"truncation": None, "padding": None}
        self.tokenizer = Tokenizer.from_str(json.dumps(settings))
        values = byte_values(self.tokenizer)
        added = {t["id"]: t["content"] for t in settings["added_tokens"]}
        vocabulary = {i: t for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.pieces = [b""] * (max(vocabulary) + 1)
        joined = np.zeros((256, 256), bool)
        for i, token in vocabulary.items():
            self.pieces[i] = added[i].encode() if i in added else bytes(values[c] for c in token)
            codes = np.frombuffer(self.pieces[i], np.uint8)
            joined[codes[:-1], codes[1:]] = True
        self.certain = self._certain_cuts(joined, settings).ravel()
        self.known: dict[bytes, bytes] = {}
        self.known_bytes = 0

    @staticmethod
    def _certain_cuts(joined: np.ndarray, settings: dict) -> np.ndarray:
        """Byte pairs that no token joins and where the tokenizer's own splitting begins anew.

        That is where a visible character meets white space, or letters,
        digits and other signs meet. There are none when another way of
        splitting than the byte-level pattern is set, or when an added token
        takes white space with it.
        """
        before = settings["pre_tokenizer"] or {}
        plain = before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space")
        greedy = any(t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in settings["added_tokens"])
        if not plain or greedy or settings["normalizer"]:
            return np.zeros((256, 256), bool)
        kinds = np.array([4 if b > 127 else 0 if chr(b).isspace() else 1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3 for b in range(256)])
        left, right = kinds[:, None], kinds[None, :]
        cuts = (left > 0) & (left < 4) & (right > 0) & (right < 4) & (left != right)
        cuts[:, list(b" \n\t\r")] = left > 0
        for token in (t["content"].encode() for t in settings["added_tokens"]):
            cuts[list(token[:-1]), list(token[1:])] = False
        return cuts & ~joined

    def _fragments(self, texts: Texts) -> tuple[list[bytes], np.ndarray]:
        """All fragments in order, and the number of the first of each text."""
        data = texts.data
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = self.certain[data[:-1].astype(np.uint16) << 8 | data[1:]]
        # White space beyond ASCII has two bytes from C2 on, or three from E1, E2 or E3 on.
        cut[2:-1] &= data[:-2] != 0xC2
        cut[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
        cut[texts.offsets] = True
        edges = np.flatnonzero(cut)
        whole, places = data.tobytes(), edges.tolist()
        return [whole[a:b] for a, b in zip(places, places[1:], strict=False)], np.searchsorted(edges, texts.offsets)

    def encode(self, texts: Texts) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers."""
        fragments, first = self._fragments(texts)
        if self.known_bytes > REMEMBERED_BYTES:
            self.known, self.known_bytes = {}, 0
        ids = list(map(self.known.get, fragments))
        missing = [i for i, found in enumerate(ids) if found is None]
        new = dict.fromkeys([fragments[i] for i in missing], b"")
        names = list(new)
        for at in range(0, len(names), 10_000):
            some = names[at : at + 10_000]
            found = self.tokenizer.encode_batch_fast([f.decode() for f in some], add_special_tokens=False)
            new.update((f, np.array(e.ids, "<u4").tobytes()) for f, e in zip(some, found, strict=True))
        for i in missing:
            ids[i] = new[fragments[i]]
        short = {f: found for f, found in new.items() if len(f) <= _LONGEST_REMEMBERED}
        self.known |= short
        self.known_bytes += sum(len(f) + len(found) + _BYTES_EACH for f, found in short.items())
        return [b"".join(ids[a:b]) for a, b in zip(first, first[1:], strict=False)]

    def decode(self, ids: bytes) -> str:
        """The text that token ids stand for; bytes that aren't UTF-8 become U+FFFD."""
        pieces = self.pieces
        return b"".join([pieces[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


def _definition(tokenizer_file: str | None) -> str:
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as file:
        return file.read()


def _encode(codec: FragmentCodec, texts: pa.Array) -> pa.Array:
    return pa.array([ids for part in texts_of(texts) for ids in codec.encode(part)], pa.binary())


def _decode(codec: FragmentCodec, token_ids: pa.Array) -> pa.Array:
    return pa.array([codec.decode(ids.as_py() or b"") for ids in token_ids], pa.string())


def _with(rows: DataFrame, tokenizer_file: str | None, steps: list[tuple[str, str, Callable[[FragmentCodec, pa.Array], pa.Array]]]) -> DataFrame:
    """``rows`` with a column for each step, made by its function from another column.

    All steps of a task share one codec, which goes when the task ends.
    """
    definition = _definition(tokenizer_file)
    rows = rows.drop(*(target for _, target, _ in steps))
    kinds = {"token_ids": BinaryType(), "decoded_text": StringType()}
    schema = StructType([*rows.schema, *(StructField(target, kinds[target]) for _, target, _ in steps)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        codec = FragmentCodec(definition)
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            for source, target, convert in steps:
                columns[target] = convert(codec, columns[source])
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=schema.names)

    return rows.mapInArrow(run, schema)


def encoded(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``documents`` with ``token_ids``: the ids of ``text`` as little-endian unsigned 32-bit integers.

    Equal to the tokenizer's own encoding without special tokens, truncation
    or padding. Null reads as the empty text, whose ids are empty. A
    ``token_ids`` column of the input is replaced.
    """
    return _with(documents, tokenizer_file, [("text", "token_ids", _encode)])


def decoded(rows: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``rows`` with ``decoded_text``, the text that ``token_ids`` stand for; null gives the empty text."""
    return _with(rows, tokenizer_file, [("token_ids", "decoded_text", _decode)])


def encoded_and_decoded(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``documents`` with ``token_ids`` and ``decoded_text``, as :func:`encoded` and :func:`decoded` make them, in one step."""
    return _with(documents, tokenizer_file, [("text", "token_ids", _encode), ("token_ids", "decoded_text", _decode)])
