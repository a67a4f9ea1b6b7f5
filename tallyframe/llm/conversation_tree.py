"""Tree of shared conversation openings: a node for every distinct sequence of first turns.

Conversations are sorted by their turns, so those with the same opening stand
side by side. In each run of the sorted conversations, neighbours are joined
in descending order of how many first turns they share: every join makes the
node where their ways part. An opening that continues into a neighbouring run
is left open there; all its parts, which are sums and minima, are then added up.

A turn is held as a record of 24 bytes, a digest and a word count, so texts
are read once and never moved. The records of one conversation form one value.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.storage import saved, sent_if_few

DIGEST_BYTES = 16
RECORD_BYTES = 24
#: Turns and conversation ids in a run, the part of the sorted conversations that is joined at once.
RUN_SIZE = 50_000

NOTHING = hashlib.sha256(b"").hexdigest()


def conversation_turns(rows: DataFrame) -> DataFrame:
    """``conv_id, turns``: the turns of every conversation in order, as one binary value of equal-sized records.

    ``rows`` has ``conv_id, turn, role, text``. Turns are ordered by ``turn``,
    null first; equal numbers by role, then by the text's beginning and
    digest. A null role or text is an empty one. Repeated rows are repeated
    turns. Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    words = F.lpad(F.hex(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")), 2 * (RECORD_BYTES - DIGEST_BYTES), "0")
    turn = F.struct("turn", role.alias("role"), F.substring(text, 1, 16).alias("beginning"), F.unhex(F.concat(digest, words)).alias("record"))
    listed = rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("listed"))
    return listed.select("conv_id", F.unhex(F.array_join(F.transform("listed", lambda t: F.hex(t["record"])), "")).alias("turns"))


def first_turns(turns: Column, count: Column) -> Column:
    """The first ``count`` of a conversation's turns; all if it has fewer."""
    return F.substring(turns, F.lit(1), (count * RECORD_BYTES).cast("int"))


def later_turns(turns: Column, count: Column) -> Column:
    """A conversation's turns after the first ``count``; none if it has no more."""
    return F.substring(turns, (count * RECORD_BYTES + 1).cast("int"), F.octet_length(turns))


def shared_turns(one: bytes | None, other: bytes | None) -> int:
    """How many first turns two conversations share; -1 if one of them doesn't exist."""
    if one is None or other is None:
        return -1
    end = min(len(one), len(other))
    return next((at for at in range(0, end, RECORD_BYTES) if one[at : at + RECORD_BYTES] != other[at : at + RECORD_BYTES]), end) // RECORD_BYTES


@dataclass(slots=True)
class _Branch:
    """Neighbouring conversations that share their first ``depth`` turns; the node at ``depth`` isn't written yet."""

    turns: bytes
    depth: int
    conv_id: int
    n_convs: int
    n_leaves: int
    #: Openings of up to so many turns began in an earlier run.
    begun: int
    #: The keys of openings that other runs have too, by their number of turns.
    open_keys: list[bytes]
    ends: list[int] | None
    n_children: int = 0
    saved_tokens: int = 0
    #: Rows of nodes directly below.
    below: list[list] = field(default_factory=list)


def _opening_keys(turns: bytes, depth: int) -> list[bytes]:
    """A digest of each opening of 0 to ``depth`` turns."""
    digest, keys = hashlib.md5(), []
    for at in range(depth + 1):
        keys.append(digest.digest())
        digest.update(turns[at * RECORD_BYTES : (at + 1) * RECORD_BYTES])
    return keys


_NODE = {
    "conv_id": "long",
    "depth": "long",
    "parent_conv_id": "long",
    "n_convs": "long",
    "n_children": "long",
    "n_leaves": "long",
    "saved_tokens": "long",
    "ends_sha256": "string",
    # Only of nodes that other runs have too: the node's key, and conversations that end there.
    "node": "binary",
    "first_end": "long",
    "ends": "string",
    # Only where the parent is such a node: its key.
    "parent": "binary",
}
_PARENT_ID, _PARENT_KEY = list(_NODE).index("parent_conv_id"), list(_NODE).index("parent")


def _write(branch: _Branch, depth: int, rows: list[list]) -> None:
    """Write the branch's nodes that have more than ``depth`` turns."""
    while branch.depth > depth:
        at = branch.depth
        new = at > branch.begun
        words = int.from_bytes(branch.turns[at * RECORD_BYTES - RECORD_BYTES + DIGEST_BYTES : at * RECORD_BYTES]) if at else 0
        branch.saved_tokens += (branch.n_convs - new) * words
        node = branch.open_keys[at] if at < len(branch.open_keys) else None
        ends = ",".join(map(str, branch.ends)) if branch.ends else ""
        row = [branch.conv_id, at, None, branch.n_convs, branch.n_children, branch.n_leaves, branch.saved_tokens]
        row += [None, node, branch.ends[0] if ends else None, ends or None, None] if node else [hashlib.sha256(ends.encode()).hexdigest(), None, None, None, None]
        for child in branch.below:
            child[_PARENT_ID], child[_PARENT_KEY] = (None, node) if node else (branch.conv_id, None)
        rows.append(row)
        branch.below, branch.n_children, branch.ends, branch.depth = [row], int(new), None, at - 1


def _joined(one: _Branch, other: _Branch) -> _Branch:
    """One branch of two neighbours that are at the same depth, the earlier one first."""
    big, small = (one, other) if len(one.below) >= len(other.below) else (other, one)
    big.below.extend(small.below)
    one.below = big.below
    one.conv_id = min(one.conv_id, other.conv_id)
    one.n_convs += other.n_convs
    one.n_leaves += other.n_leaves
    one.n_children += other.n_children
    one.saved_tokens += other.saved_tokens
    one.open_keys = max(one.open_keys, other.open_keys, key=len)
    one.ends = one.ends or other.ends
    return one


def _nodes(turns: list[bytes], ids: list[list[int]], before: int, after: int) -> list[list]:
    """Rows of all nodes of a run: distinct ``turns`` in ascending order, each with its conversations' ids.

    ``before`` and ``after`` say how many first turns the run shares with the
    conversation before and after it.
    """
    last = len(turns) - 1
    shared = [shared_turns(a, b) for a, b in zip(turns, turns[1:], strict=False)]
    branches = []
    for i, own in enumerate(turns):
        depth = len(own) // RECORD_BYTES
        keys = max(_opening_keys(own, before) if i == 0 else [], _opening_keys(own, after) if i == last else [], key=len)
        leaf = (after if i == last else shared[i]) < depth
        branches.append(_Branch(own, depth, ids[i][0], len(ids[i]), int(leaf), before if i == 0 else -1, keys, ids[i]))
    group = list(range(len(turns)))

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    rows: list[list] = []
    for i in sorted(range(last), key=shared.__getitem__, reverse=True):
        one, other = find(i), find(i + 1)
        for side in (one, other):
            _write(branches[side], shared[i], rows)
        group[other] = one
        branches[one] = _joined(branches[one], branches[other])
    _write(branches[find(0)], -1, rows)
    return rows


def _runs(conversations: DataFrame, run_size: int) -> DataFrame:
    """The sorted conversations, cut into runs of about ``run_size`` turns and ids: one row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: list[bytes] = []
        ids: list[list[int]] = []
        size = 0

        def row() -> pa.RecordBatch:
            name = hashlib.md5(turns[0] + str(ids[0][0]).encode()).digest()
            columns = {"run": name, "first": turns[0], "first_id": ids[0][0], "last": turns[-1], "turns": turns, "ids": ids}
            return pa.RecordBatch.from_pylist([columns], schema=kinds)

        kinds = pa.schema(
            {
                "run": pa.binary(),
                "first": pa.binary(),
                "first_id": pa.int64(),
                "last": pa.binary(),
                "turns": pa.list_(pa.binary()),
                "ids": pa.list_(pa.list_(pa.int64())),
            }
        )
        for batch in batches:
            for own, conv_id in zip(batch.column("turns").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
                if size >= run_size:
                    yield row()
                    turns, ids, size = [], [], 0
                if turns and turns[-1] == own:
                    ids[-1].append(conv_id)
                    size += 1
                else:
                    turns.append(own)
                    ids.append([conv_id])
                    size += 1 + len(own) // RECORD_BYTES
        if turns:
            yield row()

    schema = "run binary, first binary, first_id long, last binary, turns array<binary>, ids array<array<long>>"
    ordered = conversations.select("turns", "conv_id").repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    return ordered.mapInArrow(run, schema)


def _borders(runs: DataFrame) -> DataFrame:
    """``run, before, after``: how many first turns each run shares with the conversations next to it.

    Only the first and last conversation of each run are put in order here, in one task.
    """
    order = Window.orderBy("first", "first_id")
    ends = runs.select("run", "first", "last", F.lag("last").over(order).alias("previous"), F.lead("first").over(order).alias("next"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            name, first, last, previous, following = (c.to_pylist() for c in batch.columns)
            before, after = list(map(shared_turns, previous, first)), list(map(shared_turns, last, following))
            yield pa.RecordBatch.from_pydict({"run": name, "before": pa.array(before, pa.int64()), "after": pa.array(after, pa.int64())})

    return ends.mapInArrow(run, "run binary, before long, after long")


def _ends_digests(pieces: DataFrame) -> DataFrame:
    """``node, ends_sha256`` from the pieces of each node's list of ids; the digest takes one piece after another."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for own, piece in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist(), strict=True):
                if own == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = own, hashlib.sha256()
                digest.update(piece.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in ((0, pa.binary()), (1, pa.string()))], names=["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])

    ordered = pieces.select("node", "first_end", "ends").repartition("node").sortWithinPartitions("node", "first_end")
    return ordered.mapInArrow(run, "node binary, ends_sha256 string")


def opening_tree(conversations: DataFrame, run_size: int = RUN_SIZE) -> DataFrame:
    """Every distinct sequence of first turns of ``conversations`` (``conv_id, turns`` as of :func:`conversation_turns`).

    A row is a node: ``conv_id`` is the smallest of the ``n_convs``
    conversations that begin so, ``depth`` the number of turns,
    ``parent_conv_id`` the ``conv_id`` of the node with one turn less (null
    at the root, which has none). ``n_leaves`` counts the nodes without
    ``n_children`` from here down, the node included. ``saved_tokens`` are
    the words that need no reading again when each node from here down is read
    once for all its conversations. ``ends_sha256`` is a digest of the ids,
    ascending and joined by commas, of the conversations that end here.

    A conversation without turns belongs to the root. No conversations give no
    nodes. ``run_size`` changes the division of work, not the result.
    """
    runs = saved(_runs(conversations, run_size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        for batch in batches:
            for i in range(batch.num_rows):
                one = {name: batch.column(name)[i].as_py() for name in ("turns", "ids", "before", "after")}
                columns = zip(*_nodes(**one), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, k in zip(columns, _NODE.values(), strict=True)], names=list(_NODE))

    placed = runs.select("run", "turns", "ids").join(sent_if_few(saved(_borders(runs))), "run")
    nodes = saved(placed.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in _NODE.items())))

    parts = nodes.where("node is not null")
    added = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    whole = parts.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), *added, F.min("parent").alias("parent"))
    digests = _ends_digests(parts.where("ends is not null"))
    merged = saved(whole.join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOTHING))))

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inside = nodes.where("node is null")
    named = inside.where("parent is null").select(columns)
    unnamed = inside.where("parent is not null").drop("parent_conv_id", "node", "first_end", "ends").union(
        merged.where("parent is not null").select("conv_id", "depth", *(c for c in columns[3:]), "parent")
    )
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    root = merged.where("parent is null").select("conv_id", "depth", F.lit(None).cast("long").alias("parent_conv_id"), *columns[3:])
    return named.union(unnamed.join(sent_if_few(parents), "parent").select(columns)).union(root)
