"""The trie of all conversation prefixes, from sorted conversations and their common lengths.

Conversations are sorted by their sequences of turns, so the members of every prefix
stand side by side. A sparse table of range minima over the lengths that neighbours
have in common lets each prefix find both ends of its members by binary search.

The sorted rows are cut into blocks anywhere, also within a very common prefix. Only
prefixes that reach a block's first or last conversation can go on in another block:
a handful for each block. One last step adds up their parts; all others are complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simbill.llm.mixing import word_count
from simbill.llm.storage import stored

#: Turns in a block, about.
BLOCK_TURNS = 1 << 18
#: Ids in one row of a long list.
PIECE = 1024

NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
#: name: of a prefix that can go on in other blocks, NULL for others; parent: the name of such a parent; words: of its last turn.
PART = f"part int, place bigint, name bigint, parent bigint, words bigint, ends string, {NODE}"
COLUMNS = [x.split()[0] for x in PART.split(", ")]
NOTHING = sha256().hexdigest()


class Minima:
    """Range minima by a sparse table: level k holds the minima of all runs of 2**k values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > (step := 1 << len(self.levels) - 1):
            self.levels.append(np.minimum(self.levels[-1][:-step], self.levels[-1][step:]))

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum of each run from first to last, inclusive."""
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] - (1 << k) + 1])
        return out

    def first(self, row: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The first row from which on, up to each given row, all values between rows reach ``least``."""
        row = row.copy()
        for k in reversed(range(len(self.levels))):
            to = row - (1 << k)
            fits = to >= 0
            fits[fits] = self.levels[k][to[fits]] >= least[fits]
            row[fits] = to[fits]
        return row

    def last(self, row: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The last row up to which, from each given row on, all values between rows reach ``least``."""
        row = row.copy()
        for k in reversed(range(len(self.levels))):
            fits = row < len(self.levels[k])
            fits[fits] = self.levels[k][row[fits]] >= least[fits]
            row[fits] += 1 << k
        return row


def _common(turns: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many first turns each conversation has in common with the next one."""
    lengths = np.diff(offsets)
    most, out = np.minimum(lengths[:-1], lengths[1:]), np.zeros(len(lengths) - 1, np.int64)
    rows, depth = np.flatnonzero(most > 0), 0
    while len(rows):
        rows = rows[(turns[offsets[rows] + depth] == turns[offsets[rows + 1] + depth]).all(axis=1)]
        depth += 1
        out[rows] = depth
        rows = rows[most[rows] > depth]
    return out


def _names(path: bytes) -> list[int]:
    """A 64-bit name for every prefix of a sequence of turns, the empty one first."""
    name, out = md5(), []
    for at in range(0, len(path) + 1, 16):
        out.append(int.from_bytes(name.digest()[:8], "little", signed=True))
        name.update(path[at : at + 16])
    return out


def _listed(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def _block(part: int, place: int, ids: np.ndarray, keys: list[bytes], words: np.ndarray) -> pa.Table:
    """The prefixes of one block of sorted conversations, in the order of the trie read top down."""
    offsets = np.concatenate([[0], np.cumsum([len(k) // 16 for k in keys])]).astype(np.int64)
    lengths, rows = np.diff(offsets), len(keys)
    common = _common(np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2), offsets)
    minima, smallest = Minima(common), Minima(ids)

    known = np.concatenate([[-1], common])  # prefixes up to this depth came up in the rows before
    begin = np.concatenate([[0], np.cumsum(lengths - known)])
    row = np.repeat(np.arange(rows), lengths - known)
    nodes = np.arange(len(row))
    depth = nodes - begin[row] + known[row] + 1

    def node_of(row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        top = minima.first(row, depth)
        return begin[top] + depth - known[top] - 1

    last = minima.last(row, depth)
    n, conv = last - minima.first(row, depth) + 1, smallest.of(row, last)
    below = depth > 0
    parent = np.where(below, node_of(row, np.maximum(depth - 1, 0)), -1)
    last_words = np.zeros(len(row), np.int64)
    last_words[below] = words[offsets[row[below]] + depth[below] - 1]

    opened, names = np.zeros(len(row), bool), np.zeros(len(row), np.int64)
    for end in {0, rows - 1}:
        path = node_of(np.full(lengths[end] + 1, end), np.arange(lengths[end] + 1))
        opened[path], names[path] = True, _names(keys[end])

    # The nodes under a prefix follow it without a gap, so sums over them are differences of running sums.
    children = np.bincount(parent[below & ~opened], minlength=len(row))
    under = lambda x: (sums := np.concatenate([[0], np.cumsum(x)]))[begin[last + 1]] - sums[nodes]
    saved, leaves = under(np.where(opened, 0, (n - 1) * last_words)), under(~opened & (children == 0))
    inner = np.flatnonzero(opened & below)  # what is under an open prefix counts for that one only
    for x in (saved, leaves):
        taken = np.zeros(len(row), np.int64)
        np.add.at(taken, parent[inner], x[inner])
        x -= taken

    ends, pieces = np.full(len(row), NOTHING, object), []
    new = np.concatenate([[True], (common < lengths[:-1]) | (common < lengths[1:])])  # not equal to the row before
    starts = np.flatnonzero(new)
    for start, stop, node in zip(starts, np.append(starts[1:], rows), begin[starts + 1] - 1):
        if opened[node]:
            pieces += [(names[node], _listed(ids[at : min(at + PIECE, stop)])) for at in range(start, stop, PIECE)]
        else:
            ends[node] = sha256(_listed(ids[start:stop]).encode()).hexdigest()

    known_parent = below & ~opened[parent]
    held = pa.table({
        "part": np.full(len(row), part, np.int32), "place": place + nodes, "name": pa.array(names, mask=~opened), "parent": pa.array(names[parent], mask=~below | known_parent),
        "words": last_words, "ends": pa.nulls(len(row), pa.string()), "conv_id": conv, "depth": depth, "parent_conv_id": pa.array(conv[parent], mask=~known_parent),
        "n_convs": n, "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": pa.array(ends, pa.string()),
    })
    listed = pa.table({"part": np.full(len(pieces), part, np.int32), "place": place + len(row) + np.arange(len(pieces)), "name": pa.array([x[0] for x in pieces], pa.int64()), "ends": pa.array([x[1] for x in pieces], pa.string())})
    return pa.concat_tables([held, listed], promote_options="default").select(COLUMNS)


def _blocks(batches: Iterator[pa.RecordBatch], block_turns: int) -> Iterator[pa.RecordBatch]:
    """The prefixes of sorted conversations, block by block."""
    ids, keys, words, turns, place, part = [], [], [], 0, 0, 0
    step = min(1024, block_turns)

    def done() -> pa.Table:
        return _block(part, place, np.concatenate(ids), keys, np.concatenate(words))

    for batch in batches:
        for at in range(0, batch.num_rows, step):
            rows = batch.slice(at, step)
            part = rows.column(0)[0].as_py()
            ids.append(rows.column(1).to_numpy())
            keys += rows.column(2).to_pylist()
            words.append(rows.column(3).flatten().to_numpy(zero_copy_only=False).astype(np.int64))
            turns += len(words[-1]) + len(rows)
            if turns >= block_turns:
                nodes = done()
                yield from nodes.to_batches(1 << 14)
                ids, keys, words, turns, place = [], [], [], 0, place + len(nodes)
    if keys:
        yield from done().to_batches(1 << 14)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The prefixes that several blocks have parts of, from all those parts in order."""
    nodes: dict[int, dict] = {}
    for batch in batches:
        for x in batch.to_pylist():
            node = nodes.get(x["name"])
            if x["ends"] is not None:  # a list of ids follows its prefix
                node["hash"].update((("," if node["listed"] else "") + x["ends"]).encode())
                node["listed"] = True
            elif node is None:
                nodes[x["name"]] = x | {"hash": sha256(), "listed": False}
            else:
                node["conv_id"] = min(node["conv_id"], x["conv_id"])
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[name] += x[name]
    for node in sorted(nodes.values(), key=lambda x: -x["depth"]):
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        node["n_leaves"] += node["n_children"] == 0
        node["ends_sha256"] = node["hash"].hexdigest()
        if above := nodes.get(node["parent"]):
            node["parent_conv_id"] = above["conv_id"]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    types = [pa.string() if x in ("ends", "ends_sha256") else pa.int32() if x == "part" else pa.int64() for x in COLUMNS]
    yield pa.RecordBatch.from_arrays([pa.array([x[name] for x in nodes.values()], kind) for name, kind in zip(COLUMNS, types)], COLUMNS)


def conversations(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """conv_id, key (the digests of its turns in order) and words (of each turn) of every conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("digest"), word_count(text).cast("int").alias("words"))
    rows = turns.select("conv_id", turn.alias("t"))
    if members is not None:
        rows = rows.union(members.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType)))
    held = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return held.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("key"), F.col("t.words").alias("words"))


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for every distinct sequence of first turns, with the empty one at depth 0.

    ``turns`` has conv_id, turn, role and text; ``members`` may name further
    conversations, which have no turns. Turns are ordered by turn, NULL first, those
    with the same number by a digest of role and text. NULL roles and texts count as
    empty; rows without conv_id belong to no conversation. A conversation's turns must fit into one row at 16 bytes each.

    * conv_id: the smallest conversation that starts with the sequence; depth: its turns
    * parent_conv_id: conv_id of the sequence without its last turn
    * n_convs, n_children, n_leaves: conversations, longer sequences by one turn, and
      sequences in the subtree that no conversation goes on from
    * saved_tokens: words that need no second reading if the subtree's turns are shared
    * ends_sha256: hash of the ids, in order, of conversations that end here

    Without conversations there is no row.
    """
    rows = stored(conversations(turns, members).where("conv_id is not null"), "conversations")
    order = rows.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    nodes = stored(order.select(F.spark_partition_id().alias("part"), "conv_id", "key", "words").mapInArrow(partial(_blocks, block_turns=block_turns), PART), "prefixes")
    parts = nodes.where("name is not null").repartition(1).sortWithinPartitions("part", "place")  # a few rows of each block
    joined = stored(parts.mapInArrow(_joined, PART), "joined-prefixes")
    names = [x.split()[0] for x in NODE.split(", ")]
    above = joined.select(F.col("name").alias("above"), F.col("conv_id").alias("above_conv_id"))
    others = nodes.where("name is null").join(above, F.col("parent") == F.col("above"), "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_conv_id"))
    return joined.select(names).union(others.select(names))
