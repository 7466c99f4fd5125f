"""Near-duplicate documents by bottom-k MinHash sketches.

A text's sketch holds the smallest hashes of its distinct word shingles under one
hash function. Inverted lists of these values bring texts together whose sketches
overlap, 64 bits of each set and the sketch of both together estimate their
similarity, and what remains is confirmed on the full shingle sets.

* Texts with equal sets are one node from the start, however many they are.
* Two linked texts share many retained values, so it is enough to list each text
  under its rarest ones. Values that a great part of all texts have drop out by
  themselves.
* Where a value has a long list, its texts are listed under runs of three
  neighbouring retained values instead. If two sets differ in a fifth of their
  values at most, those can't break every such run, so that linked texts still
  meet, while others that only share common values don't.
* Where even a run is in many texts, they are copies of each other or of a long
  passage. Not every pair is formed then: each text meets two leaders of the list.
  That only gathers the candidates; the links within a gathered group are then
  found among all of its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simbill.llm import words
from simbill.llm.members import maybe_among
from simbill.llm.storage import stored
from simbill.operators.graph import connected

#: Values in a sketch, and how many of them the inverted lists use.
SKETCH, INDEXED = 64, 32
#: Texts with a similarity of 0.8 share fewer of INDEXED values about once in a million pairs,
LEAST_SHARED = 14
#: and the estimate from the union's sketch is lower than this as rarely.
LEAST_ESTIMATE = 0.53
#: Bits that differ between two texts' marks, at most; 6.4 on average at a similarity of 0.8, 32 between strangers.
MOST_DIFFERENT = 20
#: Lists up to this length form every pair.
SHORT_LIST = 32
#: Texts of a longer list that a task compares others with at once, about.
LIST_BLOCK = 4096
#: Neighbouring values in a run.
RUN = 3
#: Turns unsigned hashes into signed numbers of the same order.
TOP_BIT = np.uint64(1 << 63)
#: Follows the last value of a short sketch.
NO_VALUE = np.iinfo(np.int64).max
#: Shingles in a block, about; a task compares two blocks at once.
BLOCK_SHINGLES = 1 << 20


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles of ``width`` words.

    A text of fewer words has its whole sequence as the only shingle; one without words has none.
    """
    for run in words.runs(column):
        row, hashes = words.windows(run, width)
        order = np.lexsort((hashes, row))
        row, hashes = row[order], hashes[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
        row, hashes = row[new], hashes[new]
        cuts = np.searchsorted(row, np.arange(run.last - run.first + 1))
        ends = np.cumsum(run.counts)
        for k, n in enumerate(run.counts):
            if 0 < n < width:
                whole = np.array([n], np.uint64)
                for at in range(ends[k] - n, ends[k]):
                    whole = words.mix(whole) + run.hashes[at : at + 1]
                yield words.mix(whole)
            else:
                yield hashes[cuts[k] : cuts[k + 1]]


def marks(hashes: np.ndarray) -> int:
    """64 bits of a sorted set: the last bit of the smallest hash in each of 64 equal ranges, 0 for an empty range."""
    bins = (hashes >> np.uint64(58)).astype(np.int64)
    first = np.ones(len(bins), bool)
    first[1:] = bins[1:] != bins[:-1]
    flags = np.zeros(64, np.uint8)
    flags[bins[first]] = hashes[first] & np.uint64(1)
    return int(np.packbits(flags).view(np.int64)[0])


def sketches(documents: DataFrame, width: int) -> DataFrame:
    """doc_id, key (of the row's content), n_shingles, node (equal for equal sets, NULL if empty), marks and sketch of each row."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.parts(batches):
            sizes, nodes, bits, kept = [], [], [], []
            for s in shingle_sets(batch.column(2), width):
                sizes.append(len(s))
                nodes.append(int.from_bytes(blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) if len(s) else None)
                bits.append(marks(s))
                kept.append((s[:SKETCH] ^ TOP_BIT).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(bits, pa.int64()), pa.array(kept, pa.list_(pa.int64()))],
                ["doc_id", "key", "n_shingles", "node", "marks", "sketch"],
            )

    slim = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    return slim.mapInArrow(rows, "doc_id bigint, key bigint, n_shingles bigint, node bigint, marks bigint, sketch array<bigint>")


def run_lengths(n: int) -> tuple[int, ...]:
    """Lengths of the runs that a set of ``n`` values is listed under: in a union of five values one that is missing can break all runs of three."""
    return (RUN - 1, RUN) if n <= 5 else (RUN,)


def inverted_lists(nodes: DataFrame, similarity: int) -> DataFrame:
    """``value``, its number of texts ``df`` and ``text``, a struct of node, size and marks: each node under its rarest retained values.

    In place of values with long lists, a node has its runs of values, with df NULL.

    Sets that share at least t of their m values must share one of the m - t + 1
    that come first in any fixed order, here the one by ``df``.
    """
    values = nodes.select("node", F.explode(F.slice("sketch", 1, INDEXED)).alias("value"))
    common = stored(values.groupBy("value").agg(F.count("*").alias("df")).where("df > 1"), "shared-values")
    held = values.join(common, "value").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("df", "value"))).alias("v"))
    whole = F.col("n_shingles") * 100 <= INDEXED * similarity  # then partners are held in full too
    needed = F.when(whole, F.ceil(F.col("n_shingles") * similarity / 100)).otherwise(LEAST_SHARED)
    room = F.size("v") - needed + 1  # values of one text only come first and take their places
    shared = held.join(nodes.select("node", "n_shingles", "marks", "sketch"), "node").where(room > 0).withColumn("v", F.slice("v", F.lit(1), room.cast("int")))
    short = F.filter("v", lambda x: x.df <= SHORT_LIST)
    entry = lambda value: F.struct(F.lit(None).cast("bigint").alias("df"), value.alias("value"))

    def runs(length: int) -> Column:
        last = F.least(F.size("sketch"), F.lit(INDEXED)) - length + 1
        places = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda at: entry(F.xxhash64(*(F.element_at("sketch", at + k) for k in range(length)))))

    every = F.when(F.col("n_shingles") <= 5, F.concat(*map(runs, run_lengths(5)))).otherwise(runs(RUN))
    entries = F.when(F.size(short) < F.size("v"), F.concat(short, every)).otherwise(short)
    return shared.select(F.struct("node", "n_shingles", "marks").alias("text"), F.explode(entries).alias("v")).select("v.value", "text", "v.df")


def candidates(lists: DataFrame, nodes: DataFrame, similarity: int) -> DataFrame:
    """Pairs ``a`` and ``b`` of nodes from the lists whose sizes and sketches allow the similarity."""
    lists = stored(lists, "inverted-lists")
    runs = lists.where("df is null").select("value", "text")
    first = lambda *by: F.min(F.struct(F.xxhash64(*by), "text"))["text"]
    leaders = runs.groupBy("value").agg(first("value", "text.node").alias("one"), first("text.node").alias("two"), F.count("*").alias("n")).where("n > 1")
    led = stored(runs.join(stored(leaders, "list-leaders"), "value"), "shared-runs")
    short = lists.where("df is not null").select("value", "text").union(led.where(F.col("n") <= SHORT_LIST).select("value", "text"))
    pairs = short.join(short.select("value", F.col("text").alias("other")), "value").select("text", "other")
    long = led.where(F.col("n") > SHORT_LIST)
    met = pairs.where("text.node < other.node").union(long.select("text", F.explode(F.array("one", "two")).alias("other")).where("text.node != other.node"))
    found = stored(_alike(met, nodes, similarity), "sketch-pairs")
    return found.union(_unmet(long.select("value", "text", "n"), found, nodes, similarity))


def _unmet(lists: DataFrame, found: DataFrame, nodes: DataFrame, similarity: int) -> DataFrame:
    """Pairs ``a`` and ``b`` that gather those texts of each list which the pairs found so far don't, directly or through others.

    Whoever is outside a list's largest gathered group meets all of the list. A
    list is dealt out in blocks, so that no task holds a long one. Of all pairs
    that are alike, a block only gives those that join groups.
    """
    text = F.col("text")
    placed = stored(lists.join(connected(found), text.node == F.col("node"), "left").select("value", "text", "n", F.coalesce("root", text.node).alias("root")), "long-lists")
    groups = placed.groupBy("value", "root").agg(F.count("*").alias("size")).groupBy("value").agg(F.max(F.struct("size", "root"))["root"].alias("main"), F.count("*").alias("groups"))
    split = stored(placed.join(groups.where("groups > 1"), "value").select("value", "text.*", "n", "root", (F.col("root") != F.col("main")).alias("outside")), "split-lists")
    listed = maybe_among(split.select("node"))
    last = F.floor(F.col("n") / LIST_BLOCK).cast("int")
    role = lambda block, asks: F.struct(block.alias("block"), F.lit(asks).alias("asks"))
    own = F.array(role(F.pmod(F.xxhash64("node"), last + 1).cast("int"), False))
    roles = F.when(F.col("outside"), F.concat(own, F.transform(F.sequence(F.lit(0), last), lambda block: role(block, True)))).otherwise(own)
    texts = split.join(nodes.select("node", "sketch").where(listed(F.col("node"))), "node").withColumn("role", F.explode(roles))
    return _joining(texts.select(F.xxhash64("value", "role.block").alias("task"), "role.asks", "node", "n_shingles", "marks", "root", "outside", "sketch"), similarity)


def _joining(texts: DataFrame, similarity: int) -> DataFrame:
    """``a`` and ``b`` of pairs that join the groups (``root``) of each ``task``: one text asks, the other is of those that don't."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, block = None, None
        for batch in words.parts(batches):
            name, asks = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            cuts = np.flatnonzero((name[1:] != name[:-1]) | (asks[1:] != asks[:-1])) + 1
            found = []
            for start, stop in pairwise([0, *cuts.tolist(), len(name)]):
                part = Block.of(batch.slice(start, stop - start))
                if name[start] != task:
                    task, block = name[start], Block.of(batch.slice(0, 0))
                if asks[start]:
                    found += block.joined(part, similarity)
                else:
                    block = block.with_more(part)
            yield pa.RecordBatch.from_arrays([pa.array([f(p) for p in found], pa.int64()) for f in (min, max)], ["a", "b"])

    return texts.repartition("task").sortWithinPartitions("task", "asks").mapInArrow(rows, "a bigint, b bigint")


@dataclass
class Block:
    """Texts of a list that others are compared with, and which groups were joined on the way."""

    node: np.ndarray
    size: np.ndarray
    marks: np.ndarray
    group: np.ndarray
    outside: np.ndarray
    sketch: np.ndarray
    """A row for each text, filled up with NO_VALUE."""
    into: dict[int, int] = field(default_factory=dict)

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Block:
        sketches = batch.column(7)
        sketch = np.full((len(batch), SKETCH), NO_VALUE)
        sketch[np.arange(SKETCH) < sketches.value_lengths().to_numpy(zero_copy_only=False)[:, None]] = sketches.flatten().to_numpy(zero_copy_only=False)
        return cls(*(batch.column(k).to_numpy(zero_copy_only=False).copy() for k in range(2, 7)), sketch)

    def with_more(self, other: Block) -> Block:
        return Block(*(np.concatenate([getattr(self, x), getattr(other, x)]) for x in ("node", "size", "marks", "group", "outside", "sketch")))

    def joined(self, others: Block, similarity: int) -> list[tuple[int, int]]:
        """A pair for each group of this block that one of the others is alike to and not yet joined with."""
        out = []
        for k, node in enumerate(others.node.tolist()):
            group, size = int(others.group[k]), others.size[k]
            while group in self.into:
                group = self.into[group]
            near = (self.group != group) & (~self.outside | (self.node > node))  # two texts outside meet once
            near &= np.minimum(self.size, size) * 100 >= np.maximum(self.size, size) * similarity
            near = np.flatnonzero(near & (np.bitwise_count((self.marks ^ others.marks[k]).view(np.uint64)) <= MOST_DIFFERENT))
            near = near[likeness(others.sketch[k], self.sketch[near]) >= LEAST_ESTIMATE]
            reached, first = np.unique(self.group[near], return_index=True)
            if len(reached):
                out += [(node, x) for x in self.node[near[first]].tolist()]
                self.into |= dict.fromkeys(reached.tolist(), group)
                self.group[np.isin(self.group, reached)] = group
        return out


def likeness(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of a set to others: the share of the values in the sketch of both together that both hold."""
    at = np.minimum(np.searchsorted(sketch, others), SKETCH - 1)
    both = (sketch[at] == others) & (others != NO_VALUE)
    common = both.cumsum(1)
    place = at + np.arange(SKETCH) + 2 - common  # among the values of both, in order
    distinct = (sketch != NO_VALUE).sum() + (others != NO_VALUE).sum(1) - common[:, -1]
    return (both & (place <= SKETCH)).sum(1) / np.minimum(distinct, SKETCH)


def _alike(pairs: DataFrame, nodes: DataFrame, similarity: int) -> DataFrame:
    """``a`` and ``b`` of the pairs of ``text`` and ``other`` whose sizes, marks and sketches allow the similarity."""
    x, y = F.col("text"), F.col("other")
    alike = (F.least(x.n_shingles, y.n_shingles) * 100 >= F.greatest(x.n_shingles, y.n_shingles) * similarity) & (F.bit_count(x.marks.bitwiseXOR(y.marks)) <= MOST_DIFFERENT)
    pairs = stored(pairs.where(alike).select(F.least(x.node, y.node).alias("a"), F.greatest(x.node, y.node).alias("b")).distinct(), "likely-pairs")
    paired = maybe_among(pairs.select("a").union(pairs.select("b")))
    sketched = nodes.select("node", "sketch").where(paired(F.col("node")))
    both = pairs.join(sketched.toDF("a", "s"), "a").join(sketched.toDF("b", "r"), "b")
    union = F.slice(F.array_sort(F.array_union("s", "r")), 1, SKETCH)
    estimate = F.size(F.array_intersect(F.array_intersect("s", "r"), union)) / F.size(union)
    return both.where(estimate >= LEAST_ESTIMATE).select("a", "b")


def linked(sets: list[np.ndarray], similarity: int) -> list[tuple[int, int]]:
    """Links that join the given sets into their components: a search that compares each set with those not yet reached."""
    sizes = np.array([len(x) for x in sets])
    left = np.arange(len(sets))
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], np.repeat(left.astype(np.int32), sizes)[order]
    out, todo = [], []
    while len(left):
        if not todo:
            todo, left = [int(left[0])], left[1:]
            continue
        here = todo.pop()
        begin = np.searchsorted(values, sets[here])
        held = np.searchsorted(values, sets[here], "right") - begin
        at = np.arange(held.sum()) + np.repeat(begin - np.cumsum(held) + held, held)
        common = np.bincount(owner[at], minlength=len(sets))[left]
        near = left[common * 100 >= similarity * (sizes[left] + sizes[here] - common)]
        if len(near):
            out += [(here, int(x)) for x in near]
            todo += near.tolist()
            reached = np.zeros(len(sets), bool)
            reached[near] = True
            left, keep = left[~reached[left]], ~reached[owner]
            values, owner = values[keep], owner[keep]
    return out


def _links(sets: DataFrame, similarity: int) -> DataFrame:
    """Links among the sets of each ``task``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, nodes, held = None, {}, []

        def done() -> pa.RecordBatch:
            names = list(nodes)
            found = linked([np.frombuffer(nodes[x], np.uint64) for x in names], similarity) if len(names) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([names[p[k]] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in words.parts(batches):
            for name, node, shingles in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if name != task:
                    held.append(done())
                    task, nodes = name, {}
                nodes[node] = shingles
            yield from held
            held = []
        yield done()

    return sets.select("task", "node", "shingles").repartition("task").sortWithinPartitions("task").mapInArrow(rows, "a bigint, b bigint")


def _shingles(documents: DataFrame, width: int) -> DataFrame:
    """``node``, ``cluster``, ``block`` and the full set of texts with these columns."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.parts(batches):
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column(3), width)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(2), sets], ["node", "cluster", "block", "shingles"])

    return documents.select("node", "cluster", "block", "text").mapInArrow(rows, "node bigint, cluster bigint, block int, shingles binary")


def placed_sets(documents: DataFrame, placed: DataFrame, width: int) -> DataFrame:
    """``node``, ``cluster``, ``block`` and the full set of the texts whose ``key`` is in ``placed``.

    The join deals the texts out also where ``placed`` is small. Otherwise one task
    would both test and cut texts, with a Python worker for each, and executors
    keep all their workers for the steps that follow.
    """
    wanted = maybe_among(placed.select("key"))
    texts = documents.select(F.xxhash64("doc_id", "text").alias("key"), "text").where(wanted(F.col("key")))
    return _shingles(texts.join(placed.hint("merge"), "key"), width)


def components(documents: DataFrame, nodes: DataFrame, width: int, similarity: int) -> DataFrame:
    """``node`` and ``root`` of all nodes that are linked with another."""
    gathered = connected(candidates(inverted_lists(nodes, similarity), nodes, similarity))
    gathered = stored(nodes.select("node", "key", "n_shingles").join(gathered, "node"), "gathered-nodes")
    last = stored(gathered.groupBy(F.col("root").alias("cluster")).agg(F.floor(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("last")), "cluster-blocks")
    block = F.pmod(F.xxhash64("node", F.lit(1)), F.col("last") + 1).cast("int")
    placed = stored(gathered.join(last, F.col("root") == F.col("cluster")).select("node", "key", "cluster", block.alias("block")), "gathered-texts")
    sets = stored(placed_sets(documents, placed, width), "shingle-sets")
    # Every block meets the cluster's first one.
    own = F.when(F.col("block") > 0, F.array("block")).otherwise(F.sequence(F.least(F.lit(1), "last"), "last"))
    tasks = sets.join(last, "cluster").select("cluster", F.explode(own).alias("with"), "node", "shingles")
    links = stored(_links(tasks.select(F.xxhash64("cluster", "with").alias("task"), "node", "shingles"), similarity), "links")
    large = last.where(F.col("last") > 0)
    if not large.isEmpty():  # what is outside a large cluster's main component meets every block
        many = sets.join(large, "cluster").join(connected(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
        main = many.groupBy("cluster", "root").count().groupBy("cluster").agg(F.max(F.struct("count", "root"))["root"].alias("main"))
        many = stored(many.join(main, "cluster"), "large-clusters")
        outside = many.where("root != main").select("cluster", "last", "node", "shingles", F.col("block").alias("out"))
        tasks = outside.withColumn("with", F.explode(F.sequence(F.lit(0), "last"))).select("cluster", "out", "with", "node", "shingles")
        blocks = many.select("cluster", F.col("block").alias("with"), "node", "shingles").join(outside.select("cluster", "out").distinct(), "cluster").select("cluster", "out", "with", "node", "shingles")
        links = links.union(_links(tasks.union(blocks).select(F.xxhash64("cluster", "out", "with").alias("task"), "node", "shingles"), similarity))
    return connected(links)


def near_copies(documents: DataFrame, width: int = 5, similarity: int = 80) -> DataFrame:
    """One row per document: doc_id, key, n_shingles, component_id and kept.

    Documents are linked when their sets of ``width``-word shingles share at
    least ``similarity`` percent of all shingles in both. component_id is the
    smallest doc_id reachable through links; that document is kept. Texts
    without words (NULL, empty, white space) are linked with nothing and kept.
    A row with a NULL doc_id is kept only if no row of its component has an id.
    Rows that repeat in full are all marked alike. key is the hash of doc_id and
    text, by which a row is found again.
    """
    rows = stored(sketches(documents, width), "sketches")
    nodes = stored(rows.where("node is not null").groupBy("node").agg(F.first("n_shingles").alias("n_shingles"), F.min("key").alias("key"), F.first("marks").alias("marks"), F.first("sketch").alias("sketch")), "distinct-sets")
    roots = stored(components(documents, nodes, width, similarity), "components")
    rooted = rows.join(roots, "node", "left").select("doc_id", "key", "n_shingles", F.coalesce("root", "node").alias("root"))
    groups = stored(rooted.where("root is not null").groupBy(F.col("root").alias("group")).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("best"), F.count("*").alias("n")).where("n > 1"), "copy-groups")
    named = rooted.join(groups, F.col("root") == F.col("group"), "left")
    alone = F.col("group").isNull()
    return named.select(
        "doc_id", "key", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("component_id"), (alone | (F.col("key") == F.col("best.key"))).alias("kept")
    )


def without_near_copies(documents: DataFrame, width: int = 5, similarity: int = 80) -> DataFrame:
    """The documents, with all their columns, of which near_copies keeps one per component."""
    marked = near_copies(documents, width, similarity).groupBy(F.col("key").alias("_marked")).agg(F.max("kept").alias("_kept"), F.count("*").alias("n"))
    special = stored(marked.where("not _kept or n > 1").drop("n"), "dropped-or-repeated")
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("_key"))
    test = maybe_among(special.select("_marked"))(F.col("_key"))
    some = rows.where(test).join(special, F.col("_key") == F.col("_marked"), "left")
    straight, alone, repeated = rows.where(~test), some.where("_marked is null"), some.where("_kept").dropDuplicates(["_key"])
    return straight.select("row.*").union(alone.select("row.*")).union(repeated.select("row.*"))
