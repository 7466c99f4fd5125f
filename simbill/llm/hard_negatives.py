"""Hard negatives for anchors, from full exact scores by the method of the Four Russians.

Vectors hold whole numbers. For every group of eight dimensions an anchor has a table
of the sums of all 256 subsets of its eight components. A candidate is stored as bit
planes: one byte per group and plane, which is an index into that table. A score is
then the sum of the lookups of each plane, shifted by the plane's weight.

Anchors are taken in blocks of bounded size. A block goes to all tasks, which score all
candidates and send back no more than the best few of each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simbill.llm.storage import stored
from simbill.session import new_work_dir

#: Anchors in a block. Their tables take 2 KB a dimension group each.
BLOCK_ANCHORS = 1024
#: Candidates that are scored together.
BATCH = 1024
#: Components may not be larger than this, so that no score leaves 64 bits.
LARGEST = 2**26

_SUBSETS = (np.arange(256)[:, None] >> np.arange(7, -1, -1)) & 1


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Table of shape (groups, 256, anchors) of the sums of all subsets of eight neighbouring components."""
    n, dimensions = anchors.shape
    return np.ascontiguousarray(np.einsum("sd,agd->gsa", _SUBSETS, anchors.reshape(n, dimensions // 8, 8).astype(np.int64)))


def bit_planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """Bytes of shape (vectors, planes, groups): the components' bits in two's complement, highest first."""
    bits = (vectors[:, None, :] >> np.arange(planes - 1, -1, -1)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2)


def scores(table: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of shape (vectors, anchors)."""
    total = np.zeros((len(planes), table.shape[2]), table.dtype)
    for plane in range(planes.shape[1]):
        total <<= 1
        for group in range(planes.shape[2]):
            if plane:
                total += table[group].take(planes[:, plane, group], axis=0)
            else:  # the highest plane holds the signs
                total -= table[group].take(planes[:, plane, group], axis=0)
    return total


class _Best:
    """The best ``n`` scores of each slot, higher first, ties by smaller id."""

    def __init__(self, least: np.ndarray, n: int):
        self.n, self.least = n, least.copy()
        self.slot, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        slot, score, ids = np.concatenate([self.slot, slot]), np.concatenate([self.score, score]), np.concatenate([self.id, ids])
        order = np.lexsort((ids, -score, slot))
        slot, score, ids = slot[order], score[order], ids[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        keep = rank < self.n
        self.slot, self.score, self.id = slot[keep], score[keep], ids[keep]
        last = rank == self.n - 1  # later candidates of a full slot must reach its last score
        self.least[slot[last]] = score[last]


def _integers(vectors: DataFrame) -> DataFrame:
    """Rows that can take part: a label, and a vector of finite numbers, floored."""
    whole = F.transform("vector", lambda x: F.floor(x.cast("double")))
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))  # NaN is above all numbers
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select("vec_id", F.col("label").cast("long").alias("label"), whole.alias("vector"))


def _packed(rows: DataFrame, dimensions: int, planes: int) -> DataFrame:
    """vec_id, label and the vector's bit planes in one binary value."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                held = [x.tobytes() for x in bit_planes(_matrix(part.column(2), dimensions), planes)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(held, pa.binary())], ["vec_id", "label", "planes"])

    return rows.mapInArrow(pack, "vec_id bigint, label bigint, planes binary")


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """The vectors as rows of one matrix; shorter ones end in zeros."""
    sizes, values = column.value_lengths().to_numpy(zero_copy_only=False), column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), dimensions), np.int64)
    out[np.arange(dimensions) < sizes[:, None]] = values
    return out


@dataclass
class Block:
    """Anchors, and for each slot to fill the anchor it belongs to and the scores it takes."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    anchor: np.ndarray
    least: np.ndarray
    most: np.ndarray
    own_label: bool

    def fitting(self, found: np.ndarray, ids: np.ndarray, labels: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of the candidates and slots that go together, for one slot of each anchor at a time."""
        right = (labels[:, None] == self.labels) == self.own_label
        right &= ids[:, None] != self.ids
        turn = np.arange(len(self.anchor)) - np.searchsorted(self.anchor, self.anchor)
        for k in range(turn.max(initial=-1) + 1):
            slots = np.flatnonzero(turn == k)
            anchor = self.anchor[slots]
            score = found[:, anchor]
            candidate, at = np.nonzero(right[:, anchor] & (score >= least[slots]) & (score <= self.most[slots]))
            yield candidate, slots[at]


def _best(candidates: DataFrame, block: Block, n: int, groups: int, planes: int) -> DataFrame:
    """``slot``, ``score``, ``id`` and ``rank`` of the first ``n`` candidates of each slot."""
    sent = candidates.sparkSession.sparkContext.broadcast(block)  # BLOCK_ANCHORS anchors at most
    kind = np.int32 if np.abs(block.vectors).max(initial=1) * groups * 8 * 2**planes < 2**31 else np.int64

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = sent.value
        table, best = subset_sums(block.vectors).astype(kind), _Best(block.least, n)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                ids, labels = (part.column(k).to_numpy() for k in (0, 1))
                packed = np.frombuffer(b"".join(part.column(2).to_pylist()), np.uint8).reshape(len(ids), planes, groups)
                found = scores(table, packed)
                for candidate, slot in block.fitting(found, ids, labels, best.least):
                    best.add(slot, found[candidate, block.anchor[slot]].astype(np.int64), ids[candidate])
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (best.slot, best.score, best.id)], ["slot", "score", "id"])

    ranked = candidates.mapInArrow(rows, "slot bigint, score bigint, id bigint")
    order = Window.partitionBy("slot").orderBy(F.col("score").desc(), "id")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _blocks(anchors: DataFrame, dimensions: int) -> Iterator[Block]:
    """The anchors in blocks, each with one open slot an anchor for rows of its own label."""
    rows = anchors.toLocalIterator()
    while held := list(islice(rows, BLOCK_ANCHORS)):
        vectors = np.zeros((len(held), dimensions), np.int64)
        for k, row in enumerate(held):
            vectors[k, : len(row.vector)] = row.vector
        ids, labels = (np.array([row[x] for row in held], np.int64) for x in ("vec_id", "label"))
        yield Block(ids, labels, vectors, np.arange(len(ids)), np.full(len(ids), -(2**62)), np.full(len(ids), 2**62), True)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, n_positives: int = 5, n_negatives: int = 10, band: tuple[int, int] = (30, 90)) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, label and vector, whose components count as their floors;
    ``anchors`` has the vec_id of the anchors. A row's score is its inner product with
    the anchor; higher scores come first, ties by smaller vec_id. An anchor's positives
    are its first ``n_positives`` other rows of the same label. Each positive gets the
    first ``n_negatives`` rows of another label whose scores lie within ``band`` percent
    of the positive's.

    Rows without id, label or vector or with a component that is NULL or not finite take
    no part. A vector shorter than others counts as ending in zeros. Rows that repeat an
    id are candidates of their own, but an anchor's id is used once, with its smallest
    label and vector, and is no positive of itself. Components over 2**26 raise an error.
    Without anchors or candidates the result is empty.
    """
    spark, usable = vectors.sparkSession, _integers(vectors)
    ends = usable.agg(F.max(F.size("vector")), F.max(F.array_max("vector")), F.min(F.array_min("vector"))).first()
    dimensions, high, low = -(-(ends[0] or 0) // 8) * 8, ends[1] or 0, ends[2] or 0
    if max(high, -low) > LARGEST:
        raise ValueError(f"a component is larger than {LARGEST}")
    planes = max(int(high).bit_length(), int(-low - 1).bit_length() if low < 0 else 0) + 1
    candidates = stored(_packed(usable, dimensions, planes), "bit-planes")
    wanted = usable.join(anchors.select("vec_id").distinct(), "vec_id").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own")).select("vec_id", "own.*")
    paths = []
    for block in _blocks(stored(wanted, "anchors"), dimensions):
        positives = _best(candidates, block, n_positives, dimensions // 8, planes).orderBy("slot", "rank").toPandas()  # n_positives an anchor
        slot, score, other = (positives[x].to_numpy(np.int64) for x in ("slot", "score", "id"))
        wide = replace(block, anchor=slot, least=-(-score * band[0] // 100), most=score * band[1] // 100, own_label=False)
        slots = pa.table({"slot": np.arange(len(slot)), "anchor_id": block.ids[slot], "positive_id": other, "positive_score": score})
        negatives = _best(candidates, wide, n_negatives, dimensions // 8, planes).join(F.broadcast(spark.createDataFrame(slots)), "slot")
        paths.append(new_work_dir(spark, "hard-negatives"))
        negatives.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).write.parquet(paths[-1])
    names = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    return spark.read.schema(names).parquet(*paths) if paths else spark.createDataFrame([], names)
