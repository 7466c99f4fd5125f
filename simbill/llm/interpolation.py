"""Log-probabilities of texts under a word model with deleted interpolation.

The probability of a word mixes three maximum-likelihood estimates: of the word
after its predecessor, of the word alone, and of any word at all. The mixture
weights depend on how frequent the predecessor is, and are learned by
expectation-maximisation on documents that were left out of the counts.

All words and all word pairs of the training documents are counted. Texts are
split into words once and stored as blocks of word numbers. Each block sends its
distinct words and pairs to where they are counted, and gets back how often they
occur in all training documents. So a word or pair travels once for each block,
not for each place where it stands, and no key is too frequent for one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simbill.llm import words
from simbill.llm.storage import shuffles_removed, stored

#: Share of all tokens, as a power of 1/2, down to which predecessors have mixture weights by their frequency; rarer ones share theirs.
FREQUENT = 20
#: Of the training documents, one in this many only sets the mixture weights.
LEFT_OUT = 20
ROUNDS = 60
#: Tokens in a block of documents, and about as many for each group of words or pairs that are counted together.
BLOCK = 1 << 20

_BLOCKS = "doc_ids array<bigint>, roles array<tinyint>, lengths array<int>, words array<bigint>, tokens array<int>"
_SENT = "part bigint, block bigint, high array<smallint>, middle array<smallint>, low array<int>, n array<int>, apart array<int>"
_TOTALS = "part bigint, block bigint, n array<bigint>, apart array<bigint>, tokens bigint, tokens_apart bigint, distinct bigint"


@dataclass(frozen=True)
class Model:
    """Sizes of the training text and the mixture weights."""

    tokens: int
    distinct: int
    weights: np.ndarray
    """By class of the predecessor's frequency, the last for all that are not frequent: weights of pair, word and any word."""


class Counts(NamedTuple):
    """Documents as stored blocks, and for each block how often its words and pairs occur in the training documents."""

    blocks: DataFrame
    totals: DataFrame


def _lists(*columns: np.ndarray | pa.Array) -> list[pa.Array]:
    """Each column as a single list."""
    return [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x if isinstance(x, pa.Array) else pa.array(x)) for x in columns]


def _blocks(rows: DataFrame) -> DataFrame:
    """Rows of (doc_id, text, role) as blocks; every text ends with one end token. Roles: 0 not counted, 1 training, 2 training and left out of the estimates."""

    def block(held: list[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids, roles, lengths, hashes = zip(*held)
        found, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
        lists = _lists(pa.concat_arrays(ids), np.concatenate(roles), np.concatenate(lengths).astype(np.int32), found.view(np.int64), tokens.astype(np.int32))
        return pa.RecordBatch.from_arrays(lists, ["doc_ids", "roles", "lengths", "words", "tokens"])

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            ids, roles = batch.column(0), batch.column(2).to_numpy(zero_copy_only=False)
            for run in words.runs(batch.column(1)):
                run = run.with_ends()
                held.append((ids.slice(run.first, run.last - run.first), roles[run.first : run.last], run.counts, run.hashes))
                n += len(run.hashes)
                if n >= BLOCK:
                    yield block(held)
                    held, n = [], 0
        if held:
            yield block(held)

    return rows.select("doc_id", "text", "role").mapInArrow(made, _BLOCKS).select(F.monotonically_increasing_id().alias("block"), "*")


class _Block:
    """A stored block: its words and pairs as sorted hashes, and which of them each token is."""

    def __init__(self, rows: pa.RecordBatch | pa.Table, at: int = 0) -> None:
        column = lambda name: rows.column(name)[at].values
        self.ids = column("doc_ids")
        self.roles, lengths, found, self.tokens = (column(x).to_numpy(zero_copy_only=False) for x in ("roles", "lengths", "words", "tokens"))
        self.words = found.view(np.uint64)
        self.row = np.repeat(np.arange(len(lengths)), lengths)
        self.before = np.roll(self.tokens, 1)  # the end of a text also stands for what precedes the next one's first word
        self.pairs, self.pair = np.unique(words.pair_hash(self.words[self.before], self.words[self.tokens]), return_inverse=True)


def _pieces(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (keys >> np.uint64(48)).astype(np.uint16).view(np.int16), (keys >> np.uint64(32)).astype(np.uint16).view(np.int16), keys.astype(np.uint32).view(np.int32)


def _whole(high: np.ndarray, middle: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.view(np.uint16).astype(np.uint64) << np.uint64(48) | middle.view(np.uint16).astype(np.uint64) << np.uint64(32) | low.view(np.uint32)


def _sent(blocks: DataFrame, bits: int) -> DataFrame:
    """The distinct words and pairs of each block with their counts in its training texts, cut into parts by the leading bits of their hashes.

    Hashes are sorted and sent in three pieces, as the highest 16 bits hardly change from one to the next and then take little space.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block, number = _Block(batch, i), batch.column("block")[i].as_py()
                role = block.roles[block.row]
                for kind, (keys, at) in enumerate(((block.words, block.tokens), (block.pairs, block.pair))):
                    n, apart = (np.bincount(at[chosen], minlength=len(keys)).astype(np.int32) for chosen in (role > 0, role == 2))
                    part = (keys >> np.uint64(64 - bits)).astype(np.int64)
                    starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
                    offsets = pa.array(np.r_[starts, len(keys)].astype(np.int32))
                    lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (*_pieces(keys), n, apart)]
                    yield pa.RecordBatch.from_arrays([pa.array(part[starts] + (kind << bits)), pa.array(np.full(len(starts), number)), *lists], ["part", "block", "high", "middle", "low", "n", "apart"])

    return blocks.mapInArrow(cut, _SENT)


def _summed(part: pa.Table) -> pa.Table:
    """For each block's keys their counts in all blocks; the first row has the sums over the part's keys."""
    part = part.combine_chunks()
    *pieces, n, apart = (part.column(x).chunk(0).flatten().to_numpy() for x in ("high", "middle", "low", "n", "apart"))
    found, at = np.unique(_whole(*pieces), return_inverse=True)
    n, apart = (np.bincount(at, x, len(found)).astype(np.int64) for x in (n, apart))
    offsets = pa.array(np.r_[0, np.cumsum(part.column("n").chunk(0).value_lengths().to_numpy())].astype(np.int32))
    once = [pa.array(np.r_[x, np.zeros(part.num_rows - 1, np.int64)].astype(np.int64)) for x in (n.sum(), apart.sum(), np.count_nonzero(n))]
    totals = [pa.ListArray.from_arrays(offsets, pa.array(x[at])) for x in (n, apart)]
    return pa.Table.from_arrays([part.column("part"), part.column("block"), *totals, *once], ["part", "block", "n", "apart", "tokens", "tokens_apart", "distinct"])


def counted(documents: DataFrame, training: Column, others: Counts | None = None) -> Counts:
    """The documents with the counts of their words and pairs in those marked as training, and in the training documents of ``others``."""
    left_out = F.pmod(F.xxhash64("text", F.lit(13)), F.lit(LEFT_OUT)) == 0
    role = F.when(training, F.when(left_out, 2).otherwise(1)).otherwise(0).cast("tinyint")
    with shuffles_removed(documents.sparkSession):
        blocks = stored(_blocks(documents.select("doc_id", "text", role.alias("role"))), "text-blocks")
        every = blocks if others is None else blocks.union(others.blocks.withColumn("block", -1 - F.col("block")))
        size = every.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda x, y: x + y))).first()[0] or 0
        bits = max(1, (size // BLOCK).bit_length())
        totals = stored(_sent(every, bits).groupBy("part").applyInArrow(_summed, _TOTALS).withColumn("is_word", F.col("part") < 2**bits), "text-totals")
    return Counts(blocks, totals)


def _by_block(counts: Counts, made: Callable[..., pa.RecordBatch], columns: list[str], schema: str) -> DataFrame:
    """``made`` of each block and the given totals, which are those of its words and then of its pairs, in the order of their hashes."""

    def one(block: pa.Table, totals: pa.Table) -> pa.Table:
        order = pa.array(np.argsort(totals.column("part").to_numpy()))
        return pa.Table.from_batches([made(_Block(block), *(totals.column(x).combine_chunks().take(order).flatten().to_numpy() for x in columns))])

    totals = counts.totals.where("block >= 0").select("block", "part", *columns)
    return counts.blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(one, schema)


def _kind(n: np.ndarray, tokens: int, frequent: int) -> np.ndarray:
    """Class of a predecessor that occurs n times."""
    return np.where(n * 2.0**frequent >= max(tokens, 1), np.log2(max(tokens, 1) / np.maximum(n, 1)), frequent + 1).astype(np.int64)


def learned(counts: Counts) -> Model:
    """The model of the training documents among those counted."""
    with shuffles_removed(counts.blocks.sparkSession):
        sums = counts.totals.where("is_word").agg(F.sum("tokens"), F.sum("distinct"), F.sum("tokens_apart")).first()
        tokens, distinct, tokens_apart = (int(x or 0) for x in sums)
        weights = np.tile([0.3, 0.6, 0.1], (FREQUENT + 2, 1))
        if tokens_apart and tokens > tokens_apart:
            weights = _weights(_left_out(counts, tokens, tokens - tokens_apart), distinct, weights)
    return Model(tokens, distinct, weights)


def fit(training: DataFrame) -> tuple[Model, Counts]:
    """The model of the ``text`` of all given documents, and the counts of all their words and pairs."""
    counts = counted(training, F.lit(True))
    return learned(counts), counts


def _left_out(counts: Counts, tokens: int, known: int) -> np.ndarray:
    """Kind of predecessor, logarithms of the pair's and the word's estimate from the other texts, and number of tokens with them; a table of bounded size."""
    frequent = FREQUENT

    def events(block: _Block, n: np.ndarray, apart: np.ndarray) -> pa.RecordBatch:
        step = lambda p: np.round(np.log2(np.maximum(p, 2.0**-60)) * 4)
        rest, pairs = n - apart, len(block.words)
        at = np.flatnonzero(block.roles[block.row] == 2)
        at = at[rest[block.before[at]] > 0]
        before = block.before[at]
        found = np.stack([_kind(n[before], tokens, frequent), step(rest[pairs + block.pair[at]] / rest[before]), step(rest[block.tokens[at]] / known)], 1)
        found, times = np.unique(found.astype(np.int64), axis=0, return_counts=True)
        return pa.RecordBatch.from_arrays([*(pa.array(x) for x in found.T), pa.array(times)], ["kind", "pair", "word", "n"])

    seen = _by_block(counts, events, ["n", "apart"], "kind bigint, pair bigint, word bigint, n bigint")
    return seen.groupBy("kind", "pair", "word").agg(F.sum("n")).toPandas().to_numpy(float)


def _weights(events: np.ndarray, distinct: int, start: np.ndarray) -> np.ndarray:
    """Expectation-maximisation of the mixture weights of each kind of predecessor."""
    out = start.copy()
    kind, n = events[:, 0].astype(int), events[:, 3]
    shares = np.stack([2 ** (events[:, 1] / 4), 2 ** (events[:, 2] / 4), np.full(len(events), 1 / (distinct + 1))], 1)
    for _ in range(ROUNDS):
        parts = out[kind] * shares
        parts *= (n / parts.sum(1))[:, None]
        sums = np.stack([np.bincount(kind, parts[:, k], len(out)) for k in range(3)], 1) + start * 0.01
        out = sums / sums.sum(1, keepdims=True)
    return out


def scores(counts: Counts, model: Model) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of the whole text of each counted document.

    Every text ends with one end token, so NULL and empty texts have one token.
    base_score is that of single words with one added to every count. After a
    word that training never saw, the other two estimates share the pair's
    weight. Rows that repeat are scored separately.
    """
    size, tokens, frequent = model.tokens + model.distinct + 1, max(model.tokens, 1), FREQUENT

    def rows(block: _Block, n: np.ndarray) -> pa.RecordBatch:
        c, b, pair = n[block.tokens], n[block.before], n[len(block.words) + block.pair]
        weight = model.weights[_kind(n[: len(block.words)], tokens, frequent)][block.before]
        alone = weight[:, 1] * c / tokens + weight[:, 2] / (model.distinct + 1)
        score = np.log10(np.where(b > 0, weight[:, 0] * pair / np.maximum(b, 1) + alone, alone / (1 - weight[:, 0])))
        total = lambda x: np.bincount(block.row, x, len(block.ids))
        whole = [np.bincount(block.row, minlength=len(block.ids)), total(c > 0).astype(np.int64), total(np.log10((c + 1) / size)), total(score)]
        return pa.RecordBatch.from_arrays([block.ids, *map(pa.array, whole)], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return _by_block(counts, rows, ["n"], "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")


def scored(documents: DataFrame, model: Model, counts: Counts) -> DataFrame:
    """The ``scores`` of documents of which none is counted as training text."""
    return scores(counted(documents, F.lit(False), counts), model)
