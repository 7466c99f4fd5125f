"""Exact duplicates by two-pass Bloom filtering.

The first pass marks, in a bit table of fixed largest size, every bit that two
or more texts set. In the second pass only texts whose bits are all marked can
have a copy: those rows are shuffled and compared by full digest, and the rest
pass straight through. When the corpus outgrows the table more rows take the
shuffle; the result stays the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simbill.llm.storage import stored

SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Bits of the table for each row, and the exponents of its smallest and largest size (32 MB).
BITS_PER_ROW = 16
LEAST_BITS, MOST_BITS = 20, 28
#: Bits that each digest sets, and the exponent of the part of the table that one task merges.
PROBES = 4
PART_BITS = 16


@F.arrow_udf(T.BinaryType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of each text without its white space; NULL counts as empty."""
    return pa.array([hashlib.sha256((x or b"").translate(None, SPACES)).digest() for x in texts.cast(pa.large_binary()).to_pylist()], pa.binary())


def _positions(digests: pa.Array, bits: int) -> np.ndarray:
    """The bits that each digest sets, a row of PROBES for each."""
    raw = np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 4)
    return (raw[:, :PROBES] >> np.uint64(64 - bits)).astype(np.int64)


def repeated_bits(digests: DataFrame, bits: int) -> np.ndarray:
    """The bits, packed, that at least two of the rows set; ``digests`` has the one column ``digest``."""

    def own_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            at, n = np.unique(_positions(batch.column(0), bits), return_counts=True)
            cuts = np.flatnonzero(np.diff(at >> PART_BITS)) + 1
            parts = [(int(x[0]) >> PART_BITS, (x & ((1 << PART_BITS) - 1)).astype("<u2").tobytes(), np.minimum(y, 2).astype(np.uint8).tobytes()) for x, y in zip(np.split(at, cuts), np.split(n, cuts))]
            part, where, times = zip(*parts)
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(where, pa.binary()), pa.array(times, pa.binary())], ["part", "bits", "times"])

    def merged(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        times = np.zeros(1 << PART_BITS, np.int64)
        for rows in batches:
            at = np.frombuffer(b"".join(rows.bits), "<u2")
            times += np.bincount(at, np.frombuffer(b"".join(rows.times), np.uint8), len(times)).astype(np.int64)
        yield pd.DataFrame({"part": [key[0]], "repeated": [np.packbits(times > 1).tobytes()]})

    # One row per part of the table, so the driver gets the table once and no more.
    parts = digests.mapInArrow(own_bits, "part int, bits binary, times binary").groupBy("part").applyInPandas(merged, "part int, repeated binary").collect()
    table = np.zeros((1 << (bits - PART_BITS), 1 << (PART_BITS - 3)), np.uint8)
    for row in parts:
        table[row.part] = np.frombuffer(row.repeated, np.uint8)
    return table.reshape(-1)


def maybe_repeated(repeated: np.ndarray, bits: int, digest: Column, spark) -> Column:
    """Whether a digest may occur twice; false only for digests that occur once."""
    table = spark.sparkContext.broadcast(repeated)

    @F.arrow_udf("boolean")
    def test(digests: pa.Array) -> pa.Array:
        if not len(digests):
            return pa.array([], pa.bool_())
        at = _positions(digests, bits)
        return pa.array((table.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).all(1))

    return test(digest)


def exact_copies(documents: DataFrame) -> DataFrame:
    """One row per document: which row of its group of equal texts stays.

    Texts are equal when they agree without white space; NULL counts as empty.
    The row with the most code points as written stays, then the smallest
    doc_id (NULL last), then any one of rows that repeat in full. Needs doc_id
    and text; other columns are ignored. No rows give no rows.
    """
    spark = documents.sparkSession
    rows = stored(
        documents.select("doc_id", text_digest("text").alias("digest"), F.coalesce(F.char_length("text"), F.lit(0)).alias("length"), F.monotonically_increasing_id().alias("row")),
        "text-digests",
    )
    bits = min(MOST_BITS, max(LEAST_BITS, (BITS_PER_ROW * rows.count()).bit_length()))
    table = repeated_bits(rows.select("digest"), bits)
    rows = rows.withColumn("maybe", maybe_repeated(table, bits, F.col("digest"), spark))
    order = F.struct(-F.col("length"), F.col("doc_id").isNull(), "doc_id", "row")
    groups = stored(
        rows.where("maybe").groupBy("digest").agg(F.min(order).alias("best"), F.count("*").alias("size")).where("size > 1")
        .select(F.col("digest").alias("group"), F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"), "size"),
        "text-groups",
    )
    checked = rows.where("maybe").join(groups, F.col("digest") == F.col("group"), "left")
    alone = F.col("size").isNull()
    hexed = F.lower(F.hex("digest")).alias("text_sha256")
    return checked.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"), F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"), hexed,
    ).union(rows.where(~F.col("maybe")).select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), hexed))
