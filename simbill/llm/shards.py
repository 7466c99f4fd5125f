"""Sharding by extendible hashing, with DataFrame functions alone.

The directory is indexed by the leading bits of a document's hash. It starts as
one bucket; only a bucket over the byte limit splits, on one more bit, until
every shard fits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simbill.llm.storage import stored

SHARD_BYTES = 64 << 20
#: Bits that rows of one doc_id share; the last ones tell repeated ids apart.
ID_BITS = 44


def _leading(bits: int, of: str = "_hash") -> Column:
    return F.shiftrightunsigned(of, 64 - bits) if bits else F.lit(0).cast("long")


def _hashed(documents: DataFrame) -> DataFrame:
    by_id = F.xxhash64("doc_id", F.lit(3)).bitwiseAND(F.lit(-(1 << (64 - ID_BITS))))
    by_row = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), ID_BITS)
    return documents.select(F.struct("*").alias("row"), by_id.bitwiseOR(by_row).alias("_hash"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("_bytes"))


def _settled(cells: DataFrame, first: int, last: int, limit: int) -> DataFrame:
    """For cells of ``last`` leading bits, the bits at which their bucket fits, counted from ``first``; ``last`` if none does."""
    levels = cells.select("*", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("depth")).withColumn("bucket", F.expr(f"shiftrightunsigned(cell, {last} - depth)"))
    buckets = levels.groupBy("depth", "bucket").agg(F.sum("bytes").alias("shard_bytes"), F.min("low").alias("low"), F.max("high").alias("high"))
    fits = (F.col("shard_bytes") <= limit) | (F.col("low") == F.col("high"))
    final = levels.select("cell", "depth", "bucket").join(buckets.withColumn("fits", fits), ["depth", "bucket"]).where(F.col("fits") | (F.col("depth") == last))
    best = final.groupBy("cell").agg(F.min(F.struct("depth", "bucket", "shard_bytes", "fits")).alias("s"))
    return best.select("cell", "s.*")


def sharded(documents: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """The documents with their shard, a text of hash bits, and the bytes of text in that shard.

    A shard passes the limit only if one document alone does. NULL and empty
    texts have 0 bytes; rows that repeat are separate documents and may part.
    Without rows, or when all fit together, the only shard is ``s``. Columns
    named ``shard`` or ``shard_bytes`` are replaced.
    """
    rows = _hashed(documents)
    total = rows.agg(F.sum("_bytes")).first()[0] or 0
    first, last = 0, min(64, max(2, math.ceil(math.log2(total / limit + 1)) + 4))
    found, left = rows, None
    parts: list[tuple[int, DataFrame]] = []
    while True:
        low = rows if left is None else rows.join(left, _leading(first) == F.col("full"), "left_semi")
        cells = low.groupBy(_leading(last).alias("cell")).agg(F.sum("_bytes").alias("bytes"), F.min("_hash").alias("low"), F.max("_hash").alias("high"))
        directory = stored(_settled(cells, first, last, limit), "shard-directory")
        parts.append((last, directory.where("fits")))
        left = directory.where(~F.col("fits")).select(F.col("cell").alias("full"))
        if last == 64 or left.isEmpty():
            break
        first, last = last, min(64, last + 8)
    for k, (bits, directory) in enumerate(parts):
        named = F.concat(F.lit("s"), F.substring(F.lpad(F.bin("bucket"), 64, "0"), 65 - F.col("depth"), F.col("depth")))
        found = found.join(directory.select(F.col("cell").alias(f"_cell{k}"), named.alias(f"_shard{k}"), F.col("shard_bytes").alias(f"_total{k}")), _leading(bits) == F.col(f"_cell{k}"), "left")
    pick = lambda x: F.coalesce(*(F.col(f"{x}{k}") for k in range(len(parts))))
    others = [F.col("row")[x].alias(x) for x in documents.columns if x not in ("shard", "shard_bytes")]
    return found.select(*others, pick("_shard").alias("shard"), pick("_total").alias("shard_bytes"))
