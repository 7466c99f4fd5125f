"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words. Its documents are put in a line,
each as long as its expected number of copies, and a document is taken once for
every integer boundary, shifted by one random offset, that falls on it. The line
runs by size, so the words taken come near the target as well. Of a few random
offsets each source uses the one that comes nearest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simbill.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]++"
#: Groups that documents of one source and about one size are split into, so that no task gets a whole source.
SPREAD = 64
#: Random offsets to choose from.
OFFSETS = 24


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, weights: tuple[float, ...], most: float) -> DataFrame:
    """Target words of each source, from one row per source with ``source`` and ``source_size``.

    Sources in code-point order (NULL last) take the weights in turn and share
    ``share`` of all words by them. No target passes ``most`` times the source's
    own size; what is cut off is shared again by weight among the others.
    """
    ranked = sizes.withColumn("turn", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.pmod("turn", F.lit(len(weights))) + 1).cast("int"))
    limited = ranked.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most).alias("limit"))
    # Sources reach their limits in the order of limit to weight. The level that the rest
    # share rises while sources before them are full, so the highest level is the final one.
    line = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, every = line.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(every) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = limited.withColumn("level", left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return level.select("source", "source_size", F.least("limit", F.col("weight") * F.max("level").over(every)).alias("target"))


def mixed(documents: DataFrame, size: Column, share: float = 1.5, weights: tuple[float, ...] = (3, 1, 2), most: float = 2.0, seed: int = 7) -> DataFrame:
    """The documents with source_size, target and copies, the number of times each is taken.

    ``size`` is a document's number of words. Documents without words are taken
    at their source's rate like all others; a source without any words is not
    taken. Rows that repeat are separate documents, and NULL is a source of its
    own. The same rows give the same copies. Columns named as the added ones are
    replaced.
    """
    tie = F.xxhash64("text") if "text" in documents.columns else F.lit(0)
    part = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SPREAD)).cast("int")
    rows = documents.select(F.struct("*").alias("row"), "doc_id", "source", size.alias("_size"), part.alias("_part"), tie.alias("_tie"))
    rows = rows.withColumn("_class", F.floor(F.log2(F.col("_size") + 1) * 8).cast("int"))
    parts = rows.groupBy("source", "_class", "_part").agg(F.count("*").alias("n"), F.sum("_size").alias("words"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), share, weights, most)
    ahead = Window.partitionBy("source").orderBy("_class", "_part").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        parts.withColumn("_before", F.coalesce(F.sum("n").over(ahead), F.lit(0))).alias("p").join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))
        .select(F.col("p.source").alias("_source"), F.col("_class").alias("_c"), F.col("_part").alias("_p"), "_before", "source_size", "target", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("_rate"))
    )
    own = Window.partitionBy("source", "_class", "_part").orderBy("_size", "doc_id", "_tie")
    placed = rows.withColumn("_row", F.row_number().over(own)).join(
        places, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_class") == F.col("_c")) & (F.col("_part") == F.col("_p"))
    )
    end = F.col("_before") + F.col("_row")
    copies = lambda offset: (F.floor(end * F.col("_rate") + offset) - F.floor((end - 1) * F.col("_rate") + offset)).cast("int")
    # In 2**-20 steps, so that adding an offset to a whole number stays exact.
    offsets = [F.pmod(F.xxhash64("source", F.lit(seed), F.lit(k)), F.lit(2**20)) / F.lit(2.0**20) for k in range(OFFSETS)]
    tried = placed.groupBy("source").agg(F.first("target").alias("t"), *(F.sum(F.col("_size") * copies(x)).alias(f"w{k}") for k, x in enumerate(offsets)))
    nearest = F.least(*(F.struct(F.abs(F.col(f"w{k}") - F.col("t")).alias("miss"), x.alias("offset")) for k, x in enumerate(offsets)))
    chosen = stored(tried.select(F.col("source").alias("_name"), nearest["offset"].alias("_offset")), "mix-offsets")
    others = [F.col("row")[x].alias(x) for x in documents.columns if x not in ("source_size", "target", "copies")]
    return placed.join(chosen, F.col("source").eqNullSafe(F.col("_name"))).select(*others, "source_size", "target", copies(F.col("_offset")).alias("copies"))


def mixed_copies(documents: DataFrame) -> DataFrame:
    """The documents with all their columns, each as often as a mix by words takes it."""
    # The mix works on ids and sizes; texts are only read again for the copies. A hash orders rows that tie.
    held = stored(documents.select(F.monotonically_increasing_id().alias("id"), word_count(F.col("text")).alias("size"), F.struct("*").alias("document")), "sized-documents")
    slim = held.select("id", "size", F.col("document.doc_id").alias("doc_id"), F.col("document.source").alias("source"), F.xxhash64("document.text").alias("text"))
    copies = stored(mixed(stored(slim, "document-sizes"), F.col("size")).where("copies > 0").select(F.col("id").alias("taken"), "copies"), "copies")
    mix = held.join(copies.hint("merge"), F.col("id") == F.col("taken"))  # grows with the documents, so it is never sent to every task
    return mix.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")
