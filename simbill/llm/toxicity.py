"""Toxicity scores from class-conditional Kneser-Ney models of word pairs.

One model is learned from toxic documents, one from ordinary ones. Each gives a
word its discounted share among the words that follow its predecessor. The
discounted mass backs off to the share of predecessors that the word has in the
class, and from there to the share it has in both classes together, so that rare
expressions look alike in both. A text's score compares its log-likelihoods under
the two models, each divided by the number of words.

Only expressions that tell the classes apart count: a word pair, else the word
alone, whose numbers of toxic and ordinary documents differ by more than chance
brings about among as many expressions. All others are as likely in both models,
so that long harmless texts don't add up chance differences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simbill.llm import words
from simbill.llm.storage import stored

#: Labelled documents of each class that a model is fitted on, at most.
SAMPLE_PER_CLASS = 6_000
DISCOUNT = 0.9
#: Expressions in fewer documents than this are left to the shared counts.
LEAST_DOCUMENTS = 3
CLASSES = ("ordinary", "toxic")


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratios (toxic to ordinary) of telling words and word pairs by sorted hashes, and the scale of the final score."""

    words: np.ndarray
    word_ratios: np.ndarray
    pairs: np.ndarray
    pair_ratios: np.ndarray
    threshold: float = 0.0
    slope: float = 1.0

    def ratios(self, column: pa.Array) -> np.ndarray:
        """Mean log-likelihood ratio per word of each text; 0 without words."""
        out = [np.zeros(0)]
        for run in words.runs(column, bare=True):
            value = np.zeros(len(run.hashes))
            for keys, ratios, wanted in ((self.words, self.word_ratios, run.hashes), (self.pairs, self.pair_ratios, words.pair_hash(run.before, run.hashes))):
                at, known = words.lookup(keys, wanted)
                value[known] = ratios[at[known]]
            out.append(words.totals(value, run) / np.maximum(run.counts, 1))
        return np.concatenate(out)


def labelled_sample(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Text and toxic mark of up to ``per_class`` documents of each class, chosen by a hash of the id.

    Labels other than 0 and 1, labels without a document, and documents with
    labels of both kinds are left out. Labels that repeat count once.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.min("toxic").cast("int").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most")
    order = F.xxhash64("doc_id", F.lit(17))
    some = [known.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(per_class) for k in (0, 1)]
    chosen = some[0].union(some[1])  # at most 2 * per_class rows, hence the broadcast
    return documents.select("doc_id", "text").join(F.broadcast(chosen.drop("most")), "doc_id").select("doc_id", "text", "toxic")


def fit(sample: DataFrame) -> ToxicityModel | None:
    """Learn the two models from a sample with text and toxic, and set the threshold on a quarter kept apart.

    None when either class has no documents to learn from or to set the threshold on.
    """
    sample = stored(sample.withColumn("apart", F.pmod(F.xxhash64("doc_id", F.lit(29)), F.lit(4)) == 0), "toxicity-sample")
    sizes = {(r.toxic, r.apart): r.n for r in sample.groupBy("toxic", "apart").agg(F.count("*").alias("n")).collect()}
    if any(not sizes.get((k, apart)) for k in (0, 1) for apart in (False, True)):
        return None
    seen = (
        sample.where(~F.col("apart")).select("text", "toxic").mapInArrow(_expressions, "before bigint, word bigint, toxic int")
        .groupBy("before", "word").agg(F.sum(1 - F.col("toxic")).alias("ordinary"), F.sum("toxic").alias("toxic"))
    )
    found = telling(stored(seen, "toxicity-expressions"), (sizes[0, False], sizes[1, False]))
    found = found.select(F.col("before").isNull().alias("alone"), F.coalesce("before", F.lit(0)).alias("before"), "word", "ratio").toPandas()
    alone, ratio = found.alone.to_numpy(bool), found.ratio.to_numpy(float)
    before, word = (found[x].to_numpy(np.int64).view(np.uint64) for x in ("before", "word"))
    keys = np.where(alone, word, words.pair_hash(before, word))
    tables = []
    for some in (alone, ~alone):
        order = np.argsort(keys[some])
        tables += [keys[some][order], ratio[some][order]]
    model = ToxicityModel(*tables)
    apart = sample.where("apart").select("toxic", raw_score(model, F.col("text")).alias("raw")).toPandas()
    threshold, slope = _cut(apart.raw.to_numpy(), apart.toxic.to_numpy())
    return replace(model, threshold=threshold, slope=slope)


def _expressions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word (before NULL) and each word with its predecessor once per document."""
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False)
        for run in words.runs(batch.column(0), bare=True):
            for keys in (run.hashes, words.pair_hash(run.before, run.hashes)):
                order = np.lexsort((keys, run.row))
                row, key = run.row[order], keys[order]
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (key[1:] != key[:-1])
                at = order[new]
                before = pa.nulls(len(at), pa.int64()) if keys is run.hashes else pa.array(run.before[at].view(np.int64))
                yield pa.RecordBatch.from_arrays([before, pa.array(run.hashes[at].view(np.int64)), pa.array(toxic[run.first + run.row[at]], pa.int32())], ["before", "word", "toxic"])


def telling(seen: DataFrame, sizes: tuple[int, int]) -> DataFrame:
    """``before``, ``word`` and log-likelihood ``ratio`` of the expressions that tell the classes apart.

    ``seen`` has the numbers of ordinary and toxic documents of each word (before
    NULL) and word pair, ``sizes`` those of all documents of the two classes.
    """
    pairs = seen.where("before is not null")
    kinds = [F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in CLASSES]
    continued = pairs.groupBy("word").agg(*kinds, F.count("*").alias("shared"))
    total = continued.agg(F.sum("shared").alias("shared"), *(f(F.col(f"{c}_kinds")).alias(f"{c}_{name}") for c in CLASSES for name, f in (("sum", F.sum), ("words", lambda n: F.count_if(n > 0))))).first()
    share = {c: (F.greatest(F.col(f"{c}_kinds") - DISCOUNT, F.lit(0.0)) + F.col("shared") * (DISCOUNT * (total[f"{c}_words"] or 0) / (total.shared or 1))) / F.lit(float(total[f"{c}_sum"] or 1)) for c in CLASSES}
    backoff = continued.select("word", *(share[c].alias(f"{c}_share") for c in CLASSES))
    frequent = seen.where(F.col("ordinary") + F.col("toxic") >= LEAST_DOCUMENTS)
    # Twice the logarithm of the number of comparisons: by chance, less than one expression passes.
    chosen = stored(frequent.where(_difference(sizes) > 2 * float(np.log(max(frequent.count(), 2)))), "telling-expressions").join(backoff, "word")
    ratio = lambda p: F.log(p["toxic"] / p["ordinary"]).alias("ratio")
    alone = chosen.where("before is null").select("before", "word", ratio({c: F.col(f"{c}_share") for c in CLASSES}))
    followed = pairs.groupBy(F.col("before").alias("context")).agg(*kinds, *(F.sum(c).alias(f"{c}_sum") for c in CLASSES))
    own = {c: (F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col(f"{c}_kinds") * F.col(f"{c}_share")) / F.col(f"{c}_sum") for c in CLASSES}
    after = {c: F.when(F.col(f"{c}_sum") > 0, own[c]).otherwise(F.col(f"{c}_share")) for c in CLASSES}
    return alone.union(chosen.join(followed, F.col("before") == F.col("context")).select("before", "word", ratio(after)))


def _difference(sizes: tuple[int, int]) -> Column:
    """Twice the log-likelihood ratio of separate shares of documents in the classes to a common one."""
    n = [F.lit(float(x)) for x in sizes]
    common = (F.col("ordinary") + F.col("toxic")) / (n[0] + n[1])
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    return 2 * sum(part(F.col(c), k * common) + part(k - F.col(c), k * (1 - common)) for c, k in zip(CLASSES, n))


def _cut(raw: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """The threshold with the lowest mean error of the two classes, and the slope of the score there."""
    order = np.argsort(raw, kind="stable")
    raw, toxic = raw[order], toxic[order]
    error = np.cumsum(np.where(toxic == 1, 1 / (toxic == 1).sum(), -1 / (toxic == 0).sum()))
    error[:-1][raw[1:] == raw[:-1]] = np.inf  # no cut between equal values
    best = int(error[:-1].argmin()) if len(raw) > 1 else 0
    threshold = float((raw[best] + raw[min(best + 1, len(raw) - 1)]) / 2)
    above = raw[(toxic == 1) & (raw > threshold)]
    return threshold, 4 / max(float(np.median(above)) - threshold if len(above) else 1.0, 1e-6)


def raw_score(model: ToxicityModel, text: Column) -> Column:
    @F.arrow_udf("double")
    def ratio(column: pa.Array) -> pa.Array:
        return pa.array(model.ratios(column))

    return ratio(text)


def toxicity(model: ToxicityModel | None, text: Column) -> Column:
    """Score from 0 to 1 of a whole text; over 0.5 means toxic.

    Empty and NULL texts score as texts without any telling word. Without a
    model every text scores 0.
    """
    if model is None:
        return F.lit(0.0)
    return 1 / (1 + F.exp(-F.lit(model.slope) * (raw_score(model, text) - F.lit(model.threshold))))
