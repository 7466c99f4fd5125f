"""The class-conditional word-pair models against a plain computation, on texts made up here."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from simbill.llm import toxicity, words


def word_hash(word: str) -> int:
    return int(next(words.runs(pa.array([word]), bare=True)).hashes.view("int64")[0])


def plain_ratios(texts: list[tuple[str, int]]) -> dict[tuple[str | None, str], float]:
    """Log-likelihood ratio of every word pair and word of (text, toxic), from the definition of the models."""
    discount = toxicity.DISCOUNT
    pairs: list[Counter] = [Counter(), Counter()]
    for text, toxic in texts:
        w = text.split()
        pairs[toxic].update(set(zip(["^", *w], w)))
    before: list[defaultdict] = [defaultdict(set), defaultdict(set)]
    for k in (0, 1):
        for b, w in pairs[k]:
            before[k][w].add(b)
    every = {p for k in (0, 1) for p in pairs[k]}
    shared = Counter(w for _, w in every)

    def alone(k: int, w: str) -> float:
        total = len(pairs[k])
        return max(len(before[k][w]) - discount, 0) / total + discount * sum(1 for x in before[k].values() if x) / total * shared[w] / len(every)

    def after(k: int, b: str, w: str) -> float:
        own = {x: n for x, n in pairs[k].items() if x[0] == b}
        total = sum(own.values())
        return (max(pairs[k][b, w] - discount, 0) + discount * len(own) * alone(k, w)) / total if total else alone(k, w)

    out = {(None, w): math.log(alone(1, w) / alone(0, w)) for w in shared}
    return out | {(b, w): math.log(after(1, b, w) / after(0, b, w)) for b, w in every}


def test_ratios_match_the_plain_models(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = [f"w{x}" for x in range(12)]
    # "blargh" is an invented insult.
    texts = [(" ".join(rng.choices(vocabulary, k=15) + (["blargh", "w1"] * 2 if i % 2 else [])), i % 2) for i in range(80)]
    sizes = (40, 40)
    frame = spark.createDataFrame(texts, "text string, toxic int")
    seen = frame.mapInArrow(toxicity._expressions, "before bigint, word bigint, toxic int").groupBy("before", "word").agg(F.sum(1 - F.col("toxic")).alias("ordinary"), F.sum("toxic").alias("toxic"))
    monkeypatch.setattr(toxicity, "_difference", lambda sizes: F.lit(1e9))  # every expression of enough documents
    got = {(r.before, r.word): r.ratio for r in toxicity.telling(seen, sizes).collect()}
    names = {word_hash(w): w for w in [*vocabulary, "blargh"]} | {int(words.END.view("int64")): "^", None: None}
    want = plain_ratios(texts)
    assert len(got) > 100
    for (before, word), ratio in got.items():
        assert ratio == pytest.approx(want[names[before], names[word]])


def test_only_expressions_beyond_chance_tell_the_classes_apart(spark):
    rng = random.Random(6)
    vocabulary = [f"w{x}" for x in range(300)]
    texts = [(" ".join(rng.choices(vocabulary, k=40) + ["blargh"] * (i % 2)), i % 2) for i in range(400)]
    seen = spark.createDataFrame(texts, "text string, toxic int").mapInArrow(toxicity._expressions, "before bigint, word bigint, toxic int")
    seen = seen.groupBy("before", "word").agg(F.sum(1 - F.col("toxic")).alias("ordinary"), F.sum("toxic").alias("toxic"))
    found = toxicity.telling(seen, (200, 200)).collect()
    assert any(r.before is None and r.word == word_hash("blargh") and r.ratio > 1 for r in found)
    assert sum(r.word != word_hash("blargh") for r in found) <= 3


def test_odd_labels_and_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "d"), (4, "d")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 1), (2, 1), (3, 0), (4, 0), (5, 1), (None, 1), (2, None), (3, 7)], "doc_id long, toxic int")
    sample = toxicity.labelled_sample(documents, labels)
    assert sorted((r.doc_id, r.toxic) for r in sample.collect()) == [(2, 1), (3, 0), (4, 0), (4, 0)]
    nothing = documents.limit(0)
    model = toxicity.fit(toxicity.labelled_sample(nothing, labels))
    assert model is None
    assert nothing.select(toxicity.toxicity(model, F.col("text"))).count() == 0
    assert {r.s for r in documents.select(toxicity.toxicity(model, F.col("text")).alias("s")).collect()} == {0.0}
