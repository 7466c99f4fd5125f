"""The whole corpus pipeline on a small folder of tables made up here."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_has_its_effect(spark, tmp_path):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(500)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(60, 120))) for _ in range(300)]
    item = "A farmer sells 25 baskets of ripe pears at the market and carries 12 kg of plums back home before the rain starts"
    toxic = {k for k in range(300) if k % 4 == 1}
    # Invented insults stand for toxic speech.
    rows = [(k, t + " blargh you zonkhead blargh" * 3 if k in toxic else t, "en", f"s{k % 3}", len(t)) for k, t in enumerate(texts)]
    rows += [(400, texts[0] + " more", "en", "s0", 0), (401, texts[0], "en", "s1", 0), (402, texts[2] + " " + item.replace("25", "31"), "en", None, 0), (403, None, None, None, None), (404, "", "en", "s0", 0)]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(k, 1, int(k in toxic)) for k in range(300)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string"),
    }
    for name, rows in tables.items():
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    copies = {r.doc_id: r["count"] for r in out.groupBy("doc_id").count().collect()}
    assert not toxic & set(copies) and len(copies) > 150
    assert len({0, 400, 401} & set(copies)) <= 1 and 402 not in copies
    assert set(copies.values()) <= {1, 2}
    assert out.where(F.col("shard").isNull()).isEmpty() and set(tables["documents"].columns) <= set(out.columns)
