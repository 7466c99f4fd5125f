"""The full shingle sets of gathered texts, on texts made up here."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from simbill.llm import near_copies
from simbill.llm.storage import stored


def test_no_task_needs_two_python_workers(spark, capsys):
    documents = stored(spark.createDataFrame([(k, f"one two three w{k}") for k in range(50)] + [(None, "one two"), (50, None)], "doc_id long, text string"), "test-documents")
    keys = documents.where("doc_id < 20").select(F.col("doc_id").alias("node"), F.xxhash64("doc_id", "text").alias("key"), F.lit(7).cast("long").alias("cluster"), F.lit(0).alias("block"))
    sets = near_copies.placed_sets(documents, stored(keys, "test-placed"), width=2)
    sets.explain()
    plan = capsys.readouterr().out
    cut, test = plan.index("MapInArrow"), plan.index("ArrowEvalPython")
    assert "Exchange hashpartitioning(key" in plan[cut:test]
    found = {r.node: np.frombuffer(r.shingles, np.uint64) for r in sets.collect()}
    assert set(found) == set(range(20))
    assert all(len(x) == 3 for x in found.values()) and len(np.intersect1d(found[0], found[1])) == 2
