"""Archives in several files, broken ones, and pages that nest very deeply, on rows made up here."""

from __future__ import annotations

import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from simbill.llm import main_text, secrets, warc


def test_many_archives_are_read_back_and_a_cut_one_is_named(spark, tmp_path):
    rng = np.random.default_rng(1)
    pages = [(k, f"u{k}", rng.bytes(300).hex()) for k in range(400)] + [(None, None, "é" * 40), (None, None, None), (7, "u7", "the same id"), (7, "u7", "the same id")]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), path, part_bytes=1000)
    files = sorted(Path(path).glob("part-*"))
    assert len(files) > 4 and all(x.read_bytes()[:4] == warc.DICTIONARY_MAGIC for x in files)
    read = warc.read_archives(spark, path)
    assert read.where("problem is not null").isEmpty() and read.count() == len(pages)
    got = sorted((repr(r.page_id), bytes(r.payload).decode()) for r in read.where("record_type = 'response'").collect())
    assert got == sorted((repr(k), html or "") for k, _, html in pages)

    whole = files[0].read_bytes()
    files[0].write_bytes(whole[:-20])  # deliberately cut off
    (files[0].parent / f".{files[0].name}.crc").unlink(missing_ok=True)
    broken = warc.read_archives(spark, path)
    assert broken.where(F.col("problem").startswith("broken archive")).count() == 1 and len(pages) - 3 < broken.count() <= len(pages) + 1


def test_an_empty_table_gives_no_records(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("page", ["<b>" * 80_000 + "</i>" * 80_000, "<i>" * 80_000 + "<p>x" * 80_000, "<div>" * 80_000 + "<header>x</header>" * 40_000, "<p>" + "word " * 200_000])
def test_time_grows_with_the_length_of_a_page(page):
    small, start = page[: len(page) // 8], time.process_time()
    main_text.main_text(small)
    middle = time.process_time()
    main_text.main_text(page)
    assert time.process_time() - middle < 30 * (middle - start) + 2  # 64 times as long if it grew with the square


def test_secrets_of_an_empty_table(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    ratios = secrets.fit(secrets.labelled_samples(nothing))
    assert nothing.select(secrets.secrets(F.col("text"), ratios)).count() == 0 and np.isfinite(ratios).all()
