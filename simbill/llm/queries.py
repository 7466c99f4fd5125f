"""The operators for training text as jobs over a folder of tables.

Every job takes the session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``labels.parquet`` and ``benchmark.parquet``, works on all
rows and whole texts, and returns a DataFrame. ``negatives`` and ``prefixes`` take
their tables themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simbill.llm import exact_copies, hard_negatives, interpolation, main_text, mixing, near_copies, prefix_trie, quality, secrets, shards, templates, toxicity, warc
from simbill.llm.storage import stored
from simbill.session import new_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _id_remainder(of: int) -> Column:
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(of)), F.lit(-1))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels, by id, is held out from learning."""
    documents, held_out = table(spark, folder, "documents"), _id_remainder(5) == 0
    model = toxicity.fit(toxicity.labelled_sample(documents, table(spark, folder, "labels").where(~held_out)))
    scores = documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80 percent alike, directly or through others."""
    return near_copies.near_copies(table(spark, folder, "documents"), width=2, similarity=80).drop("key")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to compressed web archives and list the records read back from them."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a word model; a seventh of them, by id, is held out from learning."""
    documents, held_out = table(spark, folder, "documents"), _id_remainder(7) == 2
    counts = interpolation.counted(documents, ~held_out)
    model = interpolation.learned(counts)
    return interpolation.scores(counts, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 3, 1, 2 and holds half as many words again as there are."""
    sizes = stored(table(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "document-sizes")
    return mixing.mixed(sizes, F.col("size")).select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    texts = table(spark, folder, "pages").select("page_id", "url", main_text.extracted(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and which one stays."""
    return exact_copies.exact_copies(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document, with shards of at most 64 MB of text."""
    return shards.sharded(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "shard", "shard_bytes")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of secrets in every document."""
    documents = table(spark, folder, "documents")
    ratios = secrets.fit(secrets.labelled_samples(documents))
    found = documents.select("doc_id", secrets.secrets(F.col("text"), ratios).alias("found"))
    return found.select("doc_id", "found.n_assign", "found.n_access", "found.n_hex", F.sha2(F.col("found.base"), 256).alias("base_sha256"), "found.spans")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with its numbers, names and units exchanged."""
    return templates.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("row_key")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure in every document, and whether it is kept."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")
    return quality.judged(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", *(f"quality.{x}" for x in names))


def negatives(embeddings: DataFrame) -> DataFrame:
    """Rows of other labels that come near the positives of every hundredth vector, in steps of 1/256."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * 256)
    vectors = embeddings.select("vec_id", "label", scaled.alias("vector"))
    return hard_negatives.hard_negatives(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def prefixes(turns: DataFrame, members: DataFrame) -> DataFrame:
    """The trie of all conversation prefixes, with what sharing them saves."""
    return prefix_trie.prefix_trie(turns, members)
