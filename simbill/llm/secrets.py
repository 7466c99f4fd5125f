"""Secrets in texts: fixed patterns, and character Markov models for the rest.

Two first-order Markov models over characters, one of random strings and one of
ordinary identifiers, are trained from labelled samples. A long word that no
pattern covers is reported when random strings explain it much better.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The patterns, in the order in which kinds are listed, and the shortest value that counts.
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_ASSIGN, LEAST_ACCESS = 6, 20
#: One of these, in lower case, is in every text that ASSIGN matches.
NAMES = (b"password", b"passwd", b"secret", b"token", b"api")

WORD = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Log-likelihood ratio per character, and in all, that a reported word reaches at least.
LEAST_RATIO, LEAST_TOTAL = 0.5, 15.0
#: Documents from which labelled samples are made.
SAMPLE_DOCUMENTS = 2_000

RESULT = "struct<n_assign: bigint, n_access: bigint, n_hex: bigint, base: string, spans: string>"


#: Four words in a row, which make a name when they are joined.
FOUR_WORDS = r"(?:[A-Za-z]{2,}+[^A-Za-z]++){3}[A-Za-z]{2,}+"
#: Ways to join them; the last two times in capitals, and as words that start with one.
MARKS = ("_", "-", "/", "", "=", "_", "")
#: Observations that a character's neighbours weigh against the shares that all characters have in the class.
PRIOR = 4.0


def labelled_samples(documents: DataFrame, n: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Samples (``sample``, ``random``) made from ``n`` documents, chosen by a hash of the id.

    Digests of the texts, written in hexadecimal and base 64, are random
    strings. The documents' words, alone and joined as names and paths join
    them, are identifiers. Whole texts are read; empty ones give no identifiers.
    """
    order = F.xxhash64("doc_id", F.lit(5))
    chosen = documents.select("doc_id").where("doc_id is not null").distinct().orderBy(order, "doc_id").limit(n)  # n ids, hence the broadcast
    some = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    digest = F.unhex(F.sha2("text", 256))
    code = F.regexp_replace(F.base64(digest), r"=+$", "")
    randoms = some.select(F.explode(F.array(code, F.translate(code, "+/", "ab"), F.sha2("text", 256), F.upper(F.substring(F.translate(code, "+/", "ab"), 1, 20)))).alias("sample"), F.lit(True).alias("random"))
    turn = lambda at: F.pmod(at, F.lit(len(MARKS)))
    joined = lambda x, at: F.regexp_replace(x, F.lit("[^A-Za-z]+"), F.element_at(F.array(*map(F.lit, MARKS)), turn(at) + 1))
    cased = lambda x, at: F.when(turn(at) == 5, F.upper(x)).when(turn(at) == 6, F.initcap(F.regexp_replace(x, "[^A-Za-z]+", " "))).otherwise(x)
    names = F.transform(F.regexp_extract_all("text", F.lit(FOUR_WORDS), F.lit(0)), lambda x, at: joined(cased(x, at), at))
    single = F.regexp_extract_all("text", F.lit("[A-Za-z]{2,}"), F.lit(0))
    ordinary = some.select(F.explode(F.concat(names, single)).alias("sample"), F.lit(False).alias("random"))
    return randoms.union(ordinary).where(F.length("sample") > 1)


def fit(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio (random to ordinary) of each character after each other; 128 by 128, so of fixed size.

    What rarely or never follows a character is judged by how common it is in its
    class. NULL samples are ignored. Without samples of a class its characters are
    equally likely.
    """
    chars = F.expr("transform(sequence(1, length(sample) - 1), i -> substring(sample, i, 2))")
    pairs = samples.where(F.length("sample") > 1).select("random", F.explode(chars).alias("pair")).groupBy("random", "pair").count().collect()
    counts = np.zeros((2, 128, 128))
    for row in pairs:
        if row.pair.isascii():
            counts[int(row.random), ord(row.pair[0]), ord(row.pair[1])] += row["count"]
    common = counts.sum(1, keepdims=True) + 0.2
    common /= common.sum(2, keepdims=True)
    shares = (counts + PRIOR * common) / (counts.sum(2, keepdims=True) + PRIOR)
    return np.log(shares[1] / shares[0])


def scan(text: str, raw: bytes, ratios: np.ndarray | None) -> tuple[int, int, int, str, str]:
    """Numbers of pattern matches by kind, their spans, and all spans, of one text."""
    found = []
    lower = raw.lower()
    if any(x in lower for x in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGN]
    if b"AKIA" in raw:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    more = []
    if ratios is not None:
        for m in WORD.finditer(text):
            codes = np.frombuffer(m[0].encode(), np.uint8)
            total = float(ratios[codes[:-1], codes[1:]].sum())
            if total >= max(LEAST_TOTAL, LEAST_RATIO * len(codes)) and not any(start < m.end() and m.start() < end for start, _, end in found):
                more.append((m.start(), 3, m.end()))
    written = lambda spans: ",".join(f"{('assign', 'access', 'hex', 'random')[kind]}:{start}:{end}" for start, kind, end in sorted(spans))
    kinds = [kind for _, kind, _ in found]
    return kinds.count(0), kinds.count(1), kinds.count(2), written(found), written(found + more)


def secrets(text: Column, ratios: np.ndarray | None) -> Column:
    """Struct of n_assign, n_access, n_hex, base and spans for each whole text.

    Spans read ``kind:start:end`` in code points, end exclusive, ordered by
    start and kind. NULL counts as empty and has none. Texts of any length are read
    whole, and rows that repeat get equal results. Without ``ratios`` only the
    patterns are used.
    """

    @F.arrow_udf(RESULT)
    def found(column: pa.Array) -> pa.Array:
        rows = [scan(x.decode(errors="replace"), x, ratios) for x in column.cast(pa.large_binary()).fill_null(b"").to_pylist()]
        kinds = [pa.int64()] * 3 + [pa.string()] * 2
        return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], ["n_assign", "n_access", "n_hex", "base", "spans"])

    return found(text)
