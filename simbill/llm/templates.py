"""Benchmark questions in documents, also with other numbers, names and units.

Texts are brought to templates: numbers, names and units become typed
placeholders, also where a value takes several words. Windows of five template words are hashed and joined between
documents and benchmark items. Where the windows of an item line up in a
document, give or take a few words put in or left out, its placeholders must stand for the same thing throughout; then the
document holds the item, word for word or with its values exchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simbill.llm import words
from simbill.llm.storage import stored

WIDTH = 5
#: Share of an item's words that a document must hold.
LEAST_SHARE = 0.8
#: Words in a window that are no placeholders, at least.
LEAST_PLAIN = 2
#: Words by which an item's windows may move against each other in a document, at least.
DRIFT = 8
#: Exponents of the sizes of the two bit tables that are sent to all tasks (512 KB and 8 MB, whatever the benchmark's size).
WORD_BITS, WINDOW_BITS = 22, 26

NUMBERS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen twenty "
    "thirty forty fifty sixty seventy eighty ninety hundred thousand million billion half twice dozen"
).split()
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers kilometre kilometres mg g kg gram grams kilogram kilograms "
    "ounce ounces pound pounds ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degree degrees mph volt volts watt watts joule joules newton newtons"
).split()

WINDOW_SCHEMA = "at int, window bigint, slots array<bigint>"


def _hashes(of: list[str]) -> np.ndarray:
    return np.sort(next(words.runs(pa.array(of))).hashes)


_NUMBERS, _UNITS = _hashes(NUMBERS + [f"{tens}-{ones}" for tens in NUMBERS[20:28] for ones in NUMBERS[1:10]]), _hashes(UNITS)
_PLACEHOLDERS = words.mix(np.array([901, 902, 903], np.uint64))  # number, unit, name


def _capital(run: words.Words) -> np.ndarray:
    first, second = run.heads[:, 0], run.heads[:, 1]
    return ((first >= 65) & (first <= 90)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))


def _bit(table: np.ndarray, bits: int, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - bits)
    return (table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _bit_table(hashes: DataFrame, bits: int) -> np.ndarray:
    """A table with the leading bits of all hashes set; at most 2**bits numbers reach the driver."""
    at = hashes.select(F.shiftrightunsigned(hashes.columns[0], 64 - bits).alias("at")).distinct().toPandas()["at"].to_numpy(np.int64)
    flags = np.zeros(1 << bits, bool)
    flags[at] = True
    return np.packbits(flags, bitorder="little")


def template(run: words.Words, ordinary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, code and slot value (0 for plain words) of each template word.

    Neighbouring names are one name, and a number is one with the number words
    and the unit that follow it: "25 kg", "25kg" and "twenty five kg" are alike.
    A capitalised word is a name unless the benchmark also writes it in lower case.
    """
    if not len(run.hashes):
        return run.row, run.hashes, run.hashes
    spelled = words.lookup(_NUMBERS, run.hashes)[1]
    number = ((run.heads[:, 0] >= 48) & (run.heads[:, 0] <= 57)) | spelled
    unit = words.lookup(_UNITS, run.hashes)[1]
    name = _capital(run) & ~number & ~unit & ~_bit(ordinary, WORD_BITS, run.hashes)
    codes = np.select([number, unit, name], list(_PLACEHOLDERS), run.hashes)
    keep = np.ones(len(codes), bool)
    keep[1:] = (run.row[1:] != run.row[:-1]) | ~((name[1:] & name[:-1]) | ((spelled | unit)[1:] & number[:-1]))
    first = np.flatnonzero(keep)
    place = np.arange(len(codes)) - first[np.cumsum(keep) - 1]
    values = np.add.reduceat(run.hashes * (2 * place + 1).astype(np.uint64), first)
    return run.row[first], codes[first], np.where((number | unit | name)[first], values | np.uint64(1), np.uint64(0))


def _windows(batches: Iterator[pa.RecordBatch], ordinary: np.ndarray, wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """The template windows of the last column's texts, with the other columns; only ``wanted`` ones, if given."""
    for batch in words.parts(batches):
        rest = batch.select(range(batch.num_columns - 1))
        for run in words.runs(batch.column(batch.num_columns - 1), bare=True):
            row, codes, slots = template(run, ordinary)
            if len(codes) < WIDTH:
                continue
            n = len(codes) - WIDTH + 1
            hashes, plain = codes[:n].copy(), (slots[:n] == 0).astype(np.int8)
            for k in range(1, WIDTH):
                hashes = words.mix(hashes) + codes[k : n + k]
                plain += slots[k : n + k] == 0
            hashes = words.mix(hashes)
            use = (row[:n] == row[WIDTH - 1 :]) & (plain >= LEAST_PLAIN)
            if wanted is not None:
                use &= _bit(wanted, WINDOW_BITS, hashes)
            at = np.flatnonzero(use)
            starts = np.searchsorted(row, np.arange(run.last - run.first))
            values = slots[at[:, None] + np.arange(WIDTH)].astype(np.uint64).view(np.int64).reshape(-1)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, WIDTH), pa.int32()), pa.array(values))
            out = rest.take(pa.array(run.first + row[at]))
            yield pa.RecordBatch.from_arrays(
                [*out.columns, pa.array((at - starts[row[at]]).astype(np.int32)), pa.array(hashes[at].view(np.int64)), lists], [*out.schema.names, "at", "window", "slots"]
            )


def _ordinary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in words.runs(batch.column(0), bare=True):
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(run.hashes[~_capital(run)]).view(np.int64))], ["word"])


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents hold which benchmark items: doc_id, row_key, item_id, share of the item's words, exact.

    ``exact`` says that all placeholders have the item's own values. row_key
    hashes doc_id and text and finds the row again where doc_id is NULL or
    repeats. Items of fewer than five template words, and NULL or empty texts,
    match nothing. Only doc_id, text and item_id are read.
    """
    items = benchmark.select("item_id", "text").distinct()
    ordinary = _bit_table(items.select("text").mapInArrow(_ordinary, "word bigint"), WORD_BITS)
    parts = stored(items.mapInArrow(lambda x: _windows(x, ordinary, None), f"item_id bigint, {WINDOW_SCHEMA}"), "benchmark-windows")
    wanted = _bit_table(parts.select("window"), WINDOW_BITS)
    sent = documents.sparkSession.sparkContext.broadcast(wanted)
    rows = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    found = rows.mapInArrow(lambda x: _windows(x, ordinary, sent.value), f"doc_id bigint, row_key bigint, {WINDOW_SCHEMA}")
    item = parts.select("item_id", F.col("at").alias("item_at"), "window", F.col("slots").alias("item_slots"))
    pairs = F.filter(F.arrays_zip(F.col("item_slots").alias("i"), F.col("slots").alias("d")), lambda x: x["i"] != 0)
    keys = ["row_key", "doc_id", "item_id"]
    shifts = found.join(item, "window").groupBy(*keys, (F.col("at") - F.col("item_at")).alias("shift")).agg(F.collect_set(F.struct("item_at", pairs.alias("values"))).alias("matches"))
    # Any shifts that differ by up to DRIFT are together in one of two overlapping ranges; each also counts alone.
    ranges = [F.struct(F.lit(k).alias("kind"), at.cast("long").alias("at")) for k, at in enumerate([F.col("shift"), F.floor(F.col("shift") / (2 * DRIFT)), F.floor((F.col("shift") + DRIFT) / (2 * DRIFT))])]
    near = shifts.withColumn("near", F.explode(F.array(*ranges))).groupBy(*keys, "near").agg(
        F.sort_array(F.collect_list(F.struct(F.size("matches").alias("n"), "shift", "matches")), asc=False).alias("parts")
    )
    added = lambda held, part: F.concat(held, F.filter(part["matches"], lambda x: ~F.array_contains(F.transform(held, lambda y: y["item_at"]), x["item_at"])))
    lined_up = near.select(*keys, F.aggregate("parts", F.col("parts")[0]["matches"], added).alias("matches")).select(
        *keys, F.array_sort("matches.item_at").alias("places"), F.array_distinct(F.flatten("matches.values")).alias("values")
    )
    covered = lambda places: F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-WIDTH).alias("last")), lambda s, x: F.struct((s["n"] + F.least(F.lit(WIDTH), x - s["last"])).alias("n"), x.alias("last")), lambda s: s["n"])
    sizes = parts.groupBy("item_id").agg(covered(F.sort_array(F.collect_set("at"))).alias("size"))
    kinds = F.size(F.array_distinct(F.transform("values", lambda x: x["i"])))
    consistent = F.size("values") - kinds <= F.greatest(F.lit(1), kinds * (1 - LEAST_SHARE))
    share = covered(F.col("places")) / F.col("size")
    return (
        lined_up.join(sizes, "item_id").where((share >= LEAST_SHARE) & consistent)
        .groupBy("row_key", "doc_id", "item_id").agg(F.max(share).alias("share"), F.max(F.forall("values", lambda x: x["i"] == x["d"])).alias("exact"))
    )


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    found = stored(leaks(documents, benchmark).select(F.col("row_key").alias("_leak")).distinct(), "leaking-documents")
    return documents.join(found, F.xxhash64("doc_id", "text") == found["_leak"], "left_anti")
