"""Quality rules for texts: a table of thresholds compiled into one Spark projection.

Every rule bounds a ratio of length, symbols, stop words, lines or repetition. The
ratios come from built-in functions only, so texts never leave the JVM and no row is
shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"
#: Words in the windows whose repetition counts, a power of two.
WINDOW = 8

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this to was we were which with you "
    "als am auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für ich im ist mit nach nicht sich sie sind und vom von war wie zu zum zur "
    "au aux avec ce cette dans de du elle en est et il je la le les mais ne nous ou où par pas pour qu que qui sa se ses son sont sur un une vous "
    "al como con cuando del el ella entre era ese esta este fue ha hay las lo los más muy no o para pero por sin sobre su sus también una uno y ya"
).split()


class Rule(NamedTuple):
    """Texts whose ``measure`` is under ``least`` or over ``most`` fail the rule; None sets no bound."""

    name: str
    measure: Column
    least: float | None = None
    most: float | None = None


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


#: Rules that every text must pass before any other counts.
BASE_RULES = (
    ("words", ("n_words", None), 20, None),
    ("repeated_windows", ("n_repeat_words", "n_words"), None, 0.30),
)
#: name, (part, whole) of the ratio, least, most.
RULES = (
    ("word_length", ("word_chars", "n_words"), 3, 10),
    ("symbols", ("n_symbols", "n_words"), None, 0.10),
    ("stop_words", ("n_stop_words", "n_words"), 0.06, None),
    ("echoes", ("n_echoes", "n_words"), None, 0.20),
    ("repeated_lines", ("n_dup_lines", "n_lines"), None, 0.40),
)


def compiled(table: tuple = RULES) -> list[Rule]:
    """The rows of a threshold table as rules over the columns of ``measured``."""
    return [Rule(name, F.col(part) if whole is None else _share(part, whole), least, most) for name, (part, whole), least, most in table]


def failed(rules: list[Rule]) -> Column:
    """Names of the rules that a text fails, in the order of the table."""
    names = []
    for rule in rules:
        outside = F.lit(False)
        if rule.least is not None:
            outside = outside | (rule.measure < rule.least)
        if rule.most is not None:
            outside = outside | (rule.measure > rule.most)
        names.append(F.when(outside, F.lit(rule.name)))
    return F.array_compact(F.array(*names))


def _repeated_words(rows: DataFrame) -> DataFrame:
    """Adds n_repeat_words, the words within windows of WINDOW words that occur at least twice in the text."""
    rows = rows.withColumn("windows", F.transform("words", lambda x: F.xxhash64(x)))
    joined = lambda width: F.transform("windows", lambda h, at: F.xxhash64(h, F.get("windows", at + width)))
    for power in range(WINDOW.bit_length() - 1):  # two neighbouring windows make one of twice the width
        rows = rows.withColumn("windows", joined(2**power))
    rows = rows.withColumn("windows", F.slice("windows", F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(0))))
    # Most texts repeat no window; only the others are sorted.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("sorted", F.when(repeats, F.sort_array(F.transform("windows", lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))))
    same = lambda x, at: F.coalesce(F.get("sorted", at)["hash"] == x["hash"], F.lit(False))
    found = F.filter("sorted", lambda x, at: same(x, at - 1) | same(x, at + 1))
    rows = rows.withColumn("found", F.sort_array(F.transform(found, lambda x: x["at"])))
    # A window adds the words up to the start of the next one.
    added = F.transform("found", lambda x, at: F.least(F.lit(WINDOW), F.coalesce(F.get("found", at + 1) - x, F.lit(WINDOW))))
    covered = F.coalesce(F.aggregate(added, F.lit(0), lambda total, x: total + x), F.lit(0))
    return rows.withColumn("n_repeat_words", covered).drop("windows", "sorted", "found")


def measured(documents: DataFrame) -> DataFrame:
    """``row``, the document as a struct, with what its text measures.

    n_words, word_chars (characters in words), n_symbols, n_stop_words, n_echoes
    (words equal to the one before), n_repeat_words, n_lines (lines with a word) and
    n_dup_lines (lines with a word that equal an earlier line).
    """
    trimmed = F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    rows = documents.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("body"), trimmed.alias("trimmed"))
    spaces = f"[{SPACES}]+"
    rows = rows.select("row", "body", F.when(F.col("trimmed") == "", F.array().cast("array<string>")).otherwise(F.split("trimmed", spaces)).alias("words"))
    rows = rows.withColumn("lines", F.filter(F.split("body", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != ""))
    stops = F.filter("words", lambda x: F.lower(x).isin(STOP_WORDS))
    echoes = F.filter("words", lambda x, at: F.coalesce(F.get("words", at - 1) == x, F.lit(False)))
    rows = _repeated_words(rows)
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.array_join("words", "")),
        "n_symbols": F.octet_length("body") - F.octet_length(F.regexp_replace("body", SYMBOLS, "")),
        "n_stop_words": F.size(stops),
        "n_echoes": F.size(echoes),
        "n_repeat_words": F.col("n_repeat_words"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
    }
    return rows.select("row", *(x.cast("long").alias(name) for name, x in counts.items()))


def judged(documents: DataFrame, base: tuple = BASE_RULES, table: tuple = RULES) -> DataFrame:
    """The documents with ``quality``: all measures, base_failed, failed (names of rules) and kept.

    A text is kept if it fails no rule of either table. NULL counts as an empty text,
    which has no words and fails. Rows that repeat are judged alike, a column named
    quality is replaced, and an empty table gives an empty result. Texts of any length
    are read whole.
    """
    rows = measured(documents).withColumns({"base": failed(compiled(base)), "own": failed(compiled(table))})
    names = [x for x in rows.columns if x not in ("row", "base", "own")]
    verdict = F.struct(
        *names, (F.size("base") > 0).alias("base_failed"), F.concat("base", "own").alias("failed"), (F.size(F.concat("base", "own")) == 0).alias("kept")
    )
    return rows.select(*(F.col("row")[x].alias(x) for x in documents.columns if x != "quality"), verdict.alias("quality"))
