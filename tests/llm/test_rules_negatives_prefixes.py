"""Quality rules, hard negatives and the prefix trie against plain versions, on small rows made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from simbill.llm import hard_negatives, prefix_trie, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text: str) -> tuple:
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, covered = Counter(windows), set()
    for i, x in enumerate(windows):
        covered |= set(range(i, i + 8)) if times[x] > 1 else set()
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_match_the_plain_definition(spark):
    rng = random.Random(3)
    odd = ["", " \t\n\x0b\f\r ", "one", "a " * 8, "a " * 9, "# $ é é 漢字\n\n\r\n|<>&\n|<>&", "same line\nsame line\n same line", "word " * 50_000]
    texts = odd + ["".join(rng.choices("ab \n", (3, 3, 5, 1), k=rng.randint(1, 300))) for _ in range(200)]
    rows = spark.createDataFrame([*enumerate(texts), (-1, None), (0, "")], "doc_id long, text string").selectExpr("*", "1 as words", "2 as row", "3 as n_words")
    out = quality.judged(rows).collect()
    assert len(out) == len(texts) + 2 and all((r.words, r.row, r.n_words) == (1, 2, 3) for r in out)
    for r in out:
        q, want = r.quality, plain_measures(r.text or "")
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == want, r.text
        assert q.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert q.kept == (not q.failed) and (q.failed or not q.base_failed)


def test_quality_rules_tell_prose_from_junk(spark):
    prose = "The river was high after the rain, and the people of the town went to see it from the old bridge in the morning before work."
    repeated = "\n".join([prose, *("yes", "no", "both", "none"), *("no", "none", "yes", "both")])
    texts = [prose, prose.replace(" ", "!! "), prose.replace(" ", "$$$ "), " ".join(w + " " + w for w in prose.split()), repeated]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    failed = {r.doc_id: r.quality.failed for r in quality.judged(rows).collect()}
    assert failed == {0: [], 1: ["stop_words"], 2: ["symbols", "stop_words"], 3: ["echoes"], 4: ["repeated_lines"]}
    strict = quality.judged(rows, table=(("characters", ("word_chars", None), None, 10),)).where("quality.kept")
    assert strict.count() == 0 and quality.judged(rows.limit(0)).count() == 0


def plain_negatives(rows: list[tuple], anchors: set[int], band: tuple[int, int]) -> list[tuple]:
    usable = [(i, label, [math.floor(x) for x in v]) for i, label, v in rows if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a in anchors:
        own = min(((label, v) for i, label, v in usable if i == a), default=None)
        if own is None:
            continue
        scored = sorted((-sum(x * y for x, y in zip(own[1], v)), i, label) for i, label, v in usable if i != a)
        for p, positive, _ in [x for x in scored if x[2] == own[0]][:5]:
            fits = [(i, s) for s, i, label in scored if label != own[0] and band[0] * -p <= 100 * -s <= band[1] * -p]
            out += [(a, positive, k, i, -p, -s) for k, (i, s) in enumerate(fits[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize(("size", "block"), [(3, 1024), (200, 4), (60_000_000, 1024)])
def test_hard_negatives_match_all_scores(spark, monkeypatch, size, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    rng = random.Random(size)
    rows = [(i, rng.randrange(3), [rng.uniform(-size, size) for _ in range(rng.choice((11, 11, 11, 5)))]) for i in range(150)]
    rows += [(200, 1, None), (201, None, [1.0]), (202, 1, [1.0, None]), (203, 1, [math.nan]), (204, 2, [math.inf]), (205, 0, []), (None, 1, [2.0]), rows[7], rows[10], rows[10]]
    anchors = {*range(0, 150, 10), 200, 999}
    vectors = spark.createDataFrame(rows, "vec_id long, label int, vector array<double>").selectExpr("*", "'x' as planes", "1 as score")
    wanted = spark.createDataFrame([(x,) for x in [*anchors, 10]], "vec_id long")
    got = hard_negatives.hard_negatives(vectors, wanted)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, anchors, (30, 90))
    assert hard_negatives.hard_negatives(vectors.limit(0), wanted).count() == 0
    assert hard_negatives.hard_negatives(vectors, wanted.limit(0)).count() == 0


def test_components_that_could_overflow_are_refused(spark):
    with pytest.raises(ValueError, match="larger"):
        vectors = spark.createDataFrame([(1, 1, [1e12])], "vec_id long, label int, vector array<double>")
        hard_negatives.hard_negatives(vectors, vectors)


def plain_trie(sequences: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children, under = defaultdict(list), defaultdict(list), {}
    for c, turns in sequences.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for key in members:
        if key:
            children[key[:-1]].append(key)
    for key in sorted(members, key=len, reverse=True):
        own = (len(members[key]) - 1) * len(WORD.findall(key[-1][1])) if key else 0
        under[key] = sum(under[x][0] for x in children[key]) or 1, own + sum(under[x][1] for x in children[key])
    ends = lambda key: ",".join(str(c) for c in sorted(members[key]) if len(sequences[c]) == len(key))
    return sorted(
        (min(m), len(key), min(members[key[:-1]]) if key else None, len(m), len(children[key]), *under[key], hashlib.sha256(ends(key).encode()).hexdigest())
        for key, m in members.items()
    )


@pytest.mark.parametrize("block", [1, 7, 1 << 18])
def test_prefix_trie_matches_a_plain_one(spark, block):
    # Chat turns made up for the test.
    rng = random.Random(block)
    sequences = {c: [(rng.choice(("user", "")), rng.choice(("hi there", "", "a b c"))) for _ in range(rng.randrange(5))] for c in range(-40, 160)}
    sequences |= {c: [("user", "the same question")] * 3 for c in range(200, 300)} | {500: [("user", "on and on")] * 400}
    rows = [(c, k or None, role or None, text or None) for c, turns in sequences.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost")], "conv_id long, turn long, role string, text string").selectExpr("*", "1 as key", "2 as words")
    members = spark.createDataFrame([(c,) for c in sequences], "conv_id long")
    got = sorted(map(tuple, prefix_trie.prefix_trie(turns.repartition(5), members, block).collect()), key=lambda x: x[:2])
    assert got == plain_trie(sequences)


def test_prefix_trie_of_nothing_and_of_conversations_without_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(turns).count() == 0
    members = spark.createDataFrame([(7,), (3,)], "conv_id long")
    assert list(map(tuple, prefix_trie.prefix_trie(turns, members).collect())) == plain_trie({7: [], 3: []})
