"""Word hashes of whole text columns, computed on Arrow buffers with numpy.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z are lower-cased and nothing else is changed.
Every word gets a 64-bit hash, so later steps compare, count and join numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are read in runs of about this many bytes, which bounds the working memory of a task.
CHUNK_BYTES = 1 << 19

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93  # odd, so it has an inverse modulo 2**64
_WIDE = np.uint64(0xBF58476D1CE4E5B9)
_LAST = np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly; equal numbers stay equal."""
    x = (x ^ (x >> np.uint64(30))) * _WIDE
    x = (x ^ (x >> np.uint64(27))) * _LAST
    return x ^ (x >> np.uint64(31))


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_MARKS = np.zeros(256, bool)
_MARKS[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32
_CODES = mix((_LOWER.astype(np.uint64) + np.uint64(1)) * _STEP)

#: Stands for the end of a text, and for what precedes its first word.
END = mix(np.array([257], np.uint64) * _STEP)[0]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % 2**64, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the base and of its inverse, made once in each process and grown on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)
        return cls.up, cls.down


@dataclass
class Words:
    """The words of rows ``first`` to ``last`` (exclusive) of a column, in text order.

    row: index of each word's row within this run, ascending. hashes: of the words.
    heads: their first two bytes as written, if asked for.
    """

    first: int
    last: int
    row: np.ndarray
    hashes: np.ndarray
    heads: np.ndarray | None = None

    @property
    def counts(self) -> np.ndarray:
        """Number of words in each row."""
        return np.bincount(self.row, minlength=self.last - self.first)

    @property
    def before(self) -> np.ndarray:
        """The predecessor of each word; END before the first of a text."""
        before = np.roll(self.hashes, 1)
        before[np.flatnonzero(np.r_[True, self.row[1:] != self.row[:-1]])[: len(before)]] = END
        return before

    def with_ends(self) -> Words:
        """The same with one END after the last word of every row."""
        n = self.last - self.first
        at = np.cumsum(self.counts)
        return Words(self.first, self.last, np.insert(self.row, at, np.arange(n)), np.insert(self.hashes, at, END))


def parts(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The batches cut into short ones, so that a task holds and sends back little at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def runs(column: pa.Array, bare: bool = False) -> Iterator[Words]:
    """The words of a string column, in runs of whole rows; NULL counts as empty.

    bare: leave ASCII punctuation at either end out of a word, unless it has nothing else.
    """
    raw = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = raw.buffers()
    offsets = np.frombuffer(offsets, np.int64)[raw.offset : raw.offset + len(raw) + 1] if len(raw) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(raw):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield _words(data, offsets, first, last, bare)
        first = last


def _words(data: np.ndarray, offsets: np.ndarray, first: int, last: int, bare: bool) -> Words:
    rows, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    heads = [np.zeros((0, 2), np.uint8)]
    begin, stop = int(offsets[first]), int(offsets[last])
    while begin < stop:
        end = min(stop, begin + CHUNK_BYTES)
        while end < stop and not _SPACE[data[end]]:  # only a row longer than a chunk is cut, and only between words
            step = _SPACE[data[end : end + 4096]]
            end = min(stop, end + (int(step.argmax()) if step.any() else len(step)))
        part = data[begin:end]
        word = ~_SPACE[part]
        row_starts = offsets[first:last] - begin
        row_starts = row_starts[(row_starts > 0) & (row_starts < len(part))]
        opens, closes = word.copy(), word.copy()
        opens[1:] &= ~word[:-1]
        closes[:-1] &= ~word[1:]
        opens[row_starts] |= word[row_starts]
        closes[row_starts - 1] |= word[row_starts - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        rows.append(np.searchsorted(offsets[first : last + 1], starts + begin, "right") - 1)
        if bare:
            starts, ends = _trimmed(part, starts, ends)
            heads.append(np.stack([part[starts], np.where(ends - starts > 1, part[np.minimum(starts + 1, len(part) - 1)], 0)], 1))
        up, down = _Powers.upto(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CODES[part] * up[: len(part)], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * down[starts]))
        begin = end
    return Words(first, last, np.concatenate(rows), np.concatenate(hashes), np.concatenate(heads) if bare else None)


def _trimmed(part: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends without punctuation around them; words of nothing else stay whole."""
    low, high = starts.copy(), ends.copy()
    live = np.flatnonzero(_MARKS[part[low]])
    while len(live):
        low[live] += 1
        live = live[low[live] < high[live]]
        live = live[_MARKS[part[low[live]]]]
    empty = low >= high
    live = np.flatnonzero(_MARKS[part[high - 1]] & ~empty)
    while len(live):
        high[live] -= 1
        live = live[_MARKS[part[high[live] - 1]]]
    return np.where(empty, starts, low), np.where(empty, ends, high)


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``width`` neighbouring words, in text order."""
    n = len(words.hashes) - width + 1
    if n <= 0:
        return words.row[:0], words.hashes[:0]
    out = words.hashes[:n].copy()
    for k in range(1, width):
        out = out * _STEP + words.hashes[k : n + k]
    inside = words.row[:n] == words.row[width - 1 :]
    return words.row[:n][inside], mix(out[inside])


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of each word ``second`` after ``first``."""
    return mix(mix(first) + second)


def totals(values: np.ndarray, words: Words) -> np.ndarray:
    """Sum of one value per word over each row."""
    return np.bincount(words.row, values, words.last - words.first)


def lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number stands in the sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted
