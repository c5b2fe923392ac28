"""Periodic runs: stretches of a text that say the same words over and over.

A text is compared with itself word by word. Where a word is the same as the one
``d`` words before it, the match length on diagonal ``d`` grows by one; where it
differs, the diagonal ends and, if long enough, gives a run. Comparing each word
with all its earlier occurrences would take quadratic time on frequent words, so
a word counts as an earlier occurrence only if the words after it are the same
too: at least as many as the period is long. Then the nearest occurrence alone
matters, as a run holds none between a word and its copy one period before.
Periods are looked for in doublings (up to 16 words, 17 to 32, ...), and only
words repeated so far take part in the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeload.llm import text


def _extend(grams: np.ndarray, size: int) -> np.ndarray:
    """Hashes of twice as many words from each word on."""
    later = np.zeros_like(grams)
    later[:max(len(grams) - size, 0)] = grams[size:]
    return text.mix(text.mix(grams) + later)


def _earlier(grams: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of ``at`` whose gram occurs before, how far back it last did,
    and all words whose gram occurs more than once."""
    order = at[np.argsort(grams[at], kind="stable")]
    same = grams[order[1:]] == grams[order[:-1]]
    again, before = order[1:][same], order[:-1][same]
    by_place = np.argsort(again)
    return again[by_place], (again - before)[by_place], np.union1d(again, before)


def diagonals(hashes: np.ndarray, row: np.ndarray, window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Start, length and period of every stretch of words that repeats itself at
    least twice beyond its first period, for all periods. ``row`` tells which
    text a word belongs to."""
    last = np.searchsorted(row, row, "right")
    grams, size = text.mix(hashes + text.mix(row.astype(np.uint64))), 1
    while size < window:
        grams, size = _extend(grams, size), 2 * size
    at, least = np.flatnonzero(np.arange(len(row)) + size <= last), 1
    while len(at):
        word, lag, repeated = _earlier(grams, at)
        near = (lag >= least) & (lag <= size)
        word, lag = word[near], lag[near]
        if len(word):
            # A diagonal goes on while the next word's copy is equally far back.
            ends = np.flatnonzero((np.diff(word) != 1) | (np.diff(lag) != 0))
            first, final = np.append(0, ends + 1), np.append(ends, len(word) - 1)
            period = lag[first]
            yield word[first] - period, word[final] - word[first] + size + period, period
        seen = np.zeros(len(row) + size, bool)
        seen[repeated] = True
        at = repeated[seen[repeated + size]]
        at = at[at + 2 * size <= last[at]]
        grams, size, least = _extend(grams, size), 2 * size, size + 1


def find_runs(hashes: np.ndarray, row: np.ndarray, least: int, repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs, by start, then period."""
    window = 1
    while 3 * window <= least:
        window *= 2  # the largest power of two within two thirds of ``least``
    found = [(np.zeros(0, np.int64),) * 3, *diagonals(hashes, row, window)]
    start, length, period = (np.concatenate(x) for x in zip(*found, strict=True))
    kept = np.flatnonzero(length >= np.maximum(least, repeats * period))
    kept = kept[np.lexsort((period[kept], start[kept]))]
    return start[kept], length[kept], period[kept]


def _collapsed(found: text.Words, dropped: np.ndarray) -> pa.Array:
    """The words not ``dropped``, joined by one space each."""
    kept = np.flatnonzero(~dropped)
    starts, ends, row = found.starts[kept], found.ends[kept], found.rows()[kept]
    joined = np.append(row[1:] == row[:-1], False)[:len(kept)]  # another word follows
    edge = np.bincount(starts, minlength=len(found.data)) - np.bincount(ends + joined, minlength=len(found.data))
    inside = np.cumsum(edge[:len(found.data)]) > 0
    data = found.data.copy()
    data[ends[joined]] = 32
    size = np.bincount(row, ends - starts + joined, len(found.first) - 1).astype(np.int64)
    return text.strings(data[inside], np.append(0, np.cumsum(size)))


def periodic_runs(docs: DataFrame, column: str = "text", least: int = 24, repeats: int = 3) -> DataFrame:
    """Find and collapse the periodic runs of every whole text.

    Words end at ASCII white space and are compared exactly. A run is a stretch
    of at least ``least`` words that repeats its smallest period ``repeats``
    (3 or more) times or more and that no neighbouring word extends. Adds ``runs``
    (``start``: number of the first word from 0, ``length``, ``period``; by
    start, then period) and ``collapsed``: the words joined by single spaces,
    without those that a run only repeats. NULL, empty and wordless texts have
    no runs and collapse to an empty text. Other columns pass through; ``runs``
    and ``collapsed`` are replaced.
    """
    if repeats < 3:
        raise ValueError("runs must repeat their period at least three times")

    def compute(values: pa.Array) -> list[pa.Array]:
        found = text.Words(values, text.NOT_SPACE, lower=False)
        row = found.rows()
        start, length, period = find_runs(found.hashes(), row, least, repeats)
        cover = np.bincount(start + period, minlength=len(row) + 1) - np.bincount(start + length, minlength=len(row) + 1)
        fields = [pa.array(x) for x in (start - found.first[row[start]], length, period)]
        ends = np.searchsorted(row[start], np.arange(len(values) + 1))
        runs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
        return [runs, _collapsed(found, np.cumsum(cover)[:-1] > 0)]

    return text.with_columns(docs, column, "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string", compute)
