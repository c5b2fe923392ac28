"""Benchmark text inside training documents, found by winnowing.

Of each run of consecutive k-word hashes only the smallest is kept, in items
and documents alike. Texts that share a long enough passage share the whole
run, hence its smallest hash, so looking up a fraction of the hashes still
finds every such passage. Each hit is then extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm import text
from lakeload.llm.components import staged

GRAM = 5
# Benchmark words sent to the executors at once (16 bytes each); a larger
# benchmark is searched for in several passes over the same rows.
BLOCK_WORDS = 4_000_000


def _grams(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on."""
    count = max(len(words) - size + 1, 0)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = text.mix(out + words[k:k + count])
    return out


def _winnowed(grams: np.ndarray, run: int) -> np.ndarray:
    """Positions of hashes that are the smallest of some ``run`` in a row."""
    if len(grams) < run:
        return np.arange(0)
    least = np.lib.stride_tricks.sliding_window_view(grams, run).min(axis=1)
    top = np.zeros(len(grams) + run - 1, np.uint64)
    top[run - 1:len(grams)] = least
    around = np.lib.stride_tricks.sliding_window_view(top, run).max(axis=1)
    return np.flatnonzero(around == grams)


class Index:
    """Benchmark passages by fingerprint."""

    def __init__(self, items: pa.Array, window: int):
        found = text.Words(items, text.ALPHANUMERIC)
        self.window, self.words, self.item = window, found.hashes(), found.rows()
        size = np.diff(found.first)
        self.length = np.minimum(size, window)[self.item] if len(self.item) else self.item
        self.tables = {}
        for n in np.unique(np.minimum(size[size > 0], window)).tolist():
            gram, run = self.plan(n)
            grams = _grams(self.words, gram)
            at = _winnowed(grams, run)
            whole = (self.length[at] == n) & (self.item[at] == self.item[at + gram - 1])
            at = at[whole]
            order = np.argsort(grams[at], kind="stable")
            self.tables[n] = grams[at][order], at[order]

    @classmethod
    def restored(cls, state: dict) -> Index:
        """The index whose attributes (plain arrays) were broadcast."""
        index = cls.__new__(cls)
        vars(index).update(state)
        return index

    def plan(self, n: int) -> tuple[int, int]:
        """Words per hash and hashes per run that find any passage of ``n`` words."""
        gram = min(GRAM, n)
        return gram, n - gram + 1

    def search(self, words: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, length and item of every window that occurs in ``words``
        (``row``: the document of each word)."""
        out = [(np.zeros(0, np.int64),) * 3]
        for n, (table, places) in self.tables.items():
            gram, run = self.plan(n)
            grams = _grams(words, gram)
            at = _winnowed(grams, run)
            low, high = np.searchsorted(table, grams[at], "left"), np.searchsorted(table, grams[at], "right")
            for part in np.array_split(np.flatnonzero(high > low), max(1, int((high - low).sum()) // 200_000)):
                count = (high - low)[part]
                p = np.repeat(at[part], count)
                q = places[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low[part], count)]
                for back in range(run):  # each window of n words that holds the hit
                    a, b = p - back, q - back
                    fits = (a >= 0) & (b >= 0) & (a + n <= len(words)) & (b + n <= len(self.words))
                    a, b = a[fits], b[fits]
                    fits = (row[a] == row[a + n - 1]) & (self.item[b] == self.item[b + n - 1])
                    for k in range(n):
                        a, b = a[fits], b[fits]
                        fits = words[a + k] == self.words[b + k]
                    out.append((a[fits], np.full(fits.sum(), n), self.item[b[fits]]))
        return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _blocks(benchmark: DataFrame, key: str, column: str) -> list[DataFrame]:
    """The benchmark in parts of bounded size."""
    items = benchmark.select(F.col(key).cast("string").alias("item"), F.col(column).alias("text")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // (2 * BLOCK_WORDS) + 1  # a word takes two bytes at least, with its separator
    return [items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == k) for k in range(parts)]


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, column: str = "text",
                  item_key: str = "item_id", item_column: str = "text") -> DataFrame:
    """Add to ``docs`` what of ``benchmark`` each whole text repeats.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case. A document repeats an item where it has ``window`` of its words in a
    row, or all words of an item that has fewer. New columns: ``n_words``,
    ``hits`` (word spans ``start``, ``end`` covered by such passages, merged)
    and ``items`` (distinct item keys as strings, sorted). NULL, empty and
    wordless texts have no words and no hits; items without words or with a
    NULL key match nothing that is reported. Other columns pass through; those named
    like a new one are replaced.
    """
    spans = "array<struct<start:int,end:int>>"
    names = [c for c in docs.columns if c.lower() not in ("n_words", "hits", "items")]
    kept = F.struct(*[F.col(f"`{c}`") for c in names]) if names else F.lit(None)
    rows = docs.select(F.col(column).alias("text"), kept.alias("row"), F.lit(None).cast("int").alias("n_words"),
                       F.array().cast(spans).alias("hits"), F.array().cast("array<string>").alias("items"))
    blocks = _blocks(benchmark, item_key, item_column)
    for number, block in enumerate(blocks, 1):
        found = block.toArrow()
        index = docs.sparkSession.sparkContext.broadcast((vars(Index(found.column("text").combine_chunks(), window)), found.column("item").to_pylist()))
        rows = rows.mapInArrow(_matcher(index), rows.schema)
        if number < len(blocks):
            # Each pass is finished and stored before the next, so executors hold one block at a time.
            rows = staged(rows, "searched")
            index.unpersist()
    return rows.select(*(["row.*"] if names else []), "n_words", "hits", "items")


def _matcher(index):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, keys = index.value
        table = Index.restored(state)
        for batch in batches:
            for part in text.slices(batch, "text"):
                found = text.Words(part.column("text"), text.ALPHANUMERIC)
                row, count = found.rows(), np.diff(found.first)
                start, length, item = table.search(found.hashes(), row)
                hits, items = part.column("hits").to_pylist(), part.column("items").to_pylist()
                if len(start):
                    delta = np.bincount(start, minlength=len(row) + 1) - np.bincount(start + length, minlength=len(row) + 1)
                    _merge(hits, np.cumsum(delta)[:-1] > 0, found.first, np.unique(row[start]))
                    for r, i in np.unique(np.stack([row[start], item], axis=1), axis=0).tolist():
                        items[r].append(keys[i])
                    for r in np.unique(row[start]).tolist():
                        items[r] = sorted({x for x in items[r] if x is not None})
                yield pa.RecordBatch.from_arrays([
                    part.column("text"), part.column("row"), pa.array(count, pa.int32()),
                    pa.array(hits, part.schema.field("hits").type), pa.array(items, pa.list_(pa.string()))], schema=part.schema)

    return match


def _merge(hits: list, covered: np.ndarray, first: np.ndarray, rows: np.ndarray) -> None:
    """Join newly covered words with the spans found before."""
    for r in rows.tolist():
        mask = np.zeros(first[r + 1] - first[r] + 2, bool)
        mask[1:-1] = covered[first[r]:first[r + 1]]
        for span in hits[r]:
            mask[span["start"] + 1:span["end"] + 1] = True
        edges = np.flatnonzero(np.diff(mask))
        hits[r] = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
