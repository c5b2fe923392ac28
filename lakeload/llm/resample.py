"""Importance resampling: draw the documents that look most like a target.

Words and pairs of words are hashed into buckets. A bucket's gain is the
logarithm of how much commoner it is in the target than in the documents, and a
document weighs the mean gain of its features. With Gumbel noise on the weights
the highest scores are a sample without replacement in proportion to the
weights. The lowest score drawn is found by bisection: exact counts of the
stored scores narrow down where it lies, so no sort of all documents is needed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm import text
from lakeload.llm.components import staged

BUCKETS = 10_000
# Values tried in one counting job.
TRIED = 15
# Longest word whose checksum is taken together with those of others.
TOGETHER = 64


def _remainders() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return table


REMAINDERS = _remainders()


def _after(state: np.ndarray, byte: np.ndarray) -> np.ndarray:
    return REMAINDERS[(state ^ byte) & np.uint32(255)] ^ (state >> np.uint32(8))


def _checksums(found: text.Words, words: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of each of ``words`` as if the bytes behind ``before`` preceded it."""
    starts, size, state = found.starts[words], (found.ends - found.starts)[words], ~before
    todo, at = np.flatnonzero(size <= TOGETHER), 0
    while len(todo):
        state[todo] = _after(state[todo], found.data[starts[todo] + at])
        at += 1
        todo = todo[size[todo] > at]
    for i in np.flatnonzero(size > TOGETHER):
        state[i] = ~np.uint32(zlib.crc32(found.data[starts[i]:starts[i] + size[i]], int(~state[i])))
    return ~state


def features(found: text.Words) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and every pair of neighbours, and its row."""
    row, every = found.rows(), np.arange(len(found.starts))
    single = _checksums(found, every, np.zeros(len(every), np.uint32))
    first = np.flatnonzero(row[1:] == row[:-1])
    spaced = ~_after(~single[first], np.full(len(first), 32, np.uint8))
    pairs = _checksums(found, first + 1, spaced)
    return np.concatenate([single, pairs]).astype(np.int64) % BUCKETS, np.concatenate([row, row[first]])


def bucket_counts(docs: DataFrame, column: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in text.slices(batch, "text"):
                total += np.bincount(features(text.Words(part.column("text"), text.ALPHANUMERIC))[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = docs.select(F.col(column).alias("text")).mapInArrow(count, "bucket bigint, n bigint")
    found = rows.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier each bucket is in the target."""
    s, t = documents.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def threshold(rows: DataFrame, value: Column, wanted: int) -> tuple[int, int, int]:
    """The greatest ``v`` for which at least ``wanted`` (1 or more) rows have a
    ``value`` of ``v`` or more, and how many rows lie above it and on it."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while True:
        tried = sorted({low + (high + 1 - low) * k // TRIED for k in range(1, TRIED + 1)} - {low})
        counts = rows.agg(*[F.count_if(value >= v) for v in [low, *tried[:-1]]], F.count_if(value > high)).first()
        at = sum(n >= wanted for n in counts) - 1
        edges = [low, *tried]
        low, high = edges[at], edges[at + 1] - 1
        if low == high:
            return low, counts[at + 1], counts[at] - counts[at + 1]


def highest(rows: DataFrame, order: list[Column], wanted: int) -> Column:
    """Condition that holds for the ``wanted`` first rows by descending ``order``
    (bigint, never NULL, unique together)."""
    chosen, tied = F.lit(False), F.lit(True)
    for value in order:
        if wanted <= 0:
            break
        least, above, equal = threshold(rows.where(tied), value, wanted)
        chosen, tied, wanted = chosen | (tied & (value > least)), tied & (value == least), wanted - above
        if equal == wanted:
            return chosen | tied
    return chosen


def ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``rank`` (1, 2, ...) by ``order``: ranges of rows are sorted apart and
    numbered from the sizes of the ranges before them."""
    places = staged(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "ranges")
    part = F.shiftright("place", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = places.groupBy(part.alias("part")).count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return places.withColumn("part", part).join(sizes, "part").withColumn("rank", F.col("before") + within + 1).drop("part", "place", "before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             key: str = "doc_id", column: str = "text", target_column: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, those
    like ``target`` with higher chances.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case. Returns for every row of ``docs`` its ``id`` (the key), ``n_words``,
    ``n_features``, ``weight``, ``score`` and, if drawn, ``rank`` (1: highest
    score; ties by key, NULL last). NULL and empty texts have no features and
    weigh 0. Noise depends on key and seed alone, so repeated rows score alike;
    each is drawn for itself. Without documents or target, nothing is special.
    """
    gain = docs.sparkSession.sparkContext.broadcast(gains(bucket_counts(docs, column), bucket_counts(target, target_column)))

    def weigh(values: pa.Array) -> list[pa.Array]:
        found = text.Words(values, text.ALPHANUMERIC)
        bucket, row = features(found)
        count = np.bincount(row, minlength=len(values))
        total = np.bincount(row, gain.value[bucket], len(values)).astype(np.int64)
        return [pa.array(x) for x in (np.diff(found.first), count, total // np.maximum(count, 1))]

    weights = text.with_columns(docs.select(F.col(key).cast("bigint").alias("id"), F.col(column).alias("text")), "text",
                                "n_words bigint, n_features bigint, weight bigint", weigh, keep_text=False)
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("bigint")
    noise = F.floor(-1000 * F.log(-F.log((chance + 0.5) / 4294967296.0)))
    rows = staged(weights.select("id", "n_words", "n_features", "weight", (F.col("weight") + noise).alias("score"),
                                 F.monotonically_increasing_id().alias("row")), "weights")
    eligible = rows.where(F.col("n_words") >= least_words)
    last = F.coalesce("id", F.lit((1 << 63) - 1))
    drawn = (F.col("n_words") >= least_words) & highest(eligible, [F.col("score"), F.bitwise_not(last), F.bitwise_not("row")], eligible.count() * percent // 100)
    ranks = ranked(rows.where(drawn), [F.desc("score"), last.asc(), F.asc("row")])
    return ranks.drop("row").unionByName(rows.where(~drawn).drop("row").withColumn("rank", F.lit(None).cast("bigint")))
