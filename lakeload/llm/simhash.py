"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; two documents link when few of them differ. Equal
bits in some blocks of the fingerprint bring candidates together, and the
candidates of many small buckets are then compared at once on bit planes: plane
``b`` holds bit ``b`` of all fingerprints, 64 fingerprints to a machine word, so
one XOR compares 64 pairs and carry-save counters add up their distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm import text
from lakeload.llm.components import components, staged

# A bucket with more fingerprints than this is dealt out again by further bits.
LARGE_BUCKET = 2_000
# Rows compared at once.
BATCH_ROWS = 200_000


def fingerprints(docs: DataFrame, shingle: int = 4, key: str = "doc_id", column: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` (bigint) of every whole text.

    Words end at ASCII white space and A-Z is lower case. Each shingle of
    ``shingle`` words, repeats included, is hashed by XXH64 with seed 42; a bit
    is set if more than half of the hashes have it. A text with fewer words is
    one shingle; NULL, empty and blank texts have fingerprint zero.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch, "text"):
                hashes, counts = [], []
                for value in part.column("text").cast(pa.binary()).to_pylist():
                    words = (value or b"").lower().split()
                    joined = b" ".join(words)
                    starts, at = [], 0
                    for w in words:
                        starts.append(at)
                        at += len(w) + 1
                    n = max(len(words) - shingle + 1, min(len(words), 1))
                    ends = [*starts[shingle:], at][:n] if n > 1 or len(words) == shingle else [at] * n
                    hashes += [xxhash.xxh64_intdigest(joined[a:b - 1], 42) for a, b in zip(starts, ends, strict=False)]
                    counts.append(n)
                bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                size = np.array(counts)
                full = np.flatnonzero(size)
                out = np.zeros(len(size), np.int64)
                if len(full):
                    set_bits = np.add.reduceat(bits, (np.cumsum(size) - size)[full], axis=0, dtype=np.int32)
                    out[full] = np.packbits(2 * set_bits > size[full, None], axis=1, bitorder="little").view("<i8")[:, 0]
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(out)], ["key", "fingerprint"])

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(column).alias("text"))
    return rows.mapInArrow(sketch, "key bigint, fingerprint bigint").withColumnRenamed("key", key)


def _masks(bits: list[int], radius: int) -> list[int]:
    """Masks such that fingerprints that differ in at most ``radius`` of the
    given bits agree on one of them: the bits are cut into ``radius + 2``
    blocks, of which two at least have no difference."""
    blocks = [sum(1 << int(b) for b in part) for part in np.array_split(bits, radius + 2)]
    return [x | y for x, y in combinations(blocks, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _bucket(number: Column, masked: Column) -> Column:
    return F.xxhash64(number, masked)


def candidate_buckets(prints: DataFrame, radius: int) -> DataFrame:
    """Deal distinct ``fingerprint`` values into buckets (``bucket``,
    ``fingerprint``) so that any two within ``radius`` bits share one. Large
    buckets are dealt out once more by the bits that they don't share yet."""
    first = _masks(list(range(64)), radius)
    rest = [[m | s for s in _masks([b for b in range(64) if not m >> b & 1], radius)] for m in first]
    level = F.array(*[F.lit(_signed(m)) for m in first])
    rows = prints.select("fingerprint", F.posexplode(level).alias("number", "mask"))
    rows = rows.select("fingerprint", "number", _bucket(F.col("number"), F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("bucket"))
    large = rows.groupBy("bucket").count().where(F.col("count") > LARGE_BUCKET).select("bucket", F.lit(True).alias("large"))
    rows = rows.join(large, "bucket", "left")
    deeper = F.element_at(F.array(*[F.array(*[F.lit(_signed(m)) for m in masks]) for masks in rest]), F.col("number") + 1)
    again = rows.where("large").select("fingerprint", "number", F.posexplode(deeper).alias("second", "mask"))
    again = again.select(_bucket(F.col("number") * 100 + F.col("second") + 100,
                                 F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("bucket"), "fingerprint")
    return rows.where("large IS NULL").select("bucket", "fingerprint").union(again)


def close_pairs(buckets: np.ndarray, prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of equal bucket whose fingerprints differ in at most
    ``radius`` bits. Rows must be sorted by bucket.

    Row ``i`` is compared with row ``i + d`` for all ``i`` at once, for each
    ``d`` up to the largest bucket. Blocks of 64 pairs are given up as soon as
    all their counters exceed the radius.
    """
    n = len(prints)
    if n < 2:
        return
    last = np.searchsorted(buckets, buckets, side="right")
    room = last - np.arange(n)
    padded = np.zeros(-(-n // 64) * 64, np.uint64)
    padded[:n] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)
    width = radius.bit_length() + 1
    for d in range(1, int(room.max())):
        rows = np.flatnonzero(room > d)
        block = np.unique(rows >> 6)
        alive = np.zeros(planes.shape[1], np.uint64)
        np.bitwise_or.at(alive, rows >> 6, np.uint64(1) << (rows & 63).astype(np.uint64))
        alive = alive[block]
        words, shift = divmod(d, 64)
        low = np.minimum(block + words, planes.shape[1] - 1)
        high = np.minimum(low + 1, planes.shape[1] - 1)
        count = np.zeros((width, len(block)), np.uint64)
        for b in range(64):
            other = planes[b, low] >> np.uint64(shift)
            if shift:
                other |= planes[b, high] << np.uint64(64 - shift)
            carry = planes[b, block] ^ other
            for k in range(width):
                count[k], carry = count[k] ^ carry, count[k] & carry
            if b % 8 == 7:
                alive &= ~(_exceeds(count, radius) | carry)
                keep = alive != 0
                if not keep.all():
                    block, low, high, alive, count = block[keep], low[keep], high[keep], alive[keep], count[:, keep]
                if not len(block):
                    break
            else:
                alive &= ~carry
        if len(block):
            hit = np.unpackbits(alive.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            word, bit = np.nonzero(hit)
            i = (block[word] << 6) + bit
            yield i, i + d


def _exceeds(count: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose counter (bit ``k`` in row ``k``) is above ``radius``."""
    above, equal = np.zeros_like(count[0]), ~np.zeros_like(count[0])
    for k in reversed(range(len(count))):
        if radius >> k & 1:
            equal &= count[k]
        else:
            above |= equal & count[k]
            equal &= ~count[k]
    return above


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct ``fingerprint`` values that connect
    exactly those reachable over steps of at most ``radius`` bits. Within a
    bucket only links that join something new are returned, so a group of
    similar fingerprints gives about as many links as it has members."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def run(final: bool) -> pa.RecordBatch:
            bucket, value = (np.concatenate(x) for x in zip(*held, strict=True))
            done = len(bucket) if final else int(np.searchsorted(bucket, bucket[-1]))
            held[:] = [(bucket[done:], value[done:])]
            found = _forest(bucket[:done], value[:done], radius)
            return pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["a", "b"])

        for batch in batches:
            held.append(tuple(batch.column(k).to_numpy() for k in range(2)))
            if sum(len(x[0]) for x in held) >= BATCH_ROWS:
                yield run(final=False)
        if held:
            yield run(final=True)

    rows = candidate_buckets(prints, radius).repartition("bucket").sortWithinPartitions("bucket")
    return rows.mapInArrow(compare, "a bigint, b bigint").distinct()


def _forest(bucket: np.ndarray, value: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    root = np.arange(len(value))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = int(root[i])
        return i

    kept = []
    for i, j in close_pairs(bucket, value.view(np.uint64), radius):
        new = root[i] != root[j]
        for x, y in zip(i[new].tolist(), j[new].tolist(), strict=True):
            a, b = find(x), find(y)
            if a != b:
                root[max(a, b)] = min(a, b)
                kept.append((x, y))
        root = root[root]
    pairs = np.array(kept, np.int64).reshape(-1, 2)
    return value[pairs[:, 0]], value[pairs[:, 1]]


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, key: str = "doc_id", column: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` of every document.

    Documents link when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest key reachable over links, the document's
    own included. Equal fingerprints always link. Repeated keys keep a row for
    each; NULL keys are kept and never name a component that has another key.
    """
    prints = staged(fingerprints(docs, shingle, key, column), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min(key).alias("least")), "distinct-fingerprints")
    found = components(links(distinct.select("fingerprint"), radius))
    grouped = distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    names = staged(grouped.join(least, "root").select("fingerprint", "component_id"), "fingerprint-components")
    return prints.join(names, "fingerprint").select(key, "fingerprint", "component_id")
