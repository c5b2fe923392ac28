"""Whole-column text handling with numpy: every function here works on all
texts of an Arrow batch at once instead of looping over words in Python."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes of text handled at once, which bounds a task's memory.
SLICE_BYTES = 1 << 20

# Lower case for A-Z only; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Bytes of words that end at ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# Bytes of alphanumeric words once A-Z is lower case: digits, a-z and
# everything outside ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_MASK = np.array([0] + [(1 << (8 * k)) - 1 for k in range(1, 9)], dtype=np.uint64)


def slices(batch: pa.RecordBatch, column: str | int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``limit`` bytes of text, or
    ``limit`` entries of a list column."""
    values = batch.column(column)
    offsets = values.offsets.to_numpy() if pa.types.is_list(values.type) else buffers(values)[1]
    row = 0
    while row < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), batch.num_rows)
        yield batch.slice(row, end - row)
        row = end


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All text bytes of a column and where each row begins (NULL is empty)."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) else b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """Words of a text column: ``data[starts[i]:ends[i]]`` is word ``i``, and
    row ``r`` holds words ``first[r]`` to ``first[r + 1]``. A-Z become lower case
    unless ``lower`` is false."""

    def __init__(self, column: pa.Array, inside: np.ndarray, lower: bool = True):
        raw, offsets = buffers(column)
        self.data = np.zeros(len(raw) + 8, np.uint8)  # room to read 8 bytes anywhere
        self.data[:len(raw)] = LOWER[raw] if lower else raw
        member = inside[self.data[:len(raw)]]
        begin, end = member.copy(), member.copy()
        begin[1:] &= ~member[:-1]
        end[:-1] &= ~member[1:]
        rows = offsets[:-1][np.diff(offsets) > 0]
        begin[rows] = member[rows]  # no word reaches from one row into the next
        end[rows[1:] - 1] = member[rows[1:] - 1]
        self.starts = np.flatnonzero(begin)
        self.ends = np.flatnonzero(end) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def lanes(self, at: np.ndarray) -> np.ndarray:
        """The 8 bytes from each position on, as integers."""
        return np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))[at]

    def prefixes(self, length: int) -> np.ndarray:
        """The first ``length`` (at most 8) bytes of each word as one integer."""
        return self.lanes(self.starts) & _MASK[np.minimum(self.ends - self.starts, length)]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, equal for equal words everywhere."""
        size = self.ends - self.starts
        out = mix(size.astype(np.uint64))
        todo, at = np.arange(len(size)), 0
        while len(todo) and at < 256:
            lane = self.lanes(self.starts[todo] + at) & _MASK[np.minimum(size[todo] - at, 8)]
            out[todo] = mix(out[todo] ^ lane)
            at += 8
            todo = todo[size[todo] > at]
        for i in todo:  # very long words, one by one
            out[i] ^= np.uint64(xxhash.xxh3_64_intdigest(self.data[self.starts[i]:self.ends[i]].tobytes()))
        return out


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (one-to-one)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ones of some integers, as they first come, and the number of each."""
    codes = pa.array(keys).dictionary_encode()
    return codes.dictionary.to_numpy(), codes.indices.to_numpy()


def encode_pieces(column: pa.Array, cut: Callable[[np.ndarray], np.ndarray],
                  encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts piece by piece, each distinct piece once.

    ``cut`` takes all bytes of the texts and marks where a new piece begins;
    every text also begins one. ``encode`` takes distinct pieces and returns
    all their ids and the number of ids of each. Returns all ids of the column
    and where each row begins."""
    raw, offsets = buffers(column)
    begin = cut(raw)
    begin[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begin)
    ends = np.append(starts, len(raw)).astype(np.int32)
    array = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(raw))])
    codes = array.dictionary_encode()
    ids, counts = encode(codes.dictionary.to_pylist())
    index = codes.indices.to_numpy()
    size = counts[index]
    total = np.concatenate([[0], np.cumsum(size)])
    begins = np.concatenate([[0], np.cumsum(counts)])[:-1]
    shift = np.repeat(begins[index] - total[:-1], size)
    return ids[np.arange(total[-1]) + shift], total[np.searchsorted(starts, offsets)]


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow text column from UTF-8 bytes and row offsets."""
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data)))


def with_columns(docs: DataFrame, column: str, new: str, compute: Callable[[pa.Array], list[pa.Array]],
                 keep_text: bool = True) -> DataFrame:
    """Add the columns ``new`` (DDL) that ``compute`` makes of the texts in ``column``.
    Others pass through, ``column`` only if asked; those with a new column's name
    are replaced."""
    added = T.StructType.fromDDL(new)
    taken = {f.name.lower() for f in added.fields}
    rest = [f for f in docs.schema.fields if f.name.lower() not in taken and (keep_text or f.name != column)]
    names = [f.name for f in rest]
    given = docs.select(*[F.col(f"`{n}`") for n in (names if column in names else [*names, column])])
    at = given.columns.index(column)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at):
                columns = [*part.columns[:len(names)], *compute(part.column(at))]
                yield pa.RecordBatch.from_arrays(columns, [*names, *added.fieldNames()])

    return given.mapInArrow(extend, T.StructType(rest + added.fields))


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow list column from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
