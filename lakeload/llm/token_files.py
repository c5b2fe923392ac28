"""Token files: one long array of token ids per file plus compressed document
boundaries, ready to be memory-mapped by a training job.

A file holds, in this order: the ids of all its documents as little-endian
unsigned integers of 2 or 4 bytes, the documents' end offsets and their keys as
Elias-Fano sequences, and a fixed-size footer. Elias-Fano keeps the low bits of
each value as they are and the high bits in unary, about two bits more per
document than the spacing of the values needs, and still finds any single
value without decoding the others.
"""

from __future__ import annotations

import bisect
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.llm import text

FOOTER = "<8s7q"
MAGIC = b"TOKFILE1"
SAMPLE = 512
SLICE_BYTES = 8 << 20


class EliasFano:
    """A non-decreasing sequence of integers in near-minimal space."""

    def __init__(self, size: int, base: int, width: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.size, self.base, self.width, self.low, self.high, self.samples = size, base, width, low, high, samples

    @classmethod
    def build(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n, base = len(values), int(values[0]) if len(values) else 0
        rest = (values - base).astype(np.uint64)
        width = max(0, int(rest[-1] // np.uint64(n)).bit_length() - 1) if n else 0
        bits = (rest[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        ones = (rest >> np.uint64(width)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, base, width, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), ones[::SAMPLE].astype("<u4" if n and ones[-1] < 1 << 32 else "<u8"))

    def _one(self, i: int) -> int:
        """Where the unary part of value ``i`` ends: the select sample before it, then a short scan."""
        at, skip = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte = at // 8
        window = np.unpackbits(self.high[byte:byte + 64], bitorder="little")
        window[:at % 8] = 0
        while (found := int(window.sum())) <= skip:
            skip, byte = skip - found, byte + 64
            window = np.unpackbits(self.high[byte:byte + 64], bitorder="little")
        return byte * 8 + int(np.flatnonzero(window)[skip])

    def __getitem__(self, i: int) -> int:
        """Value ``i`` alone."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        first = i * self.width
        low = int.from_bytes(self.low[first // 8:(first + self.width + 7) // 8].tobytes(), "little") >> first % 8
        return self.base + ((self._one(i) - i) << self.width | low & (1 << self.width) - 1)

    def part(self, begin: int, end: int) -> np.ndarray:
        """Values ``begin`` to ``end`` (not included)."""
        if begin >= end:
            return np.zeros(0, np.int64)
        first, last = self._one(begin), self._one(end - 1)
        ones = np.flatnonzero(np.unpackbits(self.high[first // 8:last // 8 + 1], bitorder="little")[first % 8:])[:end - begin] + first
        bit = begin * self.width
        bits = np.unpackbits(self.low[bit // 8:(end * self.width + 7) // 8], bitorder="little")[bit % 8:][:(end - begin) * self.width]
        low = (bits.reshape(end - begin, self.width).astype(np.int64) << np.arange(self.width)).sum(axis=1, dtype=np.int64)
        return self.base + ((ones - np.arange(begin, end)) << self.width) + low

    def to_bytes(self) -> bytes:
        head = struct.pack("<6q", self.size, self.base, self.width, len(self.low), len(self.high), self.samples.itemsize)
        return head + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()

    @classmethod
    def from_bytes(cls, raw: bytes) -> EliasFano:
        size, base, width, low, high, item = struct.unpack_from("<6q", raw)
        part = np.frombuffer(raw, np.uint8, offset=48)
        return cls(size, base, width, part[:low], part[low:low + high], part[low + high:].view(f"<u{item}"))


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file:///"):
        path = "file:///" + path[len("file:/"):]
    return fs.FileSystem.from_uri(path)


class PieceEncoder:
    """Encodes texts with a tokenizer that lower-cases, drops white space and
    never joins letters with other characters, apart from English
    contractions. Texts are cut where letters begin or end, so each distinct
    word is encoded once; plain Latin words go straight to the tokenizer's model,
    since its normalisation and splitting would only lower their case and spell
    their bytes."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.full = Tokenizer.from_file(tokenizer_file)
        self.model = self.full.model
        self.latin = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelled = {c: spell(chr(c).lower())[0][0] for c in range(256) if self.latin(chr(c))}
        self.special = [t.content.encode() for t in self.full.get_added_tokens_decoder().values()]
        self.letter = np.zeros(256, bool)
        self.letter[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True

    def cut(self, raw: np.ndarray) -> np.ndarray:
        begin = np.zeros(len(raw), bool)
        letter, held = self.letter[raw], raw.tobytes()
        if any(s in held for s in self.special):  # a special token mustn't be cut: only white space separates
            gap = ~text.NOT_SPACE[raw]
            begin[1:] = gap[1:] & ~gap[:-1]
        else:
            begin[1:] = (letter[1:] != letter[:-1]) & ~(letter[1:] & (raw[:-1] == 0x27))
        return begin

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = [p.decode().strip(" \t\n\r\v\f") for p in pieces]
        plain = np.array([self.latin(w) is not None for w in words], bool)
        found, sizes, tokenize = array("I"), array("q"), self.model.tokenize
        for k in np.flatnonzero(plain).tolist():
            tokens = tokenize(words[k].translate(self.spelled))
            found.extend([t.id for t in tokens])
            sizes.append(len(tokens))
        ids, owner = [np.array(found, np.uint32)], [np.repeat(np.flatnonzero(plain), np.array(sizes, np.int64))]
        rows = np.flatnonzero(~plain)
        for i in range(0, len(rows), 10_000):
            part = rows[i:i + 10_000]
            others = self.full.encode([words[k] for k in part], is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(others.ids, np.uint32))
            owner.append(part[np.array(others.word_ids, np.int64)])
        owner = np.concatenate(owner)
        return np.concatenate(ids)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(pieces))


def write_token_files(docs: DataFrame, directory: str, tokenizer_file: str, end_id: int,
                      key: str = "doc_id", column: str = "text") -> DataFrame:
    """Encode every text and write the ids in ascending order of ``key``.

    Each document is its ids followed by ``end_id``; a NULL or empty text is
    the end id alone. Rows with a NULL key come first and keep it. Repeated
    keys and texts are written as often as they occur. ``directory`` must be
    new and reachable by all executors. Returns the files' table (``part``,
    ``file``, ``n_docs``, ``n_tokens``, ``start``), which is also stored there:
    files left by a failed attempt are not listed in it and never read.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out = PieceEncoder(tokenizer_file), None
        largest = max(encoder.full.get_vocab_size(), end_id + 1)
        dtype = "<u2" if largest <= 1 << 16 else "<u4"
        keys, ends, nulls, total = [], [], 0, 0
        for batch in batches:
            for part in text.slices(batch, "text", SLICE_BYTES):
                if out is None:
                    name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.tokens"
                    store, root = _open(directory)
                    store.create_dir(root)
                    out = store.open_output_stream(f"{root}/{name}")
                ids, first = text.encode_pieces(part.column("text"), encoder.cut, encoder.encode)
                out.write(np.insert(ids, first[1:], end_id).astype(dtype).tobytes())
                ends.append(total + first[1:] + np.arange(1, len(first)))
                total = int(ends[-1][-1])
                nulls += part.column("key").null_count
                keys.append(part.column("key").drop_null().to_numpy())
        if out is not None:
            stops, names = (EliasFano.build(np.concatenate(x)).to_bytes() for x in (ends, keys))
            out.write(stops + names)
            count = sum(map(len, ends))
            out.write(struct.pack(FOOTER, MAGIC, np.dtype(dtype).itemsize, total, count, nulls, len(stops), len(names), end_id))
            out.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int64()), "file": [name],
                                              "n_docs": pa.array([count], pa.int64()), "n_tokens": pa.array([total], pa.int64())})

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(column).alias("text"))
    files = rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
        write, "part bigint, file string, n_docs bigint, n_tokens bigint")
    files.write.parquet(f"{directory}/files")
    return token_files(docs.sparkSession, directory)


def token_files(spark: SparkSession, directory: str) -> DataFrame:
    """The files below ``directory`` and the number of ids before each."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{directory}/files")
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


class TokenFile:
    """One open token file. Offsets and keys stay compressed; what is asked for is
    selected."""

    def __init__(self, file: pa.NativeFile, row: dict):
        self.file, self.before = file, row["start"]
        file.seek(file.size() - struct.calcsize(FOOTER))
        magic, self.item, total, self.count, self.nulls, stops, names, _ = struct.unpack(FOOTER, file.read(struct.calcsize(FOOTER)))
        if magic != MAGIC or self.count != row["n_docs"] or total != row["n_tokens"]:
            raise ValueError(f"{row['file']} is not the token file its table describes")
        file.seek(total * self.item)
        self.ends, self.keys = EliasFano.from_bytes(file.read(stops)), EliasFano.from_bytes(file.read(names))

    def read(self, at: int, to: int) -> pa.RecordBatch:
        """Documents ``at`` to ``to`` (not included) with their ids."""
        ends = self.ends.part(at, to)
        begins = np.append(self.ends[at - 1] if at else 0, ends[:-1])
        self.file.seek(int(begins[0]) * self.item)
        ids = np.frombuffer(self.file.read(int(ends[-1] - begins[0]) * self.item), f"<u{self.item}").astype(np.int32)
        known = self.keys.part(max(at - self.nulls, 0), max(to - self.nulls, 0))
        return pa.RecordBatch.from_arrays([
            pa.concat_arrays([pa.nulls(to - at - len(known), pa.int64()), pa.array(known, pa.int64())]),
            pa.array(begins + self.before), pa.array(ends - begins), text.lists(ids, np.append(begins, ends[-1]) - begins[0])],
            ["key", "start", "n_tokens", "ids"])

    def slices(self) -> Iterator[tuple[int, int]]:
        """All documents in runs of about SLICE_BYTES ids."""
        at = 0
        while at < self.count:
            reached = (self.ends[at - 1] if at else 0) + SLICE_BYTES
            to = max(at + 1, bisect.bisect_right(self.ends, reached, at, self.count))
            yield at, to
            at = to

    def places(self, key: int) -> tuple[int, int]:
        """The documents with this key."""
        held = self.count - self.nulls
        return self.nulls + bisect.bisect_left(self.keys, key, 0, held), self.nulls + bisect.bisect_right(self.keys, key, 0, held)


def read_token_files(spark: SparkSession, directory: str, keys: list[int] | None = None) -> DataFrame:
    """Read the documents back: ``key``, ``start`` (ids of all documents
    before it), ``n_tokens`` (with the end id) and ``ids``.

    With ``keys`` only those documents are read: they are looked up in the
    compressed keys, and no other ids are touched. Unknown keys give nothing."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(directory)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with store.open_input_file(f"{root}/{row['file']}") as file:
                found = TokenFile(file, row)
                parts = found.slices() if keys is None else map(found.places, sorted(set(keys)))
                yield from (found.read(at, to) for at, to in parts if at < to)

    files = token_files(spark, directory).select("file", "n_docs", "n_tokens", "start")
    return files.repartition(max(1, files.count())).mapInArrow(read, "key bigint, start bigint, n_tokens bigint, ids array<int>")


def id_checksums(documents: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the unsigned CRC-32 of the ids as
    little-endian unsigned 32-bit integers."""

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            raw, ends = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            sums = [zlib.crc32(raw[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["key", "start", "n_tokens", "ids_crc32"])

    return documents.mapInArrow(checksum, "key bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
