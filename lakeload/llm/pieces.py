"""SentencePiece encoding and decoding of whole text columns.

Each batch's distinct words, with their space marks, are sorted, which lays
them out as a depth-first walk through their prefix tree. The Viterbi pass keeps
one state per character of the current word and, for the next word, starts
where the two words part, so a shared prefix is scored once.

The models supported are byte-pair models. There the best segmentation is the
one whose every pair of neighbouring pieces would also come out of merging just
these two, so a transition between two pieces either holds or doesn't, and each
prefix has exactly one way to end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from lakeload.llm import text
from lakeload.llm.components import staged

SPACE = "▁"
# Bytes of text encoded, and pieces decoded, at once.
SLICE_BYTES, SLICE_PIECES = 1 << 18, 1 << 19
# Words whose ids, and pairs of pieces whose fit, a task remembers from one batch to
# the next; common ones come early.
REMEMBERED, JOINS = 100_000, 200_000


def _stored(model_file: str):
    """The model file's contents."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as f:
        proto.ParseFromString(f.read())
    return proto


def surfaces(model_file: str) -> tuple[list[bytes], bool]:
    """What each id spells, and whether texts were encoded with a space before them."""
    proto = _stored(model_file)
    out = [b""] * len(proto.pieces)
    for i, p in enumerate(proto.pieces):
        if p.type == 6:
            out[i] = bytes([int(p.piece[3:5], 16)])
        elif p.type == 1:
            out[i] = p.piece.replace(SPACE, " ").encode()
    return out, proto.normalizer_spec.add_dummy_prefix


class PieceModel:
    """A byte-pair SentencePiece model with byte fallback, for encoding."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        proto = _stored(model_file)
        spec = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or spec.name != "identity" or spec.remove_extra_whitespaces or not proto.trainer_spec.byte_fallback:
            raise ValueError("only byte-pair models with byte fallback that leave texts as they are can be used")
        self.prefix = spec.add_dummy_prefix
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == 1}
        # inside[x, y]: some piece has byte y right after byte x, or y continues a character.
        self.inside = np.zeros((256, 256), bool)
        self.inside[:, 0x80:0xC0] = True
        for piece in self.ids:
            for form in {piece.encode(), piece.replace(SPACE, " ").encode()}:
                self.inside[list(form[:-1]), list(form[1:])] = True
        if self.inside[32, 32]:  # a text may mix spaces with the mark itself
            self.inside[0x81, 32] = self.inside[32, 0xE2] = True
        self.bytes = [0] * 256
        for i, p in enumerate(proto.pieces):
            if p.type == 6:
                self.bytes[int(p.piece[3:5], 16)] = i
        self.stems = {p[:k] for p in self.ids for k in range(1, len(p) + 1)}
        spec.add_dummy_prefix = False
        self.merge = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.names = [p.piece for p in proto.pieces]
        self.joins: dict[int, bool] = {}
        self.words: dict[bytes, list[int]] = {}

    def follows(self, left: int, right: int) -> bool:
        """Whether merging the text of the two pieces gives just them."""
        if len(self.joins) > JOINS:
            self.joins.clear()
        known = left < 0 or self.merge.encode(self.names[left] + self.names[right]) == [left, right]
        self.joins[left << 32 | right] = known
        return known

    def cut(self, raw: np.ndarray) -> np.ndarray:
        """Words begin wherever no piece can reach across."""
        begin = np.zeros(len(raw), bool)
        begin[1:] = ~self.inside[raw[:-1], raw[1:]]
        return begin

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the distinct ``words`` and the number of ids of each."""
        found = [self.words.get(w, ()) for w in words]
        new = [i for i, ids in enumerate(found) if not ids]
        marked = {i: words[i].decode().replace(" ", SPACE) for i in new}
        # last[i]: the piece that ends the best segmentation of the first i
        # characters (-1: a character the model lacks); start[i]: where it begins;
        # reach[i]: the earliest begin from which a piece may run past i.
        last, start, reach, before = [-1], [0], [0], ""
        get, stems, joins = self.ids.get, self.stems, self.joins.get
        for w in sorted(new, key=marked.__getitem__):
            word, same = marked[w], 0
            for x, y in zip(before, word, strict=False):
                if x != y:
                    break
                same += 1
            del last[same + 1:], start[same + 1:], reach[same + 1:]
            early = reach[same]
            for end in range(same + 1, len(word) + 1):
                while early < end and word[early:end] not in stems:
                    early += 1
                reach.append(early)
                for begin in range(early, end):
                    piece = get(word[begin:end])
                    if piece is None:
                        continue
                    if begin == 0:
                        break
                    known = joins(last[begin] << 32 | piece)
                    if known or known is None and self.follows(last[begin], piece):
                        break
                else:
                    piece, begin = -1, end - 1
                last.append(piece)
                start.append(begin)
            ids, end = [], len(word)
            while end:
                if last[end] >= 0:
                    ids.append(last[end])
                else:
                    ids += [self.bytes[b] for b in reversed(word[end - 1].encode())]
                end = start[end]
            found[w] = ids[::-1]
            before = word
        for w in new[:REMEMBERED - len(self.words)]:
            self.words[words[w]] = found[w]
        counts = np.array([len(x) for x in found], np.int64)
        return np.array([i for x in found for i in x], np.int32), counts


def encode_texts(docs: DataFrame, model_file: str, column: str = "text", to: str = "ids") -> DataFrame:
    """Add the piece ids of every whole text as ``to`` (array of int).

    The ids equal those of the model's own library. NULL stays NULL, an empty
    text has no ids, characters that the model lacks become their UTF-8 bytes.
    Other columns pass through; a column already named ``to`` is replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(model_file)
        for batch in batches:
            for part in text.slices(batch, "text", SLICE_BYTES):
                values = part.column("text")
                if model.prefix:
                    values = pa.array([" " + x if x else x for x in values.to_pylist()], pa.string())
                ids, offsets = text.encode_pieces(values, model.cut, model.encode)
                lists = text.lists(ids.astype(np.int32), offsets)
                if values.null_count:
                    lists = pa.ListArray.from_arrays(lists.offsets, lists.values, mask=values.is_null())
                yield pa.RecordBatch.from_arrays([part.column("row"), lists], ["row", "ids"])
        # The same process decodes next: give back what encoding held.
        del model
        pa.default_memory_pool().release_unused()

    names = [c for c in docs.columns if c != to]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col(column).alias("text"))
    schema = StructType([rows.schema["row"], StructField("ids", ArrayType(IntegerType()))])
    return rows.mapInArrow(run, schema).select("row.*", F.col("ids").alias(to))


def decode_ids(encoded: DataFrame, model_file: str, column: str = "ids", to: str = "text") -> DataFrame:
    """Add the text of piece ids as ``to``: the inverse of encoding.

    Pieces mark a space by U+2581, so where a text holds that character itself, its
    ids are those of a space and spell one. All other texts come back exactly. NULL stays NULL, no ids give an empty text. Ids that don't come from a
    text and form no valid UTF-8 are decoded with replacement characters.
    Other columns pass through; a column already named ``to`` is replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled, prefix = surfaces(model_file)
        surface, cut = pa.array(spelled, pa.binary()), int(prefix)
        size = np.array([len(x) for x in spelled], np.int64)
        for batch in batches:
            for part in text.slices(batch, "ids", SLICE_PIECES):
                values = part.column("ids")
                flat = values.flatten()
                ends = np.concatenate([[0], np.cumsum(values.value_lengths().fill_null(0).to_numpy())]).astype(np.int64)
                at = np.concatenate([[0], np.cumsum(size[flat.to_numpy()])])[ends]
                held = surface.take(flat)
                data = held.buffers()[2].to_pybytes()[:at[-1]] if len(held) and held.buffers()[2] else b""
                texts = [None if null else data[a + cut:b].decode(errors="replace") if b > a else ""
                         for a, b, null in zip(at, at[1:], values.is_null().to_pylist(), strict=False)]
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    names = [c for c in encoded.columns if c != to]
    rows = encoded.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col(column).alias("ids"))
    schema = StructType([rows.schema["row"], StructField("text", StringType())])
    return rows.mapInArrow(run, schema).select("row.*", F.col("text").alias(to))


def spelled(docs: DataFrame, model_file: str, column: str = "text") -> DataFrame:
    """Replace every text by what its piece ids spell, and add these as ``ids``.

    The ids are stored in between, so that a task holds the model of one
    direction only and a lost executor costs no second encoding.
    """
    encoded = encode_texts(docs.drop("ids"), model_file, column, to=column).withColumnRenamed(column, "ids")
    return decode_ids(staged(encoded, "piece-ids"), model_file, to=column)
