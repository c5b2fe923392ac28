"""Token counts that follow edits without encoding whole texts again.

A text's pre-tokens (words, numbers, punctuation and white space, which byte-pair
merges never cross) are grouped into leaves, and a segment tree over the leaves
holds sums of characters and tokens. An edit encodes the leaves that it touches,
with the few characters before it that could be split differently now, and then
updates the sums above them.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lakeload.llm import text
from lakeload.llm.chat import PATTERN

LEAF = 64
# A pre-token may depend on this many characters after it.
AHEAD = 3
# Pre-tokens whose counts a task remembers.
REMEMBERED = 300_000


class PieceCounter:
    """Tokens of single pre-tokens, remembered by their text."""

    def __init__(self, ranks_file: str):
        import regex
        import tiktoken

        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encode = tiktoken.Encoding("count", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.pattern = regex.compile(PATTERN)
        self.known: dict[str, int] = {}

    def __call__(self, piece: str) -> int:
        count = self.known.get(piece)
        if count is None:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            count = self.known[piece] = len(self.encode(piece))
        return count


class CountedText:
    """A text with a segment tree: node 1 is the root, node ``n`` has the
    children ``2n`` and ``2n + 1``, and the leaves are the last ``width`` nodes."""

    def __init__(self, value: str, counter: PieceCounter, leaves: list[dict] | None = None):
        """``leaves`` are those of an earlier count of the same text, which then
        isn't encoded again."""
        self.text, self.counter, self.encoded = value, counter, 0
        if leaves and sum(x["chars"] for x in leaves) == len(value):
            self._grow(len(leaves))
            for i, leaf in enumerate(leaves, self.width):
                self.chars[i], self.tokens[i] = leaf["chars"], leaf["tokens"]
            self._sum_up()
        else:
            self._build()

    @property
    def leaves(self) -> list[dict]:
        """Characters and tokens of each leaf, to be stored with the text."""
        return [{"chars": self.chars[i], "tokens": self.tokens[i]} for i in range(self.width, self.width + self.size)]

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def _build(self) -> None:
        pieces = self.counter.pattern.findall(self.text)
        leaves = [pieces[i:i + LEAF] for i in range(0, len(pieces), LEAF)] or [[]]
        self._grow(len(leaves))
        for i, leaf in enumerate(leaves):
            self._set(i, leaf)
        self._sum_up()

    def _grow(self, size: int) -> None:
        self.size, self.width = size, 1 << (size - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.width), [0] * (2 * self.width)

    def _sum_up(self) -> None:
        for node in range(self.width - 1, 0, -1):
            self._sum(node)

    def _set(self, leaf: int, pieces: list[str]) -> None:
        self.chars[self.width + leaf] = sum(map(len, pieces))
        self.tokens[self.width + leaf] = sum(map(self.counter, pieces))

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _leaf_at(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and where it begins."""
        node, begin = 1, 0
        while node < self.width:
            node *= 2
            if at >= begin + self.chars[node] and self.chars[node + 1]:
                begin += self.chars[node]
                node += 1
        return node - self.width, begin

    def edit(self, start: int, length: int, replacement: str) -> None:
        """Replace ``length`` characters from ``start`` on (cut to the text)."""
        start = min(max(start, 0), len(self.text))
        stop = min(start + max(length, 0), len(self.text))
        self.text = self.text[:start] + replacement + self.text[stop:]
        first, begin = self._leaf_at(max(start - AHEAD, 0))
        grown = len(replacement) - (stop - start)
        last, end = first, begin + self.chars[self.width + first]
        pieces, at = [], begin
        # Encode on until a new pre-token ends where an untouched leaf does.
        for found in self.counter.pattern.finditer(self.text, begin):
            while last + 1 < self.size and (end < stop or end + grown < at):
                last += 1
                end += self.chars[self.width + last]
            if end >= stop and at == end + grown and at > begin:
                break
            pieces.append(found.group())
            at = found.end()
        else:
            last = self.size - 1
        self.encoded += at - begin
        leaves = last - first + 1
        if len(pieces) > 4 * LEAF * leaves:  # much longer now: lay out the tree anew
            self._build()
            return
        share = -(-len(pieces) // leaves)
        touched = set()
        for k in range(leaves):
            self._set(first + k, pieces[k * share:(k + 1) * share])
            touched.add((self.width + first + k) // 2)
        while touched and touched != {0}:
            for node in touched:
                self._sum(node)
            touched = {node // 2 for node in touched}


def count_tokens(docs: DataFrame, ranks_file: str, column: str = "text", edits: str = "edits", leaves: str = "token_leaves") -> DataFrame:
    """Count the tokens of every whole text before and after its edits.

    ``edits`` holds structs of ``start``, ``length`` and ``replacement``, applied
    in order, each to the text that the one before left; positions beyond the
    text are cut to it and NULL fields count as 0 or empty. New columns:
    ``tokens_before``, ``tokens_after``, ``edited_text``, ``encoded_chars``, the
    characters that the edits had to encode, and ``leaves``, the counts of the
    edited text's parts. Stored with that text and given to a later run, ``leaves``
    spare encoding it again; they are ignored where their length isn't the text's. NULL
    and empty texts have no tokens; without edits nothing changes. Other columns
    pass through; columns with the new names are replaced.
    """
    new = ["tokens_before", "tokens_after", "encoded_chars", "edited_text", leaves]
    parts = pa.list_(pa.struct([("chars", pa.int64()), ("tokens", pa.int64())]))
    stored = F.col(leaves) if leaves in docs.columns else F.lit(None).cast("array<struct<chars:bigint,tokens:bigint>>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(ranks_file)
        for batch in batches:
            for part in text.slices(batch, "text"):
                out = []
                for value, changes, held in zip(*(part.column(c).to_pylist() for c in ("text", "edits", "held")), strict=True):
                    counted = CountedText(value or "", counter, held)
                    before = counted.n_tokens
                    for e in changes or []:
                        if e is not None:
                            counted.edit(e["start"] or 0, e["length"] or 0, e["replacement"] or "")
                    out.append((before, counted.n_tokens, counted.encoded, counted.text, counted.leaves))
                columns = list(zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays([part.column("row"), *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.string()), pa.array(columns[4], parts)], ["row", *new])

    names = [c for c in docs.columns if c not in new]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names if c not in (column, edits)]).alias("row"), F.col(column).alias("text"), F.col(edits).alias("edits"), stored.alias("held"))
    schema = StructType([rows.schema["row"], *[StructField(c, LongType()) for c in new[:3]], StructField(new[3], StringType()),
                         StructField(leaves, rows.schema["held"].dataType)])
    return rows.mapInArrow(run, schema).select("row.*", *new)
