"""Chat transcripts as packed prefix trees.

Conversations that begin with the same turns share them: a packed sequence holds
each distinct turn of its conversations once, in depth-first order, and says for
every turn at which position it continues and which stretches of the sequence it
may attend to, namely its own and its ancestors'. Training on the packed sequence
then equals training on each conversation alone.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# Tokens of a sequence's conversations, written out, for each token it may hold.
UNPACKED = 64
SPAN = "struct<start:int,end:int>"
PACKED = (f"tokens array<int>, positions array<int>, turns array<struct<start:int,end:int,parent:int,attends:array<{SPAN}>>>, "
          f"loss array<{SPAN}>, conversations array<struct<key:bigint,turn:int>>")


def escape(value: str) -> str:
    """Add a backslash inside everything that looks like a control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", value)


def unescape(value: str) -> str:
    """The exact inverse of ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", value)


class Template:
    """Turns as token ids: control tokens come after the vocabulary's own."""

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.coder = tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.open = max(ranks.values()) + 1
        self.close = self.open + 1

    def turn(self, role: str, text: str) -> tuple[list[int], int, int]:
        """Ids of one turn and the part of them that is its text."""
        encode = self.coder.encode_ordinary
        head = [self.open, *encode(escape(role).replace("\\", "\\\\").replace("\n", "\\n") + "\n")]
        body = encode(escape(text))
        return [*head, *body, self.close, *encode("\n")], len(head), len(head) + len(body)

    def text(self, ids: list[int]) -> str:
        """The formatted text of ids, control strings included."""
        out, run = [], []
        for i in [*ids, None]:
            if i is None or i >= self.open:
                out.append(self.coder.decode_bytes(run).decode())
                run = []
                if i is not None:
                    out.append(OPEN if i == self.open else CLOSE)
            else:
                run.append(i)
        return "".join(out)

    def parse(self, turn: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        role, text = turn[len(OPEN):-len(CLOSE) - 1].split("\n", 1)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
        return unescape(role), unescape(text)


def pack_conversations(messages: DataFrame, ranks_file: str, longest: int = 16_384, key: str = "conv_id",
                       order: str = "turn", role: str = "role", column: str = "text", learned_role: str = "assistant") -> DataFrame:
    """Pack all conversations (one message a row) into sequences of token ids.

    Returns per sequence its ``tokens`` and ``positions``; its ``turns``
    (``start``, ``end``, ``parent`` turn or -1, and the intervals it
    ``attends`` to); the token spans under the ``loss``, which are the texts of
    ``learned_role``; and for each of its ``conversations`` the last turn.
    Conversations are sorted by their turns, so those with a common beginning
    are neighbours; a sequence ends once it has ``longest`` tokens, and the next
    one repeats the beginning it needs, which also spreads a beginning shared by
    very many conversations over many sequences. So does a sequence whose conversations,
    written out, have UNPACKED times as many tokens: equal conversations add none to
    it, yet all must be read back. One conversation is never cut.

    NULL roles and texts count as empty. Messages with equal ``order`` are taken
    by role, then text; repeated messages stay repeated. A NULL key is one
    conversation. Other columns are ignored.
    """
    message = F.struct(F.col(order).alias("order"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(column), F.lit("")).alias("text"))
    whole = messages.groupBy(F.col(key).cast("bigint").alias("key")).agg(F.sort_array(F.collect_list(message)).alias("turns"))
    whole = whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template, tree = Template(ranks_file), _Tree(learned_role)
        for row in _rows(batches):
            if len(tree.tokens) >= longest or tree.unpacked >= UNPACKED * longest:
                yield pa.RecordBatch.from_pylist([tree.packed()], schema)
                tree = _Tree(learned_role)
            tree.add(row["key"], [(t["role"], t["text"]) for t in row["turns"]], template)
        if tree.tokens:
            yield pa.RecordBatch.from_pylist([tree.packed()], schema)

    span = pa.struct({"start": pa.int32(), "end": pa.int32()})
    schema = pa.schema({"tokens": pa.list_(pa.int32()), "positions": pa.list_(pa.int32()),
                        "turns": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "parent": pa.int32(), "attends": pa.list_(span)})),
                        "loss": pa.list_(span), "conversations": pa.list_(pa.struct({"key": pa.int64(), "turn": pa.int32()}))})
    ordered = whole.repartitionByRange("path", "key").sortWithinPartitions("path", "key").select("key", "turns")
    return ordered.mapInArrow(pack, PACKED)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows one by one: as Python objects they take many times their size, and a
    batch may hold thousands of sequences."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


class _Tree:
    """One packed sequence while it grows."""

    def __init__(self, learned_role: str):
        self.learned_role = learned_role
        self.tokens: list[int] = []
        self.positions: list[int] = []
        self.turns: list[dict] = []
        self.loss: list[dict] = []
        self.conversations: list[dict] = []
        self.unpacked = 0  # tokens of all conversations, shared turns counted each time
        self.path: list[tuple[tuple[str, str], int]] = []

    def add(self, key: int, turns: list[tuple[str, str]], template: Template) -> None:
        same = 0
        while same < min(len(turns), len(self.path)) and self.path[same][0] == turns[same]:
            same += 1
        del self.path[same:]
        for turn in turns[same:]:
            parent = self.path[-1][1] if self.path else -1
            above = self.turns[parent]["attends"] if self.path else []
            ids, begin, end = template.turn(*turn)
            start = len(self.tokens)
            position = sum(x["end"] - x["start"] for x in above)
            self.tokens += ids
            self.positions += range(position, position + len(ids))
            if above and above[-1]["end"] == start:  # right after its parent: one interval
                above, own = above[:-1], {"start": above[-1]["start"], "end": start + len(ids)}
            else:
                own = {"start": start, "end": start + len(ids)}
            self.turns.append({"start": start, "end": start + len(ids), "parent": parent, "attends": [*above, own]})
            if turn[0] == self.learned_role:
                self.loss.append({"start": start + begin, "end": start + end})
            self.path.append((turn, len(self.turns) - 1))
        self.conversations.append({"key": key, "turn": self.path[-1][1]})
        self.unpacked += sum(x["end"] - x["start"] for x in self.turns[self.path[-1][1]]["attends"])

    def packed(self) -> dict:
        return {k: getattr(self, k) for k in ("tokens", "positions", "turns", "loss", "conversations")}


def unpack_conversations(packed: DataFrame, ranks_file: str) -> DataFrame:
    """Read conversations back from packed sequences: ``key``, ``turns``
    (``role``, ``text``), ``formatted`` (the whole formatted text) and
    ``learned`` (the texts under the loss, unescaped)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = Template(ranks_file)
        for row in _rows(batches):
            tokens, turns = row["tokens"], row["turns"]
            shown = [template.text(tokens[t["start"]:t["end"]]) for t in turns]
            parsed = [template.parse(t) for t in shown]
            loss = sorted((s["start"], s["end"]) for s in row["loss"])
            where = np.searchsorted([t["start"] for t in turns], [s for s, _ in loss], side="right") - 1
            learned = {t: unescape(template.text(tokens[a:b])) for t, (a, b) in zip(where.tolist(), loss, strict=True)}
            out = []
            for c in row["conversations"]:
                path, at = [], c["turn"]
                while at >= 0:
                    path.append(at)
                    at = turns[at]["parent"]
                path.reverse()
                out.append({"key": c["key"], "turns": [{"role": parsed[t][0], "text": parsed[t][1]} for t in path],
                            "formatted": "".join(shown[t] for t in path), "learned": [learned[t] for t in path if t in learned]})
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema({"key": pa.int64(), "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
                        "formatted": pa.string(), "learned": pa.list_(pa.string())})
    return packed.select("tokens", "turns", "loss", "conversations").mapInArrow(read, "key bigint, turns array<struct<role:string,text:string>>, formatted string, learned array<string>")
