"""Language-model scores by prediction by partial matching (PPM).

The model is a trie of byte contexts. Each byte is predicted from the longest
context in which it was seen; every longer context on the way pays for an
escape, and bytes that it did predict are excluded from the shorter one. Contexts
reach back to the last two bytes of the word before, so a word costs the same
after equal endings and is scored once per ending.

The model grows with its training text, so no process ever holds it whole. What
a byte costs depends on the contexts that end in the same SHARED bytes and on
shorter ones only: each task builds the tries of some such endings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm import text
from lakeload.llm.components import staged

ORDER = 7  # a context and the byte after it fill one 64-bit integer
# Bytes of text handled at once; a token takes many times its size while scored.
SLICE_BYTES = 2 << 20
# Windows of a trie handled at once, and counts that a task gathers before it passes them on.
BATCH_WINDOWS, GATHERED = 1_000_000, 4_000_000
PASSED = 250_000  # rows that Spark receives at once
# Executors hold the scores of the commonest windows and words, up to so many of
# each (16 bytes an entry); those of all others are joined.
HELD = {"window": 4_000_000, "word": 2_000_000}
SHARED = 3  # bytes before a word's first: the ending before it and START
START, END = 0x20, 0x0A  # bytes that no word contains


# By how many bytes come before one: which bytes of its window are text, and what
# stands before them.
KEPT = np.array([(1 << 8 * min(n + 1, ORDER)) - 1 for n in range(ORDER + 1)], np.uint64)
BACK = np.array([0 if n < ORDER else (START if n == ORDER else 0x80 | min(n - 1, 0x7F)) << 8 * ORDER for n in range(0x81)], np.uint64)


class Tokens:
    """The distinct tokens of a text column: words, and one end token (an empty
    word) per row, told apart by the two bytes that end the word before.

    ``row``, ``index``: the row and the distinct token of every token; ``keys``,
    ``hashes``, ``tails``: of the distinct tokens, a hash, that of the word alone
    and the bytes before."""

    def __init__(self, column: pa.Array):
        found = text.Words(column, text.NOT_SPACE)
        rows, words = len(column), len(found.starts)
        self.row = np.concatenate([found.rows(), np.arange(rows)])
        before = np.concatenate([np.arange(words), found.first[1:]]) - 1
        known = before >= found.first[self.row]
        tail = np.full((len(before), 2), START, np.uint8)
        if words:
            end, size = found.ends[before], found.ends[before] - found.starts[before]
            tail[known, 1] = found.data[end[known] - 1]
            longer = known & (size > 1)
            tail[longer, 0] = found.data[end[longer] - 2]
        hashes = np.concatenate([found.hashes(), np.zeros(rows, np.uint64)])
        self.keys, self.index = text.distinct(text.mix(hashes) + tail.view(np.uint16)[:, 0])
        one = np.empty(len(self.keys), np.int64)
        one[self.index] = np.arange(len(self.index))  # some occurrence of each
        self.hashes, self.tails = hashes[one], tail[one]
        none = np.zeros(rows, np.int64)
        self.starts, self.ends = (np.concatenate([x, none])[one] for x in (found.starts, found.ends))
        self.data = found.data

    def spelled(self) -> tuple[np.ndarray, np.ndarray]:
        """Each distinct word after the ending before it and START, and with END,
        one after the other, and where each begins."""
        begin = np.concatenate([[0], np.cumsum(self.ends - self.starts + SHARED + 1)])
        at = np.arange(begin[-1]) + np.repeat(self.starts - begin[:-1] - SHARED, np.diff(begin))
        out = self.data[np.clip(at, 0, len(self.data) - 1)]
        out[begin[:-1]], out[begin[:-1] + 1], out[begin[:-1] + 2], out[begin[1:] - 1] = self.tails[:, 0], self.tails[:, 1], START, END
        return out, begin


def _low(size: int) -> np.uint64:
    """Mask of the last ``size`` bytes."""
    return np.uint64((1 << 8 * size) - 1)


def _windows(spelled: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte that a word has to pay for, its word, and as one integer
    (a window) the byte after its longest context.

    That context reaches back to the ending before the word. If this takes more
    than ORDER - 1 bytes, it is the last ORDER - 1 and, before them, the word's
    start or else how far back it is, since a word's length so far says much
    about where it ends."""
    at = np.arange(len(spelled)) - np.repeat(begin[:-1], np.diff(begin))
    where = np.flatnonzero(at >= SHARED)
    at = at[where]
    padded = np.concatenate([np.zeros(ORDER, np.uint8), spelled])
    # The eight bytes up to each one, of which those before the word's own don't count.
    out = np.ndarray((len(spelled),), ">u8", padded, strides=(1,))[where].astype(np.uint64)
    return np.repeat(np.arange(len(begin) - 1), np.diff(begin))[where], out & KEPT[np.minimum(at, ORDER)] | BACK[np.minimum(at, len(BACK) - 1)]


def _lengths(windows: np.ndarray) -> np.ndarray:
    """Bytes of each window: a short one has its last START in third place."""
    out = np.full(len(windows), ORDER + 1)
    for k in range(ORDER - SHARED, 0, -1):
        out[windows >> np.uint64(8 * k) & np.uint64(0xFF) == START] = k + SHARED
    return out


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys and the total count of each."""
    found = pa.table({"key": keys, "count": counts}).group_by("key", use_threads=False).aggregate([("count", "sum")])
    return found.column("key").to_numpy(), found.column("count_sum").to_numpy()


def _merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The sums of several lists of keys and counts. The lists are emptied first,
    since grouping takes many times their size."""
    keys, counts = (np.concatenate(x) for x in zip(*held, strict=True))
    held.clear()
    return _sums(keys, counts)


def counts(docs: DataFrame) -> DataFrame:
    """How often each word (``is_word``; ``key`` is its hash) and window occurs in the
    texts with ``training``; ``count`` is 0 for those that only others have."""

    def add(part: pa.RecordBatch, held: dict[bool, list[tuple[np.ndarray, np.ndarray]]]) -> None:
        found, training = Tokens(part.column("text")), part.column("training").to_numpy(zero_copy_only=False)
        trained = np.bincount(found.index[training[found.row]], minlength=len(found.keys))
        word, windows = _windows(*found.spelled())
        held[True].append(_sums(found.hashes, trained))
        held[False].append(_sums(windows, trained[word]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, list[tuple[np.ndarray, np.ndarray]]] = {True: [], False: []}  # words, windows

        def passed(kind: bool, least: int) -> Iterator[pa.RecordBatch]:
            if sum(len(keys) for keys, _ in held[kind]) > least:
                keys, n = _merged(held[kind])
                if len(keys) <= least // 2:
                    held[kind].append((keys, n))
                    return
                for at in range(0, len(keys), PASSED):
                    part = keys[at:at + PASSED].view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), kind)), pa.array(part), pa.array(n[at:at + PASSED])], ["is_word", "key", "count"])

        for batch in batches:
            for part in text.slices(batch, "text", SLICE_BYTES):
                add(part, held)
                for kind in held:
                    yield from passed(kind, GATHERED)
        for kind in held:
            yield from passed(kind, 0)

    rows = docs.select("text", "training").mapInArrow(count, "is_word boolean, key bigint, count bigint")
    return rows.groupBy("is_word", "key").agg(F.sum("count").alias("count"))


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places of the keys in a sorted table, -1 where they aren't. In order, keys are
    looked up several times as fast, since neighbours share most steps."""
    out = np.full(len(keys), -1)
    if len(table):
        order = np.argsort(keys)
        keys = keys[order]
        at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
        out[order] = np.where(table[at] == keys, at, -1)
    return out


class Trie:
    """Predicts bytes from counted windows. These must be all that have the same
    SHARED bytes before the last as one of them; ``short`` and ``short_counts``
    are the last SHARED bytes of all windows, of others too.

    Half an occurrence of each byte that followed a context is set aside for
    those that never did."""

    def __init__(self, windows: np.ndarray, counts: np.ndarray, short: np.ndarray, short_counts: np.ndarray):
        lengths = _lengths(windows)
        # Per context: what follows it in all, what escapes, and what is left of
        # the next shorter context once the followers of this one are excluded.
        self.contexts, self.size, self.escape, self.left = {}, {}, {}, {}
        self.grams, self.mass = {}, {}
        for n in range(ORDER + 1):
            if n < SHARED:
                strings, weight = short, short_counts
            else:
                strings, weight = windows[lengths > n], counts[lengths > n]
            self.grams[n + 1], index = np.unique(strings & _low(n + 1), return_inverse=True)
            self.mass[n + 1] = np.bincount(index, weight, len(self.grams[n + 1])) - 0.5
            self.contexts[n], owner = np.unique(self.grams[n + 1] >> np.uint64(8), return_inverse=True)
            self.escape[n] = np.bincount(owner, minlength=len(self.contexts[n])) / 2
            self.size[n] = np.bincount(owner, self.mass[n + 1], len(self.contexts[n])) + self.escape[n]
            if n:
                used = self.mass[n][np.searchsorted(self.grams[n], self.grams[n + 1] & _low(n))]
                shorter = np.searchsorted(self.contexts[n - 1], self.contexts[n] & _low(n - 1))
                self.left[n] = self.size[n - 1][shorter] - np.bincount(owner, used, len(self.contexts[n]))

    def score(self, windows: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each window after the others."""
        lengths = _lengths(windows)
        out, came, todo = np.zeros(len(windows)), np.full(len(windows), -1), np.arange(len(windows))
        for n in range(ORDER, -1, -1):
            context = _find(self.contexts[n], windows[todo] >> np.uint64(8) & _low(n))
            known = (context >= 0) & (lengths[todo] > n)
            at, context = todo[known], context[known]
            scale = self.size[n][context]
            longer = came[at] >= 0
            if longer.any():
                scale[longer] = self.left[n + 1][came[at[longer]]]
            hit = _find(self.grams[n + 1], windows[at] & _low(n + 1))
            gain = self.escape[n][context]
            gain[hit >= 0] = self.mass[n + 1][hit[hit >= 0]]
            out[at] += np.log10(gain / scale)
            came[at] = context
            todo = np.concatenate([todo[~known], at[hit < 0]])
        out[todo] -= np.log10(max(256 - len(self.grams[1]), 1))
        return out


def window_costs(counted: DataFrame) -> DataFrame:
    """Add ``cost``, the log10 probability of a window's last byte after the
    others, to all counted windows."""
    short = F.col("window").bitwiseAND(F.lit(int(_low(SHARED))))
    ends = counted.where("count > 0").groupBy(short.alias("short")).agg(F.sum("count").alias("count")).toArrow()
    shared = counted.sparkSession.sparkContext.broadcast((ends.column("short").to_numpy().view(np.uint64), ends.column("count").to_numpy()))

    def cost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []

        def run(final: bool) -> pa.RecordBatch:
            ending, windows, counts = (np.concatenate(x) for x in zip(*held, strict=True))
            done = len(ending) if final else int(np.searchsorted(ending, ending[-1]))
            held[:] = [[ending[done:], windows[done:], counts[done:]]]
            windows, counts = windows[:done].view(np.uint64), counts[:done]
            trie = Trie(windows[counts > 0], counts[counts > 0], *shared.value)
            return pa.RecordBatch.from_arrays([pa.array(windows.view(np.int64)), pa.array(counts), pa.array(trie.score(windows))], ["window", "count", "cost"])

        for batch in batches:
            held.append([batch.column(k).to_numpy() for k in range(3)])
            if sum(len(x[0]) for x in held) >= BATCH_WINDOWS and held[0][0][0] != held[-1][0][-1]:
                yield run(final=False)
        if held:
            yield run(final=True)

    ending = F.shiftrightunsigned("window", 8).bitwiseAND(F.lit(int(_low(SHARED)))).alias("ending")
    rows = counted.select(ending, "window", "count").repartition("ending").sortWithinPartitions("ending")
    return rows.mapInArrow(cost, "window bigint, count bigint, cost double")


def held_apart(table: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, Column]:
    """``key`` and ``value`` of the rows with the greatest ``count``, ``most`` at most,
    by key, and the condition that holds for all others."""
    level = F.floor(8 * F.log2(F.col("count") + 1))
    cut, total = None, 0
    for at, n in sorted(table.groupBy(level.alias("level")).count().collect(), reverse=True):
        total += n
        if total > most:
            break
        cut = at
    common = table.where(level >= cut if cut is not None else F.lit(False)).select("key", "value").toArrow()
    keys, values = common.column("key").to_numpy(), common.column("value").to_numpy()
    order = np.argsort(keys)
    return keys[order], values[order], level < cut if cut is not None else F.lit(True)


def score_documents(docs: DataFrame, training: Column, key: str = "doc_id", column: str = "text") -> DataFrame:
    """Score every whole text by a model learned from the rows where
    ``training`` holds.

    Words end at ASCII white space, A-Z is lower case, and one end token closes
    each document. Returns ``key``; ``n_tokens`` and ``n_known`` (tokens, and
    those seen in training); ``train_tokens``; ``score``, the log10 probability
    of the text; ``base_score``, that of a smoothed word-frequency model:
    (c + 0.1) / (N + 0.1 (V + 1)) per token. NULL and empty texts are the end
    token alone; without training rows all bytes are equally likely. Every row
    keeps its own result, also where keys repeat or are NULL.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(column).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    counted = staged(counts(rows), "ppm-counts")
    words = counted.where("is_word").select("key", "count", F.col("count").alias("value"))
    costs = staged(window_costs(counted.where("NOT is_word").select(F.col("key").alias("window"), "count")), "ppm-costs")
    costs = costs.select(F.col("window").alias("key"), "count", F.col("cost").alias("value"))
    total, vocabulary = words.where("count > 0").agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    known_words, seen, other_words = held_apart(words, HELD["word"])
    known_windows, cost, other_windows = held_apart(costs, HELD["window"])
    shared = spark.sparkContext.broadcast((known_words, seen, known_windows, cost))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words, seen, known_windows, cost = shared.value
        for batch in batches:
            for part in text.slices(batch, "text", SLICE_BYTES):
                found, n = Tokens(part.column("text")), part.num_rows
                at = _find(known_words, found.hashes.view(np.int64))
                count = np.where(at >= 0, seen[at], 0) if len(seen) else np.zeros(len(at))
                word, windows = _windows(*found.spelled())
                place = _find(known_windows, windows.view(np.int64))
                hit, rare = place >= 0, np.flatnonzero(place < 0)
                each = np.bincount(word[hit], cost[place[hit]], len(at)) if len(cost) else np.zeros(len(at))
                values = [(at >= 0) & (count > 0), np.where(at >= 0, np.log10(count + 0.1), 0), each]
                sums = [np.bincount(found.row, v[found.index], n) for v in values]
                yield pa.RecordBatch.from_arrays([
                    part.column("key"), pa.array(np.bincount(found.row, minlength=n)), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]),
                    _per_row(found, found.hashes, np.flatnonzero(at < 0), np.arange(len(at)), n), _per_row(found, windows, rare, word, n)], names)

    names = ["key", "n_tokens", "known", "base", "cost", "words", "windows"]
    kept = rows.select("key", "text")
    scored = kept.mapInArrow(score, f"key {kept.schema[0].dataType.simpleString()}, n_tokens bigint, known bigint, base double, cost double, words array<bigint>, windows array<bigint>")
    scored = staged(scored.withColumn("row", F.monotonically_increasing_id()), "ppm-scored")
    rare_words = scored.select("row", F.explode("words").alias("key")).join(words.where(other_words), "key").select(
        "row", (F.col("value") > 0).cast("bigint").alias("known"), F.log10(F.col("value") + 0.1).alias("base"), F.lit(0.0).alias("cost"))
    rare_windows = scored.select("row", F.explode("windows").alias("key")).join(costs.where(other_windows), "key").select(
        "row", F.lit(0).cast("bigint").alias("known"), F.lit(0.0).alias("base"), F.col("value").alias("cost"))
    rare = rare_words.union(rare_windows).groupBy("row").agg(*[F.sum(c).alias(f"rare_{c}") for c in ("known", "base", "cost")])
    known, base, cost = (F.col(c) + F.coalesce(f"rare_{c}", F.lit(0)) for c in ("known", "base", "cost"))
    scale = float(np.log10(total + 0.1 * (vocabulary + 1)))
    return scored.join(rare, "row", "left").select(
        F.col("key").alias(key), "n_tokens", known.alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        (base - F.col("n_tokens") * scale).alias("base_score"), cost.alias("score"))


def _per_row(found: Tokens, keys: np.ndarray, rare: np.ndarray, token: np.ndarray, rows: int) -> pa.Array:
    """For each row the ``rare`` ones of ``keys``, as often as their ``token`` occurs in it."""
    size = np.bincount(token[rare], minlength=len(found.keys))
    begin = np.append(0, np.cumsum(size))[:-1]  # ``token`` ascends, hence also over ``rare``
    order = np.argsort(found.row, kind="stable")
    index = found.index[order]
    many = size[index]
    ends = np.append(0, np.cumsum(many))
    at = np.arange(ends[-1]) + np.repeat(begin[index] - ends[:-1], many)
    return text.lists(keys[rare][at].view(np.int64), ends[np.searchsorted(found.row[order], np.arange(rows + 1))])
