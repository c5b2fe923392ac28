"""Personal data, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Hiding these
is not enough if a project or a nickname stands beside the same address again and
again: whoever reads the word knows the address. So the corpus tells how strongly
each word reveals each protected value. With ``near`` of a word's ``total``
occurrences close to the value, and the value close to ``reach`` of all ``words``:

    information of the value       log(words / reach)
    shared with the word           log(near * words / (total * reach))
    disclosure                     the second as a share of the first

Words above a threshold are generalised or removed wherever they occur, also in
texts that don't hold the value itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm import text
from lakeload.llm.components import staged

KINDS = ("email", "ip", "card", "phone")
# Words on either side of a protected value that count as close to it.
NEAR = 50
# Different surroundings needed to judge a word beside a value. Surroundings
# that are copies of one another, as one of SIGNS signatures shows, count about once.
SURROUNDINGS = 3
SIGNS = 4
# Share of a value's information from which a word is generalised, and removed.
GENERALISE, REMOVE = 0.85, 0.95
# Bits of the filter that tells which words may matter (2**FILTER_BITS / 8 bytes).
# A full filter lets more words through to the joins, which decide.
FILTER_BITS = 25

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# No digit run is tried from its middle: a match from there would also start at its beginning.
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NO_DIGIT = re.compile(r"[^0-9]+")

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def _emails(value: str) -> Iterator[tuple[int, int]]:
    last = 0
    for domain in DOMAIN.finditer(value):
        start = domain.start()
        while start > last and value[start - 1] in LOCAL:
            start -= 1
        if start < domain.start():
            last = domain.end()
            yield start, last


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled) % 10 == 0


def _small(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255


def protected(value: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and plain form of all personal data, by kind, then start."""
    found = [("email", a, b, value[a:b].lower()) for a, b in _emails(value)] if "@" in value else []
    found += [("ip", *m.span(), m[0]) for m in IP.finditer(value) if all(map(_small, m[0].split(".")))]
    for m in CARD.finditer(value):
        digits = NO_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span(), digits))
    for m in PHONE.finditer(value) if "+" in value else ():
        digits = NO_DIGIT.sub("", m[0])
        if 9 <= len(digits) <= 15:
            found.append(("phone", *m.span(), digits))
    return found


def _places(found: text.Words) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends, in characters from the start of all texts."""
    characters = np.append(0, np.cumsum((found.data & 0xC0) != 0x80))
    return characters[found.starts], characters[found.ends]


def _surroundings(spans: list[tuple[str, int, int, str]], starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> list[dict]:
    """For each span of a text the words close to it, outside all spans."""
    inside = np.zeros(len(starts) + 1, np.int64)
    edges = [(np.searchsorted(ends, a, "right"), np.searchsorted(starts, b)) for _, a, b, _ in spans]
    for a, b in edges:
        inside[a] += 1
        inside[max(a, b)] -= 1
    free = np.flatnonzero(np.cumsum(inside[:-1]) == 0)
    out = []
    for (kind, _, _, plain), (a, b) in zip(spans, edges, strict=True):
        left, right = np.searchsorted(free, a), np.searchsorted(free, b)
        words = hashes[free[max(left - NEAR, 0):right + NEAR]]
        if len(words):
            threes = text.mix(text.mix(text.mix(words[:-2]) + words[1:-1]) + words[2:]) if len(words) > 2 else words
            whole = xxhash.xxh3_64_intdigest(words.tobytes())
            out.append({"value": xxhash.xxh3_64_intdigest(f"{kind}:{plain}".encode()), "whole": whole, "signs": [text.mix(threes + np.uint64(k)).min() for k in range(SIGNS)], "words": words.view(np.int64)})
    return out


def _signed(numbers: list[int]) -> pa.Array:
    return pa.array(np.array(numbers, np.uint64).view(np.int64))


def _look(values: pa.Array) -> list[pa.Array]:
    """Protected spans, their surroundings and the number of words of each text."""
    found = text.Words(values, text.ALPHANUMERIC)
    raw, offsets = text.buffers(values)
    telling = np.append(0, np.cumsum((raw == 64) | ((raw >= 48) & (raw < 58))))[offsets]
    hashes = starts = ends = None
    spans, beside, edges = [], [], [0]
    for row in range(len(values)):
        mine = protected(values[row].as_py()) if telling[row + 1] > telling[row] else []
        if mine:
            if hashes is None:
                hashes, (starts, ends) = found.hashes(), _places(found)
                characters = np.append(0, np.cumsum((raw & 0xC0) != 0x80))[offsets]
            words = slice(found.first[row], found.first[row + 1])
            beside += _surroundings(mine, starts[words] - characters[row], ends[words] - characters[row], hashes[words])
        spans.append([{"kind": k, "start": a, "end": b} for k, a, b, _ in mine])
        edges.append(len(beside))
    words = text.lists(np.concatenate([np.zeros(0, np.int64), *[x["words"] for x in beside]]), np.append(0, np.cumsum([len(x["words"]) for x in beside])))
    signs = text.lists(np.array([x["signs"] for x in beside], np.uint64).ravel().view(np.int64), SIGNS * np.arange(len(beside) + 1))
    close = pa.StructArray.from_arrays([*[_signed([x[k] for x in beside]) for k in ("value", "whole")], signs, words], ["value", "whole", "signs", "words"])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    return [pa.array(spans, kind), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), close), pa.array(np.diff(found.first))]


def word_filter(words: DataFrame) -> np.ndarray:
    """Bits that are set for every ``word`` (a hash) of the table."""
    bit = F.shiftrightunsigned("word", 64 - FILTER_BITS)
    parts = words.groupBy(F.shiftright(bit, 5).alias("part")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(word, {64 - FILTER_BITS}) & 31))")).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    bits[parts.column("part").to_numpy()] = parts.column("bits").to_numpy().astype(np.uint32)
    return bits


def _passing(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return np.flatnonzero((bits[at >> 5] >> (at & 31).astype(np.uint32)) & np.uint32(1))


def occurrences(docs: DataFrame, column: str, words: DataFrame) -> DataFrame:
    """How often each ``word`` of a table, and maybe some others, occurs in all texts."""
    bits = docs.sparkSession.sparkContext.broadcast(word_filter(words))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch, "text"):
                hashes = text.Words(part.column("text"), text.ALPHANUMERIC).hashes()
                word, total = np.unique(hashes[_passing(bits.value, hashes)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(total)], ["word", "total"])

    return docs.select(F.col(column).alias("text")).mapInArrow(count, "word bigint, total bigint").groupBy("word").agg(F.sum("total").alias("total"))


def _alike(places: DataFrame) -> DataFrame:
    """``alike`` for each place of a value: the least of those that share a signature."""
    signs = places.select("value", "whole", F.posexplode("signs").alias("k", "sign"))
    first = signs.groupBy("value", "k", "sign").agg(F.min("whole").alias("first"))
    return signs.join(first, ["value", "k", "sign"]).groupBy("value", "whole").agg(F.min("first").alias("alike"))


def disclosing_words(docs: DataFrame, column: str, looked: DataFrame) -> DataFrame:
    """``word`` (a hash) and ``disclosure`` of the words that reveal a protected value."""
    beside = looked.select(F.explode("beside").alias("b")).select("b.*")
    # Copies of one place are counted, but taken apart into words only once.
    places = staged(beside.groupBy("value", "whole").agg(F.count("*").alias("copies"), F.first("signs").alias("signs"), F.first("words").alias("words")), "places")
    reach = places.groupBy("value").agg(F.sum(F.col("copies") * F.size("words")).alias("reach"))
    alike = places.join(_alike(places), ["value", "whole"])
    each = alike.select("value", "alike", "copies", F.explode("words").alias("word")).groupBy("value", "word", "alike").agg(F.sum("copies").alias("near"), F.count("*").alias("n"))
    pairs = each.groupBy("value", "word").agg(F.sum("near").alias("near"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares"))
    pairs = staged(pairs.where(F.col("n") * F.col("n") >= SURROUNDINGS * F.col("squares")).select("value", "word", "near"), "pairs")
    words = looked.agg(F.sum("n_words")).first()[0] or 0
    known = pairs.join(occurrences(docs, column, pairs), "word").join(reach, "value").where(F.col("reach") < words)
    share = 1 - F.log(F.greatest(F.col("total") / F.col("near"), F.lit(1.0))) / F.log(words / F.col("reach"))
    return known.groupBy("word").agg(F.max(share).alias("disclosure")).where(F.col("disclosure") >= GENERALISE)


def _same_text(column: str | Column) -> list[Column]:
    value = F.coalesce(F.col(column), F.lit(""))
    return [F.xxhash64(value).alias("text_a"), F.xxhash64(value, F.lit(1)).alias("text_b")]


def _hits(docs: DataFrame, column: str, words: DataFrame) -> DataFrame:
    """The spans (``more``) of disclosing ``words`` in each different text that has any."""
    bits = docs.sparkSession.sparkContext.broadcast(word_filter(words))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch, "text"):
                found = text.Words(part.column("text"), text.ALPHANUMERIC)
                hashes = found.hashes()
                at = _passing(bits.value, hashes)
                row, (starts, ends) = found.rows()[at], _places(found)
                raw, offsets = text.buffers(part.column("text"))
                before = np.append(0, np.cumsum((raw & 0xC0) != 0x80))[offsets][row]
                columns = [part.column("text_a").take(pa.array(row)), part.column("text_b").take(pa.array(row))]
                columns += [pa.array(x) for x in (hashes[at].view(np.int64), starts[at] - before, ends[at] - before)]
                yield pa.RecordBatch.from_arrays(columns, ["text_a", "text_b", "word", "start", "end"])

    rows = docs.select(*_same_text(column), F.col(column).alias("text")).mapInArrow(find, "text_a bigint, text_b bigint, word bigint, start bigint, end bigint")
    kind = F.when(F.col("disclosure") >= REMOVE, "remove").otherwise("generalise").alias("kind")
    return rows.join(words, "word").groupBy("text_a", "text_b").agg(F.array_sort(F.collect_set(F.struct(kind, "start", "end"))).alias("more"))


def private_spans(docs: DataFrame, column: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``spans`` (``kind``, ``start``, ``end`` in characters) of all private parts.

    Kinds are ``email``, ``ip``, ``card``, ``phone``, then ``generalise`` and
    ``remove`` for words that reveal such data; spans come by kind, then start,
    and those of different kinds may overlap. Words are compared without regard
    to the case of A-Z. NULL, empty and harmless texts have no spans. Other
    columns pass through, the text itself only if ``keep_text``; a column named
    ``spans`` is replaced.
    """
    inner = f"spans {SPANS}, beside array<struct<value:bigint,whole:bigint,signs:array<bigint>,words:array<bigint>>>, n_words bigint"
    names = [c for c in docs.columns if c.lower() != "spans" and (keep_text or c != column)]
    given = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row") if names else F.lit(None).alias("row"), *_same_text(column), F.col(column).alias("text"))
    looked = staged(text.with_columns(given, "text", inner, _look, keep_text=False), "protected")
    words = staged(disclosing_words(docs, column, looked), "disclosing")
    if not words.isEmpty():
        more = staged(_hits(docs, column, words), "disclosed")
        looked = looked.join(more, ["text_a", "text_b"], "left").withColumn("spans", F.concat("spans", F.coalesce("more", F.array().cast(SPANS))))
    return looked.select(*(["row.*"] if names else []), "spans")


def redact(found: DataFrame, column: str = "text", to: str = "sanitised") -> DataFrame:
    """Write the texts with private ``spans`` replaced: personal data by its kind in
    brackets, generalised words by ``[number]``, ``[name]`` (capitalised) or ``[word]``,
    removed ones by nothing. Of overlapping spans the first, then longest counts."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value, spans in zip(batch.column(column).to_pylist(), batch.column("spans").to_pylist(), strict=True):
                parts, last = [], 0
                for s in sorted(spans or [], key=lambda s: (s["start"], -s["end"])):
                    if s["start"] >= last:
                        parts += [value[last:s["start"]], _instead(s["kind"], value[s["start"]:s["end"]])]
                        last = s["end"]
                out.append(None if value is None else "".join(parts) + value[last:])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.string())], [*batch.schema.names, to])

    given = found.drop(to)
    return given.mapInArrow(write, given.withColumn(to, F.lit(None).cast("string")).schema)


def _instead(kind: str, word: str) -> str:
    if kind == "remove":
        return ""
    if kind != "generalise":
        return f"[{kind}]"
    return "[number]" if word.isdigit() else "[name]" if word[:1].isupper() else "[word]"
