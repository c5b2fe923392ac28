"""Toxicity scores by weak supervision.

Many weak voters look at each labelled text: small lexicons of words and word
beginnings, and patterns such as shouting. A generative model estimates from
their votes alone how accurate each voter is and which of them repeat one
another, and gives every text a probability of being toxic. A linear classifier
learns these probabilities from the lexicon terms and scores whole corpora.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm import text
from lakeload.llm.components import staged

# Labelled rows to learn from, which also bounds the lexicon.
MAX_ROWS = 20_000
# Signatures of a text, how many of them copies must share in a row to be compared,
# and which part of all they must share to count as copies.
SIGNS, BAND, ALIKE = 24, 4, 0.7
# Evidence (log-likelihood ratio) that a term marks toxic texts, on top of twice
# the logarithm of the labelled rows: more rows bring more terms, of which some
# look telling by chance.
MIN_EVIDENCE = 6.0
# Share of a term's texts that must be toxic, lest it mark the topic or length
# of toxic texts instead.
MIN_PRECISION = 0.8
# Lexicon terms are whole words (0) and beginnings of this many bytes.
BEGINNINGS = (0, 4, 5, 6, 7)
# Lexicon voters per kind of term.
SPLITS = 6


def _terms(found: text.Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed terms of all words, kind by kind, with the row of each."""
    row, size = found.rows(), found.ends - found.starts
    for kind in BEGINNINGS:
        if kind:
            longer = size > kind
            keys, rows = found.prefixes(kind)[longer], row[longer]
        else:
            keys, rows = found.hashes(), row
        yield text.mix(keys) & ~np.uint64(7) | np.uint64(kind), rows


def _patterns(values: pa.Array) -> np.ndarray:
    """Votes of the pattern voters: mostly capitals, and strings of !."""
    raw, offsets = text.buffers(values)
    sums = [np.concatenate([[0], np.cumsum(x)])[offsets] for x in ((raw >= 65) & (raw < 91), (raw >= 97) & (raw < 123), np.append(raw[1:] == 33, False)[:len(raw)] & (raw == 33))]
    capital, small, shout = (np.diff(x) for x in sums)
    return np.stack([(capital > 10) & (capital > small), shout > 2], axis=1)


def _known(table: np.ndarray, found: text.Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, term number) pairs of the terms in the sorted table."""
    rows, terms = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for keys, row in _terms(found):
        at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
        hit = table[at] == keys
        rows.append(row[hit])
        terms.append(at[hit])
    pairs = np.unique(np.concatenate(rows) * len(table) + np.concatenate(terms))
    return pairs // len(table), pairs % len(table)


def _signatures(found: text.Words) -> np.ndarray:
    """SIGNS smallest hashes of three words in a row for each text (rows). Texts of
    fewer words are one run; copies have equal signatures whatever stands beside them."""
    first, size = found.first[:-1], np.diff(found.first)
    words = np.append(found.hashes(), np.zeros(2, np.uint64))
    last = np.repeat(found.first[1:], size)
    at = np.arange(len(last))
    second, third = (np.where(at + k < last, words[k:len(at) + k], np.uint64(0)) for k in (1, 2))
    threes = text.mix(text.mix(text.mix(words[:-2]) + second) + third)
    kept = (at + 2 < last) | (at == np.repeat(first, size))
    threes, row = threes[kept], found.rows()[kept]
    out = np.zeros((len(size), SIGNS), np.uint64)
    starts = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else row
    for k in range(SIGNS if len(row) else 0):
        out[row[starts], k] = np.minimum.reduceat(text.mix(threes ^ text.mix(np.array([k], np.uint64))), starts)
    return out


def without_copies(fit: DataFrame) -> DataFrame:
    """``fit`` without rows whose three-word runs are mostly those of a row with a
    smaller key; left in, a toxic text that occurs many times would make all its
    words look toxic. Rows that merely share a phrase stay."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch, "text"):
                signs = _signatures(text.Words(part.column("text"), text.ALPHANUMERIC))
                yield pa.RecordBatch.from_arrays([part.column("key"), text.lists(signs.ravel().view(np.int64), SIGNS * np.arange(len(signs) + 1))], ["key", "signs"])

    signs = staged(fit.select("key", "text").mapInArrow(sign, "key bigint, signs array<bigint>"), "signatures")
    bands = F.array(*[F.xxhash64(F.lit(k), F.slice("signs", k + 1, BAND)) for k in range(0, SIGNS, BAND)])
    rows = signs.select("key", "signs", F.explode(bands).alias("band"))
    first = rows.groupBy("band").agg(F.min(F.struct("key", "signs")).alias("first"))
    alike = F.aggregate(F.zip_with("signs", "first.signs", lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, x: n + x)
    copies = rows.join(first, "band").where((F.col("key") > F.col("first.key")) & (alike >= ALIKE * SIGNS)).select("key").distinct()
    return fit.join(copies, "key", "left_anti")


def _share(seen: Column, expected: Column) -> Column:
    return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)


def lexicon(fit: DataFrame) -> np.ndarray:
    """Terms that mark the toxic rows of ``fit`` (``text``, ``label``), sorted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch, "text"):
                found, label = text.Words(part.column("text"), text.ALPHANUMERIC), part.column("label").to_numpy()
                for keys, row in _terms(found):
                    order = np.lexsort((row, keys))
                    keys, row = keys[order], row[order]
                    new = np.ones(len(keys), bool)
                    new[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
                    keys, index = np.unique(keys[new], return_inverse=True)
                    toxic = np.bincount(index, label[row[new]], len(keys)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.bincount(index, minlength=len(keys))), pa.array(toxic)], ["term", "rows", "toxic"])

    n, t = fit.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < t < n:
        return np.zeros(0, np.uint64)
    counts = fit.select("text", "label").mapInArrow(count, "term bigint, rows bigint, toxic bigint").groupBy("term").agg(F.sum("rows").alias("rows"), F.sum("toxic").alias("toxic"))
    rows, toxic = F.col("rows"), F.col("toxic")
    evidence = 2 * (_share(toxic, rows * t / n) + _share(rows - toxic, rows * (n - t) / n) + _share(t - toxic, (n - rows) * t / n) + _share(n - t - rows + toxic, (n - rows) * (n - t) / n))
    kept = counts.where(toxic >= MIN_PRECISION * (rows + 2)).withColumn("evidence", evidence).where(F.col("evidence") >= MIN_EVIDENCE + 2 * float(np.log(n)))
    return np.sort(kept.select("term").toArrow().column("term").to_numpy().view(np.uint64))


def label_model(votes: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of being toxic for each row of ``votes`` (rows x voters,
    true where a voter calls a text toxic).

    Expectation maximisation over the voters' true and false alarm rates. A
    voter that agrees with others beyond what the classes explain counts for
    less, so that one piece of evidence seen by several voters counts once. A
    voter that doesn't call abstains; only the silence of all speaks for clean.
    """
    votes = votes[:, votes.any(axis=0)].astype(float)
    votes = np.column_stack([votes, votes.sum(axis=1) == 0])
    toxic = 0.95 - 0.9 * votes[:, -1]
    for _ in range(rounds):
        share = np.clip(toxic.mean(), 1e-3, 1 - 1e-3)
        rates = [(votes.T @ w + 0.5) / (w.sum() + 1) for w in (toxic, 1 - toxic)]
        rest = votes - np.outer(toxic, rates[0]) - np.outer(1 - toxic, rates[1])
        spread = np.sqrt((rest ** 2).sum(axis=0)) + 1e-9
        correlation = np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(correlation, 1)
        weight = 1 / correlation.sum(axis=1)
        odds = np.log(share / (1 - share)) + votes @ (weight * np.log(rates[0] / rates[1]))
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - toxic).max() < 1e-4:
            break
        toxic = new
    return toxic


def linear_classifier(rows: np.ndarray, terms: np.ndarray, target: np.ndarray, size: int, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model of ``target`` on the terms present."""
    weights, bias = np.zeros(size), -2.0
    speed, scale = np.zeros(size + 1), np.zeros(size + 1)
    for turn in range(1, rounds + 1):
        miss = 1 / (1 + np.exp(-(bias + np.bincount(rows, weights[terms], len(target))))) - target
        slope = np.append(np.bincount(terms, miss[rows], size) + 0.1 * weights, miss.sum())
        speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope ** 2
        step = 0.1 * (speed / (1 - 0.9 ** turn)) / (np.sqrt(scale / (1 - 0.99 ** turn)) + 1e-8)
        weights, bias = weights - step[:-1], bias - step[-1]
    return weights, float(bias)


def toxicity_scores(docs: DataFrame, labels: DataFrame, key: str = "doc_id", column: str = "text", label: str = "toxic") -> DataFrame:
    """Add ``toxicity`` (0 to 1, higher: likelier toxic) to every row of ``docs``.

    ``labels`` (``key``, ``label`` 0 or 1) marks texts to learn from; rows with
    NULLs are ignored, and beyond MAX_ROWS a hashed sample of about that size is
    used. Only the texts are scored, all of them whole; NULL and empty texts
    get the score of a text without any known term. Labels of one kind only
    teach nothing: every score is then 0. Other columns pass through; a column
    named ``toxicity`` is replaced.
    """
    spark = docs.sparkSession
    usable = labels.select(F.col(key).cast("bigint").alias("key"), F.col(label).cast("int").alias("label")).where("key IS NOT NULL AND label IN (0, 1)")
    share = MAX_ROWS / max(usable.count(), 1)
    sample = usable.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(min(share, 1) * 1_000_000))
    fit = docs.select(F.col(key).cast("bigint").alias("key"), F.col(column).alias("text")).join(F.broadcast(sample), "key")
    fit = staged(without_copies(staged(fit, "labelled")), "distinct-labelled")
    table = lexicon(fit)
    names = [c for c in docs.columns if c != "toxicity"]
    if not len(table):
        return docs.select(*[F.col(f"`{c}`") for c in names], F.lit(0.0).alias("toxicity"))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch, "text"):
                row, term = _known(table, text.Words(part.column("text"), text.ALPHANUMERIC))
                ends = np.searchsorted(row, np.arange(part.num_rows + 1))
                yield pa.RecordBatch.from_arrays([text.lists(term, ends), text.lists(_patterns(part.column("text")).ravel(), 2 * np.arange(part.num_rows + 1))], ["terms", "patterns"])

    seen = fit.select("text").mapInArrow(look, "terms array<bigint>, patterns array<boolean>").toArrow()
    terms = seen.column("terms").combine_chunks()
    rows, flat = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy()), terms.flatten().to_numpy()
    kinds = np.unique(table & np.uint64(7), return_inverse=True)[1]
    voter = kinds * SPLITS + ((table >> np.uint64(3)) % np.uint64(SPLITS)).astype(np.int64)
    votes = np.zeros((len(terms), len(BEGINNINGS) * SPLITS), bool)
    votes[rows, voter[flat]] = True
    patterns = seen.column("patterns").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, 2)
    toxic = label_model(np.concatenate([votes, patterns], axis=1))
    weights, bias = linear_classifier(rows, flat, toxic, len(table))
    model = spark.sparkContext.broadcast((table, weights, bias))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, weights, bias = model.value
        for batch in batches:
            for part in text.slices(batch, "text"):
                row, term = _known(table, text.Words(part.column("text"), text.ALPHANUMERIC))
                odds = bias + np.bincount(row, weights[term], part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))], ["row", "toxicity"])

    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col(column).alias("text"))
    return packed.mapInArrow(score, packed.select("row").withColumn("toxicity", F.lit(0.0)).schema).select("row.*", "toxicity")
