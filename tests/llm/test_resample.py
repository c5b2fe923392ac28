"""Importance resampling against a plain version. All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from lakeload.llm.resample import resample


def terms(value):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in value or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    both = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(f.encode()) % 10000 for f in both]


def expected(docs, target, percent, least):
    s, t = (Counter(b for _, value in rows for b in terms(value)[1]) for rows in (docs, target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    rows = []
    for number, (key, value) in enumerate(docs):
        n, buckets = terms(value)
        weight = sum(map(gain, buckets)) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows.append([key, n, len(buckets), weight, score, number])
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    rank = {r[5]: k + 1 for k, r in enumerate(able[:len(able) * percent // 100])}
    return sorted(((*r[:5], rank.get(r[5])) for r in rows), key=str)


def found(frame, target, **how):
    names = ["id", "n_words", "n_features", "weight", "score", "rank"]
    return sorted((tuple(r) for r in resample(frame, target, **how).select(*names).collect()), key=str)


def test_equals_plain_version(spark):
    rnd = random.Random(5)
    word = lambda: rnd.choice(["", "Über", "x" * 70, "a", "7"]) + "".join(rnd.choice("abcDE") for _ in range(rnd.randint(1, 3)))
    docs = [(i, " ".join(word() for _ in range(rnd.randint(0, 40)))) for i in range(-200, 200)]
    docs += [(1000, None), (1001, ""), (1002, "?!"), (None, "one two three " * 10), (1003, "ab " * 30000)]
    target = [(i, " ".join("a" + word() for _ in range(9))) for i in range(50)]
    frame = spark.createDataFrame([(k, v, 1, "s") for k, v in docs], "doc_id bigint, text string, rank int, row string").repartition(3)
    goal = spark.createDataFrame(target, "item_id int, text string")
    for percent, least in ((25, 20), (100, 0), (0, 20)):
        assert found(frame, goal, percent=percent, least_words=least) == expected(docs, target, percent, least)
    assert found(frame.limit(0), goal) == []
    assert len(found(frame, goal.limit(0))) == len(docs)


def test_repeated_rows_are_drawn_one_by_one(spark):
    rows = [(5, "one two three")] * 10 + [(None, "one two three")] * 10
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = found(frame, frame, percent=35, least_words=3)
    assert sorted(r[5] for r in got if r[5]) == list(range(1, 8)) and len(got) == 20
