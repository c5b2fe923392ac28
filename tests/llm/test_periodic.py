"""Periodic runs against a brute-force search. All texts are made up for the tests."""

import random

import pytest

from lakeload.llm.jobs import describe_runs
from lakeload.llm.periodic import periodic_runs


def runs_of(words, least, repeats):
    found = []
    for q in range(1, len(words) // repeats + 1):
        i = q
        while i < len(words):
            first = i
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            start, length = first - q, i - first + q
            part = words[start:i]
            smaller = any(part[p:] == part[:-p] for p in range(1, q))
            if length >= max(least, repeats * q) and not smaller:
                found.append((start, length, q))
            i += i == first
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up(rnd):
    letters, words = rnd.choice(["ab", "abc", "abcdefghijklmnop"]), []
    for _ in range(rnd.randint(0, 4)):
        unit = [rnd.choice(letters) for _ in range(rnd.choice([1, 2, 7, 8, 9, 16, 17, 33]))]
        words += unit * rnd.choice([1, 3, 4]) + unit[:rnd.randint(0, len(unit))]
    return words


@pytest.mark.parametrize(("least", "repeats"), [(24, 3), (5, 4), (0, 3)])
def test_runs_equal_brute_force(spark, least, repeats):
    rnd = random.Random(least)
    texts = [made_up(rnd) for _ in range(60)]
    frame = spark.createDataFrame([(i, "\t" + " \n".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    for r in periodic_runs(frame, least=least, repeats=repeats).collect():
        expected = runs_of(texts[r.doc_id], least, repeats)
        assert [tuple(x) for x in r.runs] == expected
        assert r.collapsed == collapsed(texts[r.doc_id], expected)


def test_odd_rows(spark):
    long = "lorem ipsum Lorem " * 20000
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, long), (None, long), (4, long), (5, "é " * 24 + "E"), (5, "x " * 23)]
    frame = spark.createDataFrame([(k, t, "kept", 7) for k, t in rows], "doc_id bigint, text string, row string, runs int")
    found = periodic_runs(frame)
    assert found.columns == ["doc_id", "text", "row", "runs", "collapsed"]
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()]
    whole = [(0, 60000, 3)]
    assert got == [(1, [], ""), (2, [], ""), (3, [], ""), (4, whole, "lorem ipsum Lorem"), (None, whole, "lorem ipsum Lorem"),
                   (4, whole, "lorem ipsum Lorem"), (5, [(0, 24, 1)], "é E"), (5, [], ("x " * 23).strip())]
    assert periodic_runs(frame.limit(0)).count() == 0
    with pytest.raises(ValueError):
        periodic_runs(frame, repeats=2)


def test_digests_name_the_run_with_most_repeats(spark):
    text = "a b " * 12 + "c " + "d " * 24 + "e " + "f " * 24
    row = describe_runs(spark.createDataFrame([(1, text), (2, None)], "doc_id int, text string")).orderBy("doc_id").collect()
    assert (row[0].n_runs, row[0].start, row[0].length, row[0].period, row[0].exponent_milli) == (3, 25, 24, 1, 24000)
    assert row[1].n_runs == 0 and row[1].start is None and row[1].runs_sha256 == row[1].collapsed_sha256
