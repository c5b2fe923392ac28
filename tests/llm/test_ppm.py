"""The language model against a plain one that holds all contexts in dictionaries.
All texts are made up for the test."""

import math
import random
from collections import Counter, defaultdict

import numpy as np

from lakeload.llm import ppm
from lakeload.llm.ppm import score_documents

LONGEST = 7


def spelled(words):
    """Each word with the last two bytes of the one before it, and a final empty word."""
    before = b"  "
    for word in [*words, b""]:
        yield before + b" " + word + b"\n"
        before = (b"  " + word)[-2:]


def histories(words):
    """What stands before and on each byte of the words: up to seven bytes, and
    before these the start or how far it is back."""
    for s in spelled(words):
        for i in range(3, len(s)):
            far = b" " if i == LONGEST else bytes([0x80 | min(i - 1, 0x7F)])
            yield s[:i + 1] if i < LONGEST else far + s[i + 1 - LONGEST:i + 1]


class Plain:
    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for words in texts:
            for h in histories(words):
                for n in range(len(h)):
                    self.after[h[len(h) - 1 - n:-1]][h[-1]] += 1

    def cost(self, h):
        total, excluded = 0.0, set()
        for n in range(len(h) - 1, -1, -1):
            after = self.after.get(h[len(h) - 1 - n:-1])
            if after is None:
                continue
            escape = len(after) / 2
            left = escape + sum(c - 0.5 for b, c in after.items() if b not in excluded)
            if h[-1] in after:
                return total + math.log10((after[h[-1]] - 0.5) / left)
            total += math.log10(escape / left)
            excluded = set(after)
        return total - math.log10(max(256 - len(excluded), 1))


def test_scores_equal_plain_model(spark):
    rnd = random.Random(6)
    word = lambda: "".join(rnd.choice("abcd") for _ in range(rnd.choice([1, 2, 3, 5, 9, 14])))
    texts = [" ".join(word() for _ in range(rnd.randint(0, 12))) for _ in range(120)] + ["xyz " * 3, None, "é" * 200]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    words = [(t or "").encode().split() for t in texts]
    model = Plain(words[:100])
    found = {r.doc_id: r.score for r in score_documents(frame, frame["doc_id"] < 100).collect()}
    for i, w in enumerate(words):
        assert math.isclose(found[i], sum(map(model.cost, histories(w))), rel_tol=1e-9), (i, texts[i])


def test_merged_counts_replace_their_lists():
    """Lists of counts are let go before they are summed, which bounds a task's memory."""
    held = [(np.array([5, 1, 9], np.uint64), np.array([1, 0, 2])), (np.array([9, 5], np.uint64), np.array([3, 4]))]
    keys, counts = ppm._merged(held)
    assert dict(zip(keys.tolist(), counts.tolist(), strict=True)) == {5: 5, 1: 0, 9: 5}
    assert held == []


def test_keys_are_found_in_any_order():
    table = np.array([2, 4, 8], np.int64)
    assert ppm._find(table, np.array([8, 3, 2, 9, 8, 4], np.int64)).tolist() == [2, -1, 0, -1, 2, 1]
    assert ppm._find(table[:0], np.array([8, 3], np.int64)).tolist() == [-1, -1]
