"""Private spans against plain patterns, and words that give data away. All texts,
addresses and numbers are made up for the tests."""

import random
import re

from lakeload.llm.privacy import private_spans, protected, redact

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def plain(value):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, value):
            digits = "".join(c for c in m[0] if c in "0123456789")
            fine = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}
            if fine[kind]:
                yield kind, *m.span()


def test_patterns_equal_plain_search():
    rnd = random.Random(2)
    seen = set()
    for letters in ("a1.@-", "0 1-", "+12 ().", "1.2", "a@b.%é٣ 5"):
        for _ in range(4000):
            value = "".join(rnd.choice(letters) for _ in range(rnd.randint(0, 40)))
            found = [s[:3] for s in protected(value)]
            assert found == list(plain(value)), value
            seen |= {s[0] for s in found}
    assert seen == set(PATTERNS)
    for value in ("1" * 200_000, "a" * 200_000 + "@", "1." * 100_000, "+1 " * 60_000):
        protected(value)  # long runs take time in proportion to their length


def prose(rnd, n):
    return " ".join("".join(rnd.choice("abcdefgh") for _ in range(3)) for _ in range(n))


def test_words_that_reveal_a_value(spark):
    rnd = random.Random(4)
    told = [f"É {prose(rnd, 30)} Falcon {prose(rnd, 5)} kim.lee@example.org the {prose(rnd, 30)}" for _ in range(8)]
    hinted = ["We met FALCON there", "nothing the to see"]
    copies = [f"zebra {prose(rnd, 60)} jo@example.org"] * 50
    others = [f"É the {prose(rnd, 60)}" for _ in range(400)]
    rows = list(enumerate(told + hinted + copies + others))
    frame = spark.createDataFrame(rows, "doc_id int, text string").repartition(4)
    found = {r.doc_id: r for r in redact(private_spans(frame, keep_text=True)).collect()}
    assert len(found) == len(rows)
    for i, value in rows:
        words = [value[s.start:s.end].lower() for s in found[i].spans if s.kind in ("remove", "generalise")]
        assert words == (["falcon"] if i < 9 else [])
    assert found[8].sanitised == "We met  there" and "[email]" in found[0].sanitised and "kim" not in found[0].sanitised
    assert found[9].sanitised == "nothing the to see"


def test_odd_rows(spark):
    call = "call +1 (555) 010-9999 " + "x" * 300_000
    rows = [(1, None), (2, ""), (None, call), (3, call), (3, call), (4, "🙂 a@b.c 10.0.0.1"), (5, "@ 5 +")]
    frame = spark.createDataFrame([(k, t, 1, "r") for k, t in rows], "doc_id bigint, text string, spans int, row string")
    found = private_spans(frame)
    assert found.columns == ["doc_id", "row", "spans"]
    got = sorted([(r.doc_id, [tuple(s) for s in r.spans]) for r in found.collect()], key=str)
    phone = [("phone", 5, 22)]
    assert got == [(1, []), (2, []), (3, phone), (3, phone), (4, [("email", 2, 7), ("ip", 8, 16)]), (5, []), (None, phone)]
    assert private_spans(frame.limit(0)).count() == 0
    assert [r.sanitised for r in redact(private_spans(frame, keep_text=True).where("doc_id in (1, 4)")).orderBy("doc_id").collect()] == [None, "🙂 [email] [ip]"]
