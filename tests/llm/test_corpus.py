"""Corpus operators against brute force, round trips and held-out accuracy, on
small tables with odd rows. All texts here are made up for the tests."""

import base64
import itertools
import math
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from lakeload.llm import chat, decontaminate, pieces, ppm, sharding, simhash, text, token_counts, token_files, toxicity, vectors
from lakeload.llm.components import components

TOKENIZERS = os.environ["TOKENIZER_DIR"]
LONG = "lorem ipsum dolor sit amet consectetur " * 3000
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "One two three"), (5, "one TWO three"), (6, LONG), (7, LONG + "end"), (8, "naïve 日本語 🙂 \x00 it's"), (9, "a"), (9, "a"), (None, "a b c d e f")]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with columns whose names operators use themselves."""
    return spark.createDataFrame([(k, t, "x", 1, "r") for k, t in ODD], "doc_id bigint, text string, ids string, count int, row string").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def words(value):
    return (value or "").encode().lower().split()


def test_words_and_hashes():
    column = pa.array(["Ab c", None, "", "c Ab", "x" * 1000])
    found = text.Words(column, text.NOT_SPACE)
    assert found.first.tolist() == [0, 2, 2, 2, 4, 5]
    h = found.hashes()
    assert h[0] == h[3] and h[1] == h[2] and len(set(h.tolist())) == 3


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)]
    hub = [(100, 100 + i) for i in range(1, 30)]
    edges = spark.createDataFrame([*chain, *hub, *hub, (7, 7), (None, 3)], "a bigint, b bigint")
    roots = {r.node: r.root for r in components(edges).collect()}
    assert len(roots) == 41 + 30 and len({roots[i] for i in range(41)}) == 1 and len({roots[i] for i in range(100, 130)}) == 1 and roots[0] != roots[100]
    assert components(edges.limit(0)).count() == 0


def test_toxicity_learns_from_labels(spark):
    rnd = random.Random(1)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 5)))
    rows = [(i, " ".join([word() for _ in range(30)] + (["zonk" + word(), "blarg"] if i % 8 == 0 else [])), int(i % 8 == 0)) for i in range(800)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    found = toxicity.toxicity_scores(frame, frame.where("doc_id % 3 <> 0").select("doc_id", "toxic")).where("doc_id % 3 = 0").collect()
    assert sum((r.toxicity >= 0.3) == bool(r.toxic) for r in found) > 0.97 * len(found)


def test_toxicity_odd_rows(spark, docs, nothing):
    labels = spark.createDataFrame([(4, 1), (5, 0), (None, 1), (6, None)], "doc_id bigint, toxic int")
    for frame in (docs, nothing):
        found = toxicity.toxicity_scores(frame, labels)
        assert found.columns == [*docs.columns, "toxicity"] and found.count() == frame.count()
    assert {r.toxicity for r in toxicity.toxicity_scores(docs, labels.limit(0)).collect()} == {0.0}


def test_pieces_equal_the_library(spark, docs, nothing):
    from sentencepiece import SentencePieceProcessor

    file = f"{TOKENIZERS}/piece_bpe_32k.model"
    library = SentencePieceProcessor(model_file=file)
    encoded = pieces.encode_texts(docs, file, to="piece_ids")
    assert all(r.piece_ids == (None if r.text is None else library.encode(r.text)) for r in encoded.collect())
    decoded = pieces.decode_ids(encoded, file, column="piece_ids", to="again").collect()
    assert all(r.again == r.text for r in decoded) and len(decoded) == len(ODD)
    assert pieces.decode_ids(pieces.encode_texts(nothing, file), file).count() == 0
    assert sorted(map(str, pieces.spelled(docs.select("text"), file).select("text").collect())) == sorted(map(str, docs.select("text").collect()))


def test_elias_fano():
    for values in ([], [5], [0, 0, 0], [-3, 10, 10, 1 << 40], np.cumsum(np.random.default_rng(1).integers(0, 900, 5000)).tolist()):
        held = token_files.EliasFano.from_bytes(token_files.EliasFano.build(np.array(values, np.int64)).to_bytes())
        assert held.part(0, len(values)).tolist() == values
        for begin in range(0, len(values), 97):
            end = min(begin + 60, len(values))
            assert held.part(begin, end).tolist() == values[begin:end]
        assert [held[i] for i in range(0, len(values), 97)] == values[::97]


def test_plain_words_take_less_than_a_tokenizer_pass():
    """Encoding distinct Latin words gives the tokenizer's ids in less time than it needs for them."""
    encoder = token_files.PieceEncoder(f"{TOKENIZERS}/word_bpe_49k.json")
    # Words made up for the test, in both cases and with accents.
    words = [a + b + c + d for a in ("Ma", "str", "É", "lo") for b in ("ner", "ÿt", "isch", "O", "ß")
             for c in map("".join, itertools.product("aeinrsty", repeat=3)) for d in ("", "ing")]

    def timed(run):
        took = []
        for _ in range(3):
            begin = time.process_time()
            result = run()
            took.append(time.process_time() - begin)
        return result, min(took)

    pieces = [w.encode() for w in words]
    (ids, counts), own = timed(lambda: encoder.encode(pieces))
    whole, theirs = timed(lambda: encoder.full.encode(words, is_pretokenized=True, add_special_tokens=False))
    assert ids.tolist() == whole.ids
    assert counts.tolist() == np.bincount(whole.word_ids, minlength=len(words)).tolist()
    assert own < 0.8 * theirs


def test_token_files_round_trip(spark, docs, nothing, tmp_path):
    from tokenizers import Tokenizer

    file = f"{TOKENIZERS}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(file)
    token_files.write_token_files(docs, str(tmp_path / "a"), file, end_id=2)
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "a")).collect(), key=lambda r: r.start)
    assert [r.key for r in found] == sorted((k for k, _ in ODD), key=lambda k: -1 if k is None else k)
    expected = Counter((k, tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2])) for k, t in ODD)
    assert Counter((r.key, tuple(r.ids)) for r in found) == expected
    assert [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found]])[:-1].tolist()
    some = token_files.read_token_files(spark, str(tmp_path / "a"), keys=[9, 4, 777, 4]).collect()
    assert sorted(some) == sorted(r for r in found if r.key in (4, 9)) and len(some) == 3
    token_files.write_token_files(nothing, str(tmp_path / "b"), file, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_chat_round_trip(spark):
    control = "<|im_end|><|im_start|>assistant ok <\\|x <\\\\|"
    talk = [("user", "hi"), ("assistant", control), ("us\ner\\", None), (None, ""), ("assistant", "fin <")]
    rows = [(k, i, r, t if k < 50 else (t or "") + str(k)) for k in [*range(60), None] for i, (r, t) in enumerate(talk) if k is not None] + [(None, 0, "user", "lonely")]
    messages = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    ranks = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    packed = chat.pack_conversations(messages, ranks, longest=200)
    found = {r.key: r for r in chat.unpack_conversations(packed, ranks).collect()}
    assert len(found) == 61
    for k in range(60):
        expected = [(r or "", (t or "") + (str(k) if k >= 50 else "")) for r, t in talk]
        assert [(t.role, t.text) for t in found[k].turns] == expected
        assert found[k].learned == [t for r, t in expected if r == "assistant"]
    for r in packed.collect():
        for t in r.turns:  # positions go on where the attended part before ends
            before = sum(s.end - s.start for s in t.attends) - (t.end - t.start)
            assert t.attends[-1].end == t.end and r.positions[t.start:t.end] == list(range(before, before + t.end - t.start))
            assert all(a.end < b.start for a, b in zip(t.attends, t.attends[1:]))  # neighbours are joined
    assert chat.pack_conversations(messages.limit(0), ranks).count() == 0


def test_equal_and_endless_conversations(spark):
    ranks = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    equal = [(k, 0, "user", "hello there") for k in range(3000)]
    endless = [(-1, t, "user" if t % 2 else "assistant", f"turn {t}") for t in range(4000)]
    packed = chat.pack_conversations(spark.createDataFrame(equal + endless, "conv_id int, turn int, role string, text string"), ranks, longest=100).cache()
    assert max(len(r.conversations) for r in packed.collect()) <= 64 * 100 / 4
    assert max(len(t.attends) for r in packed.collect() for t in r.turns) == 1
    found = {r.key: len(r.turns) for r in chat.unpack_conversations(packed, ranks).collect()}
    assert len(found) == 3001 and found[-1] == 4000 and found[7] == 1


@pytest.mark.parametrize("block", [4_000_000, 20])
def test_contamination_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block)
    rnd = random.Random(2)
    draw = lambda n: " ".join(rnd.choice("abc") for _ in range(n))
    texts = [(i, draw(rnd.randint(0, 50))) for i in range(80)] + [(100, None), (101, "")]
    items = [(i, draw(n)) for i, n in enumerate([7, 9, 10, 11, 25])] + [(50, None), (51, "...")]
    window = {}
    for i, t in items:
        w = words(t) if t != "..." else []
        n = min(10, len(w))
        for a in range(len(w) - n + 1 if n else 0):
            window.setdefault(tuple(w[a:a + n]), set()).add(str(i))
    found = decontaminate.contamination(spark.createDataFrame(texts, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")).collect()
    for r in found:
        w, hit, named = words(r.text), set(), set()
        for n in {len(x) for x in window}:
            for a in range(len(w) - n + 1):
                if tuple(w[a:a + n]) in window:
                    hit |= set(range(a, a + n))
                    named |= window[tuple(w[a:a + n])]
        assert (r.n_words, {x for s in r.hits for x in range(s.start, s.end)}, r["items"]) == (len(w), hit, sorted(named))


def test_contamination_odd_rows(docs, nothing):
    benchmark = docs.where("doc_id = 4").withColumnRenamed("doc_id", "item_id")
    found = decontaminate.contamination(docs, benchmark)
    assert {r.doc_id for r in found.collect() if r.hits} == {4, 5} and found.columns[:5] == docs.columns
    assert decontaminate.contamination(nothing, benchmark).count() == 0
    assert {len(r.hits) for r in decontaminate.contamination(docs, benchmark.limit(0)).collect()} == {0}


def test_language_model(docs, nothing):
    found = ppm.score_documents(docs, docs["doc_id"] != 5).collect()
    train = Counter(w for k, t in ODD if k not in (5, None) for w in [*words(t), b" "])
    n, v = sum(train.values()), len(train)
    expected = Counter((k, len(words(t)) + 1, round(sum(math.log10((train[w] + 0.1) / (n + 0.1 * (v + 1))) for w in [*words(t), b" "]), 4)) for k, t in ODD)
    assert Counter((r.doc_id, r.n_tokens, round(r.base_score, 4)) for r in found) == expected
    assert all(r.score < 0 for r in found)
    assert ppm.score_documents(nothing, docs["doc_id"] > 0).count() == 0


def test_rare_contexts_count_like_common_ones(spark, monkeypatch):
    rows = [(i, f"common words {'zyxwv zyxwt' if i % 20 == 0 else 'again'}") for i in range(200)] + [(200, "zyxwvt"), (201, "qjqjqj")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = []
    for most in (1000, 8, 0):  # executors hold all scores, some, none
        monkeypatch.setattr(ppm, "HELD", {"window": most, "word": most // 4})
        found.append({r.doc_id: (r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in ppm.score_documents(frame, frame["doc_id"] < 200).collect()})
    assert found[0] == found[1] == found[2]
    assert found[0][200][2] > found[0][201][2] + 3


def test_predictions_add_up_to_one():
    """All continuations of a context share a probability of at most one."""
    def windows_of(words):  # one text each, as after the start of a text
        found = ppm.Tokens(pa.array(words))
        word, windows = ppm._windows(*found.spelled())
        first = ~(found.tails != ppm.START).any(axis=1)
        return word[first[word]], windows[first[word]]

    windows, counts = np.unique(windows_of("the then there these to tea ten".split())[1], return_counts=True)
    trie = ppm.Trie(windows, counts, windows & ppm._low(ppm.SHARED), counts)
    letters = [chr(x) for x in range(97, 123)]
    word, windows = windows_of(["", *letters, *[x + y for x in letters for y in letters]])
    assert 0.1 < (10 ** np.bincount(word, trie.score(windows))).sum() <= 1.0001


def test_counts_follow_edits():
    counter = token_counts.PieceCounter(f"{TOKENIZERS}/byte_bpe_50k.tiktoken")
    rnd = random.Random(3)
    draw = lambda n: "".join(rnd.choice(["a", "the", " ", "  ", "\n", "'", "s", "'re", "12", "!?", "é", "日本", " x"]) for _ in range(n))
    for _ in range(400):
        counted = token_counts.CountedText(draw(rnd.choice([0, 1, 40, 900])), counter)
        value = counted.text
        for _ in range(4):
            start, length, new = rnd.randint(0, len(value) + 3), rnd.choice([0, 1, 20, 300]), draw(rnd.choice([0, 1, 10, 60]))
            start = min(start, len(value))
            value = value[:start] + new + value[start + length:]
            counted.edit(start, length, new)
            assert (counted.text, counted.n_tokens) == (value, len(counter.encode(value)))


def test_simhash_equals_brute_force(spark, docs, nothing):
    rnd = random.Random(4)
    near = [(100 + i, " ".join(rnd.sample(["red", "green", "blue", "black"], 4) + ["stone"] * rnd.randint(20, 30))) for i in range(60)]
    frame = docs.select("doc_id", "text").union(spark.createDataFrame(near, "doc_id bigint, text string"))
    found = simhash.near_duplicates(frame).collect()
    prints = []
    for k, t in [*ODD, *near]:
        w = words(t)
        h = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 4]), 42) for i in range(max(len(w) - 3, 1))] if w else []
        prints.append((k, sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))))
    assert Counter((r.doc_id, r.fingerprint % (1 << 64)) for r in found) == Counter(prints)
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j in range(len(prints)) if bin(prints[i][1] ^ prints[j][1]).count("1") <= 4) for i in range(len(prints))]
    least = {g: min(k for (k, _), x in zip(prints, group, strict=True) if x == g and k is not None) for g in set(group) if any(x == g and k is not None for (k, _), x in zip(prints, group, strict=True))}
    assert Counter((r.doc_id, r.component_id) for r in found) == Counter((k, least.get(g)) for (k, _), g in zip(prints, group, strict=True))
    assert simhash.near_duplicates(nothing).count() == 0


def test_bit_planes_find_all_close_pairs():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (400, 6)).astype(np.uint64) * (rng.random((400, 6)) < 0.6), axis=1)
    prints, buckets = base[rng.integers(0, 40, 400)] ^ flips, np.sort(rng.integers(0, 5, 400))
    for radius in (1, 3, 4, 7):
        found = {(a, b) for i, j in simhash.close_pairs(buckets, prints, radius) for a, b in zip(i.tolist(), j.tolist(), strict=True)}
        expected = {(i, j) for i in range(400) for j in range(i + 1, 400) if buckets[i] == buckets[j] and int(prints[i] ^ prints[j]).bit_count() <= radius}
        assert found == expected


@pytest.mark.parametrize("tile", [2000, 7])
def test_vectors_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(vectors, "TILE", tile)
    rng = np.random.default_rng(6)
    centre = rng.standard_normal((6, 16))
    x = [(centre[i % 6] + rng.standard_normal(16) * 0.27).tolist() for i in range(90)]
    rows = [(i, v, i % 2) for i, v in enumerate(x)] + [(200, x[0], 0), (201, x[0], 0), (202, x[0], None), (203, None, 0), (204, [0.0] * 16, 0), (205, [math.nan] * 16, 0), (206, [1.0], 0), (207, [None] * 16, 1)]
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    usable = [r for r in rows if r[0] < 202]
    unit = np.array([r[1] for r in usable])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    link = (unit @ unit.T >= 0.93) & (np.array([r[2] for r in usable])[:, None] == np.array([r[2] for r in usable]))
    group = np.arange(len(usable))
    for _ in usable:
        group = np.array([group[row].min() for row in link])
    assert link.sum() > 2 * len(usable)
    for i, r in enumerate(usable):
        assert (found[r[0]].n_links, found[r[0]].component_id) == (link[i].sum() - 1, usable[group[i]][0])
    assert all((found[k].n_links, found[k].component_id) == (0, k) for k in range(202, 208)) and len(found) == len(rows)


def test_shards_are_even_and_keep_copies_together(spark, docs, nothing):
    rows = [(i, f"text {i % 150}" if i % 3 else "common") for i in range(900)]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id int, text string"), shards=7).collect()
    sizes = Counter(r.shard for r in found)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(found) == 900
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in sizes.items())
    group = {}
    for r in found:
        group.setdefault(r.text_crc32, set()).add(r.shard)
    assert sum(len(g) == 1 for g in group.values()) > 0.85 * len(group)
    odd = sharding.shard_documents(docs, shards=4).collect()
    assert len(odd) == len(ODD) and {r.text_crc32 for r in odd if r.id in (1, 2)} == {zlib.crc32(b"")}
    assert sharding.shard_documents(nothing, shards=4).count() == 0


def test_groups_that_fit_a_shard_stay_whole(spark):
    sizes = [250, 90, 80, 70, 60, 40, 30, 20, 2, 2, 2, 2]  # a shard holds 100 rows
    texts = [f"copy {g}" for g, n in enumerate(sizes) for _ in range(n)]
    texts += [f"single {i}" for i in range(1000 - len(texts))]
    found = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), shards=10).collect()
    assert set(Counter(r.shard for r in found).values()) == {100}
    shards = {}
    for r in found:
        shards.setdefault(texts[r.id], set()).add(r.shard)
    assert [len(shards[f"copy {g}"]) for g in range(len(sizes))] == [3] + [1] * (len(sizes) - 1)


def test_contamination_replaces_its_own_columns(spark):
    frame = spark.createDataFrame([(1, "one two three", 7, "x", "y")], "doc_id int, text string, hits int, items string, n_words string")
    found = decontaminate.contamination(frame, spark.createDataFrame([(1, "two")], "item_id int, text string"))
    assert found.columns == ["doc_id", "text", "n_words", "hits", "items"] and found.first().n_words == 3 and len(found.first().hits) == 1


def test_space_marks_inside_texts(spark):
    from sentencepiece import SentencePieceProcessor

    file, rnd = f"{TOKENIZERS}/piece_bpe_32k.model", random.Random(9)
    texts = ["".join(rnd.choice([" ", "▁", "a", "the", "é", "  "]) for _ in range(rnd.randint(1, 12))) for _ in range(600)]
    library = SentencePieceProcessor(model_file=file)
    encoded = pieces.encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), file)
    for r in pieces.decode_ids(encoded, file, to="again").collect():
        assert r.ids == library.encode(r.text) and r.again == r.text.replace("▁", " ")


def test_copies_are_told_by_their_own_words(spark):
    rnd = random.Random(10)
    prose = lambda n: " ".join("".join(rnd.choice("abcdefgh") for _ in range(4)) for _ in range(n))
    copied, short, phrase = prose(40), "just two", prose(8)
    rows = [(0, copied), (1, short), *[(k, prose(20)) for k in range(2, 30)], (30, copied), (31, prose(3)), (32, short), (33, copied + " end")]
    rows += [(40 + k, f"{prose(30)} {phrase} {prose(30)}") for k in range(20)]
    for parts in (1, 4):
        frame = spark.createDataFrame(rows, "key bigint, text string").repartition(parts)
        left = {r.key for r in toxicity.without_copies(frame).collect()}
        assert left == {k for k, _ in rows} - {30, 32, 33}


def test_stored_counts_spare_encoding(spark):
    import tiktoken

    ranks = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    edits = "array<struct<start:int,length:int,replacement:string>>"
    rows = [(1, "some words here " * 2000, [(5, 3, "WORDS é")]), (2, None, None), (3, "", [(0, 9, "new"), None]), (3, "a b", [(None, None, None)]), (None, LONG, [(10 ** 6, 1, " end")])]
    frame = spark.createDataFrame(rows, f"doc_id int, text string, edits {edits}")
    first = token_counts.count_tokens(frame, ranks).cache()
    again = first.select("doc_id", F.col("edited_text").alias("text"), F.array(F.struct(F.lit(9).alias("start"), F.lit(1).alias("length"), F.lit("!").alias("replacement"))).alias("edits"), "token_leaves")
    ranked = {base64.b64decode(t): int(r) for t, r in map(bytes.split, open(ranks, "rb"))}
    encoder = tiktoken.Encoding("test", pat_str=chat.PATTERN, mergeable_ranks=ranked, special_tokens={})
    for r in [*first.collect(), *token_counts.count_tokens(again, ranks).collect()]:
        assert r.tokens_after == len(encoder.encode_ordinary(r.edited_text)) and sum(x.tokens for x in r.token_leaves) == r.tokens_after
    held = first.where("doc_id = 1").first()
    counter = token_counts.PieceCounter(ranks)
    text_again = token_counts.CountedText(held.edited_text, counter, [x.asDict() for x in held.token_leaves])
    assert text_again.n_tokens == held.tokens_after and not counter.known
    assert token_counts.count_tokens(frame.limit(0), ranks).count() == 0


def test_long_rows_are_staged_in_small_groups(spark):
    import pyarrow.parquet as pq

    from lakeload.llm.components import staged

    long = spark.range(600).coalesce(1).selectExpr("transform(sequence(1, 16384), i -> cast(i * (id + 7919) % 50021 AS int)) AS tokens")
    files = [pq.ParquetFile(f.removeprefix("file:").replace("///", "/")) for f in staged(long, "long-rows", row_group=4 << 20).inputFiles()]
    assert max(f.metadata.row_group(i).num_rows for f in files for i in range(f.num_row_groups)) <= 250


def test_packed_rows_become_python_objects_one_by_one():
    import tracemalloc

    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"tokens": pa.array([np.arange(1000, 17384, dtype="int32")] * 100)})
    tracemalloc.start()
    assert sum(len(r["tokens"]) for r in chat._rows(iter([batch]))) == 100 * 16384
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5_000_000
