"""The corpus pipeline on a few documents with odd rows. All texts are made up."""

import random

import corpus_pipeline


def test_whole_pipeline(spark, tmp_path):
    rnd = random.Random(8)
    prose = lambda n=60: " ".join("".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 6))) for _ in range(n))
    item = prose(30)
    clean, toxic = [prose() for _ in range(200)], [f"{prose()} blarg zonked {prose(5)}" for _ in range(60)]
    copied = prose()
    rows = [(i, t) for i, t in enumerate(clean + toxic)]
    # Two different texts share an id, one of them copied; copies without an id; exact repeats of a row.
    rows += [(900, copied), (901, copied), (901, prose()), (None, copied), (None, copied), (902, copied), (902, copied)]
    rows += [(903, f"{prose(9)} {item} {prose(9)}"), (904, None), (905, "")]
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    write("documents", [(k, t, "toxicity?", 5, "r") for k, t in rows], "doc_id bigint, text string, toxicity string, hits int, row string")
    write("labels", [(i, 0, int(i >= 200)) for i in range(260) if i % 4], "doc_id bigint, quality int, toxic int")
    write("benchmark", [(1, item)], "item_id bigint, text string")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert set(found.columns) == {"doc_id", "text", "toxicity", "hits", "row", "ids"}
    got = [(r.doc_id, r.text) for r in found.collect()]
    assert sum(k is not None and k < 200 for k, _ in got) == 200 and not [k for k, _ in got if k is not None and 200 <= k < 260]
    rest = sorted((k, t) for k, t in got if k is not None and k >= 260)
    assert [k for k, _ in rest] == [900, 901, 904] and rest[0][1] == copied and rest[1][1] == rows[262][1]
    assert None not in [k for k, _ in got]
