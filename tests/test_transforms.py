"""Rename, type conformance, NOT NULL guard, watermark filter, dedupe, merge."""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from lakeload.operators.merge import merge_greatest, merge_replace
from lakeload.operators.transforms import (LoadError, conform_types, enforce_not_null,
                                           latest_per_key, rename_columns, watermark_filter)


def test_renames_are_simultaneous(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    out = rename_columns(df, {"A": "b", "b": "a", "missing": "x"})
    assert out.columns == ["b", "a", "c"]
    assert out.first().asDict() == {"b": 1, "a": 2, "c": 3}
    chain = rename_columns(df, {"a": "b", "b": "c", "c": "d"})
    assert chain.columns == ["b", "c", "d"]


def test_rename_collision_is_an_error(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(LoadError):
        rename_columns(df, {"a": "B"})


def test_lossy_cast_fails_and_exact_cast_passes(spark):
    ok = spark.createDataFrame([(Decimal("12.00"), "7")], "x decimal(10,2), y string")
    got = conform_types(ok, {"x": T.LongType(), "y": T.IntegerType()}).first()
    assert (got.x, got.y) == (12, 7)
    lossy = spark.createDataFrame([(Decimal("12.75"),)], "x decimal(10,2)")
    with pytest.raises(Exception, match="without loss"):
        conform_types(lossy, {"x": T.LongType()}).collect()
    bad_text = spark.createDataFrame([("x",)], "y string")
    with pytest.raises(Exception):
        conform_types(bad_text, {"y": T.LongType()}).collect()


def test_not_null_guard(spark):
    df = spark.createDataFrame([(1, None)], "a int, b int")
    assert enforce_not_null(df, ["a"]).count() == 1
    with pytest.raises(Exception, match="NULL in non-nullable column b"):
        enforce_not_null(df, ["B"]).collect()


def test_watermark_zero_is_a_mark(spark):
    df = spark.createDataFrame([(0,), (1,), (None,)], "id long")
    assert sorted(r.id for r in watermark_filter(df, "id", 0).collect()) == [1]
    assert watermark_filter(df, "id", None).count() == 3


def test_watermark_filter_pushes_down(spark, sf001):
    src = spark.read.parquet(f"{sf001}/src_transactions.parquet")
    mark = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    plan = watermark_filter(src, "LastModified", mark)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(LastModified), GreaterThan(LastModified" in plan


def test_latest_per_key_ties_and_nulls(spark):
    rows = [(1, None, "a"), (1, 5, "a"), (1, 5, "b"), (1, 5, "b"), (2, None, "z"), (2, None, None)]
    df = spark.createDataFrame(rows, "k int, ts int, v string")
    got = {r.k: (r.ts, r.v) for r in latest_per_key(df, ["k"], ["ts"]).collect()}
    assert got == {1: (5, "b"), 2: (None, "z")}


def test_merge_replace_and_greatest(spark):
    target = spark.createDataFrame([(1, 1, "old"), (1, 1, "old"), (2, 9, "keep"), (3, 9, "big")],
                                   "k int, ts int, v string")
    batch = spark.createDataFrame([(1, 2, "new"), (3, 1, "small"), (4, 1, "ins")],
                                  "k int, ts int, v string")
    replaced = sorted(tuple(r) for r in merge_replace(target, batch, ["k"]).collect())
    assert replaced == [(1, 2, "new"), (2, 9, "keep"), (3, 1, "small"), (4, 1, "ins")]
    greatest = sorted(tuple(r) for r in merge_greatest(target, batch, ["k"], ["ts"]).collect())
    assert greatest == [(1, 2, "new"), (2, 9, "keep"), (3, 9, "big"), (4, 1, "ins")]
    again = merge_greatest(merge_greatest(target, batch, ["k"], ["ts"]), batch, ["k"], ["ts"])
    assert sorted(tuple(r) for r in again.collect()) == greatest


ROWS = st.lists(st.tuples(st.integers(1, 4), st.one_of(st.none(), st.integers(0, 3)),
                          st.sampled_from(["a", "b", None])), min_size=1, max_size=12)


@settings(max_examples=8, deadline=None)
@given(ROWS, st.randoms(use_true_random=False))
def test_greatest_merge_ignores_batching_and_order(spark, rows, rnd):
    schema = "k int, ts int, v string"
    target = spark.createDataFrame([(1, 0, "t"), (1, 0, "t"), (9, 1, "keep")], schema)
    batches = [[] for _ in range(3)]
    for r in rows:
        batches[rnd.randrange(3)].append(r)
    rnd.shuffle(batches)
    state = target
    for b in batches:
        if b:
            state = merge_greatest(state, spark.createDataFrame(b, schema), ["k"], ["ts"])
    once = merge_greatest(target, spark.createDataFrame(rows, schema), ["k"], ["ts"])
    assert sorted(map(tuple, state.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


def test_watermark_suggestions_collect_no_column_rows(spark, sf001):
    from lakeload.jobs import control

    found = control.predict_watermark_columns(spark, sf001)
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
