"""Load behaviour on small tables built here, including odd rows."""

import dataclasses
import datetime as dt
import os
import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeload.ingest import load_table
from lakeload.model import ColumnSpec, TableSpec
from lakeload.session import list_dir
from lakeload.sinks.targets import table_location
from lakeload.operators.layout import layout

UTC = dt.timezone.utc


def spec(**kw) -> TableSpec:
    base = dict(
        table_id=f"t_{uuid.uuid4().hex[:6]}", connection_id="c", table_name="src",
        target_name=f"test_db_{uuid.uuid4().hex[:6]}.target", target_table_name="target",
        table_type="full", write_mode="overwrite", mode="replace",
        primary_key_columns="ID", watermark_column=None, partition_column=None,
        columns=(ColumnSpec("ID", "id", "long", False, 1), ColumnSpec("TS", "ts", "timestamp", True, 2),
                 ColumnSpec("V", "v", "string", True, 3), ColumnSpec("P", "p", "string", True, 4)))
    base.update(kw)
    return TableSpec(**base)


def reader_of(df):
    return lambda _spec: df


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def ts(day):
    return dt.datetime(2026, 1, day, tzinfo=UTC)


SCHEMA = "ID long, TS timestamp, V string, P string"


def test_full_load_replaces_and_drops_vanished_partitions(spark, scratch):
    s = spec(partition_column="P", num_output_files=2)
    first = spark.createDataFrame([(1, ts(1), "a", "x"), (2, ts(2), "b", "y"),
                                   (3, None, None, None)], SCHEMA)
    load_table(spark, s, reader_of(first), scratch)
    second = spark.createDataFrame([(4, ts(3), "c", "x")], SCHEMA)
    load_table(spark, s, reader_of(second), scratch)
    got = spark.table(s.target_name)
    assert rows(got.select("id", "v", "p")) == [(4, "c", "x")]
    location = table_location(spark, s.target_name)
    assert [d for d in list_dir(spark, location) if d.startswith("p=")] == ["p=x"]
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {s.target_name}").collect()}
    assert props.get("primary_key") == "id"


def test_failed_load_keeps_old_data(spark, scratch):
    s = spec()
    good = spark.createDataFrame([(1, ts(1), "a", "x")], SCHEMA)
    load_table(spark, s, reader_of(good), scratch)
    before = table_location(spark, s.target_name)
    # ID is declared non-nullable: a NULL fails the load inside the write.
    bad = spark.createDataFrame([(None, ts(2), "b", "y")], SCHEMA)
    with pytest.raises(Exception):
        load_table(spark, s, reader_of(bad), scratch)
    assert table_location(spark, s.target_name) == before
    assert rows(spark.table(s.target_name).select("id")) == [(1,)]
    lossy = spark.createDataFrame([(2, ts(2), "12.75", "y")], SCHEMA)
    s2 = dataclasses.replace(s, columns=s.columns[:2] + (ColumnSpec("V", "v", "bigint", True, 3),)
                             + s.columns[3:])
    with pytest.raises(Exception):
        load_table(spark, s2, reader_of(lossy), scratch)
    assert rows(spark.table(s.target_name).select("id")) == [(1,)]


def test_incremental_append_rerun_adds_nothing_and_zero_mark(spark, scratch):
    s = spec(table_type="incremental", write_mode="overwrite", mode="append",
             watermark_column="ID")
    src = spark.createDataFrame([(0, ts(1), "a", "x")], SCHEMA)
    load_table(spark, s, reader_of(src), scratch)
    more = spark.createDataFrame([(0, ts(1), "a", "x"), (1, ts(2), "b", "y")], SCHEMA)
    report = load_table(spark, s, reader_of(more), scratch)
    assert report["rows_written"] == 1
    again = load_table(spark, s, reader_of(more), scratch)
    assert again["rows_written"] == 0
    assert rows(spark.table(s.target_name).select("id")) == [(0,), (1,)]


def test_renamed_watermark_and_partition(spark, scratch):
    s = spec(table_type="incremental", mode="append", write_mode="append",
             watermark_column="TS", partition_column="P")
    src = spark.createDataFrame([(1, ts(1), "a", "x"), (2, ts(2), "b", "y"),
                                 (3, None, "late", "x")], SCHEMA)
    load_table(spark, s, reader_of(src), scratch)
    report = load_table(spark, s, reader_of(src), scratch)
    assert report["rows_written"] == 0
    assert report["watermark"].astimezone(UTC) == ts(2)
    assert "p" in spark.table(s.target_name).columns


@settings(max_examples=4, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=9), min_size=1, max_size=3))
def test_increments_cut_anywhere_equal_one_full_load(spark, cuts):
    scratch = os.path.join(spark.sparkContext.getCheckpointDir(), f"prop-{uuid.uuid4().hex}")
    data = [(i, ts(1 + i % 10), f"v{i}", "x") for i in range(20)] + [(99, None, "none", "x")]
    src = spark.createDataFrame(data, SCHEMA)
    s = spec(table_type="incremental", mode="append", write_mode="append", watermark_column="TS")
    for c in sorted(cuts):
        load_table(spark, s, reader_of(src.where(F.col("TS") <= F.lit(ts(c)))), scratch)
    load_table(spark, s, reader_of(src), scratch)
    got = rows(spark.table(s.target_name).select("id"))
    # Every stamped row exactly once; the unstamped row never passes a mark.
    assert got == sorted((r[0],) for r in data if r[1] is not None)


def test_merge_is_idempotent_and_handles_ties(spark, scratch):
    s = spec(table_type="full", write_mode="merge", mode="upsert", watermark_column="TS")
    src = spark.createDataFrame([(1, ts(1), "a", "x"), (1, ts(2), "b", "x"), (1, ts(2), "c", "x"),
                                 (2, None, "n", "y"), (2, None, "m", "y")], SCHEMA)
    load_table(spark, s, reader_of(src), scratch)
    first = rows(spark.table(s.target_name).select("id", "v"))
    assert first == [(1, "c"), (2, "n")]
    report = load_table(spark, s, reader_of(src), scratch)
    assert report["rows_written"] == 2
    assert rows(spark.table(s.target_name).select("id", "v")) == first


def test_layout_bounds_files_per_partition_with_a_hot_value(spark, scratch):
    hot = [(i, None, "v", "hot") for i in range(3000)]
    cold = [(10000 + i, None, "v", f"c{i % 5}") for i in range(50)]
    df = spark.createDataFrame(hot + cold, SCHEMA)
    out = os.path.join(scratch, "layout")
    layout(df, "P", [], ["ID", "V"], 3).write.partitionBy("P").parquet(out)
    for d in os.listdir(out):
        if d.startswith("P="):
            files = [f for f in os.listdir(os.path.join(out, d)) if f.endswith(".parquet")]
            assert 1 <= len(files) <= 3
    assert spark.read.parquet(out).count() == 3050


def test_zorder_prunes_on_both_keys(spark, scratch, sf001):
    src = spark.read.parquet(f"{sf001}/lineitem.parquet")
    out = os.path.join(scratch, "z")
    layout(src, None, [], ["l_partkey", "l_suppkey"], 16).write.parquet(out)
    back = spark.read.parquet(out)
    per_file = back.groupBy(F.input_file_name().alias("f")).agg(
        F.min("l_partkey").alias("p0"), F.max("l_partkey").alias("p1"),
        F.min("l_suppkey").alias("s0"), F.max("l_suppkey").alias("s1"))
    files = per_file.collect()
    assert len(files) <= 16
    part, supp = src.select("l_partkey", "l_suppkey").first()
    by_part = sum(1 for r in files if r.p0 <= part <= r.p1)
    by_supp = sum(1 for r in files if r.s0 <= supp <= r.s1)
    assert by_part < len(files) and by_supp < len(files)
    assert back.count() == src.count()


def test_mark_is_kept_with_the_target(spark, scratch):
    from lakeload.ingest import MARK_PROPERTY, current_mark, target_of
    s = spec(table_type="incremental", mode="append", write_mode="append", watermark_column="TS",
             partition_column="P")
    src = spark.createDataFrame([(1, ts(1), "a", "x"), (2, ts(5), "b", "y"), (3, None, "c", "x")],
                                SCHEMA)
    load_table(spark, s, reader_of(src), scratch)
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {s.target_name}").collect()}
    assert props[MARK_PROPERTY] == "2026-01-05T00:00:00+00:00"
    target = target_of(s, scratch)
    scanned = spark.table(s.target_name).agg(F.max("ts")).first()[0]
    assert current_mark(spark, target, "ts") == scanned
    more = spark.createDataFrame([(4, ts(9), "d", "x")], SCHEMA)
    load_table(spark, s, reader_of(more), scratch)
    assert current_mark(spark, target, "ts") == spark.table(s.target_name).agg(F.max("ts")).first()[0]


def test_merge_with_a_null_key_fails_and_keeps_the_target(spark, scratch):
    s = spec(table_type="full", write_mode="merge", mode="upsert", watermark_column="TS",
             columns=(ColumnSpec("ID", "id", "long", True, 1),
                      ColumnSpec("TS", "ts", "timestamp", True, 2)))
    good = spark.createDataFrame([(1, ts(1), "a", "x")], SCHEMA)
    load_table(spark, s, reader_of(good), scratch)
    bad = spark.createDataFrame([(None, ts(2), "b", "y"), (2, ts(2), "c", "y")], SCHEMA)
    with pytest.raises(Exception, match="NULL in non-nullable column id"):
        load_table(spark, s, reader_of(bad), scratch)
    assert rows(spark.table(s.target_name).select("id", "v")) == [(1, "a")]


def test_append_with_drifted_schema_fails(spark, scratch):
    s = spec(table_type="incremental", mode="append", write_mode="append", watermark_column="TS")
    load_table(spark, s, reader_of(spark.createDataFrame([(1, ts(1), "a", "x")], SCHEMA)), scratch)
    extra = spark.createDataFrame([(2, ts(2), "b", "y", 5)], SCHEMA + ", EXTRA int")
    with pytest.raises(Exception, match="do not match"):
        load_table(spark, s, reader_of(extra), scratch)
    retyped = spark.createDataFrame([(3, ts(3), 7, "z")], "ID long, TS timestamp, V int, P string")
    s2 = dataclasses.replace(s, columns=tuple(c for c in s.columns if c.column_name != "V"))
    with pytest.raises(Exception, match="do not match"):
        load_table(spark, s2, reader_of(retyped), scratch)
    assert rows(spark.table(s.target_name).select("id")) == [(1,)]


def test_referenced_target_is_read_but_never_written(spark, scratch):
    from lakeload.ingest import target_of
    from lakeload.sinks.targets import adopt_by_reference, append_files
    existing = os.path.join(scratch, "existing")
    spark.createDataFrame([(1, ts(1), "old", "x")], "id long, ts timestamp, v string, p string") \
        .write.parquet(existing)
    before = sorted(os.listdir(existing))
    s = spec(table_type="full", write_mode="merge", mode="upsert", watermark_column="TS")
    target = target_of(s, os.path.join(scratch, "lake"))
    adopt_by_reference(spark, existing, spark.read.parquet(existing).schema, target)
    with pytest.raises(ValueError, match="does not own"):
        append_files(spark, spark.read.parquet(existing), target)
    src = spark.createDataFrame([(1, ts(2), "new", "x"), (2, ts(2), "two", "y")], SCHEMA)
    load_table(spark, s, reader_of(src), os.path.join(scratch, "lake"))
    assert rows(spark.table(s.target_name).select("id", "v")) == [(1, "new"), (2, "two")]
    assert table_location(spark, s.target_name).replace("file:", "").startswith(
        os.path.join(scratch, "lake"))
    assert sorted(os.listdir(existing)) == before
