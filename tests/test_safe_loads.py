"""Loads never harm tables they don't own and survive a stop at any point."""

import time
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.ingest import _load_entry, current_mark, load_table, target_of
from lakeload.jobs.control import append_control_rows
from lakeload.operators.layout import cut_values, layout
from lakeload.operators.transforms import LoadError, conform_types, watermark_filter
from lakeload.session import list_dir
from lakeload.sinks.targets import append_files
from lakeload.sources.control import control_schema, read_control_table, write_control_table
from tests.test_loads import SCHEMA, reader_of, rows, spec, ts


@pytest.fixture()
def foreign(spark):
    """A managed table that somebody else keeps."""
    database = f"own_{uuid.uuid4().hex[:6]}"
    spark.sql(f"CREATE DATABASE {database}")
    name = f"{database}.target"
    spark.createDataFrame([(9, ts(1), "kept", "x")], "id long, ts timestamp, v string, p string").write.saveAsTable(name)
    yield name
    spark.sql(f"DROP DATABASE {database} CASCADE")


def test_load_leaves_a_foreign_table_alone(spark, scratch, foreign):
    batch = spark.createDataFrame([(1, ts(2), "a", "x")], SCHEMA)
    for kind in ({}, {"partition_column": "P"}, {"table_type": "incremental", "write_mode": "append", "mode": "append", "watermark_column": "TS"}):
        with pytest.raises(LoadError, match="not created by this engine"):
            load_table(spark, spec(target_name=foreign, **kind), reader_of(batch), scratch)
    assert [r.v for r in spark.table(foreign).collect()] == ["kept"]


def test_stop_between_drop_and_create_loses_nothing(spark, scratch):
    s = spec(table_type="incremental", write_mode="merge", mode="upsert_new", watermark_column="TS", partition_column="P")
    load_table(spark, s, reader_of(spark.createDataFrame([(1, ts(1), "old", "x")], SCHEMA)), scratch)
    spark.sql(f"DROP TABLE {s.target_name}")  # as far as the stopped load came
    load_table(spark, s, reader_of(spark.createDataFrame([(2, ts(2), "new", "y")], SCHEMA)), scratch)
    assert rows(spark.table(s.target_name).select("id", "v")) == [(1, "old"), (2, "new")]


def test_append_after_a_stop_doubles_nothing(spark, scratch):
    s = spec(table_type="incremental", write_mode="append", mode="append", watermark_column="TS")
    source = spark.createDataFrame([(1, ts(1), "a", "x")], SCHEMA)
    load_table(spark, s, reader_of(source), scratch)
    more = source.union(spark.createDataFrame([(2, ts(2), "b", "x")], SCHEMA))
    added = spark.createDataFrame([(2, ts(2), "b", "x")], "id long, ts timestamp, v string, p string")
    append_files(spark, added, target_of(s, scratch))  # files in place, mark not yet recorded
    load_table(spark, s, reader_of(more), scratch)
    load_table(spark, s, reader_of(more), scratch)
    assert rows(spark.table(s.target_name).select("id")) == [(1,), (2,)]


def test_reload_without_watermark_clears_the_old_mark(spark, scratch):
    s = spec(table_type="incremental", write_mode="append", mode="append", watermark_column="TS")
    load_table(spark, s, reader_of(spark.createDataFrame([(1, ts(1), "a", "x")], SCHEMA)), scratch)
    both = spark.createDataFrame([(1, ts(1), "a", "x"), (2, ts(2), "b", "x")], SCHEMA)
    load_table(spark, spec(table_id=s.table_id, target_name=s.target_name), reader_of(both), scratch)
    load_table(spark, s, reader_of(both), scratch)
    assert rows(spark.table(s.target_name).select("id")) == [(1,), (2,)]


def test_mark_without_zone_is_not_shifted(spark, monkeypatch):
    df = spark.sql("SELECT timestamp_ntz'2026-01-01 10:00:00' AS t UNION ALL SELECT timestamp_ntz'2026-01-01 12:00:00'")
    mark = df.agg(F.min("t")).first()[0]
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert watermark_filter(df, "t", mark).count() == 1
    finally:
        monkeypatch.undo()
        time.tzset()


def test_first_load_defines_the_schema_of_an_empty_target(spark, scratch):
    s = spec(table_type="incremental", write_mode="append", mode="append", watermark_column="TS")
    load_table(spark, s, reader_of(spark.createDataFrame([], SCHEMA)), scratch)
    wider = spark.createDataFrame([(1, ts(1), "a", "x", 5)], SCHEMA + ", EXTRA int")
    load_table(spark, s, reader_of(wider), scratch)
    assert spark.table(s.target_name).select("EXTRA").first()[0] == 5
    assert current_mark(spark, target_of(s, scratch), "ts") is not None


def test_error_without_message_is_reported(spark, scratch):
    def broken(_spec):
        raise ValueError

    entry = _load_entry(spark, [spec()], broken, scratch)
    assert (entry["status"], entry["error"]) == ("failed", "ValueError")


def test_lossy_types_fail(spark):
    late = spark.sql("SELECT timestamp'2026-01-01 10:00:00' AS t, 'abcdef' AS v")
    with pytest.raises(Exception, match="without loss"):
        conform_types(late, {"t": T.DateType()}).collect()
    with pytest.raises(Exception, match="longer than 5"):
        conform_types(late, {"v": T.VarcharType(5)}).collect()
    assert conform_types(late, {"v": T.VarcharType(6)}).first().v == "abcdef"


def test_missing_control_table_is_created(spark, scratch):
    batch = spark.createDataFrame([("t", "ID", "int", "long", None, False, "Y", 1)], control_schema("column_metadata"))
    assert append_control_rows(spark, scratch, "column_metadata", batch, ["table_id", "column_name"]).count() == 1
    assert append_control_rows(spark, scratch, "column_metadata", batch, ["table_id", "column_name"]).count() == 1


def test_csv_keeps_line_breaks_and_quotes(spark, scratch):
    df = spark.createDataFrame([("a", 'two\nlines, "quoted" \\', ""), ("b", None, " x ")], control_schema("datamart_metadata"))
    write_control_table(df, f"{scratch}/marts", "csv")
    assert rows(read_control_table(spark, "datamart_metadata", f"{scratch}/marts", "csv").fillna("NULL")) == rows(df.fillna("NULL"))


def _files(spark, path):
    found = spark.read.parquet(path).withColumn("file", F.input_file_name())
    return found.groupBy("file").agg(F.min("a").alias("a0"), F.max("a").alias("a1"), F.min("b").alias("b0"), F.max("b").alias("b1"), F.count("*").alias("n")).collect()


def test_zorder_narrows_both_keys_of_a_hot_value(spark, scratch):
    # Keys share a long common beginning, so only whole values tell them apart.
    df = spark.range(20_000).select(F.when(F.col("id") % 10 == 0, 2).otherwise(1).alias("p"), F.format_string("customer-number-%05d", F.pmod(F.xxhash64("id"), F.lit(5000))).alias("a"),
                                    F.pmod(F.xxhash64(F.col("id") + 7), F.lit(7)).alias("b"))
    layout(df, "p", zorder_columns=["a", "b"], num_files=8).write.partitionBy("p").parquet(f"{scratch}/z")
    hot = _files(spark, f"{scratch}/z/p=1")
    assert 6 <= len(hot) <= 8 and len(_files(spark, f"{scratch}/z/p=2")) == 1
    whole = 5000
    width = [int(r.a1[-5:]) - int(r.a0[-5:]) for r in hot]
    assert sum(width) / len(width) < 0.5 * whole
    assert sum(r.b1 - r.b0 for r in hot) / len(hot) < 0.7 * 6
    assert spark.read.parquet(f"{scratch}/z").count() == 20_000


def test_layout_of_many_values_and_of_nothing(spark, scratch):
    many = spark.range(12_000).select(F.col("id").alias("p"), F.lit("x").alias("a"), F.lit(1).alias("b"))
    assert layout(many, "p", zorder_columns=["a"], num_files=2).select("p").distinct().count() == 12_000
    assert layout(many.limit(0), "p", zorder_columns=["a", "b"], num_files=2).count() == 0
    layout(many, zorder_columns=["p"], num_files=4).write.parquet(f"{scratch}/flat")
    assert len([f for f in list_dir(spark, f"{scratch}/flat") if f.endswith(".parquet")]) == 4


def test_cut_values():
    assert cut_values([], 4) == [] and cut_values([None, 3, 3], 4) == []
    assert cut_values([1, 2, 3, 4], 4) == [2, 3, 4] and cut_values(["a", "b"] * 50, 256) == ["b"]
