"""Loads of large extracts: window by window, and co-located in few files."""

from datetime import datetime, timedelta, timezone
from types import SimpleNamespace

from pyspark.sql import functions as F

from lakeload.jobs import transactions
from lakeload.operators.layout import layout, packed, with_zorder
from lakeload.session import new_run_dir


def test_each_window_reads_its_own_rows(spark, monkeypatch):
    start, hour = datetime(2026, 1, 1, tzinfo=timezone.utc), timedelta(hours=1)
    seconds = [None, -90_000, 0, 3600, 3601, 3601, 7200, 10_801]  # no stamp, before the start, on a window's end, repeated
    rows = spark.createDataFrame([(i, None if s is None else start + timedelta(seconds=s)) for i, s in enumerate(seconds)], "id int, at timestamp")
    seen = []

    def load(_spark, spec, reader, _root):
        window = reader(spec)
        seen.append((sorted(r["id"] for r in window.collect()), set(window.where("id >= 0").select("_metadata.file_path").distinct().toPandas()["file_path"])))
        return {"watermark": None}

    monkeypatch.setattr(transactions, "load_table", load)
    monkeypatch.setattr(transactions, "target_of", lambda spec, root: None)
    transactions.backfill_in_windows(spark, SimpleNamespace(watermark="AT"), rows, new_run_dir(spark, "windows-test"), start, hour)
    assert [ids for ids, _ in seen] == [[1, 2, 3], [4, 5, 6], [], [7]]
    files = [f for _, found in seen for f in found]
    assert len(files) == len(set(files))


def test_zorder_of_many_values_is_planned_small(spark):
    rows = spark.range(1000).select(F.when(F.col("id") > 0, F.col("id")).alias("a"))
    ranked = with_zorder(rows, ["a"], total=1000)
    assert ranked._jdf.queryExecution().analyzed().toString().count("CASE WHEN") < 10
    found = [r["_z"] for r in ranked.orderBy("a").collect()]
    assert found == sorted(found) and found[0] == 0 and found[-1] == 255 and len(set(found)) == 256


def test_colocated_rows_travel_compressed(spark):
    rows = spark.range(0, 20_000, 1, 2).selectExpr("if(id % 5 = 0, null, id % 5) AS k", "id", "timestamp_micros(id) AS at", "id * 1.25BD AS amount",
                                                   "if(id % 7 = 0, null, concat('store ', id % 9)) AS store", "array(id, null) AS `a.b`")
    blocks = packed(rows, F.coalesce("k", F.lit(9)))
    size, numbers = blocks.agg(F.sum(F.length("block")), F.count_distinct("number")).first()
    assert numbers == 5 and size < 20_000 * 40  # over 100 bytes a row as they are
    placed = layout(rows, repartition_columns=["k"], num_files=3)
    assert placed.schema.simpleString() == rows.schema.simpleString() and "block" in placed._jdf.queryExecution().analyzed().toString()
    assert placed.exceptAll(rows).isEmpty() and placed.count() == 20_000
    tasks = placed.select("k", F.spark_partition_id().alias("task")).distinct()
    assert tasks.count() == 5 and tasks.agg(F.max("task")).first()[0] < 3
    assert layout(rows.limit(0), repartition_columns=["k"], num_files=3).isEmpty()
