"""Column values that files record, against the columns themselves."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeload.ingest import current_mark
from lakeload.session import new_run_dir
from lakeload.sinks import statistics
from lakeload.sinks.statistics import file_statistics, partition_status
from lakeload.sinks.targets import TargetTable, append_files, write_and_publish

SCHEMA = "id bigint, at timestamp, day date, name string, region string"


@pytest.mark.parametrize("silent", [False, True])
def test_statistics_equal_the_column(spark, monkeypatch, silent):
    target = TargetTable("recorded_sales", new_run_dir(spark, "statistics"), "region")
    stamp = dt.datetime(2026, 1, 2, 3, 4, 5, 678901)
    rows = [(k, stamp + dt.timedelta(microseconds=k) if k % 3 else None, dt.date(1960, 1, k + 1), f"n{k}", ["it's + 5%", None, "no stamp"][k % 3 - 1]) for k in range(12)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(2)
    write_and_publish(spark, frame, target)
    if silent:  # no footer can be read
        monkeypatch.setattr(statistics, "EXACT", ())
    append_files(spark, frame.limit(5), target)
    table = spark.table("recorded_sales")
    for column in ("id", "at", "day", "name"):
        found = {r.value: r for r in partition_status(spark, target, column).collect()}
        for r in table.groupBy("region").agg(F.count("*").alias("n"), F.count(column).alias("k"), F.min(column).alias("a"), F.max(column).alias("b")).collect():
            f = found.pop(r.region)
            assert (f.n_rows, f.nulls, f.least, f.greatest) == (r.n, r.n - r.k, r.a, r.b) and f.n_files >= 1
        assert not found
        assert current_mark(spark, target, column) == table.agg(F.max(column)).first()[0]
    assert file_statistics(spark, target, "id").agg(F.sum("n_rows")).first()[0] == 17
    spark.sql("DROP TABLE recorded_sales")
