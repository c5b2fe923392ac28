"""Merges that rewrite only the partitions they touch."""

from dataclasses import replace
from lakeload.model import TableSpec
from lakeload.session import new_run_dir
from lakeload.sinks.partition_merge import merge_partitions
from lakeload.sinks.targets import (TargetTable, append_files, partition_dirs, quote_name, target_exists,
                                    write_and_publish)

SCHEMA = "id bigint, value string, region string"


def test_other_partitions_keep_their_files(spark):
    target = TargetTable("touched_partitions", new_run_dir(spark, "touched"), "region")
    rows = [(1, "a", "north"), (2, "b", "o'hare x"), (3, "c", None), (4, "d", "south"), (4, "d", "south")]
    write_and_publish(spark, spark.createDataFrame(rows, SCHEMA), target)
    before = partition_dirs(spark, target)

    def content():
        return sorted(map(tuple, spark.table(quote_name(target.name)).collect()), key=str)

    assert merge_partitions(spark, spark.createDataFrame([], SCHEMA), target, ["id"]) == set()
    assert partition_dirs(spark, target) == before
    # Row 1 moves to a new region and leaves its old one empty.
    assert merge_partitions(spark, spark.createDataFrame([(1, "z", "west")], SCHEMA), target, ["id"]) == {"north", "west"}
    merged = sorted([(1, "z", "west"), *rows[1:]], key=str)
    after = partition_dirs(spark, target)
    assert content() == merged
    assert {k: after[k] for k in (None, "o'hare x", "south")} == {k: before[k] for k in (None, "o'hare x", "south")}

    # A stop between dropping and registering loses nothing.
    spark.sql(f"DROP TABLE {quote_name(target.name)}")
    assert target_exists(spark, target) and content() == merged

    more = [(5, "e", "south"), (6, "f", "east"), (7, "g", None)]
    append_files(spark, spark.createDataFrame(more, SCHEMA), target)
    assert content() == sorted(merged + more, key=str)
    spark.sql(f"DROP TABLE {quote_name(target.name)}")


def merge_spec():
    return TableSpec(table_id="sales", connection_id="c", table_name="sales", target_name="touched_sales", target_table_name="touched_sales",
                     table_type="incremental", write_mode="merge", mode="upsert_new", primary_key_columns="id", watermark_column="stamp",
                     partition_column="region")
