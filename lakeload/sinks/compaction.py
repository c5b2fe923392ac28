"""Fewer, larger files for targets that many small appends have filled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.layout import layout
from lakeload.operators.transforms import quoted
from lakeload.sinks.partition_merge import replace_partitions, within
from lakeload.sinks.targets import (MARK_COLUMN_PROPERTY, MARK_PROPERTY, TargetTable, new_version_dir, properties, quote_name,
                                    record_properties, write_and_publish)


def file_inventory(spark: SparkSession, target: TargetTable) -> DataFrame:
    """``value``, ``n_files`` and ``n_rows`` of each partition (one row with a NULL
    ``value`` without partitions). Only the files' row counts are read, no column."""
    part = target.partition_column
    value = quoted(part) if part else F.lit(None).cast("string")
    files = spark.table(quote_name(target.name)).select(value.alias("value"), F.col("_metadata.file_path").alias("file"))
    per_file = files.groupBy("value", "file").agg(F.count("*").alias("n"))
    return per_file.groupBy("value").agg(F.count("*").alias("n_files"), F.sum("n").alias("n_rows"))


def compact_files(spark: SparkSession, target: TargetTable, bound: int, zorder_columns: list[str] | None = None) -> set:
    """Rewrite the partitions of a published target that have more than ``bound``
    files into at most that many; all others keep theirs.

    Rows stay exactly as they are, repeated ones included. The files replaced stay
    on disk, and readers find them until the new ones are complete. Returns the
    values of the rewritten partitions: none if there was nothing to do.
    """
    full = {r["value"] for r in file_inventory(spark, target).where(F.col("n_files") > bound).select("value").collect()}
    if not full:
        return full
    recorded = {k: v for k, v in properties(spark, target.name).items() if k in (MARK_PROPERTY, MARK_COLUMN_PROPERTY)}
    rows, part = spark.table(quote_name(target.name)), target.partition_column
    if part:
        rows = rows.where(within(part, full))
        replace_partitions(spark, layout(rows, part, zorder_columns=zorder_columns, num_files=bound), target, full, new_version_dir(target))
    else:
        write_and_publish(spark, layout(rows, zorder_columns=zorder_columns, num_files=bound), target)
    record_properties(spark, target.name, recorded)  # the rows, hence the mark, are the same
    return full
