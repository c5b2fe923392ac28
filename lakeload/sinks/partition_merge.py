"""Keyed merges and rewrites that leave untouched partitions as they are."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.layout import layout
from lakeload.operators.merge import merge_greatest, merge_replace
from lakeload.operators.transforms import quoted
from lakeload.sinks.targets import (TargetTable, new_version_dir, partition_dirs, publish_partitions,
                                    quote_name, write_files)


def within(column: str, values: set) -> Column:
    """Whether ``column`` has one of the ``values``, of which NULL may be one."""
    inside = F.coalesce(quoted(column).isin([v for v in values if v is not None]), F.lit(False))
    return inside | quoted(column).isNull() if None in values else inside


def replace_partitions(spark: SparkSession, rows: DataFrame, target: TargetTable, touched: set, version_dir: str,
                       not_null: set[str] | None = None) -> None:
    """Publish ``rows`` in place of the ``touched`` partitions, whose old files stay
    on disk. All other partitions keep their files and are published beside them."""
    schema = spark.table(quote_name(target.name)).schema
    write_files(rows, version_dir, target.partition_column)
    others = {v: d for v, d in partition_dirs(spark, target).items() if v not in touched}
    publish_partitions(spark, target, version_dir, schema, others, not_null)


# Partition column of sliced targets.
SLICE = "_slice"


def sliced(rows: DataFrame, keys: list[str], slices: int) -> DataFrame:
    """Add the slice of each row, which its key alone decides."""
    return rows.withColumn(SLICE, F.pmod(F.xxhash64(*[quoted(k) for k in keys]), F.lit(slices)).cast("int"))


def merge_slices(spark: SparkSession, kept: DataFrame, target: TargetTable, keys: list[str], slices: int) -> tuple[int, int, int]:
    """Upsert ``kept`` (one row per key, NULLs not allowed) into a target partitioned by SLICE.

    The directory names say which keys files may hold, so only the slices of the
    batch's keys are read and written anew; all other files stay as they are.
    Returns the number of inserted and of replaced keys, and of files read.
    """
    version_dir = new_version_dir(target)
    write_files(sliced(kept, keys, slices), f"{version_dir}-batch", None)
    kept = spark.read.schema(sliced(kept, keys, slices).schema).parquet(f"{version_dir}-batch")
    touched = {r[0] for r in kept.select(SLICE).distinct().collect()}
    if not touched:
        return 0, 0, 0
    old = spark.table(quote_name(target.name)).where(within(SLICE, touched))
    files = old.select("_metadata.file_path").distinct().count()
    replaced = kept.select(*keys).join(old.select(*keys), keys, "left_semi").count()
    inserted = kept.count() - replaced
    replace_partitions(spark, layout(merge_replace(old, kept, keys), SLICE, stats=old), target, touched, version_dir)
    return inserted, replaced, files


def merge_partitions(spark: SparkSession, kept: DataFrame, target: TargetTable, keys: list[str],
                     order: list[str] | None = None, not_null: set[str] | None = None,
                     arrange: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> set:
    """Upsert ``kept`` (one row per key) into a partitioned target.

    A partition is touched if it holds a key of the batch or receives one of its
    rows, so keys may move between partitions. Touched partitions are written
    anew; the files of all others stay as they are and are published again
    beside them. Returns the touched partition values; an empty batch touches
    and publishes nothing. Keys are compared by equality and must not be NULL.
    With ``order`` (columns) ``kept`` may hold several rows of a key, and none
    replaces a greater one of the target. ``arrange`` lays out the rows to write,
    given also rows of the same distribution.
    """
    part = target.partition_column
    version_dir = new_version_dir(target)
    # One stored copy of the batch serves the lookup and the merge.
    write_files(kept, f"{version_dir}-batch", None)
    kept = spark.read.schema(kept.schema).parquet(f"{version_dir}-batch")
    current = spark.table(quote_name(target.name))
    holding = current.select(*[quoted(c) for c in dict.fromkeys([*keys, part])]).join(kept.select(*keys), keys, "left_semi")
    touched = {r[0] for r in holding.select(quoted(part)).union(kept.select(quoted(part))).distinct().collect()}
    if not touched:
        return touched
    old = current.where(within(part, touched))
    merged = merge_replace(old, kept, keys) if order is None else merge_greatest(old, kept, keys, order)
    stats = old.unionByName(kept)
    rows = arrange(merged, stats) if arrange else layout(merged, part, stats=stats)
    replace_partitions(spark, rows, target, touched, version_dir, not_null)
    return touched
