"""Loads that bring a target back to what its source says, up to its mark.

Late rows: an incremental load takes rows stamped after the target's mark. Rows that arrive
late, share the mark's stamp or have none are never looked at again. Recovery finds
them by key and version instead, and leaves the mark and all newer rows alone.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.ingest import conformed, current_mark, load_table, record_mark, target_of
from lakeload.model import TableSpec
from lakeload.operators.reconcile import key_differences
from lakeload.operators.transforms import latest_per_key, quoted, rename_columns, typed_literal
from lakeload.session import workspace_root
from lakeload.sinks.targets import quote_name


def due_rows(rows: DataFrame, stamp: str, mark) -> DataFrame:
    """Rows that a target at ``mark`` should know of: stamped up to it, or not at all."""
    dtype = rows.select(quoted(stamp)).schema[0].dataType
    return rows.where(quoted(stamp).isNull() | (quoted(stamp) <= typed_literal(mark, dtype)))


def missed_rows(rows: DataFrame, target: DataFrame, keys: list[str], stamp: str, mark) -> DataFrame:
    """The greatest row per key among those that a target at ``mark`` missed.

    ``rows`` have the target's column names. A row stamped at or before the mark was
    missed if the target holds no row of its key with that stamp or a later one; a
    row without a stamp if the target lacks its key.
    """
    held = target.groupBy(*[quoted(k) for k in keys]).agg(F.max(quoted(stamp)).alias("_latest"), F.lit(True).alias("_held"))
    missed = F.when(quoted(stamp).isNull(), F.col("_held").isNull()).otherwise(
        F.col("_latest").isNull() | (F.col("_latest") < quoted(stamp)))
    return latest_per_key(due_rows(rows, stamp, mark).join(held, keys, "left").where(missed).select(*[quoted(c) for c in rows.columns]), keys, [stamp])


def merge_prepared(spark: SparkSession, spec: TableSpec, rows: DataFrame, lake_root: str, mark) -> int:
    """Upsert rows that have the target's names and types already, without moving the
    target's ``mark``; returns their number. No rows, no new version."""
    if rows.isEmpty():
        return 0
    stamp = spec.final(spec.watermark)
    named = tuple(dataclasses.replace(c, column_name=c.final_name) for c in spec.columns)  # as the rows are now
    merge = dataclasses.replace(spec, mode="upsert", columns=named, primary_key_columns=",".join(spec.keys), watermark_column=stamp,
                                partition_column=spec.partition, optimize_zorder_by=",".join(spec.zorder_keys),
                                repartition_columns=",".join(spec.repartition_keys))
    report = load_table(spark, merge, lambda _: rows, lake_root)
    record_mark(spark, target_of(spec, lake_root), stamp, mark)
    return report["rows_written"]


def recover_missed(spark: SparkSession, spec: TableSpec, source: DataFrame, lake_root: str) -> int:
    """Merge the missed rows of ``source`` into the spec's target and return their
    number. Each replaces all target rows of its key. The mark stays as it is, so
    rows past it are left to the next load; a target without a mark, and one that
    missed nothing, isn't written."""
    target, stamp = target_of(spec, lake_root), spec.final(spec.watermark)
    mark = current_mark(spark, target, stamp)
    if mark is None:
        return 0
    found = missed_rows(rename_columns(source, spec.renames), spark.table(quote_name(target.name)), spec.keys, stamp, mark)
    workspace_root(spark)
    # The rows are read before the target changes.
    return merge_prepared(spark, spec, conformed(spec, found).checkpoint(), lake_root, mark)


def repair_differences(spark: SparkSession, spec: TableSpec, source: DataFrame, lake_root: str) -> DataFrame | None:
    """Find every key whose target rows aren't exactly what ``source`` says up to the
    mark, put that row in their place, and return what was wrong.

    Keys that the source doesn't know stay, as deletes never propagate. None for a
    target without a mark, which is left as it is."""
    target, stamp = target_of(spec, lake_root), spec.final(spec.watermark)
    mark = current_mark(spark, target, stamp)
    if mark is None:
        return None
    renamed = rename_columns(source, spec.renames)
    expected = latest_per_key(due_rows(renamed, stamp, mark), spec.keys, [stamp])
    workspace_root(spark)
    found = key_differences(expected, spark.table(quote_name(target.name)).select(*[quoted(c) for c in renamed.columns]), spec.keys).checkpoint()
    wrong = found.where("issue <> 'unknown'").select(*[quoted(k) for k in spec.keys])
    merge_prepared(spark, spec, conformed(spec, expected.join(wrong, spec.keys, "left_semi")).checkpoint(), lake_root, mark)
    return found
