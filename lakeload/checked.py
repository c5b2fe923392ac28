"""Write, check, publish: loads that readers see only once they passed their checks.

The load runs on a candidate, a catalog entry of its own that starts as the target's
current version. Its files are new ones, so the target itself stays as it is. If the
checks find nothing, the target takes over the candidate's version; otherwise the
candidate stays for inspection.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.ingest import current_mark, load_table, target_of
from lakeload.model import TableSpec
from lakeload.operators.transforms import quoted, rename_columns, watermark_filter
from lakeload.sinks.targets import (MARK_COLUMN_PROPERTY, MARK_PROPERTY, TargetTable, drop_entry, ensure_database, partition_column_of,
                                    partition_dirs, properties, quote_name, record_properties, registration, switch,
                                    table_location, target_exists)
from lakeload.sources.readers import SourceReader


def copy_entry(spark: SparkSession, source: TargetTable, copy: TargetTable) -> None:
    """Register the current version of ``source`` under ``copy`` too, with its mark."""
    part, schema = partition_column_of(spark, source.name), spark.table(quote_name(source.name)).schema
    kept = partition_dirs(spark, dataclasses.replace(source, partition_column=part)) if part else {}
    ensure_database(spark, copy.database, copy.path)
    switch(spark, copy, registration(dataclasses.replace(copy, partition_column=part), table_location(spark, source.name), schema, kept))
    record_properties(spark, copy.name, {k: v for k, v in properties(spark, source.name).items() if k in (MARK_PROPERTY, MARK_COLUMN_PROPERTY)})


def violations(loaded: DataFrame, due: DataFrame, keys: list[str], not_null: list[str]) -> dict[str, int]:
    """What a loaded target must not have: rows with ``null_values`` in non-nullable
    columns, ``repeated_keys``, and ``missing_keys`` of the rows ``due`` for the load."""
    empty = F.lit(False)
    for c in not_null:
        empty = empty | quoted(c).isNull()
    names = [quoted(k) for k in keys]
    return {"null_values": loaded.where(empty).count(),
            "repeated_keys": loaded.groupBy(*names).count().where("count > 1").count(),
            "missing_keys": due.select(*names).distinct().join(loaded.select(*names), keys, "left_anti").count()}


def load_checked(spark: SparkSession, spec: TableSpec, reader: SourceReader, lake_root: str) -> tuple[dict[str, int], bool]:
    """Load a table out of readers' sight and publish it if no check finds anything.

    Returns what each check counted, and whether the load was published. A load that
    fails leaves the target as it is and raises its error.
    """
    target = target_of(spec, lake_root)
    hidden = dataclasses.replace(spec, target_name=f"{spec.target_name}__candidate", target_table_name=f"{spec.target_table_name}/_candidate")
    candidate, mark = target_of(hidden, lake_root), None
    if target_exists(spark, target):
        copy_entry(spark, target, candidate)
        if spec.mode in ("append", "upsert_new"):
            mark = current_mark(spark, target, spec.final(spec.watermark))
    elif target_exists(spark, candidate):
        drop_entry(spark, candidate.name)  # left by a load that was rejected
    load_table(spark, hidden, reader, lake_root)
    due = rename_columns(reader(spec), spec.renames)
    if mark is not None:
        due = watermark_filter(due, spec.final(spec.watermark), mark)
    loaded = spark.table(quote_name(candidate.name))
    there = {c.lower() for c in loaded.columns}
    found = violations(loaded, due, spec.keys or [loaded.columns[0]], sorted(c for c in spec.not_null if c.lower() in there))
    if any(found.values()):
        return found, False
    copy_entry(spark, candidate, target)
    drop_entry(spark, candidate.name)
    return found, True
