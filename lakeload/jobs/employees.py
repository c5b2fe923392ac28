"""Full loads of the HR extract into the employees target.

``SRC_EMPLOYEES`` is registered as a full load with overwrite: every run
replaces the target with the whole extract, renamed and cast as its column
rows declare, partitioned by department with a bounded file count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeload.ingest import load_table, target_of
from lakeload.jobs.common import (EMPLOYEES_TABLE_ID, lake_root, read_data, renamed_source,
                                  snapshot, spec_for)
from lakeload.sinks.targets import read_table
from lakeload.sources.readers import file_reader

SOURCE = "src_employees"


def _columns(spark: SparkSession, data_dir: str, spec) -> list[str]:
    return renamed_source(spec, read_data(spark, data_dir, SOURCE)).columns


def full_load_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the employees target with the whole extract; a NULL in a
    non-nullable column or a lossy cast fails the load before publishing."""
    spec = spec_for(spark, data_dir, EMPLOYEES_TABLE_ID)
    root = lake_root(spark, "employees-full")
    load_table(spark, spec, file_reader(spark, data_dir), root)
    return snapshot(spark, target_of(spec, root), _columns(spark, data_dir, spec))


def publish_to_target_path(spark: SparkSession, data_dir: str,
                           path_root: str | None = None) -> DataFrame:
    """Store the employees target under ``<path_root>/<target table name>``
    and register it there; every replacing write goes to a fresh directory
    below that path and is switched to only once complete."""
    spec = spec_for(spark, data_dir, EMPLOYEES_TABLE_ID)
    root = path_root or lake_root(spark, "employees-path", declared_names=True)
    load_table(spark, spec, file_reader(spark, data_dir), root)
    return read_table(spark, target_of(spec, root).name, _columns(spark, data_dir, spec))
