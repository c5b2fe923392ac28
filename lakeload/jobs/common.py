"""Shared plumbing of the jobs that run over a data folder.

A data folder holds the control tables, the source extracts and existing
targets as Parquet files named after the tables. Jobs read them, write their
targets below a fresh run folder of the shared workspace, and return what
they produced as a DataFrame.
"""

from __future__ import annotations

import dataclasses
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeload.ingest import collect_specs, target_of
from lakeload.model import TableSpec
from lakeload.operators.transforms import rename_columns
from lakeload.plans.specs import select_tables
from lakeload.session import new_run_dir
from lakeload.sinks.targets import (Lake, TargetTable, adopt_by_reference, adopt_files, lies_apart, quote_name, read_table, read_version,
                                    table_location)
from lakeload.sources.control import control_table

# Control rows of the two extracts the data folder carries.
TRANSACTIONS_TABLE_ID = "pos_mssql_src_transactions"
EMPLOYEES_TABLE_ID = "hr_oracle_SRC_EMPLOYEES"


def read_data(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def controls(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The connection, table and column control tables of a data folder."""
    names = ("connection_metadata", "table_metadata", "column_metadata")
    return {n: control_table(spark, data_dir, n) for n in names}


def spec_for(spark: SparkSession, data_dir: str, table_id: str, **overrides) -> TableSpec:
    """The load spec of one registered table, optionally with fields changed
    (for example another write mode)."""
    c = controls(spark, data_dir)
    tables = select_tables(c["table_metadata"], [table_id])
    specs = collect_specs(tables, c["connection_metadata"], c["column_metadata"])
    if not specs:
        raise ValueError(f"table {table_id} is not registered")
    spec = specs[0]
    if len(specs) > 1:
        raise ValueError(f"table {table_id} has several differing control rows")
    if overrides:
        spec = dataclasses.replace(spec, **overrides)
    return spec


def with_mode(spec: TableSpec, table_type: str, write_mode: str) -> TableSpec:
    """A spec loaded with another load type and write mode."""
    modes = {("full", "overwrite"): "replace", ("full", "merge"): "upsert",
             ("incremental", "append"): "append", ("incremental", "merge"): "upsert_new"}
    return dataclasses.replace(spec, table_type=table_type, write_mode=write_mode,
                               mode=modes[(table_type, write_mode)], status="planned")


def lake_root(spark: SparkSession, label: str, declared_names: bool = False) -> str:
    """A fresh lake for one run of a job: a folder and databases of its own, so
    a run never meets the tables of a real catalog or of another run. With
    ``declared_names`` tables are registered exactly as the control rows name
    them; those of an earlier run give way, those made elsewhere stay."""
    folder = f"{new_run_dir(spark, label)}/lake"
    return folder if declared_names else Lake(folder, uuid.uuid4().hex[:8])


def adopt_existing_target(spark: SparkSession, data_dir: str, name: str, spec: TableSpec,
                          root: str) -> TargetTable:
    """Make the existing target kept in the data folder the current version
    of the spec's target without ever writing to the data folder: loads that
    write a new version (full loads, merges) read it where it is; appends,
    which add files to the current version, get a copy in the lake."""
    target = target_of(spec, root)
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    existing = spark.read.parquet(path)
    if spec.mode in ("replace", "upsert", "upsert_new"):
        adopt_by_reference(spark, path, existing.schema, target)
    else:
        adopt_files(spark, existing, target, spec.not_null)
    return target


def snapshot(spark: SparkSession, target: TargetTable, columns: list[str]) -> DataFrame:
    """The published version of ``target`` read back from its directory, in
    ``columns`` order. Reading the directory (not the catalog name) keeps the
    result stable if the name is later re-pointed. Versions that
    share files with earlier ones are read through the catalog."""
    if lies_apart(spark, target.name):
        return read_table(spark, target.name, columns)
    location = table_location(spark, target.name)
    table_schema = spark.table(quote_name(target.name)).schema
    by_lower = {f.name.lower(): f for f in table_schema.fields}
    schema = T.StructType([by_lower[c.lower()] for c in columns])
    part = target.partition_column
    return read_version(spark, location, schema, part)


def renamed_source(spec: TableSpec, source: DataFrame) -> DataFrame:
    """Source rows with the target's column names, values unchanged."""
    return rename_columns(source, spec.renames)
