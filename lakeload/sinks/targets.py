"""Target tables on Parquet: versioned directories published through the catalog.

Parquet has no transaction log, so a replacing write (full load, merge, first
load) never touches the files readers use. It writes a complete new version
into a fresh directory below the table's path; only after that succeeds is the
catalog table dropped and re-created at the new directory, and its partitions
recovered. A small file below the table's path holds the statement that registers
the current version, so a stop between dropping and re-creating loses nothing. Only
tables that this module created are ever dropped or re-pointed. A failed or stopped write leaves an unpublished directory that no
reader sees, and the previous directory is kept. Appends add files to the
current version through Spark's commit protocol, which publishes a job's files
only when every task has succeeded.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.operators.transforms import LoadError, quoted
from lakeload.session import read_text, write_text


@dataclass(frozen=True)
class TargetTable:
    """Where a target lives: a catalog name and the folder of its versions."""

    name: str
    path: str
    partition_column: str | None = None
    primary_key: tuple[str, ...] = field(default_factory=tuple)

    @property
    def database(self) -> str | None:
        return self.name.rsplit(".", 1)[0] if "." in self.name else None


class Lake(str):
    """Root folder of a lake whose databases carry a suffix of their own, so
    that its tables never meet those of another lake in the same catalog."""

    suffix: str

    def __new__(cls, path: str, suffix: str) -> Lake:
        lake = super().__new__(cls, path)
        lake.suffix = suffix
        return lake


def catalog_name(name: str, lake: str) -> str:
    """The name under which a table of ``lake`` is registered."""
    suffix = getattr(lake, "suffix", "")
    if not suffix:
        return name
    database, dot, table = name.rpartition(".")
    return f"{database}_{suffix}{dot}{table}" if dot else f"{table}_{suffix}"


def quote_name(name: str) -> str:
    """A possibly qualified name with each part quoted as an identifier."""
    return ".".join("`" + p.replace("`", "``") + "`" for p in name.split("."))


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether the catalog knows the table ``name``."""
    return spark.catalog.tableExists(name)


# Table property naming the target path a catalog entry belongs to.
LAKE_PATH_PROPERTY = "lakeload.lake_path"
# Table properties holding the high-water mark a load wrote and its column.
MARK_PROPERTY = "lakeload.high_watermark"
MARK_COLUMN_PROPERTY = "lakeload.high_watermark_column"


def _under(location: str, root: str) -> bool:
    norm = location.replace("file:", "").rstrip("/")
    root = root.replace("file:", "").rstrip("/")
    return norm == root or norm.startswith(root + "/")


# Files below the target path with the statements that register its version and the one before.
CURRENT_FILE, PREVIOUS_FILE = "_current.sql", "_previous.sql"
STATEMENT_END = ";\n"
# How the catalog spells a partition without a value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Table property set while some partitions lie in directories of earlier versions.
SHARED_PROPERTY = "lakeload.shares_partitions"


# Property of a view that shows a table's files under other column names: the table,
# and the view's names with those in the files (JSON).
FILES_PROPERTY, NAMES_PROPERTY = "lakeload.files_table", "lakeload.column_names"


def _listed(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quote_name(name)}").collect()}


def files_behind(spark: SparkSession, name: str) -> tuple[str, dict[str, str]]:
    """The catalog table that holds the files of a target, and the names that its
    columns have there if they were renamed after it was loaded."""
    if not table_exists(spark, name) or spark.catalog.getTable(name).tableType != "VIEW":
        return name, {}
    listed = _listed(spark, name)
    if FILES_PROPERTY not in listed:
        return name, {}
    return listed[FILES_PROPERTY], json.loads(listed[NAMES_PROPERTY])


def properties(spark: SparkSession, name: str) -> dict[str, str]:
    """What is recorded about a target, such as its high-water mark."""
    return _listed(spark, files_behind(spark, name)[0])


def record_properties(spark: SparkSession, name: str, values: dict[str, str]) -> None:
    """Record ``values`` about a target until its next version is published."""
    if values:
        pairs = ", ".join(f"{_text(k)} = {_text(v)}" for k, v in values.items())
        spark.sql(f"ALTER TABLE {quote_name(files_behind(spark, name)[0])} SET TBLPROPERTIES ({pairs})")


def drop_entry(spark: SparkSession, name: str) -> None:
    """Take a target out of the catalog; its files stay."""
    table, _ = files_behind(spark, name)
    if table != name:
        spark.sql(f"DROP VIEW IF EXISTS {quote_name(name)}")
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(table)}")


def require_owned(spark: SparkSession, target: TargetTable) -> str | None:
    """The lake path of the catalog entry with the target's name, or None if
    there is no entry. A table that wasn't created here is left alone: the load
    fails."""
    location = table_location(spark, target.name)
    if location is None:
        return None
    owner = properties(spark, target.name).get(LAKE_PATH_PROPERTY)
    if owner is None and not _under(location, target.path):
        raise LoadError(f"table {target.name} exists and was not created by this engine; it is left as it is")
    return owner or target.path


def target_exists(spark: SparkSession, target: TargetTable) -> bool:
    """A published version of ``target`` exists: the catalog name is there and
    belongs to the target's path. An entry that is missing because a load was
    stopped while publishing is registered again first; an entry of another
    lake is replaced on publish."""
    owner = require_owned(spark, target)
    if owner is None and (statement := read_text(spark, f"{target.path.rstrip('/')}/{CURRENT_FILE}")):
        ensure_database(spark, target.database, target.path)
        _register(spark, target, statement)
        return True
    return owner == target.path


def _register(spark: SparkSession, target: TargetTable, statement: str) -> None:
    create, *more = statement.split(STATEMENT_END)
    spark.sql(create)
    if "PARTITIONED BY" in create:
        spark.catalog.recoverPartitions(create.split(" (", 1)[0].removeprefix("CREATE TABLE "))
    for following in more:
        spark.sql(following)


def table_location(spark: SparkSession, name: str) -> str | None:
    """Directory the catalog table currently reads, or None if it is missing."""
    if not table_exists(spark, name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(files_behind(spark, name)[0])}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    return None


def new_version_dir(target: TargetTable) -> str:
    """A fresh, time-stamped version folder below the target path."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{target.path.rstrip('/')}/v{stamp}-{uuid.uuid4().hex[:8]}"


def ddl_columns(schema: T.StructType, not_null: set[str] | None = None) -> str:
    """Column definitions of a CREATE TABLE statement."""
    not_null = {c.lower() for c in (not_null or set())}
    parts = []
    for f in schema.fields:
        nn = " NOT NULL" if f.name.lower() in not_null else ""
        parts.append(f"{quote_name(f.name)} {f.dataType.simpleString()}{nn}")
    return ", ".join(parts)


def ensure_database(spark: SparkSession, database: str | None, root: str) -> None:
    """Create the target database if missing, with an explicit location."""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)} "
                  f"LOCATION '{root.rstrip('/')}/_databases/{database}.db'")


def _create_statement(target: TargetTable, version_dir: str, schema: T.StructType,
                      not_null: set[str] | None = None, more: str = "") -> str:
    props = f" TBLPROPERTIES ('{LAKE_PATH_PROPERTY}' = '{target.path}'{more}"
    if target.primary_key:
        props += f", 'primary_key' = '{','.join(target.primary_key)}'"
    part = f" PARTITIONED BY ({quote_name(target.partition_column)})" if target.partition_column else ""
    return (f"CREATE TABLE {quote_name(target.name)} ({ddl_columns(schema, not_null)}) "
            f"USING parquet{part} LOCATION '{version_dir}'{props})")


def partition_column_of(spark: SparkSession, name: str) -> str | None:
    """The column by which the catalog table ``name`` is partitioned."""
    found = [c.name for c in spark.catalog.listColumns(quote_name(name)) if c.isPartition]
    return found[0] if found else None


def partition_dirs(spark: SparkSession, target: TargetTable) -> dict:
    """The directory of every partition value, as the catalog knows it."""
    jvm, state = spark.sparkContext._jvm, spark._jsparkSession.sessionState()
    table = state.sqlParser().parseTableIdentifier(quote_name(target.name))
    found = state.catalog().listPartitions(table, jvm.scala.Option.empty())
    texts, folders = [], []
    for part in jvm.scala.jdk.javaapi.CollectionConverters.asJava(found):
        texts.extend(jvm.scala.jdk.javaapi.CollectionConverters.asJava(part.spec()).values())
        folders.append(jvm.org.apache.hadoop.fs.Path(part.location()).toString())
    dtype = spark.table(quote_name(target.name)).schema[target.partition_column].dataType
    rows = spark.createDataFrame([(None if t == NULL_PARTITION else t,) for t in texts], "value string")
    return dict(zip([r[0] for r in rows.select(F.col("value").cast(dtype)).collect()], folders, strict=True))


def registration(target: TargetTable, version_dir: str, schema: T.StructType, kept: dict,
                 not_null: set[str] | None = None) -> str:
    """Statements that register the partitions below ``version_dir`` and, beside
    them, the ``kept`` ones (value to directory)."""
    statement = _create_statement(target, version_dir, schema, not_null, more=f", '{SHARED_PROPERTY}' = 'true'" if kept else "")
    places = []
    for value, folder in kept.items():
        literal = "NULL" if value is None else _text(str(value))
        places.append(f"PARTITION ({quote_name(target.partition_column)} = {literal}) LOCATION {_text(folder)}")
    if places:
        statement += f"{STATEMENT_END}ALTER TABLE {quote_name(target.name)} ADD IF NOT EXISTS {' '.join(places)}"
    return statement


def _keep_statement(spark: SparkSession, target: TargetTable, statement: str) -> None:
    """Make ``statement`` the one that registers the current version; that of the
    version before is kept beside it."""
    current = f"{target.path.rstrip('/')}/{CURRENT_FILE}"
    if (before := read_text(spark, current)) and before != statement:
        write_text(spark, f"{target.path.rstrip('/')}/{PREVIOUS_FILE}", before)
    write_text(spark, current, statement)


def switch(spark: SparkSession, target: TargetTable, statement: str) -> None:
    """Register the version that ``statement`` describes in place of the current one."""
    _keep_statement(spark, target, statement)
    drop_entry(spark, target.name)
    _register(spark, target, statement)


def withdraw_version(spark: SparkSession, target: TargetTable, version: str) -> bool:
    """Take back the load that wrote ``version`` (a directory): readers find the
    version before it again, file for file. What the load recorded, its high-water
    mark above all, goes with it.

    Returns whether anything was withdrawn: not if ``version`` is no longer current,
    so withdrawing twice changes nothing more. Its files stay for inspection."""
    if not target_exists(spark, target) or table_location(spark, target.name).removeprefix("file:") != version.removeprefix("file:"):
        return False
    before = read_text(spark, f"{target.path.rstrip('/')}/{PREVIOUS_FILE}")
    if before is None:
        raise LoadError(f"target {target.name} has no version before {version}")
    switch(spark, target, before)
    return True


def publish_partitions(spark: SparkSession, target: TargetTable, version_dir: str,
                       schema: T.StructType, kept: dict, not_null: set[str] | None = None) -> None:
    """Publish a version made of the partitions written to ``version_dir`` and
    of the ``kept`` ones (value to directory), which stay where they are."""
    require_owned(spark, target)
    statement = registration(target, version_dir, schema, kept, not_null)
    switch(spark, target, statement)


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish(spark: SparkSession, target: TargetTable, version_dir: str,
            schema: T.StructType, not_null: set[str] | None = None,
            warehouse_root: str | None = None) -> None:
    """Point the catalog table at ``version_dir`` (already fully written)."""
    require_owned(spark, target)
    ensure_database(spark, target.database, warehouse_root or target.path)
    statement = _create_statement(target, version_dir, schema, not_null)
    _keep_statement(spark, target, statement)
    if (target.partition_column is None and table_exists(spark, target.name) and not files_behind(spark, target.name)[1]
            and _same_columns(spark.table(quote_name(target.name)).schema, schema)):
        # One metastore update: readers never see the table missing.
        spark.sql(f"ALTER TABLE {quote_name(target.name)} SET LOCATION '{version_dir}'")
        # What a load recorded about the old version doesn't hold for this one.
        spark.sql(f"ALTER TABLE {quote_name(target.name)} UNSET TBLPROPERTIES IF EXISTS "
                  f"('{MARK_PROPERTY}', '{MARK_COLUMN_PROPERTY}')")
        spark.catalog.refreshTable(quote_name(target.name))
        return
    drop_entry(spark, target.name)
    _register(spark, target, statement)


def _same_columns(a: T.StructType, b: T.StructType) -> bool:
    return ([(f.name.lower(), f.dataType) for f in a.fields]
            == [(f.name.lower(), f.dataType) for f in b.fields])


def write_files(df: DataFrame, directory: str, partition_column: str | None,
                mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet files below ``directory``, partitioned when asked."""
    writer = df.write.mode(mode)
    if partition_column:
        writer = writer.partitionBy(partition_column)
    writer.parquet(directory)


def read_version(spark: SparkSession, directory: str, schema: T.StructType,
                 partition_column: str | None = None) -> DataFrame:
    """Read one version directory with the table's schema, columns in the
    table's order (partition values parsed from directory names)."""
    if partition_column:
        data_fields = [f for f in schema.fields if f.name.lower() != partition_column.lower()]
        part_fields = [f for f in schema.fields if f.name.lower() == partition_column.lower()]
        read_schema = T.StructType(data_fields + part_fields)
    else:
        read_schema = schema
    df = spark.read.schema(read_schema).option("basePath", directory).parquet(directory)
    return df.select(*[quoted(f.name) for f in schema.fields])


def lies_apart(spark: SparkSession, name: str) -> bool:
    """Whether only the catalog can read a target: its files lie in directories of
    several versions or have other column names."""
    return bool(files_behind(spark, name)[1]) or shares_partitions(spark, name)


def shares_partitions(spark: SparkSession, name: str) -> bool:
    """Whether some partitions of a table lie in directories of earlier versions."""
    return SHARED_PROPERTY in properties(spark, name)


def read_table(spark: SparkSession, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a published target through the catalog, in declared column order
    when given (the catalog lists a partition column last)."""
    df = spark.table(quote_name(name))
    if columns:
        df = df.select(*[quoted(c) for c in columns])
    return df


def write_and_publish(spark: SparkSession, df: DataFrame, target: TargetTable,
                      not_null: set[str] | None = None, warehouse_root: str | None = None,
                      version_dir: str | None = None) -> str:
    """Write ``df`` as a new complete version, then publish it."""
    version_dir = version_dir or new_version_dir(target)
    write_files(df, version_dir, target.partition_column)
    publish(spark, target, version_dir, df.schema, not_null, warehouse_root)
    return version_dir


def append_files(spark: SparkSession, df: DataFrame, target: TargetTable) -> str:
    """Append ``df`` to the current version of a published target."""
    location = table_location(spark, target.name)
    if location is None:
        raise ValueError(f"target {target.name} does not exist")
    if not _under(location, target.path):
        raise ValueError(f"target {target.name} reads {location}, which it does not own; "
                         "a replacing load must publish it into its path before appends")
    table, names = files_behind(spark, target.name)
    df = df.select(*[quoted(c).alias(names.get(c, c)) for c in df.columns])
    if shares_partitions(spark, target.name):
        # The catalog knows where each partition lies.
        df.select(*[quoted(c) for c in spark.table(quote_name(table)).columns]).write.insertInto(quote_name(table))
        return location
    part = target.partition_column
    write_files(df, location, names.get(part, part), mode="append")
    if part:
        spark.catalog.recoverPartitions(quote_name(table))
    spark.catalog.refreshTable(quote_name(table))
    spark.catalog.refreshTable(quote_name(target.name))
    return location


def adopt_files(spark: SparkSession, source: DataFrame, target: TargetTable,
                not_null: set[str] | None = None) -> str:
    """Make existing target data (for example an extract of a target kept
    elsewhere) the first published version of ``target``, by copying it."""
    return write_and_publish(spark, source, target, not_null)


def adopt_by_reference(spark: SparkSession, location: str, schema: T.StructType,
                       target: TargetTable) -> None:
    """Register existing files at ``location`` as the current version of
    ``target`` without copying them. Loads that write a new version (full
    loads, merges) can read it; appends refuse to write there, and no load
    ever changes or removes the referenced files."""
    require_owned(spark, target)
    ensure_database(spark, target.database, target.path)
    props = f"'{LAKE_PATH_PROPERTY}' = '{target.path}'"
    if target.primary_key:
        props += f", 'primary_key' = '{','.join(target.primary_key)}'"
    drop_entry(spark, target.name)
    spark.sql(f"CREATE TABLE {quote_name(target.name)} ({ddl_columns(schema)}) USING parquet "
              f"LOCATION '{location}' TBLPROPERTIES ({props})")
