"""Control tables: their fixed schemas, reading them from a store, appending.

Control tables are edited by hand and carry no enforced keys, so every reader
here applies the fixed schema: a declared column missing from the store reads
as NULL, and stored columns outside the schema are dropped. Rows are returned
exactly as stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.session import list_dir

# Fixed schemas of the control tables, as Spark DDL. The last column of
# table_metadata (source_schema) and of column_metadata (ordinal_position) were
# appended to the original definitions; older stores lack them.
CONTROL_SCHEMAS = {
    "connection_metadata": (
        "connection_id string, type string, host string, port int, database string, "
        "schema string, username string, password string, options string"),
    "table_metadata": (
        "table_id string, connection_id string, table_name string, target_table_name string, "
        "table_type string, primary_key_columns string, watermark_column string, "
        "partition_column string, target_path string, load_frequency string, "
        "active_flag string, comments string, optimize_zorder_by string, "
        "repartition_columns string, num_output_files int, write_mode string, "
        "cache_intermediate boolean, target_db string, source_schema string"),
    "column_metadata": (
        "table_id string, column_name string, data_type string, target_type string, "
        "target_column_name string, nullable boolean, is_primary_key string, "
        "ordinal_position int"),
    "datamart_metadata": "datamart_id string, datamart_name string, description string",
    "table_datamart_mapping": "table_id string, datamart_id string",
    "source_catalog": (
        "catalog_id string, connection_id string, schema_name string, table_name string, "
        "onboarded_flag string"),
    "ingestion_schedule": (
        "schedule_id string, connection_id string, table_id string, schedule_type string, "
        "cron_expression string, active_flag string, last_run timestamp, "
        "next_run timestamp, comments string"),
    # The column listing the source catalogs return, one row per source column.
    "source_columns": (
        "connection_id string, schema_name string, table_name string, column_name string, "
        "data_type string, is_nullable string, ordinal_position int, "
        "numeric_precision int, numeric_scale int, char_length bigint"),
}

# Logical keys of the control tables (not enforced by any store).
CONTROL_KEYS = {
    "connection_metadata": ("connection_id",),
    "table_metadata": ("table_id",),
    "column_metadata": ("table_id", "column_name"),
    "datamart_metadata": ("datamart_id",),
    "table_datamart_mapping": ("table_id", "datamart_id"),
    "source_catalog": ("catalog_id",),
    "ingestion_schedule": ("schedule_id",),
}


def control_schema(name: str) -> T.StructType:
    """The fixed schema of a control table."""
    return T.StructType.fromDDL(CONTROL_SCHEMAS[name])


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: matching columns (ignoring case) are
    cast, missing ones become typed NULLs, others are dropped."""
    by_lower = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{src}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_control_table(spark: SparkSession, name: str, location: str,
                       fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read one control table from its store with the fixed control schema.

    ``fmt`` is ``parquet``, ``csv`` (with a header line), ``json``, ``orc``,
    ``table`` (``location`` is a catalog table name) or ``jdbc`` (``location``
    is the table name in the database named by ``options['url']``).
    """
    schema = control_schema(name)
    options = dict(options or {})
    if fmt == "table":
        raw = spark.table(location)
    elif fmt == "jdbc":
        raw = spark.read.format("jdbc").options(**options).option("dbtable", location).load()
    elif fmt == "csv":
        # Every field is read as text first, so values are never guessed; the
        # fixed schema then casts them. An unquoted empty field is NULL and a
        # quoted one ("") empty text: the latter is read as a marker first.
        raw = (spark.read.options(header="true", inferSchema="false", emptyValue=_EMPTY,
                                  multiLine="true", escape='"',
                                  **options).csv(location))
        raw = raw.select(*[F.when(F.col(f"`{c}`") == _EMPTY, F.lit("")).otherwise(
            F.col(f"`{c}`")).alias(c) for c in raw.columns])
    else:
        raw = spark.read.options(**options).format(fmt).load(location)
    return conform_to_schema(raw, schema)


_EMPTY = "\u0001empty\u0001"

# CSV writer settings that keep values exactly: no trimming, empty text
# quoted so it stays apart from NULL.
CSV_WRITE_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false",
                     "ignoreTrailingWhiteSpace": "false", "emptyValue": '""', "escape": '"'}


def write_control_table(df: DataFrame, location: str, fmt: str = "parquet",
                        mode: str = "errorifexists", options: dict | None = None) -> None:
    """Write a control table to a file store so that reading it back with
    :func:`read_control_table` gives the same rows."""
    opts = dict(CSV_WRITE_OPTIONS) if fmt == "csv" else {}
    opts.update(options or {})
    df.write.mode(mode).options(**opts).format(fmt).save(location)


def control_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the control table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return read_control_table(spark, name, f"{data_dir}/{name}.parquet")


def set_up_store(spark: SparkSession, store: str, rows: dict[str, DataFrame]) -> set[str]:
    """Create each control table that ``store`` (a folder of Parquet tables) lacks,
    with its given ``rows``; those it has stay as they are. Returns the names of the
    created ones. A table whose creation was stopped counts as lacking."""
    lacking = {n for n in rows if not any(f == "_SUCCESS" or f.endswith(".parquet") for f in list_dir(spark, f"{store}/{n}"))}
    for name in sorted(lacking):
        write_control_table(conform_to_schema(rows[name], control_schema(name)), f"{store}/{name}", mode="append")
    return lacking


def describe_store(spark: SparkSession, store: str, created: set[str]) -> DataFrame:
    """Every column of the control tables in ``store``: position, type, the table's
    rows and those with a value, and whether the table is among ``created``."""
    parts = []
    for name in CONTROL_KEYS:
        fields = control_schema(name).fields
        table = read_control_table(spark, name, f"{store}/{name}")
        counted = table.agg(F.count("*").alias("table_rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"_{i}") for i, f in enumerate(fields)])
        entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("ordinal_position"), F.lit(f.dataType.simpleString()).alias("data_type"),
                            F.col(f"_{i}").alias("filled_rows")) for i, f in enumerate(fields)]
        parts.append(counted.select("table_rows", F.explode(F.array(*entries)).alias("c")).select(
            F.lit(name).alias("table_name"), "c.column_name", "c.ordinal_position", "c.data_type", F.lit(name in created).alias("created"),
            "table_rows", "c.filled_rows"))
    return reduce(DataFrame.union, parts)
