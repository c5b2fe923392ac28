"""Resolve control rows into load specs, in set-based passes.

Everything here is a DataFrame transformation over the control tables: joins
on connection and table ids instead of a lookup per row. Only the final,
selected specs (one small row per table to load) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions import dialects as D
from lakeload.functions import naming as N


def jdbc_connection_urls(conns: DataFrame) -> DataFrame:
    """One row per connection row: dialect, JDBC URL and whether the dialect
    is supported. Passwords never appear."""
    d = D.dialect("type")
    return conns.select(
        "connection_id",
        d.alias("dialect"),
        D.jdbc_url(d, F.col("host"), F.col("port"), F.col("database"), F.col("schema")).alias("url"),
        D.is_supported(d).alias("supported"),
    )


def connection_endpoints(conns: DataFrame) -> DataFrame:
    """One row per connection id. A connection id with several rows is
    ambiguous: its dialect, URL and schema are NULL."""
    urls = conns.select(
        "connection_id", D.dialect("type").alias("dialect"),
        D.jdbc_url(D.dialect("type"), F.col("host"), F.col("port"), F.col("database"),
                   F.col("schema")).alias("url"),
        F.col("schema").alias("connection_schema"),
        "username", "password", "options")
    agg = urls.groupBy("connection_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.first("dialect").alias("dialect"),
        F.first("url").alias("url"),
        F.min("connection_schema").alias("connection_schema"),
        F.max("connection_schema").alias("_max_schema"),
        F.count("connection_schema").alias("_n_schema"),
        F.first("username").alias("username"),
        F.first("password").alias("password"),
        F.first("options").alias("options"),
    )
    unique = F.col("n_rows") == 1
    return agg.select(
        "connection_id",
        F.when(unique, F.col("dialect")).alias("dialect"),
        F.when(unique, F.col("url")).alias("url"),
        # Copies that agree on the schema still name it.
        F.when((F.col("connection_schema") == F.col("_max_schema"))
               & (F.col("_n_schema") == F.col("n_rows")),
               F.col("connection_schema")).alias("connection_schema"),
        F.when(unique, F.col("username")).alias("username"),
        F.when(unique, F.col("password")).alias("password"),
        F.when(unique, F.col("options")).alias("options"),
        F.col("n_rows").alias("connection_rows"),
    )


def resolve_load_specs(tables: DataFrame, conns: DataFrame) -> DataFrame:
    """Each distinct table row with its connection's dialect and URL, its
    schema-qualified source name and its qualified target name."""
    endpoints = connection_endpoints(conns)
    t = tables.distinct()
    joined = t.join(endpoints, "connection_id", "left")
    schema = F.when(F.col("source_schema").isNull() | (F.col("source_schema") == ""),
                    F.col("connection_schema")).otherwise(F.col("source_schema"))
    source_name = F.when(schema.isNull() | (schema == ""), F.lit(None).cast("string")) \
        .otherwise(F.concat_ws(".", schema, F.col("table_name")))
    return joined.select(
        "table_id", "connection_id", "dialect", "url",
        F.when(F.col("table_name").isNull(), F.lit(None).cast("string"))
         .otherwise(source_name).alias("source_name"),
        N.target_name("target_db", "target_table_name").alias("target_name"),
    )


def column_renames(columns: DataFrame) -> DataFrame:
    """Effective rename of every registered column. Renames of a table apply
    at once, so a swap or a chain never sees another rename's result."""
    fin = N.final_name("target_column_name", "column_name")
    return (columns.select("table_id", "column_name", fin.alias("final_name"))
            .distinct()
            .withColumn("renamed", F.lower("final_name") != F.lower("column_name")))


def _distinct_columns(columns: DataFrame) -> DataFrame:
    return columns.select(
        "table_id", "column_name", "ordinal_position",
        N.final_name("target_column_name", "column_name").alias("final_name"),
        N.declared_type("target_type").alias("type"),
        F.coalesce(F.col("nullable"), F.lit(True)).alias("nullable"),
        F.col("data_type"),
    ).distinct()


def target_schemas(columns: DataFrame) -> DataFrame:
    """Fold column rows into the ordered target schema of each table.

    Exact repeated rows count once. Columns are ordered by ordinal position
    (NULL last), then final name. The fold is a grouped aggregate: its
    partial step runs before the shuffle, and each group holds one table's
    columns only.
    """
    cols = columns.distinct().select(
        "table_id", "column_name", "ordinal_position",
        N.final_name("target_column_name", "column_name").alias("final_name"),
        N.declared_type("target_type").alias("type"),
        F.coalesce(F.col("nullable"), F.lit(True)).alias("nullable"))
    entry = F.struct(
        F.col("ordinal_position").isNull().alias("k0"),
        F.col("ordinal_position").alias("k1"),
        F.col("final_name").isNull().alias("k1n"),
        F.col("final_name").alias("k2"),
        F.col("type").alias("k3"),
        F.col("nullable").alias("k4"),
        F.col("column_name").alias("k5"),
    )
    folded = cols.groupBy("table_id").agg(F.sort_array(F.collect_list(entry)).alias("e"))
    return folded.select(
        "table_id",
        F.transform("e", lambda x: x["k2"]).alias("columns"),
        F.transform("e", lambda x: x["k3"]).alias("types"),
        F.transform(F.filter("e", lambda x: ~x["k4"]), lambda x: x["k2"]).alias("not_null"),
        F.size("e").alias("n_columns"),
    )


def column_specs(columns: DataFrame) -> DataFrame:
    """Per table, the ordered array of column specs used by loads."""
    cols = _distinct_columns(columns)
    entry = F.struct(
        F.coalesce(F.col("ordinal_position").isNull(), F.lit(False)).alias("null_pos"),
        F.col("ordinal_position").alias("ordinal_position"),
        F.col("final_name").alias("final_name"),
        F.col("column_name").alias("column_name"),
        F.col("type").alias("type"),
        F.col("nullable").alias("nullable"),
        F.col("data_type").alias("data_type"),
    )
    return cols.groupBy("table_id").agg(F.sort_array(F.collect_list(entry)).alias("columns"))


def select_tables(tables: DataFrame, table_ids: list[str] | str | None = None,
                  connection_id: str | None = None, require_name: bool = False,
                  active_only: bool = False) -> DataFrame:
    """Pick tables by a comma-separated id list (trimmed, blanks dropped) or
    a list of ids, and/or by connection; optionally require a table name and
    an active flag other than exactly ``N``."""
    out = tables
    if table_ids is not None:
        ids = N.split_names(table_ids) if isinstance(table_ids, str) else list(table_ids)
        out = out.where(F.col("table_id").isin(*ids))
    if connection_id is not None:
        out = out.where(F.col("connection_id") == F.lit(connection_id))
    if require_name:
        out = out.where(F.col("table_name").isNotNull())
    if active_only:
        out = out.where(N.is_active("active_flag"))
    return out


def plan_ingestion(tables: DataFrame) -> DataFrame:
    """Decide how an ingestion run loads each distinct table row.

    ``mode`` is ``replace``, ``upsert``, ``append`` or ``upsert_new``; status
    is ``planned``, ``skipped`` (unknown load type) or ``failed`` (unknown
    write mode, incremental without watermark, merge without key, or a table
    id with more than one distinct row).
    """
    t = tables.distinct()
    # Rows per id from a grouped count (partial aggregation), joined back.
    n_rows = t.groupBy("table_id").agg(F.count(F.lit(1)).alias("_n"))
    tt, wm = F.col("table_type"), F.col("write_mode")
    mode = (F.when((tt == "full") & (wm.isNull() | (wm == "overwrite")), "replace")
            .when((tt == "full") & (wm == "merge"), "upsert")
            .when((tt == "incremental") & (wm.isNull() | wm.isin("append", "overwrite")), "append")
            .when((tt == "incremental") & (wm == "merge"), "upsert_new"))
    known_type = F.coalesce(tt.isin("full", "incremental"), F.lit(False))
    failed = (mode.isNull()
              | ((tt == "incremental") & N.is_blank("watermark_column"))
              | ((wm == "merge") & N.is_blank("primary_key_columns"))
              | (F.col("_n") > 1))
    status = (F.when(~known_type, "skipped").when(failed, "failed").otherwise("planned"))
    return (t.join(n_rows, "table_id")
            .withColumn("status", status)
            .withColumn("mode", F.when(F.col("status") == "planned", mode))
            .drop("_n"))


def load_specs(tables: DataFrame, conns: DataFrame, columns: DataFrame) -> DataFrame:
    """Planned tables with everything a load needs: connection, names,
    ordered columns. One row per table row."""
    planned = plan_ingestion(tables)
    endpoints = connection_endpoints(conns)
    cols = column_specs(columns)
    schema = F.when(F.col("source_schema").isNull() | (F.col("source_schema") == ""),
                    F.col("connection_schema")).otherwise(F.col("source_schema"))
    return (planned.join(endpoints, "connection_id", "left")
            .join(cols, "table_id", "left")
            .withColumn("resolved_schema", schema)
            .withColumn("target_name", N.target_name("target_db", "target_table_name")))
