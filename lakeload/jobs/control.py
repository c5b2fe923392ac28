"""Control-plane jobs over a data folder: discovery, specs, checks, schedules.

Parameters default to the connections and tables the folder's control rows
describe; every job reads the whole control tables it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.jobs.common import TRANSACTIONS_TABLE_ID, lake_root, read_data
from lakeload.plans import catalog as CAT
from lakeload.plans import ddl as DDL
from lakeload.plans import discovery as DISC
from lakeload.plans import drift as DRIFT
from lakeload.plans import reads as READS
from lakeload.plans import specs as SP
from lakeload.plans import suggest as SUG
from lakeload.plans import validation as VAL
from lakeload.plans.collapse import collapse_table_rows
from lakeload.session import new_run_dir, path_exists, workspace_root
from lakeload.sources.control import (CONTROL_KEYS, control_schema, control_table, conform_to_schema, describe_store,
                                      read_control_table, set_up_store, write_control_table)


def _c(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return control_table(spark, data_dir, name)


# Discovery ---------------------------------------------------------------

def list_source_tables(spark: SparkSession, data_dir: str, connection_id: str = "ops_oracle",
                       schema_name: str = "ops'arch") -> DataFrame:
    """Tables of one source schema as discovery sees them (dialect case rule
    applied to the schema name, which may hold a quote)."""
    return DISC.list_source_tables(_c(spark, data_dir, "source_columns"),
                                   _c(spark, data_dir, "connection_metadata"),
                                   connection_id, schema_name)


def list_source_columns(spark: SparkSession, data_dir: str, connection_id: str = "ops_oracle",
                        schema_name: str = "ops'arch") -> DataFrame:
    """Columns of one source schema with parsed nullability."""
    return DISC.list_source_columns(_c(spark, data_dir, "source_columns"),
                                    _c(spark, data_dir, "connection_metadata"),
                                    connection_id, schema_name)


def map_source_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spark type of every catalog column, by dialect, precision and scale."""
    return DISC.map_source_types(_c(spark, data_dir, "source_columns"),
                                 _c(spark, data_dir, "connection_metadata"))


def parse_nullability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boolean nullability from every dialect's raw token."""
    return DISC.parse_nullability(_c(spark, data_dir, "source_columns"))


def derive_column_metadata(spark: SparkSession, data_dir: str,
                           connection_id: str = "hr_oracle") -> DataFrame:
    """Column control rows derived from one connection's catalog listing."""
    return DISC.derive_column_metadata(_c(spark, data_dir, "source_columns"),
                                       _c(spark, data_dir, "connection_metadata"), connection_id)


def discovery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables and columns per source schema."""
    return DISC.discovery_summary(_c(spark, data_dir, "source_columns"))


def table_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table ids the naming rule would give to tables of several schemas."""
    return DISC.table_id_collisions(_c(spark, data_dir, "source_columns"))


def catalog_query_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog queries listing tables and columns per connection and schema."""
    return DISC.catalog_query_text(_c(spark, data_dir, "connection_metadata"))


def control_store(spark: SparkSession, data_dir: str, names: list[str], label: str) -> str:
    """A writable copy of control tables, as a deployment keeps them: one
    Parquet folder per table below a fresh run folder."""
    root = f"{new_run_dir(spark, label)}/control"
    for name in names:
        _c(spark, data_dir, name).write.parquet(f"{root}/{name}")
    return root


def append_control_rows(spark: SparkSession, store: str, name: str, batch: DataFrame,
                        keys: list[str]) -> DataFrame:
    """Append the batch rows whose key the control table lacks, in one write
    (one commit), and return the table as it now stands. A control table that
    the store lacks is created first, empty, with its fixed schema."""
    location = f"{store}/{name}"
    if not path_exists(spark, location):
        spark.createDataFrame([], control_schema(name)).write.parquet(location)
    existing = read_control_table(spark, name, location)
    new = DISC.new_rows(existing, conform_to_schema(batch, control_schema(name)), keys)
    new.write.mode("append").parquet(location)
    return read_control_table(spark, name, location)


def append_discovered_columns(spark: SparkSession, data_dir: str,
                              connection_id: str = "hr_oracle") -> DataFrame:
    """Add the discovered column rows of one connection to the column control
    table, only for (table_id, column_name) keys it lacks."""
    store = control_store(spark, data_dir, ["column_metadata"], "append-columns")
    batch = derive_column_metadata(spark, data_dir, connection_id)
    return append_control_rows(spark, store, "column_metadata", batch,
                               ["table_id", "column_name"])


def discover_schema_metadata(spark: SparkSession, data_dir: str,
                             connection_id: str = "hr_oracle", target_db: str = "bronze_hr",
                             prefix: str = "stg_", suffix: str = "") -> DataFrame:
    """Register the newly discovered tables of a connection (every schema it
    lists) and their columns in a writable copy of the control tables, and
    report tables and columns found per schema and colliding ids; returns the
    table rows added."""
    listing = _c(spark, data_dir, "source_columns")
    store = control_store(spark, data_dir, ["table_metadata", "column_metadata"], "discover")
    existing = read_control_table(spark, "table_metadata", f"{store}/table_metadata")
    found = DISC.discovery_report(listing, existing, _c(spark, data_dir, "connection_metadata"),
                                  connection_id, target_db, prefix, suffix)
    # Materialise the new rows before appending them: recomputed afterwards,
    # they would be empty, since their ids are then registered.
    workspace_root(spark)
    added = found["tables"].checkpoint(eager=True)
    columns = found["columns"].join(added.select("table_id"), "table_id", "left_semi")
    columns = columns.checkpoint(eager=True)
    append_control_rows(spark, store, "table_metadata", added, ["table_id"])
    append_control_rows(spark, store, "column_metadata", columns, ["table_id", "column_name"])
    write_control_table(found["summary"], f"{store}/discovery_summary")
    write_control_table(found["collisions"], f"{store}/table_id_collisions")
    return added


# Specs and plans ----------------------------------------------------------

def jdbc_connection_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """JDBC URL and support flag of every connection row."""
    return SP.jdbc_connection_urls(_c(spark, data_dir, "connection_metadata"))


def resolve_load_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dialect, URL, qualified source and target names of every table row."""
    return SP.resolve_load_specs(_c(spark, data_dir, "table_metadata"),
                                 _c(spark, data_dir, "connection_metadata"))


def target_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered target schema of every table with column rows."""
    return SP.target_schemas(_c(spark, data_dir, "column_metadata"))


def resolve_column_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective, simultaneous rename of every registered column."""
    return SP.column_renames(_c(spark, data_dir, "column_metadata"))


def select_active_tables(spark: SparkSession, data_dir: str,
                         connection_id: str = "erp_db2") -> DataFrame:
    """Tables of one connection a run should consider."""
    return CAT.select_active_tables(_c(spark, data_dir, "table_metadata"), connection_id)


def plan_connection_ingestion(spark: SparkSession, data_dir: str,
                              connection_id: str = "pos_mssql") -> DataFrame:
    """How an ingestion run would load each active table of a connection."""
    tables = SP.select_tables(_c(spark, data_dir, "table_metadata"),
                              connection_id=connection_id, active_only=True)
    return SP.plan_ingestion(tables).select("table_id", "table_type", "write_mode", "mode",
                                            "status")


def read_control_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table control table read with its fixed schema."""
    return read_control_table(spark, "table_metadata", f"{data_dir}/table_metadata.parquet")


def plan_source_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each registered table is read from its source database."""
    return READS.plan_source_reads(_c(spark, data_dir, "table_metadata"), _c(spark, data_dir, "column_metadata"), _c(spark, data_dir, "connection_metadata"))


def set_up_control_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a store that holds connections and tables only, and describe every
    column of all its control tables afterwards."""
    store = control_store(spark, data_dir, ["connection_metadata", "table_metadata"], "set-up")
    created = set_up_store(spark, store, {n: _c(spark, data_dir, n) for n in CONTROL_KEYS})
    return describe_store(spark, store, created)


def create_target_tables(spark: SparkSession, data_dir: str,
                         connection_id: str = "crm_pg") -> DataFrame:
    """Create an empty typed target for every named table of a connection."""
    report = DDL.create_target_tables(spark, _c(spark, data_dir, "table_metadata"),
                                      _c(spark, data_dir, "column_metadata"), connection_id,
                                      lake_root(spark, "create-targets", declared_names=True))
    return report.drop("error")


def target_table_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """CREATE TABLE text of every registered target."""
    return DDL.target_table_ddl(_c(spark, data_dir, "table_metadata"),
                                _c(spark, data_dir, "column_metadata"))


# Catalog, datamarts, schedules -------------------------------------------

def onboarding_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed onboarded flag of every catalog row."""
    return CAT.onboarding_status(_c(spark, data_dir, "source_catalog"),
                                 _c(spark, data_dir, "table_metadata"))


def onboarding_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known source tables not registered for ingestion."""
    return CAT.onboarding_backlog(_c(spark, data_dir, "source_catalog"),
                                  _c(spark, data_dir, "table_metadata"))


def datamart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target tables of each datamart."""
    return CAT.datamart_tables(_c(spark, data_dir, "datamart_metadata"),
                               _c(spark, data_dir, "table_datamart_mapping"),
                               _c(spark, data_dir, "table_metadata"))


def datamart_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered, unknown and switched-off tables per datamart."""
    return CAT.datamart_coverage(_c(spark, data_dir, "datamart_metadata"),
                                 _c(spark, data_dir, "table_datamart_mapping"),
                                 _c(spark, data_dir, "table_metadata"))


def schedule_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule requests expanded into the tables they cover."""
    return CAT.schedule_coverage(_c(spark, data_dir, "ingestion_schedule"),
                                 _c(spark, data_dir, "table_metadata"))


def schedule_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables that several active schedule requests cover."""
    return CAT.schedule_overlaps(_c(spark, data_dir, "ingestion_schedule"),
                                 _c(spark, data_dir, "table_metadata"))


# Checks ----------------------------------------------------------------

def validate_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faults in the control tables, one finding per rule and object."""
    return VAL.validate_metadata(_c(spark, data_dir, "connection_metadata"),
                                 _c(spark, data_dir, "table_metadata"),
                                 _c(spark, data_dir, "column_metadata"),
                                 _c(spark, data_dir, "ingestion_schedule"))


def validate_target_schema(spark: SparkSession, data_dir: str,
                           table_id: str = TRANSACTIONS_TABLE_ID,
                           target: str = "dw_transactions") -> DataFrame:
    """Declared schema of one table against its existing target's schema."""
    declared = VAL.declared_schema_of(_c(spark, data_dir, "column_metadata"), table_id)
    return VAL.validate_target_schema(declared, read_data(spark, data_dir, target).schema)


def detect_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered columns against today's catalog listing."""
    return VAL.detect_schema_drift(_c(spark, data_dir, "table_metadata"),
                                   _c(spark, data_dir, "column_metadata"),
                                   _c(spark, data_dir, "source_columns"))


def schema_drift_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift as proposed column control rows, stored for review."""
    found = DRIFT.propose_column_rows(*[_c(spark, data_dir, n) for n in ("table_metadata", "column_metadata", "source_columns", "connection_metadata")])
    return DRIFT.store_proposals(spark, found, f"{new_run_dir(spark, 'schema-drift')}/column_proposals")


def rename_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables whose renames would give two columns one name."""
    return VAL.rename_conflicts(_c(spark, data_dir, "column_metadata"))


def connection_secret_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plaintext passwords and unreadable options, without any secret."""
    return VAL.connection_secret_audit(_c(spark, data_dir, "connection_metadata"))


def layout_spec_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-naming fields that name no registered column."""
    return VAL.layout_spec_check(_c(spark, data_dir, "table_metadata"),
                                 _c(spark, data_dir, "column_metadata"))


def watermark_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental tables whose watermark changes type family on load."""
    return VAL.watermark_order_check(_c(spark, data_dir, "table_metadata"),
                                     _c(spark, data_dir, "column_metadata"))


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in the declared non-nullable columns of the two extracts."""
    tables = _c(spark, data_dir, "table_metadata")
    columns = _c(spark, data_dir, "column_metadata")
    extracts = (tables.where(F.col("table_id").isin("pos_mssql_src_transactions",
                                                     "hr_oracle_SRC_EMPLOYEES"))
                .select("table_id", F.lower("table_name").alias("source_table")).distinct())
    required = (columns.where(F.col("nullable") == F.lit(False))
                .join(extracts, "table_id")
                .select("source_table", "column_name").distinct()
                .orderBy("source_table", "column_name").collect())
    sources, wanted = {}, {}
    for r in required:
        src = sources.setdefault(r["source_table"], read_data(spark, data_dir, r["source_table"]))
        if r["column_name"] in src.columns:
            wanted.setdefault(r["source_table"], []).append(r["column_name"])
    return VAL.not_null_violations(sources, wanted)


def collapse_repeated_control_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One table control row per id, keeping the user's edit over rows a
    later discovery run re-added with default values."""
    return collapse_table_rows(_c(spark, data_dir, "table_metadata"))


def predict_primary_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key score of every registered column, learned from the
    columns users marked, each labelled table scored without its label."""
    return SUG.primary_key_scores(_c(spark, data_dir, "column_metadata"))


def predict_watermark_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watermark score of every registered column, learned from configured
    incremental tables, each labelled table scored without its label."""
    return SUG.watermark_scores(_c(spark, data_dir, "table_metadata"),
                                _c(spark, data_dir, "column_metadata"))


def csv_control_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the table control table as CSV (as deployments without a table
    format keep it) and read it back with the fixed schema: the rows must be
    exactly those of the Parquet store, empty text and padding included."""
    location = f"{new_run_dir(spark, 'csv-control')}/table_metadata"
    write_control_table(_c(spark, data_dir, "table_metadata"), location, fmt="csv")
    return read_control_table(spark, "table_metadata", location, fmt="csv")


def target_write_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered tables whose loads would overwrite each other."""
    return VAL.target_write_conflicts(_c(spark, data_dir, "table_metadata"))
