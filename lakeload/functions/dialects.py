"""Source dialects: JDBC URLs, case rules and catalog query text.

Every function returns a Column, so a whole connection table is resolved in
one projection instead of a driver-side loop over rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten supported source dialects.
DIALECTS = ("oracle", "sqlserver", "postgresql", "mysql", "mariadb",
            "snowflake", "bigquery", "redshift", "db2", "hana")

# Dialects whose catalogs store unquoted names in upper case; schema and table
# names are upper-cased before they are matched there.
UPPER_CASE_DIALECTS = ("oracle", "snowflake", "db2", "hana")

# Fixed endpoint of the BigQuery JDBC driver.
BIGQUERY_ENDPOINT = "https://www.googleapis.com/bigquery/v2:443"


def dialect(type_col: Column | str) -> Column:
    """The connection's dialect: its ``type`` trimmed and lower-cased."""
    c = F.col(type_col) if isinstance(type_col, str) else type_col
    return F.lower(F.trim(c))


def is_supported(dialect_col: Column) -> Column:
    """Whether a dialect is one of the supported ten."""
    return F.coalesce(dialect_col.isin(*DIALECTS), F.lit(False))


def jdbc_url(dialect_col: Column, host: Column, port: Column, database: Column,
             schema: Column) -> Column:
    """JDBC URL of a connection; NULL for an unknown dialect or when a part the
    dialect's pattern uses is NULL (``concat`` propagates NULL)."""
    p = port.cast("string")
    generic = F.concat(F.lit("jdbc:"), dialect_col, F.lit("://"), host, F.lit(":"), p,
                       F.lit("/"), database)
    return (
        F.when(dialect_col == "oracle",
               F.concat(F.lit("jdbc:oracle:thin:@"), host, F.lit(":"), p, F.lit("/"), database))
        .when(dialect_col == "sqlserver",
              F.concat(F.lit("jdbc:sqlserver://"), host, F.lit(":"), p,
                       F.lit(";databaseName="), database))
        .when(dialect_col.isin("postgresql", "mysql", "mariadb", "redshift", "db2"), generic)
        .when(dialect_col == "snowflake",
              F.concat(F.lit("jdbc:snowflake://"), host, F.lit("/?db="), database,
                       F.lit("&schema="), schema))
        .when(dialect_col == "bigquery",
              F.concat(F.lit(f"jdbc:bigquery://{BIGQUERY_ENDPOINT};ProjectId="), database,
                       F.lit(";")))
        .when(dialect_col == "hana", F.concat(F.lit("jdbc:sap://"), host, F.lit(":"), p))
    )


def catalog_name(dialect_col: Column, name: Column) -> Column:
    """A schema or table name as the dialect's catalog stores it."""
    return F.when(dialect_col.isin(*UPPER_CASE_DIALECTS), F.upper(name)).otherwise(name)


def sql_literal(text: Column) -> Column:
    """``text`` as a quoted SQL string literal, with embedded quotes doubled."""
    return F.concat(F.lit("'"), F.replace(text, F.lit("'"), F.lit("''")), F.lit("'"))


def sql_literal_text(text: str) -> str:
    """Python-side twin of :func:`sql_literal`, for one parameter value."""
    return "'" + text.replace("'", "''") + "'"


# Dialects that write identifiers in backticks; in double quotes they would read them as text.
BACKTICK_DIALECTS = ("mysql", "mariadb", "bigquery")


def quoted_identifier(dialect_col: Column, name: Column) -> Column:
    """``name`` as an identifier in the dialect's own quotes, embedded ones doubled."""
    def within(mark: str) -> Column:
        return F.concat(F.lit(mark), F.replace(name, F.lit(mark), F.lit(2 * mark)), F.lit(mark))

    return F.when(dialect_col.isin(*BACKTICK_DIALECTS), within("`")).otherwise(within('"'))


def quoted_identifier_text(dialect: str | None, name: str) -> str:
    """Python-side twin of :func:`quoted_identifier`, for one name."""
    mark = "`" if dialect in BACKTICK_DIALECTS else '"'
    return mark + name.replace(mark, 2 * mark) + mark


def tables_query(dialect_col: Column, schema: Column) -> Column:
    """Catalog query listing the tables of one schema, as ``table_name``."""
    lit_schema = sql_literal(catalog_name(dialect_col, schema))
    bq_schema = F.concat(F.lit("`"), F.replace(schema, F.lit("`"), F.lit("")), F.lit("`"))
    info = F.concat(F.lit("SELECT table_name FROM information_schema.tables WHERE table_schema = "),
                    lit_schema)
    return (
        F.when(dialect_col == "oracle",
               F.concat(F.lit("SELECT table_name FROM all_tables WHERE owner = "), lit_schema))
        .when(dialect_col == "sqlserver",
              F.concat(F.lit("SELECT TABLE_NAME AS table_name FROM INFORMATION_SCHEMA.TABLES "
                             "WHERE TABLE_SCHEMA = "), lit_schema))
        .when(dialect_col.isin("postgresql", "mysql", "mariadb", "snowflake"), info)
        .when(dialect_col == "bigquery",
              F.concat(F.lit("SELECT table_name FROM "), bq_schema,
                       F.lit(".INFORMATION_SCHEMA.TABLES")))
        .when(dialect_col == "redshift",
              F.concat(F.lit("SELECT DISTINCT tablename AS table_name FROM pg_table_def "
                             "WHERE schemaname = "), lit_schema))
        .when(dialect_col == "db2",
              F.concat(F.lit("SELECT tabname AS table_name FROM syscat.tables WHERE tabschema = "),
                       lit_schema))
        .when(dialect_col == "hana",
              F.concat(F.lit("SELECT TABLE_NAME AS table_name FROM TABLES WHERE SCHEMA_NAME = "),
                       lit_schema))
    )


def columns_query(dialect_col: Column, schema: Column) -> Column:
    """Catalog query listing every column of one schema in a single round
    trip, normalised to ``table_name, column_name, data_type, is_nullable,
    ordinal_position, numeric_precision, numeric_scale``."""
    lit_schema = sql_literal(catalog_name(dialect_col, schema))
    bq_schema = F.concat(F.lit("`"), F.replace(schema, F.lit("`"), F.lit("")), F.lit("`"))
    info_cols = ("SELECT table_name, column_name, data_type, is_nullable, ordinal_position, "
                 "numeric_precision, numeric_scale FROM ")
    return (
        F.when(dialect_col == "oracle",
               F.concat(F.lit("SELECT table_name, column_name, data_type, nullable AS is_nullable, "
                              "column_id AS ordinal_position, data_precision AS numeric_precision, "
                              "data_scale AS numeric_scale FROM all_tab_columns WHERE owner = "),
                        lit_schema))
        .when(dialect_col == "sqlserver",
              F.concat(F.lit("SELECT TABLE_NAME AS table_name, COLUMN_NAME AS column_name, "
                             "DATA_TYPE AS data_type, IS_NULLABLE AS is_nullable, "
                             "ORDINAL_POSITION AS ordinal_position, NUMERIC_PRECISION AS "
                             "numeric_precision, NUMERIC_SCALE AS numeric_scale FROM "
                             "INFORMATION_SCHEMA.COLUMNS WHERE TABLE_SCHEMA = "), lit_schema))
        .when(dialect_col.isin("postgresql", "redshift", "mysql", "mariadb", "snowflake"),
              F.concat(F.lit(info_cols + "information_schema.columns WHERE table_schema = "),
                       lit_schema))
        .when(dialect_col == "bigquery",
              F.concat(F.lit("SELECT table_name, column_name, data_type, is_nullable, "
                             "ordinal_position, CAST(NULL AS INT64) AS numeric_precision, "
                             "CAST(NULL AS INT64) AS numeric_scale FROM "), bq_schema,
                       F.lit(".INFORMATION_SCHEMA.COLUMNS")))
        .when(dialect_col == "db2",
              F.concat(F.lit("SELECT tabname AS table_name, colname AS column_name, typename AS "
                             "data_type, nulls AS is_nullable, colno + 1 AS ordinal_position, "
                             "length AS numeric_precision, scale AS numeric_scale FROM "
                             "syscat.columns WHERE tabschema = "), lit_schema))
        .when(dialect_col == "hana",
              F.concat(F.lit("SELECT TABLE_NAME AS table_name, COLUMN_NAME AS column_name, "
                             "DATA_TYPE_NAME AS data_type, IS_NULLABLE AS is_nullable, POSITION "
                             "AS ordinal_position, LENGTH AS numeric_precision, SCALE AS "
                             "numeric_scale FROM TABLE_COLUMNS WHERE SCHEMA_NAME = "), lit_schema))
    )
