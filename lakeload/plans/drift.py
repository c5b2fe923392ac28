"""Drift between registered columns and today's source catalog, as control rows.

Each difference becomes a column control row that could be stored as it is, so a
user reviews proposals instead of typing them. Proposals are kept in a table of
their own; the column control table changes only when one is accepted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions import naming as N
from lakeload.functions import types as TY
from lakeload.plans.discovery import connection_dialects
from lakeload.session import path_exists
from lakeload.sources.control import conform_to_schema, control_schema


def propose_column_rows(tables: DataFrame, columns: DataFrame, listing: DataFrame, conns: DataFrame) -> DataFrame:
    """Distinct proposals: ``change`` and a column control row.

    ``added`` columns come with mapped type and parsed nullability, ``dropped`` ones
    as they are registered, ``retyped`` ones with the catalog's type but all user
    edits. A table whose columns are all gone gives one ``table_gone`` row.
    """
    # Control rows compress so well that Spark would take them for small and collect
    # them to broadcast them: all but the connections are joined by sorting.
    large = lambda df: df.hint("merge")
    names = control_schema("column_metadata").fieldNames()
    place = ["connection_id", "schema_name", "table_name"]
    t = tables.withColumnRenamed("source_schema", "schema_name").select("table_id", *place).distinct().withColumn("_row", F.struct("table_id", *place))
    typed = listing.join(connection_dialects(conns), "connection_id", "left").select(
        *place, "column_name", "data_type", N.is_nullable("is_nullable").alias("nullable"), F.col("ordinal_position").cast("int").alias("ordinal_position"),
        TY.spark_type(F.col("dialect"), F.col("data_type"), F.col("numeric_precision"), F.col("numeric_scale")).alias("target_type"))
    catalog = large(t).join(large(typed), place).select("_row", "table_id", "column_name", "data_type", "target_type", F.col("column_name").alias("target_column_name"),
                                          "nullable", F.lit("N").alias("is_primary_key"), "ordinal_position").distinct()
    registered = large(t.select("_row", "table_id")).join(conform_to_schema(columns, control_schema("column_metadata")).distinct(), "table_id")
    listed = catalog.select("_row").distinct()
    here, there = ["_row", "column_name"], catalog.select("_row", "column_name", F.col("data_type").alias("_now"))
    added = large(catalog).join(registered.select(*here), here, "left_anti").withColumn("change", F.lit("added"))
    dropped = large(large(registered).join(listed, "_row", "left_semi")).join(there, here, "left_anti").withColumn("change", F.lit("dropped"))
    plain = lambda c: F.upper(F.trim(c))
    same = F.coalesce(plain("data_type") == plain("_now"), F.lit(False))
    retyped = large(registered).join(there, here).where(~same).withColumn("data_type", F.col("_now")).withColumn("change", F.lit("retyped"))
    gone = large(t).join(listed, "_row", "left_anti").select("table_id", F.lit("table_gone").alias("change"))
    parts = [p.select("change", *names) for p in (added, dropped, retyped)]
    parts.append(conform_to_schema(gone, control_schema("column_metadata")).withColumn("change", F.lit("table_gone")).select("change", *names))
    return reduce(DataFrame.union, parts).distinct()


def store_proposals(spark: SparkSession, proposals: DataFrame, location: str) -> DataFrame:
    """Keep the proposals that ``location`` doesn't hold yet, and return all it holds."""
    if path_exists(spark, location):
        stored = spark.read.schema(proposals.schema).parquet(location)
        alike = [F.col(f"p.`{c}`").eqNullSafe(F.col(f"s.`{c}`")) for c in proposals.columns]
        proposals = proposals.alias("p").join(stored.alias("s"), alike, "left_anti")
    proposals.write.mode("append").parquet(location)
    return spark.read.schema(proposals.schema).parquet(location)
