"""How each registered table is read from its source database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions import dialects as D
from lakeload.functions import types as TY
from lakeload.plans.specs import connection_endpoints
from lakeload.sources.readers import SourceRead

# Parallel reads of a table whose connection doesn't say how many it bears.
DEFAULT_SPLITS = 8


def plan_source_reads(tables: DataFrame, columns: DataFrame, conns: DataFrame) -> DataFrame:
    """Quoted names, split key, mark column and number of parallel reads per table.

    Tables without a name, or whose connection is missing, ambiguous or of an
    unknown dialect, are left out. A table is split on its key if that is one
    registered column of whole numbers, into as many reads as the connection's
    ``numPartitions`` option says.
    """
    t = tables.where(F.col("table_name").isNotNull()).distinct()
    ends = connection_endpoints(conns).where((F.col("connection_rows") == 1) & D.is_supported(F.col("dialect")))
    t = t.join(ends.select("connection_id", "dialect", "connection_schema", "options"), "connection_id")
    schema = F.coalesce(F.nullif("source_schema", F.lit("")), F.nullif("connection_schema", F.lit("")))
    quoted = lambda c: D.quoted_identifier(F.col("dialect"), c)
    source = F.concat_ws(".", quoted(schema), quoted(F.col("table_name")))
    # One row per registered column name, matched without regard to case.
    whole = F.coalesce(TY.spark_type(F.lit(None).cast("string"), F.col("data_type")).isin("tinyint", "smallint", "int", "bigint"), F.lit(False))
    named = columns.groupBy("table_id", F.lower("column_name").alias("name")).agg(
        F.min("column_name").alias("column"), F.max("column_name").alias("_last"), F.min(whole).alias("whole"))
    named = named.where(F.col("column") == F.col("_last")).drop("_last")

    def with_column(df: DataFrame, field: str) -> DataFrame:
        known = named.select("table_id", F.col("name").alias(f"_{field}"), F.struct("column", "whole").alias(f"{field}_found"))
        return df.withColumn(f"_{field}", F.lower(F.trim(field))).join(known, ["table_id", f"_{field}"], "left")

    t = with_column(with_column(t, "primary_key_columns"), "watermark_column")
    key, mark = F.col("primary_key_columns_found"), F.col("watermark_column_found")
    given = F.filter(F.map_entries(F.from_json("options", "map<string,string>")), lambda e: F.lower(e["key"]) == "numpartitions")
    text = F.trim(F.get(given, F.lit(0))["value"])
    number = F.when(text.rlike("^[0-9]+$"), text.try_cast("int"))
    split = F.when(key["whole"], quoted(key["column"]))
    return t.select("table_id", source.alias("source_table"), split.alias("split_column"),
                    F.when(F.col("table_type") == "incremental", quoted(mark["column"])).alias("mark_column"),
                    F.when(split.isNull(), 1).when(number > 0, number).otherwise(DEFAULT_SPLITS).alias("num_splits"))


def source_reads(plan: DataFrame) -> dict[str, SourceRead]:
    """The planned reads of a run's tables (one small row each) for the JDBC reader.
    Ids with several differing plans are left out."""
    found: dict[str, set[SourceRead]] = {}
    for r in plan.select("table_id", "source_table", "split_column", "num_splits").distinct().collect():
        found.setdefault(r["table_id"], set()).add(SourceRead(r["source_table"], r["split_column"], r["num_splits"]))
    return {table: plans.pop() for table, plans in found.items() if len(plans) == 1}
