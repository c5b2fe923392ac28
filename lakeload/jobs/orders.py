"""Incremental loading of the ``orders`` table of a data folder.

The load is declared here as a spec rather than read from control rows: the
order key, status, price and date are renamed, the price is conformed to an
exact ``decimal(18,2)`` (failing on any value it cannot hold exactly), and the
order date is the watermark, so each run appends only orders dated after the
target's latest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.ingest import load_table, target_of
from lakeload.jobs.common import read_data, renamed_source, snapshot
from lakeload.model import ColumnSpec, TableSpec


def orders_spec(target_db: str = "bronze_tpch") -> TableSpec:
    """Incremental append of ``orders`` on ``o_orderdate``; other columns
    pass through unchanged."""
    return TableSpec(
        table_id="tpch_orders", connection_id="tpch", table_name="orders",
        target_name=f"{target_db}.orders", target_table_name="orders", target_db=target_db,
        table_type="incremental", write_mode="append", mode="append",
        primary_key_columns="o_orderkey", watermark_column="o_orderdate",
        partition_column="o_orderstatus", num_output_files=4,
        columns=(ColumnSpec("o_orderkey", "order_id", "bigint", False, 1),
                 ColumnSpec("o_orderstatus", "status", "string", True, 3),
                 ColumnSpec("o_totalprice", "total_price", "decimal(18,2)", True, 4),
                 ColumnSpec("o_orderdate", "ordered_at", "timestamp_ntz", True, 5)))


def load_orders(spark: SparkSession, source: DataFrame, lake_root: str,
                spec: TableSpec | None = None) -> dict:
    """One incremental run of ``source`` into the orders target."""
    return load_table(spark, spec or orders_spec(), lambda _s: source, lake_root)


def orders_target(spark: SparkSession, data_dir: str, lake_root: str,
                  spec: TableSpec | None = None) -> DataFrame:
    """The published orders target read back, columns in source order."""
    spec = spec or orders_spec()
    columns = renamed_source(spec, read_data(spark, data_dir, "orders")).columns
    return snapshot(spark, target_of(spec, lake_root), columns)


def status_revenue(target: DataFrame) -> DataFrame:
    """Orders and exact revenue per status of the loaded target."""
    return target.groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_price").cast("decimal(38,2)").alias("revenue"))
