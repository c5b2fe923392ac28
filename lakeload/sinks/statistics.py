"""What a target's files record about a column, read from their footers alone."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.operators.transforms import quoted
from lakeload.session import workspace_root
from lakeload.sinks.targets import TargetTable, files_behind, partition_column_of, partition_dirs, quote_name, table_location

# Types whose least and greatest value a footer holds exactly, as a whole number.
EXACT = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DateType, T.TimestampType, T.TimestampNTZType)


def _value(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return F.timestamp_micros(c)
    if isinstance(dtype, T.TimestampNTZType):
        return F.timestamp_micros(c).cast(dtype)
    return F.date_from_unix_date(c.cast("int")) if isinstance(dtype, T.DateType) else c.cast(dtype)


def _footer(path: str, column: str) -> tuple:
    """Rows, NULLs, least and greatest value of a file, and whether its footer says so."""
    unknown = (None, None, None, None, False)
    try:
        if path.startswith(("file:", "/")):
            store, inside = fs.LocalFileSystem(), path.removeprefix("file:")
        else:
            store, inside = fs.FileSystem.from_uri(quote(path, safe=":/"))
        with store.open_input_file(inside) as f:
            meta = pq.read_metadata(f)
    except (pa.ArrowException, OSError):
        return unknown  # a store that only Spark reads
    at = next((i for i in range(meta.num_columns) if meta.schema.column(i).path == column), None)
    if at is None:
        return meta.num_rows, meta.num_rows, None, None, True  # the file is older than the column
    kind = str(meta.schema.column(at).logical_type)
    nulls, least, greatest = 0, [], []
    for group in (meta.row_group(i).column(at) for i in range(meta.num_row_groups)):
        found = group.statistics
        if (found is None or not found.has_null_count or group.physical_type not in ("INT32", "INT64")
                or ("timeUnit" in kind and "microseconds" not in kind) or not (found.has_min_max or found.null_count == group.num_values)):
            return unknown
        nulls += found.null_count
        if found.has_min_max:
            least.append(int(found.min_raw))
            greatest.append(int(found.max_raw))
    return meta.num_rows, nulls, min(least, default=None), max(greatest, default=None), True


def _plain_path(c: Column) -> Column:
    """A file's path as its store lists it, from the encoded form that rows carry."""
    return F.regexp_replace(F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B"))), "^file:/+", "file:/")


def file_statistics(spark: SparkSession, target: TargetTable, column: str) -> DataFrame:
    """One row per file of a published target: its ``folder``, ``n_rows``, ``nulls`` and
    the ``least`` and ``greatest`` value of ``column`` (not the partition column).

    Footers are read in parallel. The column itself is read only from files whose
    footer doesn't say, and for types whose order a footer can't hold exactly.
    """
    table, names = files_behind(spark, target.name)
    held = spark.table(quote_name(table))
    field = next(f for f in held.schema.fields if f.name.lower() == names.get(column, column).lower())
    part = partition_column_of(spark, table)
    folders = list(partition_dirs(spark, TargetTable(table, target.path, part)).values()) if part else [table_location(spark, target.name)]

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            columns = zip(*[_footer(path, field.name) for path in paths], strict=True) if paths else [[]] * 5
            kinds = (*[pa.int64()] * 4, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("path"), *[pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]],
                                             ["file", "n_rows", "nulls", "least", "greatest", "known"])

    kind = field.dataType.simpleString()
    if not folders:
        return spark.createDataFrame([], f"folder string, n_rows bigint, nulls bigint, least {kind}, greatest {kind}")
    listed = spark.read.format("binaryFile").load(folders).select("path")
    workspace_root(spark)
    found = listed.mapInArrow(look, "file string, n_rows bigint, nulls bigint, least bigint, greatest bigint, known boolean").checkpoint()
    known = F.col("known") & F.lit(isinstance(field.dataType, EXACT))
    limits = [_value(F.col(c), field.dataType).alias(c) if isinstance(field.dataType, EXACT) else F.lit(None).cast(field.dataType).alias(c) for c in ("least", "greatest")]
    out = found.where(known).select("file", "n_rows", "nulls", *limits)
    silent = [r["file"] for r in found.where(~known).select("file").collect()]
    if silent:
        rows = spark.read.schema(T.StructType([field])).parquet(*silent).select(_plain_path(F.col("_metadata.file_path")).alias("file"), quoted(field.name).alias("v"))
        out = out.union(rows.groupBy("file").agg(F.count("*").alias("n_rows"), F.count_if(F.col("v").isNull()).alias("nulls"), F.min("v").alias("least"), F.max("v").alias("greatest")))
    return out.select(F.regexp_replace("file", "/[^/]*$", "").alias("folder"), "n_rows", "nulls", "least", "greatest")


def partition_status(spark: SparkSession, target: TargetTable, column: str) -> DataFrame:
    """``value``, ``n_rows``, ``nulls``, ``least``, ``greatest`` (of ``column``) and
    ``n_files`` of every partition that has rows, from what its files record."""
    dirs = partition_dirs(spark, target)
    dtype = spark.table(quote_name(target.name)).schema[target.partition_column].dataType
    places = spark.createDataFrame(list(dirs.items()), T.StructType([T.StructField("value", dtype), T.StructField("folder", T.StringType())]))
    files = file_statistics(spark, target, column).where("n_rows > 0")
    return files.join(places, "folder").groupBy("value").agg(F.sum("n_rows").alias("n_rows"), F.sum("nulls").alias("nulls"), F.min("least").alias("least"),
                                                             F.max("greatest").alias("greatest"), F.count("*").alias("n_files"))
