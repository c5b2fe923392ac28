"""File layout of a target write: co-location, file-count bounds, Z-order.

Every row gets a file number and the rows of one number are written by one task,
so the bounds hold however skewed the data is: a hot partition value is cut over
several files, and no partition directory can get more files than declared.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.operators.transforms import quoted

# Bits per key in the Z-order value (up to 2**8 equal-depth buckets per key).
ZORDER_BITS = 8
# Rows sampled to find the buckets' cut values.
SAMPLE_ROWS = 10_000
# Rows of one file when the layout fields declare no file count.
ROWS_PER_FILE = 1_000_000


def _row_hash(df: DataFrame) -> Column:
    """Deterministic per-row spreading value (same row, same value on retry)."""
    return F.xxhash64(*[quoted(c) for c in df.columns])


def _comparable(c: Column, dtype: T.DataType) -> Column:
    """The value in a type whose literals mean the same on the driver: whole
    text and numbers as they are, moments and days as numbers."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return F.unix_date(c)
    return c


def cut_values(values: list, buckets: int) -> list:
    """At most ``buckets - 1`` ascending values that cut the sampled ``values``
    into parts of equal size; NULLs are left out."""
    known = sorted(v for v in values if v is not None and v == v)
    cuts = {known[len(known) * i // buckets] for i in range(1, buckets)} if known else set()
    return sorted(cuts - set(known[:1]))


def _bucket(c: Column, cuts: list) -> Column:
    """How many of the ascending ``cuts`` a value has reached, by binary search. The
    expression stays small however many cuts there are, so planning a load is quick."""
    if not cuts:
        return F.lit(0)
    held = F.array(*[F.lit(v) for v in cuts])
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda found, step: F.when(F.get(held, found + step - 1) <= c, found + step).otherwise(found))


def with_zorder(df: DataFrame, keys: list[str], out: str = "_z",
                bits: int = ZORDER_BITS, stats: DataFrame | None = None, total: int | None = None) -> DataFrame:
    """Add the Z-order (bit-interleaved) value of ``keys`` as column ``out``.

    Each key is mapped to equal-depth buckets, cut at values of a bounded random
    sample and compared whole, text included. A key with few values spreads them
    over the whole range, so that it counts as much as the others; NULL comes
    first. ``stats`` (rows with the key columns whose distribution matches
    ``df``, such as the inputs of a merge) spares computing ``df`` for the
    sample, and ``total``, their number, spares counting them. An empty input has
    a single bucket.
    """
    fields = {f.name.lower(): f for f in df.schema.fields}
    chosen = [fields[k.lower()] for k in keys]
    source = stats if stats is not None else df
    sample = source.select(*[_comparable(quoted(f.name), f.dataType).alias(f"k{i}") for i, f in enumerate(chosen)])
    total = sample.count() if total is None else total
    rows = sample.sample(min(1.0, SAMPLE_ROWS / max(total, 1)), seed=7).collect()
    buckets = []
    for i, f in enumerate(chosen):
        cuts = cut_values([r[i] for r in rows], 2 ** bits)
        value = _comparable(quoted(f.name), f.dataType)
        number = F.floor(_bucket(value, cuts) * (2 ** bits - 1) / max(len(cuts), 1)).cast("int")
        buckets.append(F.when(value.isNull(), 0).otherwise(number).alias(f"_bkt{i}"))
    z = F.lit(0).cast("long")
    for bit in range(bits):
        for j in range(len(buckets)):
            piece = F.shiftleft(F.shiftright(F.col(f"_bkt{j}").cast("long"), bit).bitwiseAND(F.lit(1)),
                                bit * len(buckets) + (len(buckets) - 1 - j))
            z = z.bitwiseOR(piece)
    return df.select("*", *buckets).withColumn(out, z).drop(*[f"_bkt{i}" for i in range(len(buckets))])


def file_ranges(rows: DataFrame, partition_column: str | None, bound: int | None) -> DataFrame:
    """How many files each partition value gets (``files``) and the number of
    its first one (``first``): in proportion to its rows, up to ``bound`` for the
    largest value, or one per ROWS_PER_FILE rows without a bound."""
    value = quoted(partition_column) if partition_column else F.lit(0)
    counts = rows.groupBy(value.alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    if bound:
        files = F.ceil(F.col("_n") * bound / F.max("_n").over(Window.partitionBy()))
    else:
        files = F.ceil(F.col("_n") / ROWS_PER_FILE)
    before = Window.orderBy("_value").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("_value", "_n", files.cast("int").alias("_files")).withColumn(
        "_first", F.coalesce(F.sum("_files").over(before), F.lit(0)))


def packed(df: DataFrame, number: Column) -> DataFrame:
    """The rows of ``df`` as compressed blocks of columns (``block``), each holding
    rows of one ``number`` only."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, rows = batch.column(0), batch.select(batch.schema.names[1:])
            found, blocks = pc.unique(numbers), []
            for value in found:
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(rows.filter(pc.equal(numbers, value)))
                blocks.append(sink.getvalue().to_pybytes())
            yield pa.RecordBatch.from_arrays([found, pa.array(blocks, pa.binary())], ["number", "block"])

    # Numbered columns, as names with dots can't be passed on.
    numbered = [quoted(c).alias(f"c{i}") for i, c in enumerate(df.columns)]
    return df.select(number.cast("int").alias("number"), *numbered).mapInArrow(pack, "number int, block binary")


def unpacked(blocks: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows held by the blocks of ``packed``."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column("block"):
                yield from pa.ipc.open_stream(block.as_buffer())

    numbered = T.StructType([T.StructField(f"c{i}", f.dataType, f.nullable, f.metadata) for i, f in enumerate(schema.fields)])
    return blocks.mapInArrow(unpack, numbered).toDF(*schema.names)


def colocated(df: DataFrame, columns: list[Column], num_files: int) -> DataFrame:
    """Each value of ``columns`` in one of ``num_files`` partitions. One task has to
    read all rows of a value, so they are sent to it as compressed columns."""
    blocks = packed(df, F.pmod(F.hash(*columns), F.lit(num_files)))
    return unpacked(blocks.repartitionById(num_files, F.col("number")), df.schema)


def layout(df: DataFrame, partition_column: str | None = None,
           repartition_columns: list[str] | None = None,
           zorder_columns: list[str] | None = None,
           num_files: int | None = None, stats: DataFrame | None = None) -> DataFrame:
    """Arrange ``df`` for writing as the layout fields declare.

    * With a partition column, each partition value is written as files in
      proportion to its rows, up to ``num_files`` for the largest: a hot value
      is cut over that many tasks, small values stay one file.
    * Z-order keys (the partition column excluded) take precedence over
      ``repartition_columns``. Each file of a value holds one range of its
      Z-values (rows are sorted by Z-value within files), so every file covers
      a narrow box of the keys and its min/max statistics prune.
    * Without a partition column, ``repartition_columns`` co-locate each
      value in one file and ``num_files`` bounds the file count.

    Without ``num_files`` the number of files follows from the number of rows.
    The file numbers come from one aggregate over the partition column, joined
    back on it; the catalog holds an entry per partition value too. ``stats`` (rows
    with the same distribution, such as the inputs of a merge) spares computing
    ``df`` for the row counts and the sample.
    """
    repartition_columns = list(repartition_columns or [])
    zorder_columns = [c for c in (zorder_columns or [])
                      if partition_column is None or c.lower() != partition_column.lower()]
    n = num_files if num_files and num_files > 0 else None
    if not partition_column and not zorder_columns:
        cols = [quoted(c) for c in repartition_columns]
        if n:
            return colocated(df, cols, n) if cols else df.repartition(n)
        return df.repartition(*cols) if cols else df
    ranges = file_ranges(stats if stats is not None else df, partition_column, n)
    # One small row per partition value, counted once and joined as a local table.
    found = ranges.toArrow()
    ranges = df.sparkSession.createDataFrame(found).select("_value", "_files", "_first")
    total = sum(found.column("_files").to_pylist()) or 1
    names = df.columns
    if zorder_columns:
        out = with_zorder(df, zorder_columns, stats=stats, total=sum(found.column("_n").to_pylist()))
        share = F.col("_z").cast("double") / float(2 ** (ZORDER_BITS * len(zorder_columns)))
    else:
        out = df
        share = F.pmod(_row_hash(df), F.lit(1 << 20)) / float(1 << 20)
    out = out.withColumn("_share", share)
    value = quoted(partition_column) if partition_column else F.lit(0)
    out = out.join(ranges, value.eqNullSafe(F.col("_value")), "left")
    files = F.coalesce("_files", F.lit(1))
    number = (F.coalesce("_first", F.lit(0)) + F.floor(F.col("_share") * files)).cast("int")
    out = out.repartitionById(int(total), F.pmod(number, F.lit(int(total))))
    order = ([quoted(partition_column)] if partition_column else []) + (["_z"] if zorder_columns else [])
    return out.sortWithinPartitions(*order).select(*[quoted(c) for c in names])
