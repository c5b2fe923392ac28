"""Profiles of a source before it is loaded: columns, keys, skew, split bounds.

All of these are single grouped or global aggregates with a partial step
before the shuffle, so a hot key costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.operators.transforms import quoted


def _as_text(c: Column, dtype: T.DataType) -> Column:
    """A value rendered as text: plain numbers (decimals keep their scale),
    timestamps as ``yyyy-MM-dd HH:mm:ss`` in UTC whatever the session zone."""
    if isinstance(dtype, T.TimestampType):
        wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz"))
        return F.date_format(wall, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: NULL rows, distinct non-NULL values, minimum and maximum
    in the column's own order, rendered as text.

    NULLs, minima and maxima come from one aggregate. Distinct values are
    counted per column from a stacked (column, value) projection: each
    branch reads only its own column from the columnar source, and the
    partial aggregate removes repeats before the shuffle.
    """
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        c = quoted(f.name)
        aggs += [F.count_if(c.isNull()).alias(f"n{i}"), F.min(c).alias(f"lo{i}"),
                 F.max(c).alias(f"hi{i}")]
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column_name"),
                        F.col(f"n{i}").cast("bigint").alias("null_rows"),
                        _as_text(F.col(f"lo{i}"), f.dataType).alias("min_value"),
                        _as_text(F.col(f"hi{i}"), f.dataType).alias("max_value"))
               for i, f in enumerate(fields)]
    simple = row.select(F.explode(F.array(*entries)).alias("p")).select("p.*")
    stacked = None
    for f in fields:
        part = df.select(F.lit(f.name).alias("column_name"), _exact_text(quoted(f.name), f.dataType)
                         .alias("v")).where(F.col("v").isNotNull())
        stacked = part if stacked is None else stacked.unionAll(part)
    distinct = (stacked.distinct().groupBy("column_name")
                .agg(F.count(F.lit(1)).alias("distinct_values")))
    out = simple.join(distinct, "column_name", "left")
    return out.select("column_name", "null_rows",
                      F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                      "min_value", "max_value")


def _exact_text(c: Column, dtype: T.DataType) -> Column:
    """A text form that tells every distinct value apart (timestamps keep
    their microseconds and are read in UTC)."""
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c).cast("string")
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(c)
    return c.cast("string")


def key_skew(df: DataFrame, key: str, total: int | None = None) -> DataFrame:
    """Rows per key value (NULL a value) and their share of all rows."""
    counts = df.groupBy(quoted(key).alias("_key")).agg(F.count(F.lit(1)).alias("n_rows"))
    if total is None:
        total = df.count()
    return counts.select(F.col("_key").alias(key), "n_rows",
                         (F.col("n_rows") / F.lit(max(total, 1))).cast("double").alias("share"))


def hot_keys(df: DataFrame, key: str, min_share: float = 0.045) -> DataFrame:
    """Key values holding at least ``min_share`` of all rows, with their row
    counts (exact, from a partially aggregated count per value)."""
    counts = df.groupBy(quoted(key).alias("_key")).agg(F.count(F.lit(1)).alias("n_rows"))
    total = counts.agg(F.sum("n_rows")).first()[0] or 0
    return (counts.where(F.col("n_rows") >= F.lit(min_share * total))
            .select(F.col("_key").alias(key), "n_rows"))


def approx_distinct_by(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per ``group`` (HyperLogLog++),
    mergeable across partitions so the estimate costs one cheap pass."""
    return df.groupBy(quoted(group).alias("_g")).agg(
        F.approx_count_distinct(quoted(value), rsd).alias("n")).select(
        F.col("_g").alias(group), F.col("n").cast("bigint").alias("n"))


def split_bounds(df: DataFrame, column: str, splits: int = 8,
                 accuracy: int = 100000) -> DataFrame:
    """Cut points for ``splits`` equal-row splits of ``column``, from
    approximate quantiles (relative rank error about 1/accuracy)."""
    probs = [i / splits for i in range(1, splits)]
    q = df.agg(F.percentile_approx(quoted(column), probs, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("pos", "bound")).select(
        (F.col("pos") + 1).cast("int").alias("split_no"), F.col("bound").cast("bigint").alias("bound"))


def repeated_rows(df: DataFrame) -> DataFrame:
    """Rows delivered more than once (every column equal, NULL equal to
    NULL), with the number of copies."""
    return (df.groupBy(*[quoted(c) for c in df.columns])
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def tie_conflicts(df: DataFrame, key: str, stamp: str) -> DataFrame:
    """(key, stamp) groups holding two or more distinct rows."""
    return (df.distinct()
            .groupBy(quoted(key).alias(key), quoted(stamp).alias(stamp))
            .agg(F.count(F.lit(1)).alias("n_variants"))
            .where(F.col("n_variants") >= 2))
