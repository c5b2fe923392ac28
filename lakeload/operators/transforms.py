"""Row-preserving transforms a load applies between scan and write.

The order inside a load is: watermark filter (so the predicate reaches the
source scan), rename, type conformance, NOT NULL guard. All of them are plain
column expressions inside one projection, so they stay in whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class LoadError(Exception):
    """A load cannot proceed (bad metadata or data); the target is untouched."""


def quoted(name: str) -> Column:
    """A column reference that is safe for any name (dots, spaces, backticks)."""
    return F.col("`" + name.replace("`", "``") + "`")


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns in one projection, so swaps and chains resolve as if all
    renames happened at once.

    ``renames`` maps source names to target names; keys match source columns
    ignoring case, a mapping for an absent column is ignored, and unlisted
    columns keep their names. Two columns reaching one name (ignoring case)
    is an error.
    """
    by_lower = {k.lower(): v for k, v in renames.items()}
    out_names = [by_lower.get(c.lower(), c) or c for c in df.columns]
    seen: dict[str, str] = {}
    for src, dst in zip(df.columns, out_names):
        key = dst.lower()
        if key in seen:
            raise LoadError(f"columns {seen[key]!r} and {src!r} would both be named {dst!r}")
        seen[key] = src
    return df.select(*[quoted(src).alias(dst) for src, dst in zip(df.columns, out_names)])


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = _INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)


def _lossless_cast(c: Column, name: str, src: T.DataType, dst: T.DataType) -> Column:
    """Cast that fails the query instead of changing a value: the cast must
    succeed and, between numeric types, cast back to the same value."""
    casted = c.try_cast(dst)
    lost = c.isNotNull() & casted.isNull()
    if isinstance(src, _NUMERIC) and isinstance(dst, _NUMERIC):
        lost = lost | (c.isNotNull() & (casted.try_cast(src) != c))
    if isinstance(src, (T.TimestampType, T.TimestampNTZType)) and isinstance(dst, T.DateType):
        lost = lost | (c.isNotNull() & (casted.cast(src) != c))
    message = F.concat(F.lit(f"value of column {name} cannot be converted to "
                             f"{dst.simpleString()} without loss: "), c.cast("string"))
    return F.when(lost, F.raise_error(message).cast(dst)).otherwise(casted)


def conform_types(df: DataFrame, types: Mapping[str, T.DataType]) -> DataFrame:
    """Cast columns (matched ignoring case) to their declared types. A value
    that the cast would drop or change fails the load."""
    by_lower = {k.lower(): v for k, v in types.items()}
    cols = []
    for field in df.schema.fields:
        dst = by_lower.get(field.name.lower())
        c = quoted(field.name)
        if dst is None or dst == field.dataType:
            cols.append(c)
        elif isinstance(dst, (T.VarcharType, T.CharType)) and isinstance(field.dataType, T.StringType):
            message = F.lit(f"text of column {field.name} is longer than {dst.length} characters")
            cols.append(F.when(F.length(c) > dst.length, F.raise_error(message)).otherwise(c).alias(field.name))
        else:
            cols.append(_lossless_cast(c, field.name, field.dataType, dst).alias(field.name))
    return df.select(*cols)


def enforce_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Fail the query when a NULL reaches a non-nullable column. The check
    runs inside the write job, so a failing load never publishes anything."""
    wanted = {c.lower() for c in columns}
    cols = []
    for name in df.columns:
        c = quoted(name)
        if name.lower() in wanted:
            c = F.when(c.isNull(), F.raise_error(
                F.lit(f"NULL in non-nullable column {name}"))).otherwise(c).alias(name)
        cols.append(c)
    return df.select(*cols)


def watermark_filter(df: DataFrame, column: str, mark) -> DataFrame:
    """Rows strictly past the high-water mark; no mark means no filter.

    The mark is a typed literal, so the comparison is on values (not text)
    and pushes down into the source scan.
    """
    if mark is None:
        return df
    return df.where(quoted(column) > typed_literal(mark, df.select(quoted(column)).schema[0].dataType))


def typed_literal(value, dtype: T.DataType) -> Column:
    """A literal of a collected value that means the same in every time zone.

    Collected moments with a zone are the driver's local time; those without
    one are the wall-clock time itself and must not be shifted."""
    if isinstance(value, dt.datetime) and isinstance(dtype, T.TimestampNTZType):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    if isinstance(value, dt.datetime) and isinstance(dtype, T.TimestampType):
        since = value.astimezone(dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return F.timestamp_micros(F.lit(since // dt.timedelta(microseconds=1)))
    return F.lit(value)


def high_watermark(df: DataFrame, column: str) -> Column:
    """Aggregate expression of the high-water mark (greatest non-NULL value)."""
    return F.max(quoted(column))


def order_struct(df: DataFrame, first: Iterable[str]) -> tuple[Column, list[str]]:
    """Struct of the ``first`` columns followed by every other column in
    output order; comparing such structs ranks rows with NULL lowest."""
    first = list(first)
    lowered = {f.lower() for f in first}
    rest = [c for c in df.columns if c.lower() not in lowered]
    by_lower = {c.lower(): c for c in df.columns}
    ordered = [by_lower[f.lower()] for f in first] + rest
    return F.struct(*[quoted(c).alias(f"f{i}") for i, c in enumerate(ordered)]), ordered


def latest_per_key(df: DataFrame, keys: list[str], order_first: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order_first`` then by every other
    column in output order, NULL lowest; exact copies count once.

    Written as ``max(struct)`` in a grouped aggregate rather than a window:
    the partial aggregate collapses versions before the shuffle, so a key
    holding a large share of the rows never lands whole in one task.
    """
    ordering, ordered = order_struct(df, order_first)
    agg = df.groupBy(*[quoted(k) for k in keys]).agg(F.max(ordering).alias("_best"))
    best = F.col("_best")
    return agg.select(*[best[f"f{ordered.index(c)}"].alias(c) for c in df.columns])
