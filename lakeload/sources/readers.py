"""Reading source tables: over JDBC, or from file extracts of them.

A reader turns a :class:`TableSpec` into a DataFrame of the whole source
table, with the source's own column names and types. Filters applied to the
result (the watermark filter above all) push down into the scan: into the
database's WHERE clause over JDBC, into row-group pruning for Parquet.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.dialects import quoted_identifier_text
from lakeload.model import TableSpec
from lakeload.operators.transforms import LoadError, quoted
from lakeload.session import existence_check

SourceReader = Callable[[TableSpec], DataFrame]


def split_predicates(column: str, lower: int, upper: int, n: int, dialect: str | None = None) -> list[str]:
    """WHERE clauses cutting ``column`` into ``n`` ranges between ``lower``
    and ``upper``. The first range is open below (and takes NULLs), the last
    open above, so together they cover every row exactly once whatever the
    bounds."""
    n = max(1, int(n))
    q = quoted_identifier_text(dialect, column)
    if n == 1 or upper <= lower:
        return ["1 = 1"]
    width = (upper - lower) / n
    cuts = sorted({int(lower + width * i) for i in range(1, n)})
    preds = [f"{q} < {cuts[0]} OR {q} IS NULL"]
    preds += [f"{q} >= {a} AND {q} < {b}" for a, b in zip(cuts, cuts[1:])]
    preds.append(f"{q} >= {cuts[-1]}")
    return preds


def split_filters(column: str, bounds: list[int]) -> list:
    """Column filters equivalent to :func:`split_predicates` for explicit cut
    points (sorted, distinct)."""
    c = quoted(column)
    if not bounds:
        return [F.lit(True)]
    filters = [(c < bounds[0]) | c.isNull()]
    filters += [(c >= a) & (c < b) for a, b in zip(bounds, bounds[1:])]
    filters.append(c >= bounds[-1])
    return filters


def even_cuts(lower: int, upper: int, n: int) -> list[int]:
    """Cut points of ``n`` equal-width ranges between two bounds."""
    if n <= 1 or upper <= lower:
        return []
    width = (upper - lower) / n
    return sorted({int(lower + width * i) for i in range(1, n)})


def jdbc_options(spec: TableSpec, fetchsize: int = 10000) -> dict[str, str]:
    """Reader options for a spec's connection: URL, user, resolved password
    and the connection's own JSON reader options."""
    if not spec.url:
        raise LoadError(f"connection {spec.connection_id} has no usable URL")
    opts = {"url": spec.url, "fetchsize": str(fetchsize)}
    if spec.username:
        opts["user"] = spec.username
    secret = spec.secret()
    if secret is not None:
        opts["password"] = secret
    opts.update(spec.reader_options())
    return opts


def split_options(column: str, lower: int, upper: int, num_partitions: int) -> dict[str, str]:
    """Options that make Spark issue ``num_partitions`` range queries on
    ``column``; the upper bound is exclusive, hence the ``+ 1``. Bounds only
    shape the splits: rows outside them land in the first or last split."""
    return {"partitionColumn": column, "lowerBound": str(lower),
            "upperBound": str(upper + 1), "numPartitions": str(num_partitions)}


def quoted_source(spec: TableSpec) -> str:
    """The schema-qualified source table, each name in the dialect's own quotes."""
    if spec.table_name is None:
        raise LoadError(f"table {spec.table_id} has no source table name")
    return ".".join(quoted_identifier_text(spec.dialect, n) for n in (spec.source_schema, spec.table_name) if n)


@dataclass(frozen=True)
class SourceRead:
    """How one table is read: quoted names, and in how many parallel range queries."""
    source_table: str
    split_column: str | None = None
    num_splits: int = 1


def jdbc_reader(spark: SparkSession, reads: Mapping[str, SourceRead] | None = None, split_column: str | None = None,
                num_partitions: int = 8, fetchsize: int = 10000,
                bounds: tuple[int, int] | None = None, split_on_key: bool = True) -> SourceReader:
    """Read source tables over JDBC with the spec's URL, user and options.

    ``reads`` plans the read of each table by its id. Others are cut into
    ``num_partitions`` parallel range queries on ``split_column``, or, without
    one, on the table's first primary-key column when the source stores it as
    an integer. Bounds default to the source's own minimum and maximum, fetched
    with one small aggregate query pushed to the database.
    """

    def read(spec: TableSpec) -> DataFrame:
        opts = jdbc_options(spec, fetchsize)
        plan = (reads or {}).get(spec.table_id)
        if plan is None:
            table = quoted_source(spec)
            column = split_column or (_integral_key(spark, opts, table, spec) if split_on_key else None)
            plan = SourceRead(table, column and quoted_identifier_text(spec.dialect, column), num_partitions)
        if plan.split_column and plan.num_splits > 1:
            lo_hi = bounds or source_bounds(spark, opts, plan.source_table, plan.split_column)
            if lo_hi is not None:
                opts.update(split_options(plan.split_column, lo_hi[0], lo_hi[1], plan.num_splits))
        return spark.read.format("jdbc").options(**opts).option("dbtable", plan.source_table).load()

    return read


def query_scan(spark: SparkSession, spec: TableSpec, query: str,
               fetchsize: int = 10000) -> DataFrame:
    """Run ``query`` in the spec's source database and read its result (for
    catalog queries and source-side aggregates)."""
    return (spark.read.format("jdbc").options(**jdbc_options(spec, fetchsize))
            .option("query", query).load())


def _integral_key(spark: SparkSession, opts: dict, table: str, spec: TableSpec) -> str | None:
    keys = [k.strip() for k in (spec.primary_key_columns or "").split(",") if k.strip()]
    if not keys:
        return None
    # Only the schema is resolved here (a query returning no rows).
    schema = spark.read.format("jdbc").options(**opts).option("dbtable", table).load().schema
    for f in schema.fields:
        if f.name.lower() == keys[0].lower() and isinstance(
                f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
            if not isinstance(f.dataType, T.DecimalType) or f.dataType.scale == 0:
                return f.name
    return None


def bounds_query(table: str, column: str) -> str:
    """Query for the least and greatest value of ``column``, both names quoted."""
    return f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"


def source_bounds(spark: SparkSession, opts: dict, table: str, column: str):
    """The source's minimum and maximum of ``column``, from one aggregate query run in
    the database."""
    row = spark.read.format("jdbc").options(**opts).option("query", bounds_query(table, column)).load().first()
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def file_reader(spark: SparkSession, root: str, fmt: str = "parquet") -> SourceReader:
    """Read a source table from its extract ``<root>/<table name, lower>.<fmt>``."""
    exists = existence_check(spark, root)

    def read(spec: TableSpec) -> DataFrame:
        if not spec.table_name:
            raise LoadError(f"table {spec.table_id} has no source table name")
        path = f"{root.rstrip('/')}/{spec.table_name.lower()}.{fmt}"
        if not exists(path):
            raise LoadError(f"source {spec.source_table} is not available at {path}")
        return spark.read.format(fmt).load(path)

    return read


def split_scan(spark: SparkSession, load: Callable[[], DataFrame], column: str,
               n: int = 8, bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read a source in ``n`` range splits of ``column`` and combine them.

    Each split is its own scan with a pushed range filter, exactly as a
    partitioned JDBC read issues one query per split. Bounds default to the
    source's minimum and maximum; narrower bounds still return every row once,
    since the outer splits are open-ended.
    """
    if bounds is None:
        row = load().agg(F.min(quoted(column)).alias("lo"), F.max(quoted(column)).alias("hi")).first()
        if row is None or row["lo"] is None:
            return load()
        bounds = (int(row["lo"]), int(row["hi"]) + 1)
    cuts = even_cuts(bounds[0], bounds[1], n)
    parts = [load().where(f) for f in split_filters(column, cuts)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out
