"""Metadata-driven ingestion: load each selected table as its control rows say.

The control rows are resolved into specs in set-based passes (joins over the
control tables); only the selected specs, one small row per table, reach the
driver. Each table is then one Spark write job:

  scan -> watermark filter -> rename -> type conformance -> NOT NULL guard
       -> (dedupe per key -> merge with the target) -> layout -> write

Replacing writes go to a fresh version directory that is published only after
it is complete; appends go through Spark's commit protocol. Rows written and
the new high-water mark are counted by ``observe`` during the write itself,
not by a second pass. One table's failure is reported and the others go on.
"""

from __future__ import annotations

import datetime as dt
import decimal
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.history import next_load_no, record_load
from lakeload.model import TableSpec
from lakeload.operators.layout import layout
from lakeload.operators.merge import merge_replace
from lakeload.operators.transforms import (LoadError, conform_types, enforce_not_null,
                                           latest_per_key, quoted, rename_columns,
                                           typed_literal, watermark_filter)
from lakeload.plans.specs import load_specs, select_tables
from lakeload.session import workspace_root
from lakeload.sinks.partition_merge import merge_partitions
from lakeload.sinks.statistics import file_statistics
from lakeload.sinks.targets import (MARK_COLUMN_PROPERTY, MARK_PROPERTY, TargetTable, append_files,
                                    catalog_name, partition_column_of, properties, quote_name, read_table,
                                    record_properties, target_exists, write_and_publish)
from lakeload.sources.readers import SourceReader

REPORT_FIELDS = [
    T.StructField("table_id", T.StringType()), T.StructField("target_name", T.StringType()),
    T.StructField("mode", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("rows_written", T.LongType()), T.StructField("watermark", T.TimestampType()),
    T.StructField("error", T.StringType()),
]
REPORT_SCHEMA = T.StructType(REPORT_FIELDS)


def target_of(spec: TableSpec, lake_root: str) -> TargetTable:
    """The target of a spec: its catalog name and the folder of its versions below
    ``lake_root``."""
    return TargetTable(name=catalog_name(spec.target_name, lake_root),
                       path=f"{lake_root.rstrip('/')}/{spec.target_table_name}",
                       partition_column=spec.partition,
                       primary_key=tuple(spec.keys))


def _source_column(df: DataFrame, name: str | None) -> str | None:
    if name is None:
        return None
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    raise LoadError(f"watermark column {name} is not in the source")


def prepare_batch(spec: TableSpec, source: DataFrame, mark=None) -> DataFrame:
    """Source rows past ``mark``, renamed, cast to the declared types and
    guarded against NULLs in non-nullable columns."""
    wm = _source_column(source, spec.watermark)
    batch = watermark_filter(source, wm, mark) if wm else source
    return conformed(spec, rename_columns(batch, spec.renames))


def conformed(spec: TableSpec, batch: DataFrame) -> DataFrame:
    """Renamed rows, cast to the declared types and guarded against NULLs in
    non-nullable columns."""
    present = {c.lower() for c in batch.columns}
    types = {k: v for k, v in spec.declared_types().items() if k in present}
    batch = conform_types(batch, types)
    return enforce_not_null(batch, [c for c in spec.not_null if c.lower() in present])


def _final_in(df: DataFrame, name: str | None) -> str | None:
    if name is None:
        return None
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    raise LoadError(f"column {name} is not in the loaded data")


def _mark_text(value, dtype: T.DataType) -> str:
    if value is None:
        return "none"
    if isinstance(dtype, T.TimestampType) and isinstance(value, dt.datetime):
        # Collected timestamps are naive local time; store the UTC instant.
        return value.astimezone(dt.timezone.utc).isoformat()
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    return str(value)


def _mark_value(text: str, dtype: T.DataType):
    if text == "none":
        return None
    if isinstance(dtype, T.TimestampType):
        # As collected values are: naive local time of the same instant.
        return dt.datetime.fromisoformat(text).astimezone().replace(tzinfo=None)
    if isinstance(dtype, T.TimestampNTZType):
        return dt.datetime.fromisoformat(text)
    if isinstance(dtype, T.DateType):
        return dt.date.fromisoformat(text)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return int(text)
    if isinstance(dtype, T.DecimalType):
        return decimal.Decimal(text)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return float(text)
    return text


def record_mark(spark: SparkSession, target: TargetTable, column: str, value) -> None:
    """Keep the mark a load wrote with the published target."""
    dtype = _column_type(spark, target, column)
    record_properties(spark, target.name, {MARK_PROPERTY: _mark_text(value, dtype), MARK_COLUMN_PROPERTY: column})


def _column_type(spark: SparkSession, target: TargetTable, column: str) -> T.DataType:
    for f in spark.table(quote_name(target.name)).schema.fields:
        if f.name.lower() == column.lower():
            return f.dataType
    raise LoadError(f"column {column} is not in target {target.name}")


def current_mark(spark: SparkSession, target: TargetTable, column: str):
    """High-water mark of a published target, or None when it is missing or
    holds no stamped row. A mark of zero or the epoch is still a mark.

    The mark recorded by the last load is a lower bound: a load that was stopped
    after adding its files has not recorded theirs. The greatest value above it
    is looked up with a pushed-down filter, which skips the files below. Without a
    recorded mark, the files' own statistics give it."""
    if not target_exists(spark, target):
        return None
    table, known = spark.table(quote_name(target.name)), None
    props = properties(spark, target.name)
    if props.get(MARK_COLUMN_PROPERTY, "").lower() == column.lower() and MARK_PROPERTY in props:
        dtype = _column_type(spark, target, column)
        known = _mark_value(props[MARK_PROPERTY], dtype)
        if known is not None:
            table = table.where(quoted(column) > typed_literal(known, dtype))
    elif column.lower() != (partition_column_of(spark, target.name) or "").lower():
        return file_statistics(spark, target, column).agg(F.max("greatest")).first()[0]
    newer = table.agg(F.max(quoted(column))).first()[0]
    return known if newer is None else newer


def load_table(spark: SparkSession, spec: TableSpec, reader: SourceReader,
               lake_root: str) -> dict:
    """Load one planned table; returns its report entry."""
    target = target_of(spec, lake_root)
    source = reader(spec)
    exists = target_exists(spark, target)
    if exists and spec.mode == "append" and spark.table(quote_name(target.name)).isEmpty():
        exists = False  # created but never loaded: the first load defines the schema
    wm_final = spec.final(spec.watermark) if spec.watermark else None
    mode = spec.mode
    mark = None
    if mode in ("append", "upsert_new") and exists:
        mark = current_mark(spark, target, wm_final)
    batch = prepare_batch(spec, source, mark)
    wm_col = _final_in(batch, wm_final)
    part = _final_in(batch, target.partition_column)
    target = TargetTable(target.name, target.path, part, target.primary_key)
    keys = [_final_in(batch, k) for k in spec.keys]
    if spec.cache_intermediate:
        # Stage the batch once in the shared checkpoint folder: every later
        # pass (row counts, quantiles, the write) reads the same rows even
        # if the source changes meanwhile or an executor is lost.
        workspace_root(spark)
        batch = batch.checkpoint(eager=True)
    obs = Observation(f"load_{spec.table_id}")
    metrics = [F.count(F.lit(1)).alias("rows")]
    if wm_col:
        metrics.append(F.max(quoted(wm_col)).alias("mark"))

    def arranged(df: DataFrame, stats: DataFrame | None = None) -> DataFrame:
        return layout(df, part, spec.repartition_keys, spec.zorder_keys, spec.num_output_files,
                      stats)

    if mode == "replace" or (mode == "append" and not exists):
        write_and_publish(spark, arranged(batch).observe(obs, *metrics), target, spec.not_null)
        got = obs.get
        rows, new_mark = got["rows"], got.get("mark")
    elif mode == "append":
        current = spark.table(quote_name(target.name))
        have = {(f.name.lower(), f.dataType) for f in current.schema.fields}
        came = {(f.name.lower(), f.dataType) for f in batch.schema.fields}
        if have != came:
            raise LoadError(f"source columns {sorted(came - have, key=str)} do not match target "
                            f"columns {sorted(have - came, key=str)}")
        append_files(spark, arranged(batch).observe(obs, *metrics), target)
        got = obs.get
        rows = got["rows"]
        new_mark = max([m for m in (mark, got.get("mark")) if m is not None], default=None)
    elif mode in ("upsert", "upsert_new"):
        if not keys:
            raise LoadError("merge needs primary key columns")
        # A NULL key matches nothing and would merge unrelated rows: fail.
        batch = enforce_not_null(batch, keys)
        if exists and batch.isEmpty():
            # Nothing to merge: the published version stays as it is.
            rows = 0
            new_mark = current_mark(spark, target, wm_col) if wm_col else None
        elif exists and part and partition_column_of(spark, target.name) == part:
            # Only partitions that hold or receive keys of the batch are rewritten.
            kept = latest_per_key(batch, keys, [wm_col] if wm_col else []).observe(obs, *metrics)
            merge_partitions(spark, kept, target, keys, not_null=spec.not_null, arrange=arranged)
            rows, new_mark = obs.get["rows"], obs.get.get("mark")
            if wm_col and mode == "upsert":
                new_mark = current_mark(spark, target, wm_col)  # the batch may hold older rows only
        else:
            # Batch rows carry a tag so that the count of upserted keys is
            # observed on the rows being written, above the layout's shuffle
            # (the plan below a shuffle may run again when a stage is retried).
            kept = latest_per_key(batch, keys, [wm_col] if wm_col else []).withColumn(
                "_from_batch", F.lit(True))
            if exists:
                current = read_table(spark, target.name, batch.columns).withColumn(
                    "_from_batch", F.lit(False))
                merged = merge_replace(current, kept, keys, batch.select(*keys).distinct())
                # Clustering statistics from the inputs: no second merge.
                stats = current.drop("_from_batch").unionByName(batch)
            else:
                merged, stats = kept, batch
            counted = metrics + [F.count_if(F.col("_from_batch")).alias("upserted")]
            out = arranged(merged, stats).observe(obs, *counted).drop("_from_batch")
            write_and_publish(spark, out, target, spec.not_null)
            rows = obs.get["upserted"]
            new_mark = obs.get.get("mark")
    else:
        raise LoadError(f"no load mode for table_type={spec.table_type!r}, "
                        f"write_mode={spec.write_mode!r}")
    if wm_col:
        record_mark(spark, target, wm_col, new_mark)
    return {"table_id": spec.table_id, "target_name": spec.target_name, "mode": mode,
            "status": "loaded", "rows_written": int(rows) if rows is not None else None,
            "watermark": new_mark if isinstance(new_mark, dt.datetime) else None,
            "error": None}


def _load_entry(spark: SparkSession, group: list[TableSpec], reader: SourceReader,
                lake_root: str, history: str | None = None, load_no: int = 0) -> dict:
    spec = group[0]
    entry = {"table_id": spec.table_id, "target_name": spec.target_name, "mode": None,
             "status": spec.status, "rows_written": None, "watermark": None, "error": None}
    if len(group) > 1:
        entry.update(status="failed", error="table id has several differing control rows")
    elif spec.status == "skipped":
        entry.update(error=f"unknown table_type {spec.table_type!r}")
    elif spec.status != "planned":
        entry.update(error="control row cannot be loaded (mode, watermark or key missing)")
    else:
        try:
            entry = load_table(spark, spec, reader, lake_root)
            if history:
                record_load(spark, history, load_no, entry, target_of(spec, lake_root))
        except Exception as exc:  # report and continue with the next table
            entry.update(mode=spec.mode, status="failed", error=str(exc) or type(exc).__name__)
    return entry


def run_specs(spark: SparkSession, specs: list[TableSpec], reader: SourceReader,
              lake_root: str, parallel_loads: int = 4, history: str | None = None) -> list[dict]:
    """Load specs, up to ``parallel_loads`` tables at a time (each table is
    its own chain of Spark jobs, so several small tables share the cluster
    instead of queueing); one table's failure never stops the rest. Two
    specs with the same target (ignoring case, as the catalog does) are never
    loaded at the same time. Finished loads are recorded at ``history``, if given."""
    load_no = next_load_no(spark, history) if history else 0
    by_id: dict[str, list[TableSpec]] = {}
    for s in specs:
        by_id.setdefault(s.table_id, []).append(s)
    groups = [by_id[t] for t in sorted(by_id)]
    by_target: dict[str, list[list[TableSpec]]] = {}
    for g in groups:
        by_target.setdefault((g[0].target_name or "").lower(), []).append(g)

    def run_target(chain: list[list[TableSpec]]) -> list[dict]:
        return [_load_entry(spark, g, reader, lake_root, history, load_no) for g in chain]

    chains = list(by_target.values())
    if parallel_loads <= 1 or len(chains) <= 1:
        results = [run_target(c) for c in chains]
    else:
        with ThreadPoolExecutor(max_workers=parallel_loads) as pool:
            results = list(pool.map(run_target, chains))
    return sorted((e for chain in results for e in chain), key=lambda e: e["table_id"])


def report_frame(spark: SparkSession, report: list[dict], with_errors: bool = False) -> DataFrame:
    """The load report as a DataFrame, one row per table."""
    rows = [tuple(r.get(f.name) for f in REPORT_SCHEMA.fields) for r in report]
    df = spark.createDataFrame(rows, REPORT_SCHEMA)
    return df if with_errors else df.drop("error")


def collect_specs(tables: DataFrame, conns: DataFrame, columns: DataFrame) -> list[TableSpec]:
    """Resolve and bring the (already selected, small) specs to the driver."""
    return [TableSpec.from_row(r) for r in load_specs(tables, conns, columns).collect()]


def ingest_tables(spark: SparkSession, tables: DataFrame, conns: DataFrame,
                  columns: DataFrame, reader: SourceReader, lake_root: str,
                  table_ids: str | list[str] | None = None,
                  connection_id: str | None = None, active_only: bool = False,
                  with_errors: bool = False, parallel_loads: int = 4, history: str | None = None) -> DataFrame:
    """The ingestion entry point: pick tables by id list and/or connection,
    load each as planned, and return the per-table load report. ``history`` is
    where finished loads are recorded for good."""
    chosen = select_tables(tables, table_ids, connection_id, active_only=active_only)
    specs = collect_specs(chosen, conns, columns)
    return report_frame(spark, run_specs(spark, specs, reader, lake_root, parallel_loads, history),
                        with_errors)


def retry_failed(spark: SparkSession, report: DataFrame, tables: DataFrame, conns: DataFrame,
                 columns: DataFrame, reader: SourceReader, lake_root: str,
                 max_attempts: int = 3) -> DataFrame:
    """Re-run only the tables that failed in ``report``, again and again, until
    they load or ``max_attempts`` retries are used. Returns the final report
    with the number of attempts each table took."""
    final = {r["table_id"]: dict(r.asDict(), attempts=1) for r in report.collect()}
    for _ in range(max_attempts):
        failed = [t for t, r in final.items() if r["status"] == "failed"]
        if not failed:
            break
        ids = spark.createDataFrame([(t,) for t in failed], "table_id string")
        again = tables.join(ids, "table_id", "left_semi")
        specs = collect_specs(again, conns, columns.join(ids, "table_id", "left_semi"))
        for entry in run_specs(spark, specs, reader, lake_root):
            prev = final[entry["table_id"]]
            entry["attempts"] = prev["attempts"] + 1
            final[entry["table_id"]] = entry
    schema = T.StructType(REPORT_SCHEMA.fields + [T.StructField("attempts", T.IntegerType())])
    rows = [tuple(r.get(f.name) for f in schema.fields) for r in final.values()]
    return spark.createDataFrame(rows, schema)
