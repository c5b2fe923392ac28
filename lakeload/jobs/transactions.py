"""Loads of the point-of-sale transactions extract into its target.

The extract ``src_transactions`` is a change-capture feed: one row per version
of a transaction, ``LastModified`` the watermark. Its control rows rename the
CamelCase source columns to snake_case, key it on ``TxnID``, partition it by
``RegionID`` and cluster it on ``StoreCode, CustomerRef``. Each job below runs
one way of loading it through the ingestion engine and returns the target as
read back after the load.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.ingest import current_mark, load_table, prepare_batch, target_of
from lakeload.jobs.common import (TRANSACTIONS_TABLE_ID, adopt_existing_target, lake_root,
                                  read_data, renamed_source, snapshot, spec_for, with_mode)
from lakeload.model import TableSpec
from lakeload.operators.layout import layout
from lakeload.operators.profile import (approx_distinct_by, column_profile, hot_keys, key_skew,
                                        repeated_rows, split_bounds, tie_conflicts)
from lakeload.operators.reconcile import (audit_incremental, checksums_by, classify_changes,
                                          expected_up_to, multiset_difference)
from lakeload.operators.transforms import latest_per_key, quoted, typed_literal, watermark_filter
from lakeload.recover import recover_missed, repair_differences
from lakeload.session import new_run_dir
from lakeload.sinks.compaction import compact_files, file_inventory
from lakeload.sinks.evolution import evolve_columns
from lakeload.sinks.partition_merge import SLICE, merge_partitions, merge_slices, sliced, within
from lakeload.sinks.statistics import partition_status
from lakeload.sinks.targets import (TargetTable, quote_name, read_table, read_version, table_location, target_exists, withdraw_version,
                                    write_and_publish, write_files)
from lakeload.sources.readers import file_reader, split_scan

SOURCE = "src_transactions"
EXISTING_TARGET = "dw_transactions"
BATCH_SECONDS = 6 * 3600
WINDOW = "_window"  # number of the backfill window that a stored row belongs to
BACKFILL_START, BACKFILL_STEP = datetime(2026, 1, 1, tzinfo=timezone.utc), timedelta(days=7)


def transactions_spec(spark: SparkSession, data_dir: str, table_type: str | None = None,
                      write_mode: str | None = None, **overrides) -> TableSpec:
    """The transactions extract's load spec from its control rows, optionally
    with another load type and write mode or other fields changed."""
    spec = spec_for(spark, data_dir, TRANSACTIONS_TABLE_ID, **overrides)
    if table_type:
        spec = with_mode(spec, table_type, write_mode)
    return spec


def output_columns(spark: SparkSession, data_dir: str, spec: TableSpec) -> list[str]:
    """Target column names of the extract, in source order."""
    return renamed_source(spec, read_data(spark, data_dir, SOURCE)).columns


def run_load(spark: SparkSession, data_dir: str, spec: TableSpec, label: str,
             adopt_target: bool = True) -> tuple[DataFrame, dict]:
    """Load the transactions extract with ``spec`` into a fresh lake, after
    publishing the existing target there when ``adopt_target``; returns the
    target read back and the load report entry."""
    root = lake_root(spark, label)
    if adopt_target:
        adopt_existing_target(spark, data_dir, EXISTING_TARGET, spec, root)
    report = load_table(spark, spec, file_reader(spark, data_dir), root)
    target = target_of(spec, root)
    return snapshot(spark, target, output_columns(spark, data_dir, spec)), report


def incremental_append_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every renamed source row stamped strictly after the target's
    high-water mark; existing target rows are never rewritten."""
    spec = transactions_spec(spark, data_dir, "incremental", "append")
    return run_load(spark, data_dir, spec, "incremental-append")[0]


def publish_by_region(spark: SparkSession, data_dir: str, spec: TableSpec, root: str) -> tuple[TargetTable, list[str]]:
    """Publish the existing target partitioned by region; returns it and its columns."""
    existing = read_data(spark, data_dir, EXISTING_TARGET)
    target = replace(target_of(spec, root), partition_column="region_id")
    write_and_publish(spark, layout(existing, "region_id"), target)
    return target, existing.columns


def merge_corrections(spark: SparkSession, data_dir: str, target: TargetTable, columns: list[str]) -> set:
    """Upsert the corrections feed's rows past the target's mark; returns the regions
    that hold or receive a corrected transaction, the only ones rewritten."""
    mark = current_mark(spark, target, "modified_at")
    batch = watermark_filter(read_data(spark, data_dir, "src_corrections").toDF(*columns), "modified_at", mark)
    return merge_partitions(spark, latest_per_key(batch, ["txn_id"], ["modified_at"]), target, ["txn_id"])


def merge_small_batches(spark: SparkSession, data_dir: str, slices: int = 64) -> DataFrame:
    """Merge the corrections feed batch by batch, six hours of stamps each, into a
    target sliced by key, and say what each merge did and how much it had to read."""
    spec, existing = transactions_spec(spark, data_dir), read_data(spark, data_dir, EXISTING_TARGET)
    target = replace(target_of(spec, lake_root(spark, "small-batches")), partition_column=SLICE)
    rows = sliced(existing, ["txn_id"], slices)
    write_and_publish(spark, layout(rows, SLICE), target)
    mark = current_mark(spark, target, "modified_at")
    due = watermark_filter(read_data(spark, data_dir, "src_corrections").toDF(*existing.columns), "modified_at", mark).where("modified_at IS NOT NULL")
    batch = F.timestamp_seconds(F.floor(F.unix_seconds("modified_at") / BATCH_SECONDS) * BATCH_SECONDS)
    due = due.withColumn("_batch", batch)
    done = []
    for (start,) in due.select("_batch").distinct().orderBy("_batch").collect():
        arrived = due.where(F.col("_batch") == typed_literal(start, T.TimestampType())).drop("_batch")
        files = spark.table(quote_name(target.name)).select("_metadata.file_path").distinct().count()
        inserted, replaced, read = merge_slices(spark, latest_per_key(arrived, ["txn_id"], ["modified_at"]), target, ["txn_id"], slices)
        mark = arrived.agg(F.max("modified_at")).first()[0]  # later than all before
        done.append((start, inserted, replaced, spark.table(quote_name(target.name)).count(), mark, files, read))
    return spark.createDataFrame(done, "batch_start timestamp, inserted bigint, replaced bigint, target_rows bigint, watermark timestamp, files bigint, files_read bigint")


def withdraw_bad_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the corrections feed, take that load back, and go on with the extract as
    if it had never happened."""
    spec = transactions_spec(spark, data_dir, "incremental", "merge")
    root = lake_root(spark, "withdraw-load")
    target, columns = publish_by_region(spark, data_dir, spec, root)
    if merge_corrections(spark, data_dir, target, columns):
        withdraw_version(spark, target, table_location(spark, target.name))
    load_table(spark, spec, file_reader(spark, data_dir), root)
    return read_table(spark, target.name, columns)


def target_partition_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """How large and how fresh each region's part of the target is, from what its
    files record."""
    spec = transactions_spec(spark, data_dir)
    target, _ = publish_by_region(spark, data_dir, spec, lake_root(spark, "partition-status"))
    return partition_status(spark, target, "modified_at").select(
        F.col("value").alias("region_id"), "n_rows", F.col("nulls").alias("unstamped"), F.col("least").alias("first_modified_at"),
        F.col("greatest").alias("last_modified_at"), "n_files")


def merge_touched_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the corrections feed into the target partitioned by region,
    rewriting only regions that hold or receive a corrected transaction.
    ``rewritten`` tells for each row of the target whether its region was."""
    spec = transactions_spec(spark, data_dir, "incremental", "append", partition_column="region_id")
    target, columns = publish_by_region(spark, data_dir, spec, lake_root(spark, "merge-partitions"))
    touched = merge_corrections(spark, data_dir, target, columns)
    return read_table(spark, target.name, columns).withColumn("rewritten", within("region_id", touched))


def merge_load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rows changed after the target's mark, keyed on the
    transaction id, latest stamp winning (incremental load, merge mode)."""
    spec = transactions_spec(spark, data_dir, "incremental", "merge")
    return run_load(spark, data_dir, spec, "merge-load")[0]


def full_merge_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the whole source by transaction id, deleting nothing (full load
    with merge write mode)."""
    spec = transactions_spec(spark, data_dir, "full", "merge")
    return run_load(spark, data_dir, spec, "full-merge")[0]


def initial_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """First incremental load into a missing target: every source row,
    partitioned by region, published once complete."""
    spec = transactions_spec(spark, data_dir, "incremental", "append")
    return run_load(spark, data_dir, spec, "initial-load", adopt_target=False)[0]


def partitioned_reload_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full reload replacing the target: partition directories by region, at
    most ``num_output_files`` files per directory; partitions that vanished
    from the source do not survive."""
    spec = transactions_spec(spark, data_dir, "full", "overwrite", optimize_zorder_by=None)
    return run_load(spark, data_dir, spec, "partitioned-reload")[0]


def zorder_cluster_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the target clustered by Z-order on store and customer inside
    each region partition, at most ``num_output_files`` files per directory."""
    spec = transactions_spec(spark, data_dir, "full", "overwrite")
    return run_load(spark, data_dir, spec, "zorder-cluster")[0]


def repartition_transactions_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the target without partition directories, co-located by the
    declared repartition column and bounded by ``num_output_files``; returns,
    per region, the rows and the number of written files holding them."""
    spec = transactions_spec(spark, data_dir, "full", "overwrite", partition_column=None,
                 optimize_zorder_by=None)
    written, _ = run_load(spark, data_dir, spec, "repartition-output", adopt_target=False)
    key = spec.repartition_keys[0]
    return (written.select(key, F.col("_metadata.file_path").alias("file"))
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("file").alias("n_files")))


def recover_missed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the late, tied and unstamped rows that the strict mark skipped; what is
    past the mark stays pending."""
    spec = transactions_spec(spark, data_dir, "incremental", "merge")
    root = lake_root(spark, "recover-missed")
    target = adopt_existing_target(spark, data_dir, EXISTING_TARGET, spec, root)
    recover_missed(spark, spec, read_data(spark, data_dir, SOURCE), root)
    return snapshot(spark, target, output_columns(spark, data_dir, spec))


def repair_target_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transactions whose target rows differ from what the extract says up to
    the mark, and repair just those."""
    spec = transactions_spec(spark, data_dir, "incremental", "merge")
    root = lake_root(spark, "repair-differences")
    adopt_existing_target(spark, data_dir, EXISTING_TARGET, spec, root)
    found = repair_differences(spark, spec, read_data(spark, data_dir, SOURCE), root)
    return spark.createDataFrame([], "txn_id bigint, issue string, target_rows bigint, columns array<string>") if found is None else found


def evolve_target_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a target created before the source had ``Channel`` and ``Note`` to its
    edited column metadata (new, renamed and wider columns), then load on."""
    spec = transactions_spec(spark, data_dir, "incremental", "append", partition_column=None, optimize_zorder_by=None, repartition_columns=None)
    root = lake_root(spark, "evolve-columns")
    target = target_of(spec, root)
    write_and_publish(spark, read_data(spark, data_dir, EXISTING_TARGET).drop("channel", "note"), target)
    edited = {"CustomerRef": {"final_name": "customer_id"}, "LineNo": {"type": "bigint"}, "Amount": {"type": "decimal(20,2)"}}
    spec = replace(spec, columns=tuple(replace(c, **edited.get(c.column_name, {})) for c in spec.columns))
    source = read_data(spark, data_dir, SOURCE)
    columns = prepare_batch(spec, source).schema.fields
    evolve_columns(spark, target, columns, {"customer_ref": "customer_id"})
    load_table(spark, spec, file_reader(spark, data_dir), root)
    return read_table(spark, target.name, [c.name for c in columns])


def compact_target_files(spark: SparkSession, data_dir: str, bound: int = 8) -> DataFrame:
    """Backfill the target week by week, then rewrite the regions that this left with
    more than ``bound`` files; returns each region's contents and files."""
    spec = transactions_spec(spark, data_dir, "incremental", "append")
    source = read_data(spark, data_dir, SOURCE)
    target, _ = backfill_in_windows(spark, spec, source, lake_root(spark, "compact"), BACKFILL_START, BACKFILL_STEP)
    region = spec.final("RegionID")
    if not target_exists(spark, target):  # no stamped rows, nothing loaded
        return source.limit(0).groupBy(F.col("RegionID").alias(region)).agg(*_contents("TxnID", "Amount"), F.lit(0).cast("bigint").alias("n_files"))
    compact_files(spark, target, bound)
    contents = read_table(spark, target.name).groupBy(region).agg(*_contents("txn_id", "amount"))
    files = file_inventory(spark, target).select(F.col("value").alias("_value"), "n_files")
    return contents.join(files, F.col(region).eqNullSafe(F.col("_value"))).drop("_value")


def _contents(key: str, amount: str) -> list[Column]:
    return [F.count("*").alias("n_rows"), F.count_distinct(key).alias("transactions"), F.sum(amount).cast("decimal(38,2)").alias("revenue")]


def target_high_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target's high-water mark (greatest non-NULL ``modified_at``) and
    its row count, in one aggregate."""
    target = read_data(spark, data_dir, EXISTING_TARGET)
    return target.agg(F.max("modified_at").alias("mark"),
                      F.count(F.lit(1)).alias("target_rows"))


def rows_past_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows strictly newer than the target's mark; the comparison is a
    typed literal that reaches the Parquet scan as a pushed filter."""
    spec = transactions_spec(spark, data_dir)
    mark = target_high_watermark(spark, data_dir).first()["mark"]
    source = read_data(spark, data_dir, SOURCE)
    wm = next(c for c in source.columns if c.lower() == spec.watermark.lower())
    return source if mark is None else source.where(F.col(wm) > F.lit(mark))


def parallel_source_scan(spark: SparkSession, data_dir: str, n: int = 8,
                         bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read the whole extract in ``n`` range splits of ``TxnID``, bounds from
    the source's minimum and maximum unless given."""
    return split_scan(spark, lambda: read_data(spark, data_dir, SOURCE), "TxnID", n, bounds)


def backfill_by_watermark_windows(spark: SparkSession, data_dir: str,
                                  start: datetime = BACKFILL_START, step: timedelta = BACKFILL_STEP) -> DataFrame:
    """Backfill an empty target window by window until it has caught up."""
    spec = transactions_spec(spark, data_dir, "incremental", "append")
    root = lake_root(spark, "backfill")
    final, _ = backfill_in_windows(spark, spec, read_data(spark, data_dir, SOURCE), root,
                                   start, step)
    return snapshot(spark, final, output_columns(spark, data_dir, spec))


def stored_by_window(spark: SparkSession, source: DataFrame, column: str, start: datetime, step: timedelta) -> DataFrame:
    """The stamped rows of ``source``, read once and stored by the number of their window:
    window k ends at ``start + k*step``, that moment included, and the first also holds all earlier rows."""
    micros = timedelta(microseconds=1)
    begin, length = (start - datetime(1970, 1, 1, tzinfo=timezone.utc)) // micros, step // micros
    past = F.unix_micros(quoted(column).cast("timestamp")) - F.lit(begin + 1)
    number = F.greatest(F.call_function("div", past, F.lit(length)) + 1, F.lit(1)).cast("bigint")
    folder = new_run_dir(spark, "windows")
    write_files(source.where(quoted(column).isNotNull()).withColumn(WINDOW, number), folder, WINDOW)
    return read_version(spark, folder, T.StructType([*source.schema.fields, T.StructField(WINDOW, T.LongType())]), WINDOW)


def backfill_in_windows(spark: SparkSession, spec: TableSpec, source: DataFrame, root: str,
                        start: datetime, step: timedelta):
    """Run k appends the source rows stamped in ``(mark, start + k*step]``,
    ``mark`` being the target's greatest stamp before the run (none while
    the target is empty). Stops once a window's end passes the source's
    greatest stamp. Returns the target and the mark recorded after each run.

    All rows up to a run's start are loaded by then, so a run reads only the
    rows stored for its own window, not the whole source."""
    wm = next(c for c in source.columns if c.lower() == spec.watermark.lower())
    latest = source.agg(F.max(wm)).first()[0]
    target = target_of(spec, root)
    marks = []
    if latest is None:
        return target, marks
    # Collected timestamps are naive local time; astimezone reads them as such.
    start = start.astimezone(timezone.utc)
    latest = latest.astimezone(timezone.utc)
    k = 1
    stored = stored_by_window(spark, source, wm, start, step)
    while True:
        end = start + k * step
        window = stored.where(F.col(WINDOW) == k).drop(WINDOW)
        report = load_table(spark, spec, lambda _spec, rows=window: rows, root)
        marks.append((k, end, report["watermark"]))
        if end >= latest:
            break
        k += 1
    return target, marks


def status_revenue_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and revenue by status on the target after the
    incremental merge: the first question the loaded data answers."""
    merged = merge_load_transactions(spark, data_dir)
    return merged.groupBy("status").agg(
        F.count_distinct("txn_id").alias("transactions"),
        F.sum("amount").cast("decimal(38,2)").alias("revenue"))


# Checks of the extract and of the target ------------------------------------

def _mark(spark: SparkSession, data_dir: str):
    return target_high_watermark(spark, data_dir).first()["mark"]


def latest_transaction_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of each transaction: the snapshot a merge-kept
    target converges to."""
    spec = transactions_spec(spark, data_dir)
    renamed = renamed_source(spec, read_data(spark, data_dir, SOURCE))
    wm = spec.final(spec.watermark)
    return latest_per_key(renamed, spec.keys, [wm])


def reconcile_transactions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected (latest version per key up to the target's mark) against the
    target's rows, as multisets over all columns."""
    spec = transactions_spec(spark, data_dir)
    mark = _mark(spark, data_dir)
    renamed = renamed_source(spec, read_data(spark, data_dir, SOURCE))
    expected = expected_up_to(renamed, spec.final(spec.watermark), mark, spec.keys)
    target = read_data(spark, data_dir, EXISTING_TARGET)
    counts = multiset_difference(expected, target)
    mark_col = F.lit(mark).cast("timestamp") if mark is not None else F.lit(None).cast("timestamp")
    return counts.select(mark_col.alias("mark"), "*")


def reconcile_checksums_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and amount totals per region, expected against target."""
    spec = transactions_spec(spark, data_dir)
    mark = _mark(spark, data_dir)
    renamed = renamed_source(spec, read_data(spark, data_dir, SOURCE))
    expected = expected_up_to(renamed, spec.final(spec.watermark), mark, spec.keys)
    target = read_data(spark, data_dir, EXISTING_TARGET)
    return checksums_by(expected, target, spec.final("RegionID"), spec.final("Amount"))


def audit_incremental_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys loaded twice, versions pending past the mark, versions missed at
    or below it, and unstamped keys never loaded."""
    spec = transactions_spec(spark, data_dir)
    source = read_data(spark, data_dir, SOURCE)
    target = read_data(spark, data_dir, EXISTING_TARGET)
    key_src = spec.primary_key_columns.split(",")[0].strip()
    return audit_incremental(source, target, key_src, spec.watermark, spec.final(key_src),
                             spec.final(spec.watermark), _mark(spark, data_dir))


def classify_batch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert, real update or unchanged re-send, per key of the next batch."""
    spec = transactions_spec(spark, data_dir, "incremental", "merge")
    mark = _mark(spark, data_dir)
    batch = prepare_batch(spec, read_data(spark, data_dir, SOURCE), mark)
    kept = latest_per_key(batch, spec.keys, [spec.final(spec.watermark)])
    return classify_changes(kept, read_data(spark, data_dir, EXISTING_TARGET), spec.keys)


def duplicate_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the extract delivers more than once, with their copy count."""
    return repeated_rows(read_data(spark, data_dir, SOURCE))


def watermark_tie_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with several different rows under one stamp."""
    return tie_conflicts(read_data(spark, data_dir, SOURCE), "TxnID", "LastModified")


def key_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of all rows per store code."""
    return key_skew(read_data(spark, data_dir, SOURCE), "StoreCode").withColumnRenamed(
        "StoreCode", "store_code")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store codes holding a large share of the extract's rows."""
    return hot_keys(read_data(spark, data_dir, SOURCE), "StoreCode").withColumnRenamed(
        "StoreCode", "store_code")


def approx_distinct_customers_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per store."""
    est = approx_distinct_by(read_data(spark, data_dir, SOURCE), "StoreCode", "CustomerRef")
    return est.select(F.col("StoreCode").alias("store_code"), F.col("n").alias("customers"))


def approx_split_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds of eight equal-row splits of the extract on ``TxnID``."""
    return split_bounds(read_data(spark, data_dir, SOURCE), "TxnID", 8)


def column_profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, distinct values, minimum and maximum of every source column."""
    return column_profile(read_data(spark, data_dir, SOURCE))
