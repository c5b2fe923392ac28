"""Targets whose columns change, whose files pile up, and that missed late rows."""

import os

import pytest
from pyspark.sql import types as T

from lakeload.ingest import current_mark, load_table, record_mark, target_of
from lakeload.jobs import transactions
from lakeload.model import ColumnSpec, TableSpec
from lakeload.operators.transforms import LoadError
from lakeload.recover import recover_missed, repair_differences
from lakeload.session import new_run_dir
from lakeload.sinks.compaction import compact_files, file_inventory
from lakeload.sinks.evolution import evolve_columns
from lakeload.sinks.targets import TargetTable, append_files, partition_dirs, read_table, target_exists, write_and_publish
from tests.oracle import diff, expected_sql

COLUMNS = {"id": "bigint", "amount": "decimal(10,2)", "region": "int", "stamp": "bigint"}


def content(spark, target, *columns):
    return sorted(map(tuple, read_table(spark, target.name, list(columns) or None).collect()), key=str)


def fields(**columns):
    return [T.StructField(name, T.DataType.fromDDL(kind)) for name, kind in columns.items()]


def spec_of(name, mode="append", **columns):
    """A spec whose source columns are those of COLUMNS, here named ``columns``."""
    named = tuple(ColumnSpec(old, new, kind, True) for old, (new, kind) in columns.items())
    return TableSpec(table_id=name, connection_id="c", table_name=name, target_name=name, target_table_name=name, table_type="incremental",
                     mode=mode, primary_key_columns="id", watermark_column="stamp", partition_column="region", columns=named)


def test_columns_change_without_rewriting(spark):
    root = new_run_dir(spark, "evolving")
    target = TargetTable("evolving_sales", f"{root}/evolving_sales", "region")
    rows = spark.createDataFrame([(1, 5, 1, 10), (2, 6, None, 11)], "id int, amount int, region int, stamp bigint")
    write_and_publish(spark, rows.selectExpr("id", "cast(amount as decimal(8,2)) amount", "region", "stamp"), target)
    record_mark(spark, target, "stamp", 11)
    files = {r[0] for r in read_table(spark, target.name).select("_metadata.file_path").collect()}
    wide = fields(id="bigint", total="decimal(10,2)", region="int", seen_at="bigint", amount="string")
    names = {"amount": "total", "stamp": "seen_at"}
    for bad in ([*wide, *fields(ID="int")], wide[1:], [*fields(id="smallint"), *wide[1:]], [wide[0], *fields(total="decimal(10,3)"), *wide[2:]]):
        with pytest.raises(LoadError):
            evolve_columns(spark, target, bad, names)
    assert content(spark, target, "id", "amount") == [(1, 5), (2, 6)]
    assert evolve_columns(spark, target, wide, names) and not evolve_columns(spark, target, wide, names)
    assert content(spark, target, "id", "total", "seen_at", "amount") == [(1, 5, 10, None), (2, 6, 11, None)]
    assert {r[0] for r in spark.table("evolving_sales__files").select("_metadata.file_path").collect()} == files
    assert current_mark(spark, target, "seen_at") == 11
    # Loading goes on under the new names, past the same mark.
    spec = spec_of("evolving_sales", id=("id", "bigint"), amount=("total", "decimal(10,2)"), stamp=("seen_at", "bigint"), note=("amount", "string"))
    source = spark.createDataFrame([(2, 6, None, 11, "old"), (3, 7, 1, 12, "new")], "id int, amount int, region int, stamp bigint, note string")
    assert load_table(spark, spec, lambda _: source, root)["rows_written"] == 1
    assert load_table(spark, spec, lambda _: source, root)["rows_written"] == 0
    assert content(spark, target, "id", "total", "region", "amount") == [(1, 5, 1, None), (2, 6, None, None), (3, 7, 1, "new")]
    # A stop between taking the table out and registering it again loses nothing.
    spark.sql("DROP VIEW evolving_sales")
    spark.sql("DROP TABLE evolving_sales__files")
    assert target_exists(spark, target) and len(content(spark, target)) == 3
    # A second change builds on the first; a merge then writes plain files again.
    again = fields(key="bigint", total="decimal(12,2)", region="int", seen_at="bigint", amount="string")
    assert evolve_columns(spark, target, again, {"id": "key"})
    assert content(spark, target, "key", "total", "amount") == [(1, 5, None), (2, 6, None), (3, 7, "new")]
    write_and_publish(spark, read_table(spark, target.name, ["key", "region"]), target)
    assert spark.catalog.getTable("evolving_sales").tableType != "VIEW" and not spark.catalog.tableExists("evolving_sales__files")
    spark.sql("DROP TABLE evolving_sales")


def test_compaction_touches_only_full_partitions(spark):
    for part in ("region", None):
        target = TargetTable("many_files", new_run_dir(spark, "compact"), part)
        rows = [(1, "a", "it's"), (1, "a", "it's"), (2, "b", None), (3, "c", "south")]
        frame = lambda rows: spark.createDataFrame(rows, "id bigint, value string, region string").coalesce(1)
        write_and_publish(spark, frame(rows), target)
        for k in range(3):
            append_files(spark, frame([(10 + k, "late", "it's"), (20 + k, "late", None)]), target)
        record_mark(spark, target, "id", 22)
        before, held = content(spark, target), partition_dirs(spark, target) if part else {}
        done = compact_files(spark, target, 2)
        assert done == ({"it's", None} if part else {None}) and content(spark, target) == before
        assert all(r.n_files <= 2 for r in file_inventory(spark, target).collect())
        if part:
            assert partition_dirs(spark, target)["south"] == held["south"]
        assert compact_files(spark, target, 2) == set() and current_mark(spark, target, "id") == 22
        spark.sql("DROP TABLE many_files")


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_compacted_transactions(spark, data_root, odd_dir, folder):
    data_dir = odd_dir if folder == "odd" else os.path.join(data_root, folder)
    found = transactions.compact_target_files(spark, data_dir).cache()
    assert diff(found.drop("n_files"), expected_sql("compacted_contents"), data_dir) is None
    assert all(1 <= r.n_files <= 8 for r in found.collect())


def test_missed_rows_are_loaded_once(spark):
    root, schema = new_run_dir(spark, "missed"), "id bigint, amount int, region int, stamp bigint"
    spec = spec_of("missed_sales", "upsert_new")
    target, source = target_of(spec, root), lambda rows: spark.createDataFrame(rows, schema)
    assert recover_missed(spark, spec, source([(1, 1, 1, 1)]), root) == 0 if target_exists(spark, target) else True
    write_and_publish(spark, source([(1, 1, 1, 10), (2, 2, 2, 20), (3, 3, 1, 5), (3, 3, 1, 5), (4, 4, 3, None)]), target)
    untouched = partition_dirs(spark, target)[3]
    late = source([(1, 9, 1, 9), (3, 8, 2, 7), (3, 7, 2, 6), (5, 5, 1, 20), (6, 6, 1, None), (4, 0, 1, None), (2, 0, 2, 20), (7, 7, 7, 21)])
    assert recover_missed(spark, spec, late, root) == 3
    expected = [(1, 1, 1, 10), (2, 2, 2, 20), (3, 8, 2, 7), (4, 4, 3, None), (5, 5, 1, 20), (6, 6, 1, None)]
    assert content(spark, target, "id", "amount", "region", "stamp") == expected
    assert current_mark(spark, target, "stamp") == 20 and partition_dirs(spark, target)[3] == untouched
    assert recover_missed(spark, spec, late, root) == 0
    spark.sql("DROP TABLE missed_sales")


def test_repair_leaves_only_unknown_keys(spark):
    root, schema = new_run_dir(spark, "repair"), "id bigint, amount int, region int, stamp bigint"
    spec = spec_of("repaired_sales", "upsert_new")
    target, rows = target_of(spec, root), lambda rows: spark.createDataFrame(rows, schema)
    source = rows([(1, 1, 1, 10), (2, 2, 2, 20), (2, 1, 2, 19), (3, 3, 3, 5), (4, 4, None, None), (9, 9, 9, 21)])
    assert repair_differences(spark, spec, source, root) is None
    write_and_publish(spark, rows([(1, 1, 1, 10), (2, 7, 1, 20), (3, 3, 3, 5), (3, 3, 3, 5), (5, 5, 5, 6)]), target)
    found = sorted(map(tuple, repair_differences(spark, spec, source, root).collect()))
    assert found == [(2, "changed", 1, ["amount", "region"]), (3, "repeated", 2, []), (4, "missing", 0, []), (5, "unknown", 1, [])]
    assert content(spark, target, "id", "amount", "region", "stamp") == [(1, 1, 1, 10), (2, 2, 2, 20), (3, 3, 3, 5), (4, 4, None, None), (5, 5, 5, 6)]
    assert [r.issue for r in repair_differences(spark, spec, source, root).collect()] == ["unknown"] and current_mark(spark, target, "stamp") == 20
    spark.sql("DROP TABLE repaired_sales")
