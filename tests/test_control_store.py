"""Setting up a control store, planned source reads, drift proposals and load history."""

import pytest
from pyspark.sql import functions as F

from lakeload.functions.dialects import BACKTICK_DIALECTS, DIALECTS, quoted_identifier
from lakeload.jobs import control
from lakeload.model import TableSpec
from lakeload.plans.drift import propose_column_rows, store_proposals
from lakeload.plans.reads import plan_source_reads, source_reads
from lakeload.session import list_dir, new_run_dir
from lakeload.sources.control import CONTROL_KEYS, control_schema, control_table, describe_store, set_up_store
from lakeload.sources.readers import bounds_query, quoted_source, split_predicates


@pytest.mark.parametrize("dialect", DIALECTS)
def test_names_are_quoted_by_dialect(spark, dialect):
    q = "`" if dialect in BACKTICK_DIALECTS else '"'
    spec = TableSpec(table_id="t", connection_id="c", table_name=f"Odd{q}Name", target_name="x", target_table_name="x", source_schema="My Shop", dialect=dialect)
    assert quoted_source(spec) == f"{q}My Shop{q}.{q}Odd{q}{q}Name{q}"
    assert bounds_query(quoted_source(spec), f"{q}Id{q}") == f"SELECT MIN({q}Id{q}) AS lo, MAX({q}Id{q}) AS hi FROM {q}My Shop{q}.{q}Odd{q}{q}Name{q}"
    assert split_predicates("Id", 0, 10, 2, dialect) == [f"{q}Id{q} < 5 OR {q}Id{q} IS NULL", f"{q}Id{q} >= 5"]
    row = spark.range(1).select(quoted_identifier(F.lit(dialect), F.lit(f"a{q}b")).alias("n")).first()
    assert row.n == f"{q}a{q}{q}b{q}"


def test_planned_reads(spark):
    def table(name, rows):
        fields = control_schema(name)
        return spark.createDataFrame([tuple(r.get(f.name) for f in fields) for r in rows], fields)

    conns = table("connection_metadata", [
        {"connection_id": "pg", "type": " PostgreSQL", "schema": "", "options": '{"NUMPARTITIONS": "16"}'},
        {"connection_id": "my", "type": "mysql", "schema": "shop", "options": '{"numPartitions": -2}'},
        {"connection_id": "two", "type": "oracle"}, {"connection_id": "two", "type": "oracle"}, {"connection_id": "syb", "type": "sybase"}])
    tables = table("table_metadata", [
        {"table_id": "a", "connection_id": "pg", "table_name": "Sales", "primary_key_columns": " ID ", "watermark_column": "at", "table_type": "incremental"},
        {"table_id": "b", "connection_id": "my", "table_name": "x`y", "primary_key_columns": "id, no", "watermark_column": "at", "table_type": "full"},
        {"table_id": "c", "connection_id": "my", "table_name": "t", "primary_key_columns": "id"},
        *[{"table_id": i, "connection_id": i, "table_name": "t"} for i in ("two", "syb", "none")], {"table_id": "d", "connection_id": "pg"}])
    columns = table("column_metadata", [
        {"table_id": "a", "column_name": "Id", "data_type": "int"}, {"table_id": "a", "column_name": "Id", "data_type": "NUMBER(9)"},
        {"table_id": "a", "column_name": "at"}, {"table_id": "a", "column_name": "AT"}, {"table_id": "c", "column_name": "id", "data_type": "bigint"}])
    plan = plan_source_reads(tables, columns, conns)
    assert sorted(map(tuple, plan.collect())) == [
        ("a", '"Sales"', '"Id"', None, 16), ("b", "`shop`.`x``y`", None, None, 1), ("c", "`shop`.`t`", "`id`", None, 8)]
    assert source_reads(plan)["a"].num_splits == 16


def test_set_up_only_adds_what_is_lacking(spark, sf001):
    given = {n: control_table(spark, sf001, n).limit(5) for n in CONTROL_KEYS}
    store = new_run_dir(spark, "set-up-test")
    given["table_metadata"].limit(2).write.parquet(f"{store}/table_metadata")
    held = list_dir(spark, f"{store}/table_metadata")
    assert set_up_store(spark, store, given) == set(CONTROL_KEYS) - {"table_metadata"}
    assert set_up_store(spark, store, given) == set() and list_dir(spark, f"{store}/table_metadata") == held
    rows = {r.table_name: r.table_rows for r in describe_store(spark, store, set()).collect()}
    assert rows == {n: 2 if n == "table_metadata" else given[n].count() for n in CONTROL_KEYS}


def test_set_up_describes_every_column(spark, odd_dir):
    found = {(r.table_name, r.column_name): r for r in control.set_up_control_tables(spark, odd_dir).collect()}
    for name in CONTROL_KEYS:
        table = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        for i, (column, kind) in enumerate(table.dtypes):
            r = found.pop((name, column))
            expected = (i + 1, kind, name not in ("connection_metadata", "table_metadata"), table.count(), table.where(F.col(column).isNotNull()).count())
            assert (r.ordinal_position, r.data_type, r.created, r.table_rows, r.filled_rows) == expected
    assert not found


def test_drift_collects_connections_only(spark, sf001):
    from lakeload.plans.drift import propose_column_rows

    names = ("table_metadata", "column_metadata", "source_columns", "connection_metadata")
    found = propose_column_rows(*[control_table(spark, sf001, n) for n in names])
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "BroadcastHashJoin" in line]
    assert joins and all("BroadcastHashJoin [connection_id" in line for line in joins)
