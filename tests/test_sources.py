"""Control-table stores and source read options."""

import json

import pytest
from pyspark.sql import functions as F

from lakeload.model import TableSpec
from lakeload.operators.transforms import LoadError
from lakeload.sources.control import read_control_table, write_control_table
from lakeload.sources.readers import jdbc_options, split_options, split_predicates, split_scan


def test_control_table_from_csv_and_json_equals_parquet(spark, sf001, scratch):
    parquet = read_control_table(spark, "table_metadata", f"{sf001}/table_metadata.parquet")
    # A store written before source_schema was appended reads it as NULL;
    # columns outside the fixed schema are dropped.
    old = parquet.drop("source_schema").withColumn("extra", F.lit(1))
    expected = parquet.withColumn("source_schema", F.lit(None).cast("string"))
    for fmt in ("csv", "json"):
        write_control_table(old, f"{scratch}/tm_{fmt}", fmt=fmt)
        back = read_control_table(spark, "table_metadata", f"{scratch}/tm_{fmt}", fmt=fmt)
        assert back.columns == parquet.columns
        assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_jdbc_options_from_a_spec(monkeypatch):
    # Made-up connection values and secret, for the test only.
    monkeypatch.setenv("LAKELOAD_TEST_PW", "s3cret")
    spec = TableSpec(table_id="t", connection_id="c", table_name="ORDERS", target_name="x",
                     target_table_name="x", source_schema="APP", url="jdbc:postgresql://h:1/d",
                     username="u", password="env:LAKELOAD_TEST_PW",
                     options=json.dumps({"fetchsize": "500", "sessionInitStatement": "SET x"}))
    opts = jdbc_options(spec)
    assert opts == {"url": "jdbc:postgresql://h:1/d", "fetchsize": "500", "user": "u",
                    "password": "s3cret", "sessionInitStatement": "SET x"}
    assert "s3cret" not in repr(spec)
    bad = TableSpec(table_id="t", connection_id="c", table_name="T", target_name="x",
                    target_table_name="x", url="jdbc:x", options="{fetchsize: 1000")
    assert jdbc_options(bad) == {"url": "jdbc:x", "fetchsize": "10000"}
    with pytest.raises(LoadError):
        jdbc_options(TableSpec(table_id="t", connection_id="c", table_name="T", target_name="x",
                               target_table_name="x"))
    assert split_options("ID", 5, 9, 4) == {"partitionColumn": "ID", "lowerBound": "5",
                                            "upperBound": "10", "numPartitions": "4"}
    assert spec.source_table == "APP.ORDERS"


def test_split_scan_covers_every_row_once(spark, sf001):
    preds = split_predicates("id", 0, 100, 4)
    assert preds[0].endswith("IS NULL") and len(preds) == 4
    src = spark.read.parquet(f"{sf001}/src_transactions.parquet")
    for n, bounds in [(8, None), (5, (10, 20)), (1, None)]:
        out = split_scan(spark, lambda: src, "TxnID", n, bounds)
        assert out.count() == src.count()
        assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0
    plan = split_scan(spark, lambda: src, "TxnID", 4)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(TxnID), GreaterThanOrEqual(TxnID" in plan


def test_extracts_share_one_file_system_lookup(spark, sf001, monkeypatch):
    from dataclasses import replace

    from lakeload import session
    from lakeload.jobs.common import TRANSACTIONS_TABLE_ID, spec_for
    from lakeload.operators.transforms import LoadError
    from lakeload.sources.readers import file_reader

    spec, looked, look = spec_for(spark, sf001, TRANSACTIONS_TABLE_ID), [], session._fs
    monkeypatch.setattr(session, "_fs", lambda s, path: looked.append(path) or look(s, path))
    read = file_reader(spark, sf001)
    assert read(spec).count() > 0
    for i in range(5):
        with pytest.raises(LoadError):
            read(replace(spec, table_name=f"missing{i}"))
    assert len(looked) == 1
