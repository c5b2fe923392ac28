"""Jobs whose results are checked by rule rather than by SQL."""

import os

from pyspark.sql import functions as F

from lakeload.jobs import control, employees, transactions
from lakeload.plans import suggest as SUG
from lakeload.session import list_dir
from lakeload.sinks.targets import table_location
from lakeload.sources.control import control_table


def test_create_target_tables_reports_each_table(spark, sf001):
    report = control.create_target_tables(spark, sf001).collect()
    tables = control_table(spark, sf001, "table_metadata").where(
        (F.col("connection_id") == "crm_pg") & F.col("table_name").isNotNull())
    assert {r.table_id for r in report} == {r.table_id for r in tables.select("table_id").collect()}
    by_id = {r.table_id: r for r in report}
    # A table id with two differing control rows fails; the others go on.
    assert by_id["crm_pg_currency_rate_00000003"].status == "failed"
    created = [r for r in report if r.status == "created"]
    assert created and all(r.n_columns > 0 for r in created)
    for r in created:
        assert spark.catalog.tableExists(r.target_name)
    assert all(r.n_columns == 0 for r in report if r.status == "failed")


def test_publish_keeps_previous_directory(spark, sf001, scratch):
    root = os.path.join(scratch, "datalake")
    first = employees.publish_to_target_path(spark, sf001, root)
    n = first.count()
    loc1 = table_location(spark, "bronze_hr.dw_employees")
    second = employees.publish_to_target_path(spark, sf001, root)
    loc2 = table_location(spark, "bronze_hr.dw_employees")
    assert loc1 != loc2 and second.count() == n
    versions = [d for d in list_dir(spark, os.path.join(root, "dw_employees")) if d.startswith("v")]
    assert len(versions) == 2
    assert loc2.replace("file:", "").startswith(os.path.join(root, "dw_employees"))


def test_publish_registers_the_declared_name(spark, sf001):
    spark.sql("DROP TABLE IF EXISTS bronze_hr.dw_employees")
    published = employees.publish_to_target_path(spark, sf001)
    assert table_location(spark, "bronze_hr.dw_employees").split("/")[-2] == "dw_employees"
    assert published.count() == spark.table("bronze_hr.dw_employees").count() > 0


def test_approximate_profiles_within_tolerance(spark, sf001):
    src = spark.read.parquet(f"{sf001}/src_transactions.parquet")
    total = src.count()
    exact = {r.StoreCode: r.c for r in src.groupBy("StoreCode").agg(F.count_distinct("CustomerRef")
                                                                    .alias("c")).collect()}
    est = {r.store_code: r.customers
           for r in transactions.approx_distinct_customers_by_store(spark, sf001).collect()}
    assert set(est) == set(exact)
    good = [abs(est[k] - v) <= max(0.05 * v, 2 if v < 40 else 0) for k, v in exact.items()]
    assert sum(good) >= 0.95 * len(good)
    assert all(abs(est[k] - v) <= max(0.15 * v, 2) for k, v in exact.items())
    counts = {r.StoreCode: r.n for r in src.groupBy("StoreCode").agg(F.count("*").alias("n")).collect()}
    hot = {r.store_code: r.n_rows for r in transactions.approx_hot_keys(spark, sf001).collect()}
    assert all(k in hot for k, v in counts.items() if v >= 0.05 * total)
    assert all(counts[k] >= 0.04 * total and abs(hot[k] - counts[k]) <= 0.005 * total for k in hot)
    bounds = transactions.approx_split_bounds(spark, sf001).orderBy("split_no").collect()
    assert [b.split_no for b in bounds] == list(range(1, 8))
    for b in bounds:
        frac = src.where(F.col("TxnID") <= b.bound).count() / total
        assert abs(frac - b.split_no / 8) <= 0.01


def test_suggestions_beat_their_quality_bars(spark, sf001):
    cols = control_table(spark, sf001, "column_metadata")
    tabs = control_table(spark, sf001, "table_metadata")
    pk = control.predict_primary_key_columns(spark, sf001)
    truth = cols.where(F.upper(F.trim("is_primary_key")) == "Y").select("table_id", "column_name")
    assert pk.count() == cols.select("table_id", "column_name").distinct().count()
    assert pk.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert SUG.top_choice_accuracy(pk, truth.distinct()) >= 0.9
    wm = control.predict_watermark_columns(spark, sf001)
    labels = (tabs.where(F.col("table_type") == "incremental")
              .select("table_id", F.lower(F.trim("watermark_column")).alias("w")).distinct()
              .join(cols.select("table_id", "column_name").distinct(), "table_id")
              .where(F.lower("column_name") == F.col("w")).select("table_id", "column_name"))
    assert SUG.top_choice_accuracy(wm, labels) >= 0.8


def test_validate_target_schema(spark, sf001, odd_dir):
    clean = control.validate_target_schema(spark, sf001).collect()
    assert clean == []
    issues = {r.column_name.lower(): r.issue
              for r in control.validate_target_schema(spark, odd_dir).collect()}
    assert all(v in {"missing", "extra", "type_mismatch"} for v in issues.values())


def test_plan_and_collapse(spark, sf001):
    plan = control.plan_connection_ingestion(spark, sf001).collect()
    assert all((r.status == "planned") == (r.mode is not None) for r in plan)
    collapsed = control.collapse_repeated_control_rows(spark, sf001)
    ids = control_table(spark, sf001, "table_metadata").select("table_id").distinct().count()
    assert collapsed.count() == ids
    assert collapsed.groupBy("table_id").count().where("count > 1").count() == 0


def test_reconcile_finds_planted_faults(spark):
    from lakeload.operators.reconcile import multiset_difference
    expected = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, None)], "k int, v string")
    # Row 1 dropped, row 2 doubled, row 3 changed; the NULL row matches.
    target = spark.createDataFrame([(2, "b"), (2, "b"), (3, "changed"), (4, None)],
                                   "k int, v string")
    got = multiset_difference(expected, target).first()
    assert (got.expected_rows, got.target_rows, got.missing_rows, got.unexpected_rows) == (4, 4, 2, 2)
    clean = multiset_difference(expected, expected).first()
    assert (clean.missing_rows, clean.unexpected_rows) == (0, 0)


def test_rendered_ddl_parses_for_creatable_tables(spark, sf001):
    report = {r.table_id: r.status for r in control.create_target_tables(spark, sf001).collect()}
    ddl = {r.table_id: r.ddl for r in control.target_table_ddl(spark, sf001).collect()}
    created = [t for t, status in report.items() if status == "created"]
    assert created
    for table_id in created:
        text = ddl[table_id]
        assert text.startswith("CREATE TABLE IF NOT EXISTS ")
        plan = spark.sql("EXPLAIN " + text).first()[0]
        assert "Error" not in plan
