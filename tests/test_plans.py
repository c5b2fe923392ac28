"""Physical plans keep the properties large inputs need: filters and column
selections reach the scan, per-key work aggregates before the shuffle, joins
are equi-joins, and layouts need no sampling pass."""

import datetime as dt

from lakeload.ingest import prepare_batch
from lakeload.jobs import transactions
from lakeload.jobs.common import spec_for, with_mode
from lakeload.jobs.transactions import TRANSACTIONS_TABLE_ID
from lakeload.operators.layout import layout
from lakeload.operators.merge import merge_replace
from lakeload.operators.profile import column_profile
from lakeload.operators.transforms import latest_per_key


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_incremental_filter_and_mark_read(spark, sf001):
    p = plan(transactions.rows_past_watermark(spark, sf001))
    assert "PushedFilters: [IsNotNull(LastModified), GreaterThan(LastModified" in p
    mark = plan(transactions.target_high_watermark(spark, sf001))
    assert "ReadSchema: struct<modified_at:timestamp>" in mark


def test_merge_plan_is_equi_joined_and_prunes_the_key_side(spark, sf001):
    spec = with_mode(spec_for(spark, sf001, TRANSACTIONS_TABLE_ID), "incremental", "merge")
    src = spark.read.parquet(f"{sf001}/src_transactions.parquet")
    mark = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    batch = prepare_batch(spec, src, mark)
    kept = latest_per_key(batch, ["txn_id"], ["modified_at"])
    target = spark.read.parquet(f"{sf001}/dw_transactions.parquet")
    merged = merge_replace(target, kept, ["txn_id"], batch.select("txn_id").distinct())
    p = plan(merged)
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert "LeftAnti" in p
    assert "ReadSchema: struct<TxnID:bigint,LastModified:timestamp>" in p
    # Per-key winners: a partial aggregate runs before the shuffle.
    agg = plan(kept)
    assert agg.count("Aggregate") >= 2 and "Exchange hashpartitioning(txn_id" in agg


def test_profile_reads_one_column_per_distinct_branch(spark, sf001):
    p = plan(column_profile(spark.read.parquet(f"{sf001}/src_transactions.parquet")))
    assert "ReadSchema: struct<Note:string>" in p
    assert "ReadSchema: struct<TxnID:bigint>" in p
    assert "Expand" not in p


def test_layouts_need_no_sampling_pass(spark, sf001):
    src = spark.read.parquet(f"{sf001}/src_transactions.parquet")
    for df in (layout(src, "RegionID", ["RegionID"], ["StoreCode", "CustomerRef"], 8),
               layout(src, "RegionID", ["RegionID"], [], 8)):
        p = plan(df)
        # Rows are shuffled once, by file number; the partition values are a small local table.
        exchanges = [line for line in p.splitlines() if "- Exchange " in line]
        assert "rangepartitioning" not in p and len(exchanges) == 1 and "SortMergeJoin" not in p


def test_key_suggestions_collect_no_column_rows(spark, sf001):
    from lakeload.jobs import control

    assert "BroadcastHashJoin" not in plan(control.predict_primary_key_columns(spark, sf001))
