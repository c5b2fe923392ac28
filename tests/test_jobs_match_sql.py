"""Every job with SQL stating its expected result returns the same rows as DuckDB running it
over the same Parquet tables: on the small scale factor and on the copy
with NULLs, repeated rows and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from lakeload.jobs import control, transactions
from tests.oracle import diff, expected_sql


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_small_batches(spark, data_root, odd_dir, folder):
    data_dir = odd_dir if folder == "odd" else os.path.join(data_root, folder)
    found = transactions.merge_small_batches(spark, data_dir, slices=100)
    assert diff(found.drop("files", "files_read"), expected_sql("small_batch_counts"), data_dir) is None
    assert all(0 < r.files_read < r.files for r in found.collect())


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_partition_status(spark, data_root, odd_dir, folder):
    data_dir = odd_dir if folder == "odd" else os.path.join(data_root, folder)
    found = transactions.target_partition_status(spark, data_dir).withColumn("n_files", F.least("n_files", F.lit(1)))
    assert diff(found, expected_sql("partition_contents"), data_dir) is None


def test_validate_metadata_findings(spark, odd_dir):
    found = control.validate_metadata(spark, odd_dir).select("rule", "object_key")
    assert diff(found, expected_sql("validate_metadata_keys"), odd_dir) is None
    rules = {r.rule for r in found.collect()}
    assert {"duplicate_connection", "unknown_dialect", "duplicate_table", "orphan_table",
            "unknown_load_type", "incremental_no_watermark",
            "orphan_columns"} <= rules
