"""Keyed upserts expressed as joins and unions.

Parquet targets have no MERGE statement, so an upsert produces the complete
new version of the target: target rows whose key is not in the batch, plus the
batch's winning row per key. The joins are equi-joins on the key; adaptive
execution picks broadcast only when the measured batch is small and splits
skewed key partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeload.operators.transforms import latest_per_key


def merge_replace(target: DataFrame, batch_kept: DataFrame, keys: list[str],
                  batch_keys: DataFrame | None = None) -> DataFrame:
    """Every target row whose key is in the batch (all its copies) is replaced
    by the batch's single row for that key; other target rows stay exactly
    as they are; new keys are inserted.

    ``batch_keys`` (the distinct keys of the batch before deduplication) lets
    the anti-join read only the key columns instead of recomputing the
    per-key winners."""
    key_side = batch_keys if batch_keys is not None else batch_kept.select(*keys)
    survivors = target.join(key_side, keys, "left_anti")
    return survivors.unionByName(batch_kept.select(*target.columns))


def merge_greatest(target: DataFrame, batch: DataFrame, keys: list[str],
                   order_first: list[str]) -> DataFrame:
    """Upsert where an arriving row never replaces a greater one: for each key
    in the batch the result holds the greatest row among the batch rows and
    the target's rows for that key. Applying the same batch twice, or batches
    in any order, gives the same result."""
    batch = batch.select(*target.columns)
    batch_keys = batch.select(*keys).distinct()
    untouched = target.join(batch_keys, keys, "left_anti")
    touched = target.join(batch_keys, keys, "left_semi")
    winners = latest_per_key(touched.unionByName(batch), keys, order_first)
    return untouched.unionByName(winners)
