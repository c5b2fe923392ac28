"""Collapse table control rows that repeated discovery runs duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values a discovery run stamps on a new table row; a row that differs from
# them in more fields carries more of a user's edits.
DISCOVERY_DEFAULTS = {
    "table_type": "full", "write_mode": "overwrite", "load_frequency": "daily",
    "active_flag": "Y", "comments": "Auto-populated", "cache_intermediate": False,
}
DISCOVERY_NULL_FIELDS = ("primary_key_columns", "watermark_column", "partition_column",
                         "optimize_zorder_by", "repartition_columns", "num_output_files")


def edit_score(tables: DataFrame):
    """Number of fields in which a row departs from the discovery defaults."""
    terms = [(~F.col(k).eqNullSafe(F.lit(v))).cast("int") for k, v in DISCOVERY_DEFAULTS.items()]
    terms += [F.col(k).isNotNull().cast("int") for k in DISCOVERY_NULL_FIELDS]
    score = terms[0]
    for t in terms[1:]:
        score = score + t
    return score


def collapse_table_rows(tables: DataFrame) -> DataFrame:
    """One row per table id: the most edited row (ties broken by comparing
    the rows field by field), chosen by a grouped ``max`` whose partial step
    runs before the shuffle."""
    cols = tables.columns
    ranked = F.struct(edit_score(tables).alias("_score"),
                      *[F.col(c).alias(f"_{i}") for i, c in enumerate(cols)])
    best = tables.groupBy("table_id").agg(F.max(ranked).alias("_best"))
    return best.select(*[F.col("_best")[f"_{i}"].alias(c) for i, c in enumerate(cols)])
