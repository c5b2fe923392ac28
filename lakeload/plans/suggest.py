"""Suggest key and watermark columns, learned from the tables users configured.

Each labelled table is one observed choice: among its columns, users picked
one (the key, the watermark). The model is a Plackett-Luce choice model over
normalised column names: a table picks column ``c`` with probability
``w[c] / sum(w[o] for o in the table)``. The weights are fitted by the MM
algorithm, each iteration two grouped aggregates (a sum per table, a sum per
name), so the work is linear in the column rows and no pairs of columns are
ever formed. A column's score is its choice probability within its table, so
the comparison with the table's other candidates is built in (an ``id`` is
the watermark only when no better-ranked timestamp column exists).

Scores are held out: labelled tables are split into folds by a hash of their
id, one model per fold is fitted on the other folds' tables, and a table is
scored by the model that never saw it. Unlabelled tables use a model of all
labels. The fold models are fitted together, by replicating the training
rows once per model (a fixed factor).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions import naming as N
from lakeload.functions import types as TY
from lakeload.session import workspace_root

# Pseudo-counts of the MM update: a name never chosen in training keeps a
# small weight, a name never seen keeps PRIOR_WINS / PRIOR_EXPOSURE.
PRIOR_WINS = 0.05
PRIOR_EXPOSURE = 1.0
FOLDS = 5
ITERATIONS = 10


def normalised_name(c: Column | str) -> Column:
    """Lower-cased name without separators (``UpdatedAt`` == ``updated_at``)."""
    return F.lower(F.regexp_replace(N.col(c), r"[^A-Za-z0-9]", ""))


def _large(df: DataFrame) -> DataFrame:
    """Join ``df`` by sorting both sides. Column rows compress so well, and staged ones
    are estimated so low, that Spark would otherwise collect them to broadcast them."""
    return df.hint("merge")


def fit_choice_weights(train: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Fit Plackett-Luce weights per (model, key) from ``train`` rows
    ``model, table_id, key, positive`` (one chosen row per table)."""
    spark = train.sparkSession
    workspace_root(spark)
    keys = train.select("model", "key").distinct()
    wins = train.groupBy("model", "key").agg(F.sum(F.col("positive").cast("double")).alias("wins"))
    base = _large(keys).join(wins, ["model", "key"], "left").select(
        "model", "key", F.coalesce("wins", F.lit(0.0)).alias("wins")).checkpoint(eager=True)
    w = base.select("model", "key", F.lit(1.0).alias("w"))
    for _ in range(iterations):
        sums = _large(train).join(w, ["model", "key"]).groupBy("model", "table_id").agg(
            F.sum("w").alias("s"))
        exposure = (_large(train).join(sums, ["model", "table_id"]).groupBy("model", "key")
                    .agg(F.sum(1.0 / F.col("s")).alias("d")))
        w = (_large(base).join(exposure, ["model", "key"], "left")
             .select("model", "key",
                     ((F.col("wins") + F.lit(PRIOR_WINS))
                      / (F.coalesce("d", F.lit(0.0)) + F.lit(PRIOR_EXPOSURE))).alias("w"))
             .checkpoint(eager=True))
    return w


def held_out_scores(rows: DataFrame, folds: int = FOLDS, min_support: int = 2) -> DataFrame:
    """Score candidates. ``rows`` has ``table_id, column_name, labeled,
    positive, name_key, coarse_key``; returns ``table_id, column_name,
    score``, the column's held-out choice probability within its table.

    A name seen in fewer than ``min_support`` training tables of a model is
    replaced by its coarse key, so rare and unseen names still get a weight
    learned from columns like them."""
    rows = rows.withColumn(
        "model", F.when(F.col("labeled"),
                        F.pmod(F.xxhash64("table_id"), F.lit(folds)).cast("int"))
        .otherwise(F.lit(-1)))
    models = F.array(*[F.lit(m) for m in range(-1, folds)])
    train = (rows.where(F.col("labeled"))
             .withColumnRenamed("model", "fold")
             .withColumn("model", F.explode(models))
             .where(F.col("model") != F.col("fold")))
    support = train.groupBy("model", "name_key").agg(
        F.count_distinct("table_id").alias("_support"))

    def keyed(df: DataFrame) -> DataFrame:
        return (_large(df).join(support, ["model", "name_key"], "left")
                .withColumn("key", F.when(F.coalesce("_support", F.lit(0)) >= min_support,
                                          F.concat(F.lit("n:"), F.col("name_key")))
                            .otherwise(F.concat(F.lit("c:"), F.col("coarse_key")))))

    # The training rows are read once per iteration: cut their lineage once.
    workspace_root(rows.sparkSession)
    fit_rows = keyed(train).select("model", "table_id", "key", "positive").checkpoint(eager=True)
    w = fit_choice_weights(fit_rows)
    default = PRIOR_WINS / PRIOR_EXPOSURE
    scored = _large(keyed(rows)).join(w, ["model", "key"], "left").withColumn(
        "w", F.coalesce("w", F.lit(default)))
    totals = scored.groupBy("model", "table_id").agg(F.sum("w").alias("_s"))
    return (_large(scored).join(totals, ["model", "table_id"])
            .select("table_id", "column_name", (F.col("w") / F.col("_s")).cast("double")
                    .alias("score")))


def _column_rows(columns: DataFrame) -> DataFrame:
    """One row per distinct (table, column) with its coarse features."""
    return columns.groupBy("table_id", "column_name").agg(
        F.min("ordinal_position").alias("ordinal_position"),
        F.bool_and(F.coalesce(F.col("nullable"), F.lit(True))).alias("nullable"),
        F.min("data_type").alias("data_type"),
        F.bool_or(F.upper(F.trim("is_primary_key")) == "Y").alias("marked"))


def coarse_key(ordinal: Column, nullable: Column, data_type: Column) -> Column:
    """Backoff feature of a column: first or not, nullable or not, and the
    family of its mapped source type."""
    family = TY.type_family(TY.spark_type(F.lit(None).cast("string"), data_type))
    return F.concat_ws("|", F.coalesce((ordinal == 1).cast("string"), F.lit("?")),
                       F.coalesce(nullable.cast("string"), F.lit("?")),
                       F.coalesce(family, F.lit("?"))).alias("coarse_key")


def primary_key_scores(columns: DataFrame) -> DataFrame:
    """Score every registered column as a primary key, learned from columns
    users marked ``is_primary_key``."""
    rows = _column_rows(columns)
    labeled = rows.groupBy("table_id").agg(F.bool_or("marked").alias("labeled"))
    rows = _large(rows).join(labeled, "table_id").select(
        "table_id", "column_name", F.col("labeled"),
        F.coalesce(F.col("marked"), F.lit(False)).alias("positive"),
        normalised_name("column_name").alias("name_key"),
        coarse_key(F.col("ordinal_position"), F.col("nullable"), F.col("data_type")))
    return held_out_scores(rows)


def watermark_scores(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Score every registered column as the table's watermark, learned from
    incremental tables whose watermark names one of their columns."""
    rows = _column_rows(columns)
    wm = (tables.where((F.col("table_type") == "incremental") & ~N.is_blank("watermark_column"))
          .select("table_id", F.lower(F.trim("watermark_column")).alias("_w")).distinct())
    hits = _large(rows).join(wm, (rows.table_id == wm.table_id)
                     & (F.lower(rows.column_name) == wm._w)).select(
        rows.table_id.alias("table_id"), rows.column_name.alias("_pos"))
    labeled = hits.select("table_id").distinct().withColumn("labeled", F.lit(True))
    rows = (_large(rows).join(labeled, "table_id", "left")
            .join(_large(hits), (rows.table_id == hits.table_id) & (rows.column_name == hits._pos), "left")
            .select(rows.table_id, rows.column_name,
                    F.coalesce(F.col("labeled"), F.lit(False)).alias("labeled"),
                    F.col("_pos").isNotNull().alias("positive"),
                    normalised_name(rows.column_name).alias("name_key"),
                    coarse_key(rows.ordinal_position, rows.nullable, rows.data_type)))
    return held_out_scores(rows)


def top_choice_accuracy(scores: DataFrame, truth: DataFrame) -> float:
    """Share of labelled tables whose single top-scored column is a positive
    (a tie at the top counts as a miss). ``truth``: table_id, column_name of
    positives."""
    top = scores.groupBy("table_id").agg(F.max("score").alias("_top"))
    best = (scores.join(top, "table_id").where(F.col("score") == F.col("_top"))
            .groupBy("table_id").agg(F.count(F.lit(1)).alias("_n"),
                                     F.first("column_name").alias("column_name")))
    tables = truth.select("table_id").distinct()
    graded = (best.join(tables, "table_id", "left_semi")
              .join(truth.withColumn("_ok", F.lit(True)), ["table_id", "column_name"], "left"))
    row = graded.agg(F.avg(F.when((F.col("_n") == 1) & F.col("_ok"), 1.0).otherwise(0.0))).first()
    return float(row[0] or 0.0)
