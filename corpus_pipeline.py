"""A training corpus from raw documents, in four stages.

Each stage takes the documents that the one before kept and is stored before the
next one reads it, so a stopped run loses one stage at most and no stage is ever
computed twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.components import staged
from lakeload.llm.decontaminate import contamination
from lakeload.llm.pieces import spelled
from lakeload.llm.simhash import near_duplicates
from lakeload.llm.toxicity import toxicity_scores

TOXIC = 0.3


def kept(docs: DataFrame, added: tuple[str, ...], find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``find`` returns, with the columns of ``docs`` alone. Those named
    like one that ``find`` has ``added`` are set aside meanwhile."""
    own = {c: f"{c}__own" for c in docs.columns if c.lower() in added}
    found = find(docs.withColumnsRenamed(own))
    return found.drop(*added).withColumnsRenamed({new: old for old, new in own.items()}).select(docs.columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents scored below TOXIC by a model of the labelled ones."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return kept(docs, ("toxicity",), lambda rows: toxicity_scores(rows, labels).where(F.col("toxicity") < TOXIC))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates the row with the smallest id. Rows are told
    apart by a number of their own, since ids may repeat or be NULL."""

    def find(rows: DataFrame) -> DataFrame:
        rows = staged(rows.withColumn("row", F.monotonically_increasing_id()), "numbered")
        groups = staged(near_duplicates(rows, shingle=4, radius=4, key="row"), "near-duplicate-rows")
        order = F.struct(F.col("doc_id").isNull().alias("a"), F.col("doc_id").alias("b"), F.col("row").alias("c"))
        first = groups.where("row <> component_id").select("component_id").distinct().join(groups, "component_id")
        first = first.join(rows.select("row", "doc_id"), "row").groupBy("component_id").agg(F.min(order)["c"].alias("first"))
        extra = staged(groups.join(first, "component_id").where("row <> first").select("row"), "extra-rows")
        return rows.join(extra, "row", "left_anti")

    return kept(docs, ("row",), find)


def remove_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no passage of ten words of a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return kept(docs, ("n_words", "hits", "items"), lambda rows: contamination(rows, benchmark, window=10).where(F.size("hits") == 0))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their piece ids, and the text that the ids spell."""
    return spelled(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near-duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents of ``data_dir`` through all stages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
