"""Connected components of large graphs by contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.session import new_run_dir


def staged(df: DataFrame, label: str, row_group: int = 128 << 20) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back, so
    that later steps neither recompute it nor depend on lost executors. Readers
    may hold as many rows at once as fit ``row_group`` bytes of a file."""
    path = new_run_dir(df.sparkSession, label)
    df.write.option("parquet.block.size", row_group).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _rank(turn: int, node: str) -> Column:
    return F.xxhash64(F.lit(turn), F.col(node))


def components(edges: DataFrame) -> DataFrame:
    """Group the nodes that undirected ``edges`` (``a``, ``b``: bigint) connect.

    Returns ``node`` and ``root``, one row per node that has an edge to
    another node; nodes are connected exactly if their roots are equal. Each
    round points every node to the neighbour of the lowest random rank and
    joins the pointed-to nodes instead, which leaves a fraction of the graph,
    so chains and hubs alike take a number of rounds logarithmic in their
    size. Repeated edges, loops and NULL ends are allowed and change nothing.
    """
    edges = staged(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "edges")
    roots, turn = None, 0
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        best = both.groupBy(F.col("a").alias("node")).agg(F.min(F.struct(_rank(turn, "b").alias("rank"), F.col("b").alias("to"))).alias("best"))
        parent = staged(best.select("node", F.when(F.col("best.rank") < _rank(turn, "node"), F.col("best.to"))
                                    .otherwise(F.col("node")).alias("to")), "parents")
        if roots is None:
            roots = parent.withColumnRenamed("to", "root")
        else:
            later = parent.select(F.col("node").alias("root"), "to")
            roots = roots.join(later, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
        edges = staged(edges.join(parent.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
                       .join(parent.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
                       .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                       .distinct(), "edges")
        turn += 1
    if roots is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
