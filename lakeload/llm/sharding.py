"""Even shards that keep linked documents together, by label propagation.

Large groups are placed whole, the largest first, each into the emptiest shard. The
first document of every other group starts in some shard, in proportion to the room
left. Round by round, the others join the shard that most of their neighbours are in,
or move there, as far as it has room. Documents without links, or that found no
room, cut nothing more wherever they go, so they come last and fill every shard
to its exact size. Only joins, aggregates and bounded
windows over ids are used; texts are read once and never shuffled.
"""

from __future__ import annotations

import heapq
from functools import reduce
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.components import staged

BUCKETS = 1024
# A group is large if it fills more than this share of a shard, so there are at
# most shards / LARGE of them.
LARGE = 1 / 64


def numbered(rows: DataFrame, within: list[str], name: str, by: str) -> DataFrame:
    """Number rows from 0 without gaps inside each combination of ``within``
    (or overall), those of equal ``by`` in a row. Rows are dealt into hashed buckets that are numbered one by
    one and offset by the sizes of the buckets before them, so no window holds
    a whole group. ``rows`` must be cheap to read twice."""
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(by), F.lit(BUCKETS)))
    keys = [*within, "bucket"]
    before = Window.partitionBy(*within).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*keys).count().withColumn("offset", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(by, "row")) - 1
    return rows.withColumn("place", place).join(offsets, keys).withColumn(name, F.col("offset") + F.col("place")).drop("bucket", "offset", "place")


def text_links(texts: DataFrame, largest: int) -> DataFrame:
    """Link each row to the first row (``a``, ``b``: row numbers) with the same
    text. A group of more than ``largest`` rows, which no shard could hold
    whole, is cut into parts of that size."""
    same = ["size", "text_crc32", "text_hash"]
    groups = texts.groupBy(*same).agg(F.count("*").alias("copies")).where("copies > 1")
    copies = texts.join(groups, same)
    whole = copies.where(F.col("copies") <= largest).select(*same, "row", F.lit(0).cast("bigint").alias("part"))
    cut = staged(copies.where(F.col("copies") > largest).select(*same, "row"), "oversized")
    parts = whole.union(numbered(cut, same, "number", by="row").select(*same, "row", F.floor(F.col("number") / largest).alias("part")))
    first = parts.groupBy(*same, "part").agg(F.min("row").alias("b"))
    return parts.join(first, [*same, "part"]).where("row <> b").select(F.col("row").alias("a"), "b")


def place_large(links: DataFrame, total: int, shards: int) -> DataFrame:
    """``row`` and ``shard`` of the rows of large groups (rows linked to one ``b``),
    the largest first into the emptiest shard. A group that fits in none whole
    is left out."""
    groups = links.groupBy("b").agg((F.count("*") + 1).alias("size")).where(F.col("size") > total / shards * LARGE)
    room = [(-(total // shards + (s < total % shards)), s) for s in range(shards)]
    heapq.heapify(room)
    placed = []
    for group in groups.orderBy(F.desc("size"), "b").toArrow().to_pylist():
        free, shard = room[0]
        if group["size"] <= -free:
            heapq.heapreplace(room, (free + group["size"], shard))
            placed.append((group["b"], shard))
    firsts, chosen = zip(*placed, strict=True) if placed else ((), ())
    found = links.sparkSession.createDataFrame(pa.table({"b": pa.array(firsts, pa.int64()), "shard": pa.array(chosen, pa.int32())}))
    return found.select(F.col("b").alias("row"), "shard").union(links.join(found, "b").select("a", "shard"))


def _capacity(shard: Column, total: int, shards: int) -> Column:
    return F.lit(total // shards) + F.when(shard < total % shards, 1).otherwise(0)


def _passed(number: Column, room: list[int]) -> Column:
    """The shard of each number if shards are filled one after the other."""
    return reduce(add, [(number >= sum(room[:s + 1])).cast("int") for s in range(len(room) - 1)], F.lit(0))


def _room(state: DataFrame, total: int, shards: int) -> list[int]:
    filled = dict(state.groupBy("shard").count().collect())
    return [total // shards + (s < total % shards) - filled.get(s, 0) for s in range(shards)]


def propagate(placed: DataFrame, links: DataFrame, total: int, shards: int, rounds: int) -> DataFrame:
    """``row`` and ``shard`` of the rows ``placed`` before, which stay, and of the
    other linked rows that label propagation places.

    In each round a row counts the shards of those neighbours that rank before
    it (by row number first, by a new random rank in every later round, so
    that two neighbours never swap places) and asks for the commonest shard.
    Requests are granted in hashed batches up to the shard's free room."""
    links = staged(links.join(placed.select(F.col("row").alias("b")), "b", "left_anti").select("a", "b"), "free-links")
    both = staged(links.union(links.select("b", "a")), "links")
    first = staged(links.select(F.col("b").alias("row")).distinct().join(links.select(F.col("a").alias("row")), "row", "left_anti"), "first")
    room, count = _room(placed, total, shards), max(first.count(), 1)
    start = numbered(first, [], "number", by="row").select("row", _passed(F.floor(F.col("number") * sum(room) / count), room).alias("shard"))
    state = staged(placed.union(start), "shards")
    for turn in range(rounds):
        rank = [F.xxhash64(F.lit(turn), F.col(c)) if turn else F.col(c) for c in ("a", "b")]
        votes = both.where(rank[1] < rank[0]).join(state.withColumnRenamed("row", "b"), "b").groupBy("a", "shard").count()
        best = votes.groupBy("a").agg(F.max(F.struct("count", F.xxhash64("a", "shard").alias("tie"), "shard")).alias("best"),
                                      F.map_from_entries(F.collect_list(F.struct("shard", "count"))).alias("votes"))
        wishes = best.withColumnRenamed("a", "row").join(state, "row", "left").where(
            F.col("best.count") > F.coalesce(F.element_at("votes", F.col("shard")), F.lit(0)))
        wishes = staged(wishes.select("row", F.col("best.shard").alias("to"), F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(BUCKETS)).alias("batch")), "wishes")
        if wishes.isEmpty():
            break
        filled = state.groupBy("shard").agg(F.count("*").alias("filled")).withColumnRenamed("shard", "to")
        upto = Window.partitionBy("to").orderBy("batch")
        granted = wishes.groupBy("to", "batch").count().withColumn("asked", F.sum("count").over(upto)).join(filled, "to", "left").where(
            F.col("asked") + F.coalesce("filled", F.lit(0)) <= _capacity(F.col("to"), total, shards))
        moves = wishes.join(granted.select("to", "batch"), ["to", "batch"]).select("row", "to")
        state = staged(state.join(moves, "row", "full").select("row", F.coalesce("to", "shard").alias("shard")), "shards")
    return state


def shard_documents(docs: DataFrame, shards: int, rounds: int = 6, key: str = "doc_id", column: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards whose row counts differ by
    one at most, with equal texts in the same shard where it has room.

    Returns ``id`` (the key), ``size`` (UTF-8 bytes plus 16), ``text_crc32``,
    ``shard`` and ``slot`` (0, 1, ... within the shard). NULL and empty texts
    count as the same, of no bytes. Repeated and NULL keys are separate rows.
    """
    value = F.coalesce(F.col(column), F.lit("")).cast("binary")
    texts = staged(docs.select(F.col(key).alias("id"), (F.octet_length(value) + 16).cast("bigint").alias("size"), F.crc32(value).alias("text_crc32"),
                               F.xxhash64(value).alias("text_hash"), F.monotonically_increasing_id().alias("row")), "texts")
    total = texts.count()
    links = staged(text_links(texts, max(1, total // shards)), "text-links")
    state = propagate(staged(place_large(links, total, shards), "large-groups"), links, total, shards, rounds)
    rest = texts.join(state, "row", "left_anti").join(links.withColumnRenamed("a", "row"), "row", "left")
    single = numbered(rest.select("row", F.coalesce("b", "row").alias("group")), [], "number", by="group")
    placed = staged(state.union(single.select("row", _passed(F.col("number"), _room(state, total, shards)).alias("shard"))), "placed")
    rows = staged(texts.drop("text_hash").join(placed, "row"), "sharded")
    return numbered(rows, ["shard"], "slot", by="row").select("id", "size", "text_crc32", "shard", "slot")
