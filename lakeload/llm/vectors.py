"""Near-duplicate vectors by a subspace pigeonhole join.

Two unit vectors of cosine ``c`` are ``sqrt(2 - 2c)`` apart. After a random
rotation the coordinates are cut into blocks; if the whole squared distance is
within its limit, that of some block is within the block's proportional share.
Each block is therefore joined by range on its own, and the candidates' cosine is
computed exactly. A pair counts in the first block that brings it together, so
links are counted where they are found and never written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.components import components, staged

BLOCKS = 4
# Vectors of one cell that are compared in one task; fuller cells are cut into
# tiles of about this size, and each pair of tiles is a task of its own.
TILE = 2_000


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(7).standard_normal((size, size)))[0]


def _unit(raw: list[bytes]) -> np.ndarray:
    found = np.frombuffer(b"".join(raw), "<f8").reshape(len(raw), -1)
    return found / np.sqrt((found * found).sum(axis=1))[:, None]


def distinct_vectors(vectors: DataFrame, key: str, column: str, label: str) -> DataFrame:
    """``key``, ``label``, ``vector`` (doubles as bytes; NULL where it can't
    link) and ``name``, equal for equal vectors of one label."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for v in batch.column("vector").to_pylist():
                a = np.array([] if v is None or None in v else v, "<f8") + 0.0
                with np.errstate(over="ignore"):
                    usable = len(a) and np.isfinite(a).all() and 0 < (a * a).sum() < np.inf
                out.append(a.tobytes() if usable else None)
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("label"), pa.array(out, pa.binary())], ["key", "label", "vector"])

    rows = vectors.select(F.col(key).cast("bigint").alias("key"), F.col(label).cast("string").alias("label"), F.col(column).cast("array<double>").alias("vector"))
    found = rows.mapInArrow(read, "key bigint, label string, vector binary")
    name = F.when(F.col("label").isNotNull() & F.col("vector").isNotNull(), F.xxhash64("label", "vector"))
    return found.withColumn("name", name)


def _cells(classes: DataFrame, limit: float) -> DataFrame:
    """One row per vector, block and cell it takes part in. Cells are slices of
    a block's first coordinate as wide as the block's range, so partners are in
    the same cell or the next; a vector is at home in its own and a guest in
    the one before."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column("vector").to_pylist()
            first = np.zeros((len(raw), BLOCKS), np.int32)
            for size in {len(v) for v in raw}:
                rows = [i for i, v in enumerate(raw) if len(v) == size]
                turned = _unit([raw[i] for i in rows]) @ _rotation(size // 8)
                for b, part in enumerate(np.array_split(np.arange(size // 8), BLOCKS)):
                    if len(part):
                        width = np.sqrt(limit * len(part) * 8 / size) + 1e-9
                        first[rows, b] = np.floor(turned[:, part[0]] / width)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.FixedSizeListArray.from_arrays(pa.array(first.ravel()), BLOCKS).cast(pa.list_(pa.int32()))],
                                             ["name", "label", "vector", "copies", "cells"])

    placed = classes.mapInArrow(place, "name bigint, label string, vector binary, copies bigint, cells array<int>")
    return placed.select("name", "label", "vector", "copies", F.posexplode("cells").alias("block", "cell")).withColumn("size", F.length("vector"))


def _tiles(cells: DataFrame) -> DataFrame:
    """Deal the vectors of each cell into tasks (``task``): every pair of home
    tiles, and every home tile with every tile of the next cell."""
    where = ["label", "size", "block", "cell"]
    counts = cells.groupBy(*where).count().select(*where, F.ceil(F.col("count") / TILE).cast("int").alias("tiles"))
    home = cells.join(counts, where).withColumn("tile", F.pmod(F.xxhash64("name"), F.col("tiles")).cast("int"))
    own = home.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    own = own.withColumn("task", F.xxhash64(*where, F.least("tile", "other"), F.greatest("tile", "other"), F.lit("own")))
    before = counts.select(*where[:3], (F.col("cell") + 1).alias("cell"), F.col("tiles").alias("others"))
    guest = home.join(before, where).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
    guest = guest.withColumn("task", F.xxhash64(*where[:3], F.col("cell") - 1, "other", "tile", F.lit("next")))
    after = counts.select(*where[:3], (F.col("cell") - 1).alias("cell"), F.col("tiles").alias("others"))
    host = home.join(after, where).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
    host = host.withColumn("task", F.xxhash64(*where, "tile", "other", F.lit("next")))
    side = lambda rows, kind, tile: rows.select("task", "block", "name", "vector", "copies", kind.alias("side"), tile.alias("tile"))
    return (side(own, F.when(F.col("tiles") > 0, 0), F.col("tile")).union(side(host, F.lit(1), F.lit(0))).union(side(guest, F.lit(2), F.lit(0))))


def _compare(least: float):
    """Links within one task: how many copies each vector links to, and enough
    of the links themselves to keep connected vectors connected."""
    limit = 2 - 2 * least

    def compare(rows: pa.Table) -> pa.Table:
        name, copies = rows.column("name").to_numpy(), rows.column("copies").to_numpy()
        block, side, tile = (rows.column(c).to_numpy() for c in ("block", "side", "tile"))
        unit = _unit(rows.column("vector").to_pylist())
        turned = unit @ _rotation(unit.shape[1])
        parts = [p for p in np.array_split(np.arange(unit.shape[1]), BLOCKS)]
        budget = [limit * len(p) / unit.shape[1] + 1e-9 for p in parts]
        if side[0] == 0:
            tiles = np.unique(tile)
            left = np.flatnonzero(tile == tiles[0])
            right = left if len(tiles) == 1 else np.flatnonzero(tile == tiles[-1])
        else:
            left, right = np.flatnonzero(side == 1), np.flatnonzero(side == 2)
        total, root = np.zeros(len(name), np.int64), np.arange(len(name))
        kept = []
        for at in range(0, len(left), 500):
            rows_at = left[at:at + 500]
            i, j = np.nonzero(_near(turned[rows_at][:, parts[block[0]]], turned[right][:, parts[block[0]]], budget[block[0]]))
            i, j = rows_at[i], right[j]
            once = name[i] < name[j] if left is right else np.ones(len(i), bool)
            i, j = i[once], j[once]
            for b in range(block[0]):  # an earlier block has counted the pair
                apart = turned[i][:, parts[b]] - turned[j][:, parts[b]]
                fresh = (apart * apart).sum(axis=1) > budget[b]
                i, j = i[fresh], j[fresh]
            exact = (unit[i] * unit[j]).sum(axis=1) >= least
            i, j = i[exact], j[exact]
            np.add.at(total, i, copies[j])
            np.add.at(total, j, copies[i])
            kept += _new_links(root, i, j)
        linked = np.flatnonzero(total)
        a, b = (np.array([k[x] for k in kept], np.int64) for x in (0, 1))
        return pa.table({"a": np.concatenate([name[linked], name[a]]), "b": pa.array([None] * len(linked) + name[b].tolist(), pa.int64()),
                         "links": np.concatenate([total[linked], np.zeros(len(a), np.int64)])})

    return compare


def _near(x: np.ndarray, y: np.ndarray, budget: float) -> np.ndarray:
    return (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * x @ y.T <= budget + 1e-9


def _new_links(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> list[tuple[int, int]]:
    """Those links that join two groups not joined before."""

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = int(root[x])
        return x

    kept = []
    while len(i):
        x, y = int(i[0]), int(j[0])
        a, b = find(x), find(y)
        if a != b:
            root[max(a, b)] = min(a, b)
            kept.append((x, y))
        while (root[root] != root).any():
            root[:] = root[root]
        apart = root[i] != root[j]
        i, j = i[apart], j[apart]
    return kept


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93, key: str = "vec_id", column: str = "embedding", label: str = "label") -> DataFrame:
    """``key``, ``n_links`` and ``component_id`` of every vector.

    Vectors of equal, non-NULL label link if their cosine is at least
    ``least``. ``n_links`` counts the other vectors linked directly and
    ``component_id`` is the smallest key reachable over links. Vectors that are
    NULL, zero, of another length, or hold NULL or non-finite numbers link with
    nothing. Equal vectors are compared once and counted as often as they occur.
    """
    every = staged(distinct_vectors(vectors, key, column, label), "vectors")
    classes = staged(every.where("name IS NOT NULL").groupBy("name").agg(F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("key").alias("least")), "distinct-vectors")
    tasks = _tiles(staged(_cells(classes.drop("least"), 2 - 2 * least), "cells"))
    found = staged(tasks.groupBy("task").applyInArrow(_compare(least), "a bigint, b bigint, links bigint"), "links")
    joined = components(found.where("b IS NOT NULL").select("a", "b")).withColumnRenamed("node", "name")
    links = found.where("b IS NULL").groupBy(F.col("a").alias("name")).agg(F.sum("links").alias("links"))
    named = classes.join(joined, "name", "left").withColumn("root", F.coalesce("root", "name"))
    smallest = named.groupBy("root").agg(F.min("least").alias("component_id"))
    named = staged(named.join(smallest, "root").join(links, "name", "left").select("name", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vector-components")
    return every.select("key", "name").join(named, "name", "left").select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "key").alias("component_id"))
