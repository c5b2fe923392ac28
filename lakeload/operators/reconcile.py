"""Reconciling a target with its source: counts, checksums, audits.

Multiset comparisons are one grouped aggregate over the union of both sides
(tagged), so each distinct row is shuffled once and partial aggregation
collapses repeats before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.operators.transforms import latest_per_key, quoted


def multiset_difference(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """One row: expected and actual row counts, and rows of each side without
    a matching row on the other (counting multiplicity, NULL equal to NULL)."""
    cols = expected.columns
    actual = actual.select(*[quoted(c) for c in cols])
    tagged = (expected.withColumn("_e", F.lit(1)).withColumn("_a", F.lit(0))
              .unionByName(actual.withColumn("_e", F.lit(0)).withColumn("_a", F.lit(1))))
    per_row = tagged.groupBy(*[quoted(c) for c in cols]).agg(
        F.sum("_e").alias("e"), F.sum("_a").alias("a"))
    return per_row.agg(
        F.coalesce(F.sum("e"), F.lit(0)).cast("bigint").alias("expected_rows"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("target_rows"),
        F.coalesce(F.sum(F.greatest(F.col("e") - F.col("a"), F.lit(0))), F.lit(0))
        .cast("bigint").alias("missing_rows"),
        F.coalesce(F.sum(F.greatest(F.col("a") - F.col("e"), F.lit(0))), F.lit(0))
        .cast("bigint").alias("unexpected_rows"))


def expected_up_to(renamed_source: DataFrame, watermark: str, mark, keys: list[str]) -> DataFrame:
    """What a faithful merge-maintained target holds at ``mark``: the latest
    version per key among source rows stamped at or below it."""
    if mark is None:
        upto = renamed_source.where(F.lit(False))
    else:
        upto = renamed_source.where(quoted(watermark) <= F.lit(mark))
    return latest_per_key(upto, keys, [watermark])


def checksums_by(expected: DataFrame, actual: DataFrame, group: str, amount: str) -> DataFrame:
    """Per group value (NULL a group of its own): row counts and exact
    decimal totals of both sides, and whether they all agree."""
    def side(df, tag):
        return df.groupBy(quoted(group).alias("_g")).agg(
            F.count(F.lit(1)).alias(f"{tag}_rows"),
            F.sum(quoted(amount).cast("decimal(38,2)")).alias(f"{tag}_amount"))
    e, a = side(expected, "expected"), side(actual, "target")
    joined = e.join(a, e["_g"].eqNullSafe(a["_g"]), "full_outer")
    g = F.coalesce(e["_g"], a["_g"])
    out = joined.select(
        g.alias(group),
        F.coalesce(F.col("expected_rows"), F.lit(0)).cast("bigint").alias("expected_rows"),
        F.coalesce(F.col("target_rows"), F.lit(0)).cast("bigint").alias("target_rows"),
        F.coalesce(F.col("expected_amount"), F.lit(0)).cast("decimal(38,2)").alias("expected_amount"),
        F.coalesce(F.col("target_amount"), F.lit(0)).cast("decimal(38,2)").alias("target_amount"))
    return out.withColumn("matches", (F.col("expected_rows") == F.col("target_rows"))
                          & (F.col("expected_amount") == F.col("target_amount")))


# Groups of keys whose digests are compared before any row is.
DIGESTS = 1 << 16


def _digests(rows: DataFrame, keys: list[str], columns: list[str], side: str) -> DataFrame:
    """Row count and order-free digests of each group of keys."""
    row = F.xxhash64(*[F.coalesce(quoted(c).cast("string"), F.lit("\u0000")) for c in columns])
    return rows.groupBy(_group(keys).alias("_group")).agg(F.struct(F.count("*"), F.bit_xor(row), F.sum(F.shiftright(row, 32))).alias(side))


def _group(keys: list[str]) -> Column:
    return F.pmod(F.xxhash64(*[quoted(k) for k in keys]), F.lit(DIGESTS))


def key_differences(expected: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Every key whose ``target`` rows aren't exactly its ``expected`` row (one a key), once.

    ``issue`` is ``unknown`` (nothing expected), ``missing``, ``repeated`` or
    ``changed``; ``columns`` are those in which a target row differs. Keys are dealt
    into groups first, and only groups whose digests differ are compared row by row,
    so two nearly equal tables are hardly shuffled.
    """
    names = expected.columns
    both = _digests(expected, keys, names, "_e").join(_digests(target, keys, names, "_t"), "_group", "full")
    differing = F.broadcast(both.where(~F.col("_e").eqNullSafe(F.col("_t"))).select("_group"))  # at most DIGESTS numbers
    left, right = (rows.withColumn("_group", _group(keys)).join(differing, "_group", "left_semi").drop("_group") for rows in (expected, target))
    renamed = left.select(*[quoted(k) for k in keys], F.struct(*[quoted(c).alias(f"c{i}") for i, c in enumerate(names)]).alias("_expected"))
    held = right.select(*[quoted(k) for k in keys], F.struct(*[quoted(c).alias(f"c{i}") for i, c in enumerate(names)]).alias("_held"))
    joined = held.join(renamed, keys, "full")
    there = F.col("_held").isNotNull() & F.col("_expected").isNotNull()
    apart = [F.max(there & ~F.col("_held")[f"c{i}"].eqNullSafe(F.col("_expected")[f"c{i}"])).alias(f"_{i}") for i in range(len(names))]
    found = joined.groupBy(*[quoted(k) for k in keys]).agg(F.count("_held").alias("target_rows"), F.count("_expected").alias("_known"), *apart)
    columns = F.filter(F.array(*[F.when(F.col(f"_{i}"), F.lit(c)) for i, c in enumerate(names)]), lambda c: c.isNotNull())
    issue = (F.when(F.col("_known") == 0, "unknown").when(F.col("target_rows") == 0, "missing").when(F.col("target_rows") > 1, "repeated")
             .when(F.size("columns") > 0, "changed"))
    return found.withColumn("columns", columns).withColumn("issue", issue).where("issue IS NOT NULL").select(*keys, "issue", "target_rows", "columns")


def audit_incremental(source: DataFrame, target: DataFrame, key_src: str, wm_src: str,
                      key_tgt: str, wm_tgt: str, mark) -> DataFrame:
    """One row auditing the incremental state of a target at ``mark``:
    keys loaded twice, versions pending past the mark, versions at or below
    it that the strict filter missed, and unstamped keys never loaded."""
    tgt_max = target.groupBy(quoted(key_tgt).alias("_k")).agg(
        F.count(F.lit(1)).alias("_n"), F.max(quoted(wm_tgt)).alias("_tmax"))
    versions = source.select(quoted(key_src).alias("_k"), quoted(wm_src).alias("_w")).distinct()
    joined = versions.join(tgt_max, "_k", "left")
    if mark is None:
        pending = F.col("_w").isNotNull()
        missed = F.lit(False)
    else:
        pending = F.col("_w") > F.lit(mark)
        missed = (F.col("_w") <= F.lit(mark)) & (F.col("_tmax").isNull()
                                                 | (F.col("_tmax") < F.col("_w")))
    unstamped = F.count_distinct(F.when(F.col("_w").isNull() & F.col("_n").isNull(),
                                        F.col("_k")))
    zero = F.lit(0).cast("bigint")
    per_target = tgt_max.agg(F.count_if(F.col("_n") > 1).alias("loaded_twice"),
                             zero.alias("pending"), zero.alias("missed"),
                             zero.alias("unstamped"))
    per_source = joined.agg(zero.alias("loaded_twice"), F.count_if(pending).alias("pending"),
                            F.count_if(missed).alias("missed"), unstamped.alias("unstamped"))
    mark_col = F.lit(mark).cast("timestamp") if mark is not None else F.lit(None).cast("timestamp")
    # Two one-row aggregates folded into one row by a final sum.
    return per_target.unionByName(per_source).agg(
        mark_col.alias("mark"),
        *[F.sum(c).cast("bigint").alias(c)
          for c in ("loaded_twice", "pending", "missed", "unstamped")])


def classify_changes(batch_kept: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Per batch key: ``insert`` (key absent from the target), ``unchanged``
    (some target row equals the batch row in every column) or ``update``.

    Both joins are skew-safe: the equality test joins on every column against
    the target's distinct rows (spread by the whole row, not by key), and the
    presence test against the target's distinct keys (a hot key collapses in
    the partial aggregate)."""
    cols = batch_kept.columns
    rows = target.select(*[quoted(c).alias(f"_t_{c}") for c in cols]).distinct()
    cond = None
    for c in cols:
        piece = batch_kept[c].eqNullSafe(rows[f"_t_{c}"])
        cond = piece if cond is None else cond & piece
    with_same = batch_kept.join(rows.withColumn("_same", F.lit(True)), cond, "left").select(
        *[batch_kept[k] for k in keys], F.col("_same"))
    present = target.select(*[quoted(k) for k in keys]).distinct().withColumn(
        "_present", F.lit(True))
    out = with_same.join(present, keys, "left")
    change = (F.when(F.col("_present").isNull(), "insert")
              .when(F.col("_same"), "unchanged").otherwise("update"))
    return out.select(*keys, change.alias("change"))
