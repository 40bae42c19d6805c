"""Top-k of running totals at every second, without a sequential pass over time.

Given per-second increments ``(second, key, counts)``, the snapshot at second S
ranks every key by its total over all seconds up to S.  Totals only grow, so a
key's best entry is its latest one, and the top-k of a union of blocks equals
the top-k of the per-block top-k lists.  The job therefore:

1. turns increments into running totals per key (a window per key and day,
   plus the key's totals of earlier days);
2. keeps the top-k entries of every second, then of every coarser block
   (minute, hour, day, 30 days, as far as the time span needs);
3. builds, from the coarsest level down, the top-k of everything strictly
   before each block: a block's prefix is its parent's prefix plus its earlier
   siblings' lists, spread to each block by ``sequence`` (at most k rows per
   block and sibling);
4. ranks each second's prefix together with its own list.

Every group is bounded by k times the number of sibling blocks, never by the
number of keys or rows.  Each level is checkpointed to the shared checkpoint
folder, which cuts the lineage so no level is recomputed for the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflux.session import shared_dir

# Block sizes in seconds: second, minute, hour, day, 30 days.
LEVELS = (1, 60, 3600, 86400, 30 * 86400)
# The coarsest level used is the first one with at most this many blocks in the span.
MAX_TOP_BLOCKS = 64


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back (cuts the lineage)."""
    return df.checkpoint(eager=True)


def _rank(df: DataFrame, block: str, k: int) -> DataFrame:
    best = df.groupBy(block, "key").agg(F.max("total").alias("total"))
    w = Window.partitionBy(block).orderBy(F.col("total").desc(), F.col("key").asc())
    return best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).drop("rank")


def _spread(df: DataFrame, first: Column, last: Column, step: int, bound: int) -> DataFrame:
    """Copy each row to every block ``first, first+step, ..., min(last, bound)``."""
    stop = F.least(last, F.lit(bound).cast("bigint"))
    targets = F.when(first <= stop, F.sequence(first, stop, F.lit(step).cast("bigint"))).otherwise(
        F.array().cast("array<bigint>")
    )
    return df.select(F.explode(targets).alias("block"), "key", "total")


def running_totals(events: DataFrame) -> DataFrame:
    """``t, key, total`` from increments ``t, key, n``: each key's running total at every second it occurs.

    Built in two levels so no window holds more than one day of one key: a
    running sum within each (key, day), plus the key's total over earlier
    days (a running sum over one row per key and day).
    """
    day = F.col("t") - F.pmod(F.col("t"), F.lit(86400))
    with_day = events.withColumn("day", day)
    within = with_day.withColumn(
        "in_day",
        F.sum("n").over(Window.partitionBy("key", "day").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)),
    )
    daily = with_day.groupBy("key", "day").agg(F.sum("n").alias("day_total"))
    offsets = daily.select(
        "key",
        "day",
        F.coalesce(
            F.sum("day_total").over(Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("before"),
    )
    return within.join(offsets, ["key", "day"]).select("t", "key", (F.col("before") + F.col("in_day")).alias("total"))


def levels_for(span_seconds: int) -> tuple[int, ...]:
    """Block sizes needed for a span: up to the first level with few enough blocks."""
    used = []
    for size in LEVELS:
        used.append(size)
        if span_seconds // size + 1 <= MAX_TOP_BLOCKS:
            break
    return tuple(used)


def snapshot_candidates(totals: DataFrame, k: int, bound: int, cut=None, start: int | None = None) -> DataFrame:
    """``b, key, total``: for every second ``b`` up to ``bound``, the candidates of its top-k.

    ``totals`` holds ``t, key, total`` running totals (a key's total at a
    second it changed).  The result holds, for each second from the first
    entry through ``bound``, every key that can rank in that second's top-k,
    with its total at that second; ranking it by ``total`` descending and
    ``key`` ascending and keeping k rows gives the snapshot.  ``cut`` stores
    each level before the next one reads it (a reliable checkpoint by default;
    a streaming batch may pass a cache it releases itself).  ``start``, the
    first second of ``totals``, is looked up when not given.
    """
    cut = cut or materialize
    if start is None:
        start = totals.agg(F.min("t")).first()[0]
    if start is None or bound < start:
        return totals.sparkSession.createDataFrame([], "b bigint, key string, total bigint")
    levels = levels_for(bound - start)

    # Top-k lists per block, finest first: lists[i] has columns (b, key, total).
    lists = [cut(_rank(totals.withColumnRenamed("t", "b"), "b", k))]
    for size in levels[1:]:
        finer = lists[-1]
        coarse = finer.withColumn("b", F.col("b") - F.pmod(F.col("b"), F.lit(size)))
        lists.append(cut(_rank(coarse, "b", k)))

    # Prefix (everything strictly before the block) at the coarsest level.
    top = len(levels) - 1
    size = levels[top]
    last_block = bound - bound % size
    prefix = _rank(_spread(lists[top], F.col("b") + size, F.lit(last_block), size, bound), "block", k)
    prefix = cut(prefix.withColumnRenamed("block", "b"))

    for level in range(top, 0, -1):
        size, child = levels[level], levels[level - 1]
        inherited = _spread(prefix, F.col("b"), F.col("b") + size - child, child, bound)
        siblings = _spread(
            lists[level - 1],
            F.col("b") + child,
            F.col("b") - F.pmod(F.col("b"), F.lit(size)) + size - child,
            child,
            bound,
        )
        prefix = _rank(inherited.unionByName(siblings), "block", k).withColumnRenamed("block", "b")
        if level > 1:
            prefix = cut(prefix)

    final = prefix.unionByName(lists[0].where(F.col("b") <= bound))
    return final.groupBy("b", "key").agg(F.max("total").alias("total"))


def rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """``b, rank, key, total``: the top-k of every second's candidates."""
    w = Window.partitionBy("b").orderBy(F.col("total").desc(), F.col("key").asc())
    ranked = candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("b", F.col("rank").cast("int").alias("rank"), "key", "total")


def running_top_k(
    increments: DataFrame,
    k: int,
    until: int,
    time_col: str = "second",
    key_col: str = "tag",
    count_col: str = "counts",
) -> DataFrame:
    """``second, rank, key, counts``: the top-k running totals at every second.

    ``increments`` holds one row per (second, key) with a positive count;
    ``until`` is the last second to report, in epoch seconds.  Seconds start at
    the first second with an increment.
    """
    shared_dir(increments.sparkSession)
    events = materialize(
        increments.select(
            F.unix_seconds(F.col(time_col)).alias("t"),
            F.col(key_col).alias("key"),
            F.col(count_col).alias("n"),
        )
    )
    totals = materialize(running_totals(events))
    ranked = rank_candidates(snapshot_candidates(totals, k, int(until)), k)
    return ranked.select(
        F.timestamp_seconds(F.col("b")).alias(time_col),
        "rank",
        F.col("key").alias(key_col),
        F.col("total").cast("bigint").alias(count_col),
    )
