"""Bounded-memory summaries: top items, frequent items and distinct counts.

Top items
    Spark's frequent-items sketch (``approx_top_k_accumulate``) keeps at most ``TRACKED`` items.
    Sketches can be stored and merged, and an item's count is off by at most 0.03 % of
    all items, however many distinct ones there are.

Frequent items (Misra-Gries), for counts that must never exceed the truth
    Each task folds its items, one Arrow batch at a time, into a summary of at
    most ``capacity`` counters: the batch's histogram is added and, when more
    than ``capacity`` counters remain, the (capacity+1)-th largest counter is
    subtracted from all of them and non-positive ones are dropped.  Task
    summaries are then summed per item (a small shuffle of at most ``capacity``
    rows per task) and reduced the same way once more.  Counters never exceed
    the true count and fall short of it by at most ``N / (capacity + 1)``, where
    ``N`` is the number of items; memory never depends on how many distinct items
    there are.  (Misra and Gries 1982; mergeability: Agarwal et al. 2012.)

Distinct counts use Spark's HyperLogLog++ aggregate with a chosen relative error.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflux.session import shared_dir

# The per-task summary runs in executor Python workers; ship this module's code
# with the task so workers need only pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_CAPACITY = 2000
# Items that a top-items sketch tracks.
TRACKED = 10_000

_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("item", T.StringType()),
        T.StructField("counts", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)


def _reduce(counts: pd.Series, capacity: int) -> pd.Series:
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _summarise(capacity: int, column: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        n = 0
        for batch in batches:
            items = batch[column].dropna()
            n += len(items)
            if items.empty:
                continue
            hist = items.value_counts()
            counters = hist if counters.empty else counters.add(hist, fill_value=0).astype("int64")
            counters = _reduce(counters, capacity)
        out = pd.DataFrame({"item": counters.index.astype(object), "counts": counters.values.astype("int64"), "n": 0})
        total = pd.DataFrame({"item": [None], "counts": [0], "n": [n]})
        yield pd.concat([out, total], ignore_index=True).astype({"counts": "int64", "n": "int64"})

    return run


def task_summaries(items: DataFrame, column: str, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """One summary per task: ``(item, counts)`` counters plus a ``(null, 0, n)`` total row."""
    return items.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _summarise(capacity, column), _SUMMARY_SCHEMA
    )


def merge_summaries(summaries: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Sum summaries per item and cut back to ``capacity`` counters.

    Returns ``item, counts, n`` where ``n`` is the total number of items seen.
    """
    total = summaries.where(F.col("item").isNull()).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    summed = summaries.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum("counts").alias("counts"))
    # The (capacity+1)-th largest counter, or 0 when there are fewer counters.
    cut = (
        summed.orderBy(F.col("counts").desc())
        .limit(capacity + 1)
        .agg(F.when(F.count(F.lit(1)) > capacity, F.min("counts")).otherwise(F.lit(0)).alias("cut"))
    )
    reduced = summed.select("item", (F.col("counts") - cut.scalar()).alias("counts")).where(F.col("counts") > 0)
    return reduced.select("item", F.col("counts").cast("bigint"), total.scalar().cast("bigint").alias("n"))


def frequent_items(items: DataFrame, column: str, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Misra-Gries summary of ``column``: ``item, counts`` (lower bounds) and ``n``.

    The task summaries (at most ``capacity`` rows per task) are checkpointed, so
    the merge reads them instead of folding the input again for each use.
    """
    shared_dir(items.sparkSession)
    summaries = task_summaries(items, column, capacity).checkpoint(eager=True)
    return merge_summaries(summaries, capacity)


def heavy_hitters(
    items: DataFrame, column: str, support: float, error: float, capacity: int | None = None
) -> DataFrame:
    """Items whose frequency may reach ``support``: ``item, counts``.

    Every item with count >= support*N is returned, none below (support-error)*N,
    and each count lies in [true - error*N, true].
    """
    if capacity is None:
        capacity = int(1.0 / error)
    summary = frequent_items(items, column, capacity)
    threshold = (support - error) * F.col("n")
    return summary.where(F.col("counts") >= threshold).select("item", "counts")


def approx_distinct(column: str, relative_error: float = 0.01) -> Column:
    """Approximate number of distinct values (HyperLogLog++), as BIGINT."""
    return F.approx_count_distinct(column, rsd=relative_error).cast("bigint")


def top_sketch(column: str) -> Column:
    """Aggregate: the sketch of a column's items; nulls don't count."""
    return F.expr(f"approx_top_k_accumulate({column}, {TRACKED}) FILTER (WHERE {column} IS NOT NULL)")


def merged_sketch(column: str) -> Column:
    """Aggregate: one sketch for all items of several."""
    return F.expr(f"approx_top_k_combine({column}, {TRACKED})")


def sketch_top(sketches: DataFrame, k: int, column: str = "sketch") -> DataFrame:
    """The ``k`` most frequent items of each row's sketch: the other columns, ``rank``, ``tag`` and ``counts``."""
    rest = [c for c in sketches.columns if c != column]
    items = sketches.select(*rest, F.posexplode(F.expr(f"approx_top_k_estimate({column}, {int(k)})")))
    return items.select(
        *rest, (F.col("pos") + 1).cast("int").alias("rank"), F.col("col.item").alias("tag"), F.col("col.count").cast("bigint").alias("counts")
    )


__all__: Sequence[str] = [
    "approx_distinct",
    "frequent_items",
    "heavy_hitters",
    "merge_summaries",
    "merged_sketch",
    "sketch_top",
    "task_summaries",
    "top_sketch",
]
