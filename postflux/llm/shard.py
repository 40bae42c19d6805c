"""Sharding by proportional stratified interleaving.

Rows are shuffled by a seeded hash within each source and ranked.  Sorted by their
fractional rank (rank over the source's rows), every stretch of the order has the
mixture of the whole table, so shards are cut from it as equal stretches.  Only
ids and sizes are sorted, never texts, and ranks come from the places within
sorted partitions plus the row counts of earlier ones: no task holds a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflux.llm.common import range_places, rows_before, table

SHARDS = 16
SEED = 17


def interleave(rows: DataFrame, stratum: Column, shuffle_key: Column, shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, gapless from 0 in each shard.

    Row counts of shards are at most one apart.  A null stratum is a stratum of its
    own.  Rows that tie in every respect are alike, so their order doesn't matter.
    ``rows`` should be narrow: it is sorted and stored twice.
    """
    names = rows.columns
    keyed = rows.select(
        F.struct(*names).alias("row"), F.coalesce(stratum.cast("string"), F.lit("\0")).alias("stratum"), shuffle_key.alias("mix")
    )
    ranked = range_places(keyed, "stratum", "mix")
    ranked = ranked.join(rows_before(ranked, "stratum"), ["part", "stratum"])
    fraction = (F.col("before") + F.col("place") - F.col("first") + 0.5) / F.col("total")
    ordered = range_places(ranked.select("row", "mix", "stratum", fraction.alias("fraction")), "fraction", "stratum", "mix")
    ordered = ordered.join(rows_before(ordered), "part")
    position = F.col("before") + F.col("place")
    # Shard s starts at the first position p with p * shards / total >= s.
    cut = ordered.select("row", "total", position.alias("position")).withColumn(
        "shard", F.expr(f"(position * {shards}) div total")
    )
    start = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return cut.select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("position") - start).alias("slot"))


def mixed_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot; each shard has the sources in the table's proportions."""
    docs = table(spark, folder, "documents")
    rows = docs.select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    mix = F.xxhash64(F.lit(SEED), "doc_id", "text_crc32", "size")
    return interleave(rows, F.col("source"), mix).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )
