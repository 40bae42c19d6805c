"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflux.session import new_run_dir

#: The six ASCII white-space characters, as a character class of Java's regular expressions.
SPACE = r"[\x20\x09-\x0D]"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Steps that are read more than once are cut off from their lineage this way,
    so a lost executor costs a reread and never another result.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A 64-bit key of a row's id and text; rows equal in both share it."""
    return F.xxhash64(F.col(doc_id), F.coalesce(F.col(text), F.lit("")))


def range_places(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with ``part`` and ``place``: the range-sorted partition and the row's place in it.

    Stored, so that a repeated task can't cut the ranges elsewhere.
    """
    spread = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The low 33 bits of the id count the rows of a partition.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return stored(spread.select("*", F.spark_partition_id().alias("part"), place.alias("place")), "places")


def rows_before(placed: DataFrame, *groups: str) -> DataFrame:
    """For each partition (and group): its first place, the rows of earlier partitions and of all."""
    sizes = placed.groupBy("part", *groups).agg(F.count("*").alias("n"), F.min("place").alias("first"))
    # One row a partition and group: partitions + groups - 1 at most, as the ranges are sorted by group.
    earlier = Window.partitionBy(*groups or [F.lit(0)]).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups or [F.lit(0)])
    return sizes.select(
        "part", *groups, "first",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.sum("n").over(whole).alias("total"),
    )
